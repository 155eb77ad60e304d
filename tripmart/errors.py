"""Custom exceptions raised by tripmart jobs."""


class TripmartError(Exception):
    """Base class for all tripmart exceptions."""


class SourceError(TripmartError):
    """An input is missing, is empty or lacks a required column."""


class DataQualityError(TripmartError):
    """Written data failed its quality checks and was not published."""


class PublishConflictError(TripmartError):
    """The store's current state does not match the state the job expected."""


class StepFailedError(TripmartError):
    """A rebuild step failed and the remaining steps were skipped."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step '{step}' failed: {cause}")
        self.step = step


class ConvergenceError(TripmartError):
    """An iterative computation failed to converge and produced no result."""
