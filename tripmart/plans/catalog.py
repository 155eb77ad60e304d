"""Discover the named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans import (
    builds,
    checks,
    loads,
    predictions,
    profiles,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (builds, loads, profiles, checks, reports, predictions, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_sql_statements() -> dict[str, str]:
    """Load the reference SQL statements from ``sql/``, keyed by query name."""
    sql_files = sorted(
        (files(__package__) / "sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
