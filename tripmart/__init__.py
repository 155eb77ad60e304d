"""A taxi trip warehouse on Spark: star schema, quality checks, reports, loads and streams."""

__version__ = "0.1.0"
