"""Compare Spark results with reference SQL run in DuckDB over the same files."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query a data directory and return the result's schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        result = connection.execute(sql)
        types = [(column[0], str(column[1])) for column in result.description]
        columns = [
            (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in types
        ]
        return columns, result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Query a data directory and return only the rows."""
    return run_sql(data_dir, sql)[1]


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls last."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(records) -> list[tuple]:
    """Sort tuples in ascending order, nulls last."""
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the query exactly, including row order if it sorts."""
    expected_dtypes, expected = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes
    actual = [tuple(row) for row in df.collect()]
    if "\nORDER BY" not in sql:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row, f"{actual_row}, expected {expected_row}"
