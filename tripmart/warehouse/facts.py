"""Storage layout of the fact table and the metadata needed for incremental loads.

Each loaded file has its own partition. A rebuild or compaction writes bundles instead: partitions
containing rows from multiple source files, which are listed in the version metadata.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from tripmart import model
from tripmart.functions.clock import date_from_key
from tripmart.model import AGGREGATE, DATE_KEYS, DIM_DATE, FACT, DATE_RANGE_COLUMNS
from tripmart.operators.keys import FileExtent, file_extents
from tripmart.sources.schemas import POSITION_COLUMNS
from tripmart.storage.store import Store, Table, Version

BUNDLED_FILES = "bundled_files"
LAST_TRIP_KEY = "last_trip_key"
RAW_FILES = "raw_files"
# Per-file partition names never start with this prefix.
BUNDLE_MARKER = "+"


@dataclass(frozen=True)
class StagedFact:
    """A staged fact table, its raw row count and the metadata to publish with it."""

    table: Table
    raw_rows: int
    notes: dict[str, Any]


def stage_full_fact(
    store: Store, trips: DataFrame, files: Sequence[FileExtent] | None = None
) -> StagedFact:
    """Stage all trips as one bundle with surrogate keys starting at 1.

    ``files`` is derived from ``trips`` if not provided.
    """
    files = file_extents(trips, *POSITION_COLUMNS) if files is None else files
    raw_row_count = sum(file.rows for file in files)
    table = mark_as_bundles(store.stage(FACT, model.fact_trip(trips, files)))
    metadata = {
        BUNDLED_FILES: [file.name for file in files],
        LAST_TRIP_KEY: raw_row_count,
    }
    return StagedFact(
        table, raw_row_count, metadata | {RAW_FILES: [list(file) for file in files]}
    )


def get_raw_files(version: Version) -> list[FileExtent]:
    """Return the source files read by a rebuild, with their row counts and positions."""
    return [FileExtent(*file) for file in version.notes[RAW_FILES]]


def mark_as_bundles(table: Table) -> Table:
    """Return the table with every partition marked as a bundle."""
    return replace(
        table,
        parts={BUNDLE_MARKER + name: folder for name, folder in table.parts.items()},
    )


def filter_bundles(partition_names: Iterable[str]) -> list[str]:
    """Return the partition names that identify bundles."""
    return [name for name in partition_names if name.startswith(BUNDLE_MARKER)]


def get_date_range(df: DataFrame) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` across a fact or aggregate table's date keys."""
    date_key_columns = [name for name in DATE_KEYS if name in df.columns]
    return df.agg(
        *model.date_range_aggs([date_from_key(name) for name in date_key_columns])
    )


def stage_calendar(version: Version, date_ranges: DataFrame) -> Table:
    """Stage the date dimension, extended to cover every ``first_day`` and ``last_day``.

    If the version has no date dimension, the new one also covers its existing data.
    """
    date_ranges = date_ranges.select(*DATE_RANGE_COLUMNS)
    if DIM_DATE in version.tables:
        date_ranges = date_ranges.union(
            version.read(DIM_DATE).select("date_day", "date_day")
        )
    elif dated_tables := [name for name in (FACT, AGGREGATE) if name in version.tables]:
        date_ranges = date_ranges.union(get_date_range(version.read(dated_tables[0])))
    return version.store.stage(
        DIM_DATE, model.dim_date(date_ranges, DATE_RANGE_COLUMNS)
    )
