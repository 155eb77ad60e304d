"""Incrementally ingest trip files into a fact table as they arrive.

The stream carries the paths of new files rather than their rows. Each micro-batch reads the files
with their own schemas and casts them to the declared one, so a type mismatch cannot fail the query.
"""

import re
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.identity import bitmap_count_distinct, bitmap_bucket
from tripmart.functions.measures import exact_sum
from tripmart.model import AGGREGATE, FACT, day_zone_aggregate, fact_rows
from tripmart.operators.frames import union_all
from tripmart.session import create_local_df
from tripmart.sources import raw
from tripmart.sources.schemas import CORE_COLUMNS, TRIP_FILE_SCHEMA
from tripmart.storage.scratch import materialize, release
from tripmart.storage.store import Store, Table, Version
from tripmart.streaming.dimensions import with_dimensions
from tripmart.streaming.job import StreamJob, StreamOptions, stage_append
from tripmart.warehouse.partials import DAY_ZONE_SUMMARY

REJECTED_FILES = "rejected_files"

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_POSITION_TYPES = {"source_file": "string", "source_row": "bigint"}
_CORE_TYPES = {name: dtype for name, (_, dtype) in CORE_COLUMNS.items()}


def trip_files() -> StreamJob:
    """Append each new file to the fact table and maintain the day-by-zone aggregate.

    A file that is unreadable, lacks a core column or has a value that cannot be cast to its
    declared type is skipped entirely and recorded in ``REJECTED_FILES`` with the reason. To replace
    a previously loaded file, use ``warehouse.loading.load_files``.
    """
    return StreamJob(
        _LISTING_SCHEMA,
        lambda files: files.select("path"),
        _stage_files,
        file_format="binaryFile",
    )


def ingest_trip_files(
    spark: SparkSession,
    landing: str,
    target: str,
    options: StreamOptions | None = None,
    zones: DataFrame | None = None,
) -> StreamingQuery:
    """Start or resume ``trip_files`` into the ``target`` store. Pass ``zones`` to add dimensions."""
    job = trip_files() if zones is None else with_dimensions(trip_files(), zones)
    return job.start(landing, Store(spark, target), options)


def ingested_fact(spark: SparkSession, target: str) -> DataFrame:
    """Read the fact table from ``target``. Data from uncommitted batches is excluded."""
    return Store(spark, target).latest().read(FACT)


def ingest_summary(fact_df: DataFrame) -> DataFrame:
    """Summarize the fact table by source file and pickup date.

    The row count and distinct position count differ if a row was ingested more than once.
    """
    bucket_totals = fact_df.groupBy(
        "source_file", "pickup_date_key", bitmap_bucket("source_row")
    ).agg(
        F.count("*").alias("rows"),
        bitmap_count_distinct("source_row").alias("positions"),
        exact_sum("trip_distance").alias("distance"),
    )
    return bucket_totals.groupBy("source_file", "pickup_date_key").agg(
        F.sum("rows").alias("fact_rows"),
        F.sum("positions").alias("distinct_positions"),
        exact_sum("distance").alias("distance_sum"),
    )


def _stage_files(version: Version, listing: DataFrame) -> Mapping[str, Table]:
    spark = version.store.spark
    # Spark treats paths as glob patterns, so escape any glob metacharacters.
    paths = [re.sub(r"([*?\[\]{}\\])", r"\\\1", path) for (path,) in listing.collect()]
    trips, rejections = _read_valid_files(spark, paths)
    fact_df = fact_rows(trips)
    updates_df = materialize(day_zone_aggregate(fact_df))
    tables = {
        FACT: stage_append(version, FACT, fact_df),
        AGGREGATE: DAY_ZONE_SUMMARY.upsert(version, updates_df).table,
    }
    release(updates_df)
    if rejections:
        rejected_df = create_local_df(
            spark, rejections.items(), "path string, reason string"
        )
        tables[REJECTED_FILES] = stage_append(version, REJECTED_FILES, rejected_df)
    return tables


def _read_valid_files(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the trips from valid files and the rejection reason for each invalid file."""

    def read_and_validate(path: str) -> DataFrame | str:
        try:
            df = spark.read.parquet(path)
        except (PySparkException, Py4JJavaError) as error:
            if "CANNOT_READ_FILE_FOOTER" not in str(error):
                raise
            return "not a readable Parquet file"
        return _get_rejection_reason(df) or df

    results = raw.probe_files(read_and_validate, paths)
    rejections = {
        path: result for path, result in results.items() if isinstance(result, str)
    }
    valid_files = {
        path: result for path, result in results.items() if path not in rejections
    }
    scans = map(_cast_to_trip_schema, raw.group_by_schema(spark, valid_files).values())
    return (
        raw.conform_trips(
            union_all([create_local_df(spark, [], TRIP_FILE_SCHEMA), *scans])
        ),
        rejections,
    )


def _get_rejection_reason(df: DataFrame) -> str | None:
    """Return why a file fails validation, or None. Only scans columns with mismatched types."""
    source_cols = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
    if missing_cols := [name for name in _CORE_TYPES if name not in source_cols]:
        return f"missing columns: {', '.join(missing_cols)}"
    cast_failures = {
        name: F.count(source_cols[name][0])
        - F.count(raw.try_cast_column(df, name, dtype))
        for name, dtype in _CORE_TYPES.items()
        if source_cols[name][1] != dtype
    }
    failure_counts = df.agg(*cast_failures.values()).first() if cast_failures else ()
    if invalid_cols := [
        name for name, count in zip(cast_failures, failure_counts) if count
    ]:
        return f"values that cannot be converted in: {', '.join(invalid_cols)}"
    return None


def _cast_to_trip_schema(scan: DataFrame) -> DataFrame:
    position_cols = raw.file_position("parquet")
    return scan.select(
        *(
            F.coalesce(
                raw.try_cast_column(scan, name, dtype), position_cols[name]
            ).alias(name)
            for name, dtype in _POSITION_TYPES.items()
        ),
        *(
            raw.try_cast_column(scan, name, dtype).alias(name)
            for name, dtype in _CORE_TYPES.items()
        ),
    )
