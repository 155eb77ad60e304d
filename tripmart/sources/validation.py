"""Validate that expected raw files exist, are not zero bytes and contain at least one row."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.errors import SourceError
from tripmart.operators.frames import union_with_label
from tripmart.session import create_local_df
from tripmart.sources.raw import file_format, probe_files, read_source
from tripmart.storage.filesystem import SharedPath

log = logging.getLogger(__name__)


def source_status(spark: SparkSession, path: str) -> str:
    """Return ``missing``, ``zero_bytes``, ``unreadable``, ``no_rows`` or ``ok``.

    Reads at most one row.
    """
    source = SharedPath(spark, path)
    if not source.exists():
        return "missing"
    if source.size() == 0:
        return "zero_bytes"
    try:
        return (
            "no_rows" if read_source(spark, path, infer_types=False).isEmpty() else "ok"
        )
    except (PySparkException, Py4JJavaError):
        log.warning("cannot read %s", path, exc_info=True)
        return "unreadable"


def source_statuses(
    spark: SparkSession, paths: Sequence[str], required_format: str | None = None
) -> dict[str, str]:
    """Return the ``source_status`` of each source matching ``paths``.

    If ``required_format`` is set, sources in any other format are reported as ``wrong_format``.
    """

    def get_status(source: str) -> str:
        is_valid_format = required_format in (None, file_format(source))
        return source_status(spark, source) if is_valid_format else "wrong_format"

    sources = [
        match for path in paths for match in SharedPath(spark, path).matches() or [path]
    ]
    return probe_files(get_status, sources)


def validate_paths(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    strict: bool = False,
    accepted: Sequence[str] = ("ok",),
) -> DataFrame:
    """Return the status of each file or folder, expanding glob patterns.

    With ``strict``, raise a ``SourceError`` listing any paths whose status is not in ``accepted``.
    """
    statuses = source_statuses(spark, paths)
    failures = [
        f"{path} ({status})"
        for path, status in statuses.items()
        if status not in accepted
    ]
    if strict and failures:
        raise SourceError(f"unusable sources: {', '.join(failures)}")
    rows = [(path, file_format(path), status) for path, status in statuses.items()]
    return create_local_df(
        spark, rows, "path string, file_format string, status string"
    )


def validate_listed_files(
    source_files: DataFrame, loaded: DataFrame, incoming: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return the status of each file in a manifest, checked against rows already in tables.

    Parquet files are checked against ``loaded`` or ``incoming``, depending on their folder. A CSV
    file is treated as the zone lookup.
    """
    files_with_rows = (
        union_with_label(
            "is_loaded",
            {True: loaded.select("source_file"), False: incoming.select("source_file")},
        )
        .distinct()
        .select(
            "is_loaded",
            F.col("source_file").alias("file_name"),
            F.lit(True).alias("found"),
        )
    )
    is_parquet = F.col("file_name").endswith(".parquet")
    has_rows = F.when(is_parquet, F.isnotnull("found")).otherwise(zones.exists())
    status = (
        F.when(F.isnull("size_bytes"), "missing")
        .when(F.col("size_bytes") == 0, "zero_bytes")
        .when(~has_rows, "no_rows")
        .otherwise("ok")
    )
    return (
        source_files.withColumn("is_loaded", F.col("folder") == "loaded")
        .join(files_with_rows, ["is_loaded", "file_name"], "left")
        .select(
            "folder",
            "file_name",
            F.when(is_parquet, "parquet").otherwise("csv").alias("file_format"),
            status.alias("status"),
        )
    )
