"""Read raw trips and zone lookups in place and conform them to the canonical schema."""

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.errors import SourceError
from tripmart.operators.frames import union_all
from tripmart.session import create_local_df
from tripmart.sources.schemas import (
    CORE_COLUMNS,
    LISTED_FILE_SCHEMA,
    POSITION_COLUMNS,
    ZONE_COLUMNS,
)
from tripmart.storage.filesystem import SharedPath

MAX_CONCURRENT_PROBES = 16

Finding = TypeVar("Finding")


def file_format(path: str) -> str:
    """Infer the source format: Parquet if the path ends in ``.parquet``, otherwise CSV."""
    return "parquet" if path.rstrip("/").endswith(".parquet") else "csv"


def read_source(
    spark: SparkSession, path: str, *, infer_types: bool = True
) -> DataFrame:
    """Read a file, folder or glob pattern with its original columns. CSV must have a header."""
    if file_format(path) == "parquet":
        return spark.read.parquet(path)
    return spark.read.csv(
        path, header=True, inferSchema=infer_types, escape='"', mode="FAILFAST"
    )


def read_trips(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read trip files, folders or glob patterns into one DataFrame. Column types may differ.

    Sources without lineage columns are tagged with their file name and row number.
    """
    dfs, tagged_files = [], []
    for origin, raw in read_by_schema(spark, paths).items():
        if not set(POSITION_COLUMNS) <= set(raw.columns):
            tagged_files += raw.inputFiles()
            raw = raw.withColumns(file_position(file_format(origin)))
        dfs.append(conform_trips(raw, origin))
    _require_distinct_names(tagged_files)
    return union_all(dfs)


def read_incoming_files(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Read unvalidated Parquet files and return their trips and each file's declared schema.

    Missing core columns and failed casts become null, so one bad file does not block validation
    of the others.
    """
    dfs, file_schemas = [], []
    for origin, raw in read_by_schema(spark, paths).items():
        file_schemas += [
            (base_name(file), "incoming", raw.dtypes) for file in raw.inputFiles()
        ]
        core_cols = (
            try_cast_column(raw, old, dtype).alias(new)
            for old, (new, dtype) in CORE_COLUMNS.items()
        )
        dfs.append(
            raw.withColumns(file_position(file_format(origin))).select(
                *POSITION_COLUMNS, *core_cols
            )
        )
    _require_distinct_names([name for name, *_ in file_schemas])
    return union_all(dfs), create_local_df(spark, file_schemas, LISTED_FILE_SCHEMA)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone lookup, preserving labels verbatim even when they look numeric."""
    return conform_zones(read_source(spark, path, infer_types=False), origin=path)


def conform_trips(raw: DataFrame, origin: str = "the trips") -> DataFrame:
    """Rename and cast the eight core columns, preserving other columns and all rows."""
    return _conform_columns(raw, CORE_COLUMNS, origin)


def conform_zones(raw: DataFrame, origin: str = "the lookup") -> DataFrame:
    """Rename and cast the four lookup columns, preserving other columns and all rows."""
    return _conform_columns(raw, ZONE_COLUMNS, origin)


def file_position(source_format: str) -> dict[str, Column]:
    """Build the ``source_file`` and ``source_row`` lineage columns from Parquet file metadata."""
    if source_format != "parquet":
        raise SourceError(
            "trips in CSV must bring their own source_file and source_row"
        )
    return {
        "source_file": F.col("_metadata.file_name"),
        "source_row": F.col("_metadata.row_index") + 1,
    }


def probe_files(
    probe: Callable[[str], Finding], paths: Sequence[str]
) -> dict[str, Finding]:
    """Run ``probe`` on the paths concurrently, since each call blocks on a small Spark job."""
    if len(paths) == 1:
        return {paths[0]: probe(paths[0])}
    with ThreadPoolExecutor(MAX_CONCURRENT_PROBES) as pool:
        return dict(zip(paths, pool.map(probe, paths), strict=True))


def read_by_schema(spark: SparkSession, paths: Sequence[str]) -> dict[str, DataFrame]:
    """Read files matching ``paths`` with one scan per schema, keyed by each group's first path.

    A single scan would apply one file's schema to all files and read missing columns as nulls.
    """
    matches = {path: SharedPath(spark, path).matches() for path in paths}
    if not paths or not all(matches.values()):
        missing = ", ".join(path for path in paths if not matches[path])
        raise SourceError(f"no trip file was found at: {missing}")
    files = [file for matched_files in matches.values() for file in matched_files]
    return group_by_schema(
        spark, probe_files(lambda file: read_source(spark, file), files)
    )


def group_by_schema(
    spark: SparkSession, dfs_by_path: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Combine already opened Parquet sources into one scan per schema. CSVs stay separate."""
    files_by_schema = defaultdict(list)
    for file, raw in dfs_by_path.items():
        files_by_schema[
            raw.schema.json() if file_format(file) == "parquet" else file
        ].append(file)
    scans = {}
    for first, *others in files_by_schema.values():
        raw = dfs_by_path[first]
        scans[first] = (
            spark.read.schema(raw.schema).parquet(first, *others) if others else raw
        )
    return scans


def try_cast_column(raw: DataFrame, name: str, dtype: str) -> Column:
    """Find a column case-insensitively and cast it to ``dtype``; null if missing or uncastable."""
    for source_name, source_dtype in raw.dtypes:
        if source_name.lower() == name:
            column = F.col(source_name)
            if source_dtype == dtype:
                return column
            text = column.cast("string")
            integer_text = F.regexp_replace(text, r"\.0+\z", "")
            return (integer_text if dtype == "bigint" else text).try_cast(dtype)
    return F.lit(None).cast(dtype)


def base_name(file: str) -> str:
    """Return the final component of a path."""
    return file.rsplit("/", 1)[-1]


def _conform_columns(
    raw: DataFrame, column_map: Mapping[str, tuple[str, str]], origin: str
) -> DataFrame:
    source_names = {name.lower(): name for name in raw.columns}
    if missing := [name for name in column_map if name not in source_names]:
        raise SourceError(
            f"needed columns are missing from {origin}: {', '.join(missing)}"
        )
    renamed = raw.withColumnsRenamed(
        {source_names[old]: new for old, (new, _) in column_map.items()}
    )
    cols_to_cast = set(column_map.values()) - set(renamed.dtypes)
    return renamed.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in cols_to_cast}
    )


def _require_distinct_names(files: Sequence[str]) -> None:
    name_counts = Counter(map(base_name, files))
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise SourceError(
            f"trip files must have distinct names: {', '.join(duplicates)}"
        )
