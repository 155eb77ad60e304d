"""Validate incoming trip files against their file names, schemas and previously loaded data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import month_start, calendar_months_between
from tripmart.functions.identity import multiset_fingerprint
from tripmart.functions.measures import total
from tripmart.functions.names import ascii_lower, extract_file_month
from tripmart.operators.frames import count_occurrences, union_with_label
from tripmart.quality.trips import split_by_date_overlap
from tripmart.sources.schemas import (
    CORE_COLUMNS,
    POSITION_COLUMNS,
    TRIP_IDENTITY_COLUMNS,
)
from tripmart.storage.scratch import materialize

# Accept a file only if at most 1/N of its rows are outside its month and at most 1/N overlap.
TOLERANCE_DENOMINATOR = 10


def union_with_folder(loaded: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union loaded and incoming rows, recording their origin in a ``folder`` column."""
    return union_with_label("folder", {"loaded": loaded, "incoming": incoming})


def validate_incoming_files(
    incoming: DataFrame, loaded: DataFrame, source_files: DataFrame
) -> DataFrame:
    """Validate each incoming file's pickup months, core columns and overlap with loaded files.

    Overlap between a redelivered file and the loaded file it replaces is ignored.
    """
    row_count = F.col("rows")
    in_file_month = F.coalesce(
        F.col("pickup_month") == _month_start_from_filename(), F.lit(False)
    )
    file_stats = (
        _overlap_per_month(incoming, loaded)
        .groupBy("source_file")
        .agg(
            extract_file_month("source_file").alias("file_month"),
            F.sum(row_count).alias("row_count"),
            total(F.when(~in_file_month, row_count)).alias("rows_outside"),
            total("overlapping").alias("rows_overlapping"),
        )
    )
    file_schemas = source_files.filter(F.col("folder") == "incoming").select(
        F.col("file_name").alias("source_file"), "file_schema"
    )
    max_violations = F.greatest("rows_outside", "rows_overlapping")
    return (
        file_stats.join(file_schemas, "source_file", "left")
        .select(
            *file_stats.columns,
            _count_invalid_core_columns(F.col("file_schema")).alias("bad_columns")
        )
        .withColumn(
            "admitted",
            (F.col("bad_columns") == 0)
            & (max_violations * TOLERANCE_DENOMINATOR <= F.col("row_count")),
        )
    )


def schema_drift(source_files: DataFrame) -> DataFrame:
    """Return each incoming file's added, missing and retyped columns vs. the last loaded file."""
    file_schemas = source_files.filter(F.isnotnull("file_schema"))
    baseline = (
        file_schemas.filter(
            (F.col("folder") == "loaded") & F.col("file_name").endswith(".parquet")
        )
        .agg(F.max_by("file_schema", "file_name"))
        .scalar()
    )
    column_name = F.col("column_name")

    def get_column_type(schema_col: str) -> Column:
        return F.get(
            F.filter(schema_col, lambda field: field["name"] == column_name), 0
        )["type"]

    drift = (
        F.when(F.isnull("baseline_type"), "added")
        .when(F.isnull("file_type"), "missing")
        .when(F.col("baseline_type") != F.col("file_type"), "retyped")
    )
    return (
        file_schemas.filter(F.col("folder") == "incoming")
        .withColumn("baseline", baseline)
        .withColumns(
            {name: _schema_fields(F.col(name)) for name in ("baseline", "file_schema")}
        )
        .withColumn(
            "column_name", F.explode(F.array_union("baseline.name", "file_schema.name"))
        )
        .withColumns(
            {
                "baseline_type": get_column_type("baseline"),
                "file_type": get_column_type("file_schema"),
            }
        )
        .select(
            "file_name", column_name, drift.alias("drift"), "baseline_type", "file_type"
        )
        .dropna(subset="drift")
    )


def months_in_files(trips: DataFrame) -> DataFrame:
    """Count trips per file and pickup month, with the offset from the month in the file name."""
    file_row_count = F.sum("trip_count").over(
        Window.partitionBy("folder", "source_file")
    )
    return (
        trips.groupBy(
            "folder", "source_file", month_start("pickup_ts").alias("pickup_month")
        )
        .agg(F.count("*").alias("trip_count"))
        .select(
            "folder",
            "source_file",
            "pickup_month",
            calendar_months_between(_month_start_from_filename(), "pickup_month").alias(
                "months_off"
            ),
            "trip_count",
            (F.col("trip_count") / file_row_count).alias("file_share"),
        )
    )


def file_overlap(trips: DataFrame) -> DataFrame:
    """Return each pair of overlapping files with their individual and shared distinct trip counts.

    Trips are first aggregated by the set of files containing them. Only these few distinct sets
    are exploded into pairs, never the individual trips.
    """
    file_path = F.concat_ws("/", "folder", "source_file")
    file_sets = materialize(
        trips.filter(F.isnotnull("pickup_ts"))
        .groupBy(*TRIP_IDENTITY_COLUMNS)
        .agg(F.sort_array(F.collect_set(file_path)).alias("files"))
        .groupBy("files")
        .agg(F.count("*").alias("trips"))
    )
    exploded = file_sets.withColumn("file_a", F.explode("files"))
    trips_per_file = exploded.groupBy("file_a").agg(F.sum("trips").alias("trips_a"))
    later_files = F.filter("files", lambda file: file > F.col("file_a"))
    return (
        exploded.withColumn("file_b", F.explode(later_files))
        .groupBy("file_a", "file_b")
        .agg(F.sum("trips").alias("shared_trips"))
        .join(trips_per_file, "file_a")
        .join(trips_per_file.toDF("file_b", "trips_b"), "file_b")
        .select("file_a", "file_b", "shared_trips", "trips_a", "trips_b")
    )


def file_checksums(trips: DataFrame) -> DataFrame:
    """Compute a content checksum per file to detect changes in redelivered files.

    The checksum covers all data columns, excludes source position and is independent of row order.
    """
    content_columns = sorted(set(trips.columns) - {"folder", *POSITION_COLUMNS})
    checksums = (
        trips.groupBy("source_file", "folder")
        .agg(
            F.count("*").alias("rows"),
            multiset_fingerprint(content_columns).alias("checksum"),
        )
        .groupBy("source_file")
        .pivot("folder", ["loaded", "incoming"])
        .agg(F.max("rows").alias("rows"), F.max("checksum").alias("checksum"))
        .fillna(0)
    )
    status = (
        F.when(F.isnull("incoming_checksum"), "loaded_only")
        .when(F.isnull("loaded_checksum"), "new")
        .when(F.col("loaded_checksum") == F.col("incoming_checksum"), "unchanged")
        .otherwise("changed")
    )
    return checksums.select(
        "source_file",
        "loaded_rows",
        "incoming_rows",
        status.alias("status"),
        "loaded_checksum",
        "incoming_checksum",
    )


def redelivery_diff(loaded: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return trips whose row count differs between a file's loaded and redelivered versions."""
    versions = {"old_copies": loaded, "new_copies": incoming}
    in_both = F.least("old_copies", "new_copies") > 0
    redelivered_files = materialize(
        count_occurrences(versions, ["source_file"]).filter(in_both)
    )
    filtered_versions = {
        name: df.join(redelivered_files, "source_file", "left_semi")
        for name, df in versions.items()
    }
    return count_occurrences(
        filtered_versions, ["source_file", *TRIP_IDENTITY_COLUMNS]
    ).filter(F.col("old_copies") != F.col("new_copies"))


def _overlap_per_month(incoming: DataFrame, loaded: DataFrame) -> DataFrame:
    """Count all rows and rows found in another loaded file, per incoming file and pickup month.

    Duplicates are pre-aggregated, so each trip's window partition has at most one row per file.
    """
    candidates, _ = split_by_date_overlap(loaded, incoming)
    counts = count_occurrences(
        {"rows": incoming, "loaded": candidates},
        ["source_file", *TRIP_IDENTITY_COLUMNS],
    )
    total_loaded = F.sum("loaded").over(Window.partitionBy(*TRIP_IDENTITY_COLUMNS))
    return (
        counts.withColumn(
            "overlapping", F.when(total_loaded > F.col("loaded"), F.col("rows"))
        )
        .filter(F.col("rows") > 0)
        .groupBy("source_file", month_start("pickup_ts").alias("pickup_month"))
        .agg(F.sum("rows").alias("rows"), F.sum("overlapping").alias("overlapping"))
    )


def _month_start_from_filename() -> Column:
    return extract_file_month("source_file").cast("date")


def _schema_fields(schema: Column) -> Column:
    """Normalize schema fields to a lowercase ``name`` and a ``type``, dropping incomplete ones."""
    complete_fields = F.filter(
        schema,
        lambda field: field["column_name"].isNotNull() & field["data_type"].isNotNull(),
    )
    return F.transform(
        F.coalesce(complete_fields, F.array()),
        lambda field: F.struct(
            ascii_lower(field["column_name"]).alias("name"),
            field["data_type"].alias("type"),
        ),
    )


def _count_invalid_core_columns(schema: Column) -> Column:
    required_fields = (
        F.struct(F.lit(name).alias("name"), F.lit(data_type).alias("type"))
        for name, (_, data_type) in CORE_COLUMNS.items()
    )
    return F.size(F.array_except(F.array(*required_fields), _schema_fields(schema)))
