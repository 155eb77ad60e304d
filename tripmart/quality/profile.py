"""Profile raw source data before modelling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import to_hundredths, total
from tripmart.operators.frames import cross_join_all
from tripmart.session import create_local_df
from tripmart.sources.schemas import MEASURES, POSITION_COLUMNS

PREVIEW_ROWS = 10


def describe_schemas(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table, with its position, name and data type."""
    rows = [
        (name, position, field.name, field.dataType.simpleString())
        for name, df in tables.items()
        for position, field in enumerate(df.schema, start=1)
    ]
    schema = (
        "table_name string, column_position int, column_name string, data_type string"
    )
    return create_local_df(next(iter(tables.values())).sparkSession, rows, schema)


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows by source file and position, or in stored order if these are absent."""
    if set(POSITION_COLUMNS) <= set(df.columns):
        df = df.orderBy(*POSITION_COLUMNS)
    return df.limit(num_rows)


def source_overview(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return a one-row summary of row counts, pickup time range and zone lookup coverage."""
    pickups = trips.groupBy(F.col("pickup_location_id").alias("zone_key")).agg(
        F.count("*").alias("trips"),
        F.min("pickup_ts").alias("first"),
        F.max("pickup_ts").alias("last"),
    )
    key_counts = zones.groupBy("zone_key").agg(F.count("*").alias("copies"))
    summary = pickups.join(key_counts, "zone_key", "left").agg(
        total("trips").alias("trip_rows"),
        F.min("first").alias("first_pickup"),
        F.max("last").alias("last_pickup"),
        F.count("zone_key").alias("pickup_locations"),
        total(F.when(F.isnull("copies"), F.col("trips"))).alias("unmatched_pickups"),
        total(F.col("trips") * F.coalesce("copies", F.lit(1))).alias(
            "rows_after_lookup"
        ),
    )
    return cross_join_all(summary, zones.agg(F.count("*").alias("zone_rows"))).select(
        "trip_rows",
        "first_pickup",
        "last_pickup",
        "pickup_locations",
        "zone_rows",
        "unmatched_pickups",
        "rows_after_lookup",
    )


def measure_profile(trips: DataFrame) -> DataFrame:
    """Compute null, negative and distinct counts, range and mean per folder, file and measure.

    All statistics come from one frequency table, which is small because meter readings have low
    cardinality. Separate exact distinct counts would each process every row again.
    """
    group_keys = ("folder", "source_file", "measure")
    value, frequency = F.col("value"), F.col("count")
    non_null_count = F.sum(F.when(value.isNotNull(), frequency))
    return (
        trips.unpivot(["folder", "source_file"], list(MEASURES), "measure", "value")
        .groupBy(*group_keys, "value")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum(frequency).alias("row_count"),
            total(F.when(value.isNull(), frequency)).alias("null_count"),
            total(F.when(value < 0, frequency)).alias("negative_count"),
            F.count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(to_hundredths(value) * frequency) / (non_null_count * 100)).alias(
                "mean_value"
            ),
        )
    )
