"""Detect duplicate and implausible trips for manual review. They remain in the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import (
    MICROS_PER_SECOND,
    to_epoch_micros,
    date_key,
    hours_interval,
    month_start,
)
from tripmart.functions.identity import content_hash, source_row_key
from tripmart.functions.measures import pooled_mean
from tripmart.operators.joins import join_skewed_groups
from tripmart.operators.proximity import proximity_groups
from tripmart.sources.schemas import (
    POSITION_COLUMNS,
    ROUTE_COLUMNS,
    TRIP_IDENTITY_COLUMNS,
)
from tripmart.storage.scratch import materialize

MAX_DURATION_HOURS = 24
MAX_DISTANCE_MILES = 100
MAX_AMOUNT = 1_000
CLOCK_DRIFT_SECONDS = 60


def has_plausible_duration() -> Column:
    """Check that 0 < duration <= ``MAX_DURATION_HOURS``. Null if either timestamp is null."""
    duration = F.col("dropoff_ts") - F.col("pickup_ts")
    return (F.col("dropoff_ts") > F.col("pickup_ts")) & (
        duration <= hours_interval(MAX_DURATION_HOURS)
    )


def has_plausible_distance() -> Column:
    """Check that 0 < distance <= ``MAX_DISTANCE_MILES``. Null if the distance is null."""
    return (F.col("trip_distance") > 0) & (F.col("trip_distance") <= MAX_DISTANCE_MILES)


def split_by_date_overlap(
    trips: DataFrame, other_trips: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split trips into those whose pickup date occurs in ``other_trips`` (null-safe) and the rest.

    Only the former can have duplicates in ``other_trips``, so comparing a delivery with years of
    history only needs to shuffle the overlapping dates.
    """
    pickup_date_key = F.coalesce(date_key("pickup_ts"), F.lit(0))
    other_dates = materialize(
        other_trips.select(pickup_date_key.alias("_day")).distinct()
    )
    same_date = pickup_date_key == F.col("_day")
    return trips.join(other_dates, same_date, "left_semi"), trips.join(
        other_dates, same_date, "left_anti"
    )


def suspect_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trips that fail a time, zone, distance or amount check, with one flag per check."""
    known_zones = zones.select("zone_key", F.lit(True)).distinct()
    for join_key in ROUTE_COLUMNS:
        trips = trips.join(
            known_zones.toDF(join_key, f"{join_key}_known"), join_key, "left"
        )

    def is_false_or_null(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    has_known_zones = F.col("pickup_location_id_known") & F.col(
        "dropoff_location_id_known"
    )
    fare_amount = F.col("fare_amount")
    total_amount = F.col("total_amount")
    flags = {
        "missing_time": F.isnull("pickup_ts") | F.isnull("dropoff_ts"),
        "odd_duration": F.coalesce(~has_plausible_duration(), F.lit(False)),
        "unknown_zone": is_false_or_null(has_known_zones),
        "odd_distance": is_false_or_null(has_plausible_distance()),
        "odd_amount": is_false_or_null(
            fare_amount.between(0, MAX_AMOUNT) & total_amount.between(0, MAX_AMOUNT)
        ),
    }
    return (
        trips.withColumns(flags)
        .select(*POSITION_COLUMNS, *flags)
        .filter(F.greatest(*flags))
    )


def stable_keys(trips: DataFrame) -> DataFrame:
    """Return each row's source position key, content hash and count of rows with the same content.

    Only duplicated trips are joined back, and skewed keys are spread across tasks.
    """
    duplicate_counts = materialize(
        trips.groupBy(*TRIP_IDENTITY_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return join_skewed_groups(
        trips,
        duplicate_counts,
        TRIP_IDENTITY_COLUMNS,
        size="copies",
        row_id=POSITION_COLUMNS,
        how="left",
    ).select(
        *POSITION_COLUMNS,
        source_row_key().alias("row_key"),
        content_hash(TRIP_IDENTITY_COLUMNS).alias("content_key"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per duplicated trip with its first occurrence, row count and file count."""
    return (
        trips.groupBy(*TRIP_IDENTITY_COLUMNS)
        .agg(
            F.min(F.struct(*POSITION_COLUMNS)).alias("first"),
            F.count("*").alias("copies"),
            F.size(F.collect_set("source_file")).cast("long").alias("file_count"),
        )
        .filter(F.col("copies") > 1)
        .select("first.*", "pickup_ts", "pickup_location_id", "copies", "file_count")
        .withColumnsRenamed({"source_file": "first_file", "source_row": "first_row"})
    )


def cleaning_impact(trips: DataFrame) -> DataFrame:
    """Compare trip count and mean distance before and after cleaning, per pickup month.

    Each row falls into the first matching category: duplicate of another row, reversal (negative
    total), implausible duration or distance, or clean.
    """
    row_count = F.col("count")
    distance = F.col("trip_distance")
    is_reversal = F.coalesce(F.col("total_amount") < 0, F.lit(False))
    is_plausible = F.coalesce(
        has_plausible_duration() & has_plausible_distance(), F.lit(False)
    )
    is_clean = ~is_reversal & is_plausible
    reported_mean = pooled_mean(
        distance * row_count, F.when(distance.isNotNull(), row_count)
    )
    clean_mean = pooled_mean(F.when(is_clean, distance), is_clean.cast("long"))
    return (
        trips.groupBy(*TRIP_IDENTITY_COLUMNS)
        .count()
        .groupBy(month_start("pickup_ts").alias("month_start"))
        .agg(
            F.sum(row_count).alias("trip_count"),
            F.sum(row_count - 1).alias("surplus_copies"),
            F.count_if(is_reversal).alias("reversals"),
            F.count_if(~is_reversal & ~is_plausible).alias("implausible"),
            F.count_if(is_clean).alias("clean_trips"),
            reported_mean.alias("avg_distance"),
            clean_mean.alias("clean_avg_distance"),
        )
    )


def near_duplicate_groups(
    trips: DataFrame, drift_seconds: int = CLOCK_DRIFT_SECONDS
) -> DataFrame:
    """Group near-duplicate trip records whose timestamps differ because of meter clock drift.

    Rows are linked if route, distance and total match and both timestamps are within
    ``drift_seconds``. Each group is a connected component, identified by its first row.
    """
    trips_with_micros = trips.withColumns(
        {"start": to_epoch_micros("pickup_ts"), "end": to_epoch_micros("dropoff_ts")}
    )
    groups = proximity_groups(
        trips_with_micros,
        equal=[*ROUTE_COLUMNS, "trip_distance", "total_amount"],
        x="start",
        y="end",
        reach=drift_seconds * MICROS_PER_SECOND,
        row_id=POSITION_COLUMNS,
    )
    return groups.select(
        *POSITION_COLUMNS,
        F.col("group_first.source_file").alias("group_file"),
        F.col("group_first.source_row").alias("group_row"),
        "group_size",
    )
