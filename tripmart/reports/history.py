"""Report trips using point-in-time zone lookups, so later zone changes do not alter history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import day_of, month_start
from tripmart.functions.measures import pooled_mean
from tripmart.model import UNKNOWN, trip_totals
from tripmart.quality.lookups import download_sequence, deduplicate_downloads


def with_download_as_of(trips: DataFrame, downloads: DataFrame) -> DataFrame:
    """Add the latest ``downloaded_at`` as of each pickup, falling back to the earliest download.

    The as-of join runs as an equi-join on day: each download is exploded into one row per day of
    its validity period, so a trip is only compared with downloads valid on its pickup day. Pickup
    days are clamped to the range between the first and last download.
    """
    start_day = F.unix_date(day_of("downloaded_at"))
    end_day = F.coalesce(F.unix_date(day_of("next_at")), start_day)
    download_days = download_sequence(downloads).withColumn(
        "_day", F.explode(F.sequence(start_day, end_day))
    )
    min_day, max_day = (
        downloads.agg(agg_func(start_day)).scalar() for agg_func in (F.min, F.max)
    )

    pickup_ts = F.col("pickup_ts")
    pickup_day = F.least(F.greatest(F.unix_date(day_of(pickup_ts)), min_day), max_day)
    join_condition = (
        (F.col("_pickup_day") == F.col("_day"))
        & (F.isnull("previous_at") | (F.col("downloaded_at") <= pickup_ts))
        & (F.isnull("next_at") | (pickup_ts < F.col("next_at")))
    )
    return (
        trips.withColumn("_pickup_day", pickup_day)
        .join(download_days, join_condition, "left")
        .select(*trips.columns, "downloaded_at")
    )


def borough_month_as_of(trips: DataFrame, downloads: DataFrame) -> DataFrame:
    """Compute trip count and mean distance per month and borough, using the lookup as of pickup."""
    return (
        with_download_as_of(trips.filter(F.isnotnull("pickup_ts")), downloads)
        .groupBy(
            month_start("pickup_ts").alias("month_start"),
            "downloaded_at",
            F.col("pickup_location_id").alias("zone_key"),
        )
        .agg(*trip_totals())
        .join(deduplicate_downloads(downloads), ["downloaded_at", "zone_key"], "left")
        .fillna(UNKNOWN, "borough")
        .groupBy("month_start", "borough")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            pooled_mean("distance_sum", "distance_count").alias("avg_distance"),
        )
    )
