"""Reports that need trip-level detail absent from the aggregate: hour, payment and duration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import (
    MICROS_PER_SECOND,
    to_epoch_micros,
    day_of,
    month_start,
    weekday_name,
)
from tripmart.functions.measures import (
    exact_sum,
    floor_divide,
    pooled_mean,
    sum_of_hundredths,
)
from tripmart.model import trip_totals, with_zone_or_unknown
from tripmart.quality.trips import has_plausible_duration

TIME_BUCKET_MICROS = 10 * MICROS_PER_SECOND


def weekday_hour_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip count, passengers and mean distance per service zone, weekday and hour."""
    hourly_zone_totals = (
        trips.filter(F.isnotnull("pickup_ts"))
        .groupBy(
            F.col("pickup_location_id").alias("pickup_zone_key"),
            day_of("pickup_ts").alias("pickup_date"),
            F.hour("pickup_ts").alias("pickup_hour"),
        )
        .agg(*trip_totals(), F.sum("passenger_count").alias("passengers"))
    )
    return (
        with_zone_or_unknown(hourly_zone_totals, zones, "pickup")
        .groupBy(
            F.col("pickup_service_zone").alias("service_zone"),
            weekday_name("pickup_date").alias("weekday"),
            "pickup_hour",
        )
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.count_distinct("pickup_date").alias("active_days"),
            F.sum("passengers").alias("passengers"),
            pooled_mean("distance_sum", "distance_count").alias("avg_distance"),
        )
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Return trip count, revenue, reversals and tip rate per month and payment type."""
    is_tip_eligible = (F.col("fare_amount") > 0) & (F.col("tip_amount") >= 0)
    tips, fares = (
        sum_of_hundredths(F.when(is_tip_eligible, F.col(name)))
        for name in ("tip_amount", "fare_amount")
    )
    monthly_trip_count = F.sum("trip_count").over(Window.partitionBy("month_start"))
    return (
        trips.groupBy(month_start("pickup_ts").alias("month_start"), "payment_type")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(F.col("total_amount") < 0).alias("reversals"),
            exact_sum("total_amount").alias("total_sum"),
            F.try_divide(tips, fares).alias("tip_rate"),
        )
        .select(
            "month_start",
            "payment_type",
            "trip_count",
            (F.col("trip_count") / monthly_trip_count).alias("month_share"),
            "reversals",
            "total_sum",
            "tip_rate",
        )
    )


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it was first reached.

    Uses a sweep line: a pickup is +1, a dropoff is -1, and a trip spanning midnight restarts on
    its second day. The running total is computed within short time buckets and then across each
    day's buckets, so no task has to sort a whole day or even a high-volume minute.
    """
    pickup = F.col("pickup_ts")
    dropoff = F.col("dropoff_ts")
    midnight = day_of(dropoff).cast("timestamp_ntz")

    def make_event(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(delta).alias("change"))

    events = F.array(
        make_event(pickup, 1),
        make_event(F.when((pickup < midnight) & (midnight < dropoff), midnight), 1),
        make_event(F.when(midnight < dropoff, dropoff), -1),
    )
    net_changes = (
        trips.filter(has_plausible_duration())
        .select(F.inline(events))
        .dropna(subset="at")
        .groupBy(F.col("at").alias("peak_at"))
        .agg(
            F.sum("change").alias("net"),
            F.count_if(F.col("change") > 0).alias("trips_touching"),
        )
        .withColumns(
            {
                "peak_trips": F.col("net"),
                "date_day": day_of("peak_at"),
                "stretch": floor_divide(to_epoch_micros("peak_at"), TIME_BUCKET_MICROS),
            }
        )
    )
    buckets = _merge_time_buckets(net_changes, ["date_day", "stretch"])
    return _merge_time_buckets(buckets, ["date_day"]).drop("net")


def _merge_time_buckets(buckets: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive time buckets by ``keys``, combining their ``net`` changes and peaks."""
    window = Window.partitionBy(*keys)
    starting_count = F.sum("net").over(window.orderBy("peak_at")) - F.col("net")
    return (
        buckets.withColumn("level", starting_count + F.col("peak_trips"))
        .withColumn("is_peak", F.col("level") == F.max("level").over(window))
        .groupBy(*keys)
        .agg(
            F.max("level").alias("peak_trips"),
            F.min(F.when(F.col("is_peak"), F.col("peak_at"))).alias("peak_at"),
            F.sum("trips_touching").alias("trips_touching"),
            F.sum("net").alias("net"),
        )
    )
