"""Demand trends over time, computed from the daily zone aggregate."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import date_from_key, month_start
from tripmart.functions.measures import pooled_mean, total
from tripmart.model import GRAIN, rolled_up_totals, with_zone_or_unknown
from tripmart.operators.frames import union_all
from tripmart.storage.scratch import materialize

BASELINE_WEEKS = 4
# A day is anomalous if actual and expected trips differ by at least this factor plus this margin.
ANOMALY_FACTOR = 2
ANOMALY_MARGIN = 3


def daily_trend(aggregate: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return daily and rolling 7-day metrics and week-over-week change for every calendar day."""
    pickup_day = date_from_key("pickup_date_key").alias("date_day")
    daily_totals = aggregate.groupBy(pickup_day).agg(*rolled_up_totals())
    all_days = union_all(
        [daily_totals, calendar.select("date_day", F.lit(0).alias("trip_count"))]
    )
    lag_days = F.col("age")

    def sum_trips_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("trip_count")))

    def mean_distance_if(condition: Column) -> Column:
        return pooled_mean(
            F.when(condition, F.col("distance_sum")),
            F.when(condition, F.col("distance_count")),
        )

    return (
        _explode_day_lags(all_days, "date_day", range(8))
        .groupBy("date_day")
        .agg(
            sum_trips_if(lag_days == 0).alias("trip_count"),
            mean_distance_if(lag_days == 0).alias("avg_distance"),
            sum_trips_if(lag_days < 7).alias("trips_7d"),
            mean_distance_if(lag_days < 7).alias("avg_distance_7d"),
            (sum_trips_if(lag_days == 0) - sum_trips_if(lag_days == 7)).alias(
                "week_change"
            ),
        )
        .dropna(subset=["date_day", "trip_count"])
    )


def borough_month_change(aggregate: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each borough's monthly trip share and a comparison with the prior calendar month."""
    trips = F.col("trip_count")
    previous_trips = F.coalesce(
        _previous_month_value("trip_count", "pickup_borough"), F.lit(0)
    )
    return _monthly_totals_by_label(aggregate, zones, "pickup_borough").select(
        F.col("pickup_borough").alias("borough"),
        "month_start",
        trips,
        (trips / F.sum(trips).over(Window.partitionBy("month_start"))).alias(
            "month_share"
        ),
        "avg_distance",
        previous_trips.alias("previous_trips"),
        _previous_month_value("avg_distance", "pickup_borough").alias(
            "previous_avg_distance"
        ),
        F.try_divide(trips, previous_trips).alias("trip_ratio"),
    )


def top_zones_per_month(
    aggregate: DataFrame, zones: DataFrame, k: int = 20
) -> DataFrame:
    """Return each month's top ``k`` zone names with their prior-month rank, even beyond ``k``."""
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("trip_count"), "pickup_zone"
    )
    return (
        _monthly_totals_by_label(aggregate, zones, "pickup_zone")
        .withColumn("zone_rank", F.row_number().over(rank_window))
        .select("month_start", "pickup_zone", "zone_rank", "trip_count", "avg_distance")
        .withColumn("previous_rank", _previous_month_value("zone_rank", "pickup_zone"))
        .filter(F.col("zone_rank") <= k)
    )


def daily_zone_counts(aggregate: DataFrame) -> DataFrame:
    """Return trip counts per ``pickup_zone_key`` and ``pickup_date``, excluding null keys."""
    return aggregate.dropna(subset=list(GRAIN)).select(
        "pickup_zone_key",
        date_from_key("pickup_date_key").alias("pickup_date"),
        "trip_count",
    )


def unusual_zone_days(aggregate: DataFrame) -> DataFrame:
    """Find days when a zone's pickups deviate sharply from its four-week same-weekday average.

    A day can only be anomalous if it or one of the four preceding baseline days had trips, so
    the dense zone-by-day grid is never built.
    """
    daily_counts = materialize(daily_zone_counts(aggregate))
    lag_days = F.col("age")
    actual = F.col("trip_count")
    expected = F.col("expected_trips")
    direction = F.when(
        actual >= ANOMALY_FACTOR * expected + ANOMALY_MARGIN, "surge"
    ).when(expected >= ANOMALY_FACTOR * actual + ANOMALY_MARGIN, "drop")
    return (
        _explode_day_lags(
            daily_counts, "pickup_date", range(0, 7 * BASELINE_WEEKS + 1, 7)
        )
        .filter(F.col("pickup_date") <= daily_counts.agg(F.max("pickup_date")).scalar())
        .groupBy("pickup_zone_key", "pickup_date")
        .agg(
            total(F.when(lag_days == 0, actual)).alias("trip_count"),
            (total(F.when(lag_days > 0, actual)) / BASELINE_WEEKS).alias(
                "expected_trips"
            ),
        )
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )


def _explode_day_lags(df: DataFrame, date_col: str, lags: Iterable[int]) -> DataFrame:
    """Replicate each row once per lag (``age``), shifting its date forward by that many days.

    Grouping by date then emulates a sliding window without sorting a series in a single task.
    """
    exploded = df.withColumn("age", F.explode(F.lit(list(lags))))
    return exploded.withColumn(date_col, F.date_add(date_col, "age"))


def _monthly_totals_by_label(
    aggregate: DataFrame, zones: DataFrame, label_col: str
) -> DataFrame:
    return (
        with_zone_or_unknown(
            aggregate.dropna(subset="pickup_date_key"), zones, "pickup"
        )
        .groupBy(
            month_start(date_from_key("pickup_date_key")).alias("month_start"),
            label_col,
        )
        .agg(
            F.sum("trip_count").alias("trip_count"),
            pooled_mean("distance_sum", "distance_count").alias("avg_distance"),
        )
    )


def _previous_month_value(metric_col: str, label_col: str) -> Column:
    """Return a label's metric for the previous calendar month, or null if that row is missing."""
    window = Window.partitionBy(label_col).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return F.when(is_consecutive, F.lag(metric_col).over(window))
