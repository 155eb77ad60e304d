"""Forecast daily pickups per zone.

Daily counts for a single zone are too noisy to extrapolate, so the forecast is top-down: the
recent citywide weekly level, times the zone's share of it, times the zone's share for that weekday.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.reports.trends import daily_zone_counts
from tripmart.storage.scratch import materialize

# The weekly level is the median of this many recent weeks, so it is robust to holidays and storms.
LEVEL_WEEKS = 6
SHARE_HALF_LIFE_WEEKS = 26
# Quantile of a zone's daily trip counts that defines a busy day, excluding days with no trips.
BUSY_DAY_QUANTILE = 0.9
# Prior weight, in trips, for shrinking a zone's weekday pattern towards the citywide pattern.
CITY_PRIOR_TRIPS = 500
# Weight of a trip in the most recent week. Integer weights keep sums independent of row order.
FULL_WEIGHT = 1_000


def forecast_demand(
    aggregate_df: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast each zone's pickups for ``horizon_days`` from ``start_date``, using only prior data.

    The result includes ``forecast_trips``, ``actual_trips`` and ``naive_trips``, a seasonal naive
    baseline taken from the same weekday in the last week of history.
    """
    counts_df = materialize(daily_zone_counts(aggregate_df)).withColumn(
        "weekday", F.weekday("pickup_date")
    )
    history_df = _cap_spikes(
        counts_df.filter(F.col("pickup_date") < F.lit(start_date))
    ).withColumn(
        "weeks_ago", F.floor((F.datediff(F.lit(start_date), "pickup_date") - 1) / 7)
    )
    weekly_level = (
        history_df.filter(F.col("weeks_ago") < LEVEL_WEEKS)
        .groupBy("weeks_ago")
        .agg(F.sum("usual_trips").alias("trips"))
        .agg(F.median("trips"))
        .scalar()
    )
    actuals_df = counts_df.select(
        "pickup_zone_key", "pickup_date", F.col("trip_count").alias("actual_trips")
    )
    first_offset = F.pmod(F.col("weekday") - start_date.weekday(), 7)
    return (
        _compute_weekday_shares(history_df)
        .filter(first_offset < horizon_days)
        .withColumn(
            "offset",
            F.explode(F.sequence(first_offset, F.lit(horizon_days - 1), F.lit(7))),
        )
        .withColumn("pickup_date", F.date_add(F.lit(start_date), "offset"))
        .join(actuals_df, ["pickup_zone_key", "pickup_date"], "left")
        .withColumn("forecast_trips", weekly_level * F.col("share"))
        .select(
            "pickup_zone_key",
            "pickup_date",
            "actual_trips",
            "naive_trips",
            "forecast_trips",
        )
        .fillna(0)
    )


def _cap_spikes(history_df: DataFrame) -> DataFrame:
    """Add ``usual_trips``, the daily trip count capped at twice the zone's busy-day count.

    This keeps a one-off event or a duplicate load from being treated as sustained demand.
    """
    zone_window = Window.partitionBy("pickup_zone_key")
    busy_day_trips = F.percentile_approx("trip_count", BUSY_DAY_QUANTILE).over(
        zone_window
    )
    return history_df.withColumn(
        "usual_trips", F.least("trip_count", 2 * busy_day_trips)
    )


def _compute_weekday_shares(history_df: DataFrame) -> DataFrame:
    """Compute each zone's ``share`` of weekly demand and ``naive_trips`` for all seven weekdays."""
    matches_weekday = F.col("weekday") == F.col("slot")
    weekday_trips = F.when(matches_weekday, F.col("usual_trips")).otherwise(0)
    last_week_trips = F.when(
        matches_weekday & (F.col("weeks_ago") == 0), F.col("trip_count")
    )
    decay_weight = F.ceil(
        FULL_WEIGHT * F.pow(0.5, F.col("weeks_ago") / SHARE_HALF_LIFE_WEEKS)
    )
    zone_weekday_df = materialize(
        history_df.withColumn("slot", F.explode(F.lit(list(range(7)))))
        .groupBy("pickup_zone_key", "slot")
        .agg(
            F.sum(weekday_trips * decay_weight).alias("weight"),
            F.sum(last_week_trips).alias("naive_trips"),
        )
        .withColumnRenamed("slot", "weekday")
    )
    city_weight = zone_weekday_df.agg(F.sum("weight")).scalar()
    city_weekday_df = zone_weekday_df.groupBy("weekday").agg(
        F.sum("weight").alias("weekday_weight")
    )
    zone_weight = F.col("zone_weight")
    prior_weight = CITY_PRIOR_TRIPS * FULL_WEIGHT
    city_weekday_share = F.try_divide("weekday_weight", "city_weight")
    weekday_share = (F.col("weight") + prior_weight * city_weekday_share) / (
        zone_weight + prior_weight
    )
    return (
        zone_weekday_df.join(city_weekday_df, "weekday")
        .withColumn(
            "zone_weight", F.sum("weight").over(Window.partitionBy("pickup_zone_key"))
        )
        .withColumn("city_weight", city_weight)
        .withColumn("share", F.try_divide(zone_weight, "city_weight") * weekday_share)
    )
