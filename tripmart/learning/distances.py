"""Impute the distance of trips with a null or zero meter reading.

The preferred estimate solves the fitted tariff for distance, given the metered fare. When that is
not possible (e.g. a flat fare or invalid timestamps), the typical distance between the two zones
is used as a fallback.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import timestamp_ntz_literal
from tripmart.learning.fares import fit_tariffs
from tripmart.learning.features import ZONE_PAIR_COLUMNS, with_features
from tripmart.operators.joins import join_null_safe
from tripmart.operators.regression import fit_group_effects
from tripmart.quality.trips import MAX_DISTANCE_MILES, has_plausible_distance
from tripmart.sources.schemas import POSITION_COLUMNS
from tripmart.storage.scratch import materialize

MIN_MILES = 0.01
MAX_MILES_PER_MINUTE = 1.5
# A tariff is only used if its RMSE, converted to miles, is within this limit.
MAX_TARIFF_ERROR_MILES = 2
OUTLIER_ERROR_MULTIPLIER = 3
TARIFF_KEYS = ("rate_code", "month_start")
ROUTE_GROUPINGS = (
    (["pickup_location_id"], 3),
    (["dropoff_location_id"], 3),
    (ZONE_PAIR_COLUMNS, 0.3),
)


def estimate_distances(trips: DataFrame, learn_before: date) -> DataFrame:
    """Estimate all null or zero distances, plus a holdout set for validation.

    ``row_kind`` is ``missing`` or ``holdout``. Trips with a plausible distance are training data
    before ``learn_before`` and holdout data from that date on. No estimate uses the row's own
    distance.
    """
    features_df = with_features(trips)
    is_before_cutoff = F.col("pickup_ts") < timestamp_ntz_literal(
        learn_before.isoformat()
    )
    train_df = features_df.filter(has_plausible_distance() & is_before_cutoff)
    row_kind = F.when(F.coalesce("trip_distance", F.lit(0)) == 0, "missing").when(
        has_plausible_distance() & ~is_before_cutoff, "holdout"
    )
    scoring_df = features_df.withColumn("row_kind", row_kind).filter(
        F.isnotnull("row_kind")
    )

    route_model = fit_group_effects(train_df, F.log("trip_distance"), ROUTE_GROUPINGS)
    miles = F.coalesce(_miles_from_fare(), F.exp("log_route_miles"))
    miles = F.least(F.greatest(miles, F.lit(MIN_MILES)), F.lit(MAX_DISTANCE_MILES))
    return _with_tariff(
        route_model.predict(scoring_df, "log_route_miles"),
        _fit_robust_tariffs(train_df),
    ).select(
        *POSITION_COLUMNS,
        "row_kind",
        "trip_distance",
        miles.alias("estimated_distance"),
    )


def _fit_robust_tariffs(train_df: DataFrame) -> DataFrame:
    """Fit a ``tariff`` per rate code and month, then refit without the first fit's outliers."""
    initial_tariffs = materialize(fit_tariffs(train_df, TARIFF_KEYS))
    predicted_fare = F.expr(
        "base_fare + per_mile * trip_distance + per_minute * minutes"
    )
    max_residual = OUTLIER_ERROR_MULTIPLIER * F.col("rmse") + 0.01
    inliers = join_null_safe(train_df, initial_tariffs, TARIFF_KEYS, "inner").filter(
        F.abs(F.col("fare_amount") - predicted_fare) <= max_residual
    )
    tariff = F.struct("base_fare", "per_mile", "per_minute", "rmse").alias("tariff")
    return materialize(fit_tariffs(inliers, TARIFF_KEYS).select(*TARIFF_KEYS, tariff))


def _with_tariff(trips: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Join the ``tariff`` on rate code and month, falling back to the rate code's latest tariff."""
    latest = tariffs.groupBy("rate_code").agg(
        F.max_by("tariff", "month_start").alias("latest")
    )
    trips = join_null_safe(trips, tariffs, TARIFF_KEYS, "left")
    trips = join_null_safe(trips, latest, ["rate_code"], "left")
    return trips.withColumn("tariff", F.coalesce("tariff", "latest"))


def _miles_from_fare() -> Column:
    """Derive distance from the fare; null if the tariff is unreliable or the result implausible."""
    tariff = F.col("tariff")
    minutes = F.col("minutes")
    # Use the absolute fare, since a reversal repeats its trip with negative amounts.
    distance_charge = (
        F.abs("fare_amount") - tariff["base_fare"] - tariff["per_minute"] * minutes
    )
    miles = F.try_divide(distance_charge, tariff["per_mile"])
    is_reliable = (tariff["per_mile"] >= 0.01) & (
        tariff["rmse"] <= MAX_TARIFF_ERROR_MILES * tariff["per_mile"]
    )
    is_plausible = (miles > 0) & (
        miles <= F.least(minutes * MAX_MILES_PER_MINUTE, F.lit(MAX_DISTANCE_MILES))
    )
    return F.when(is_reliable & is_plausible, miles)
