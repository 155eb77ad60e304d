"""Multivariate anomaly scoring for trips, to catch outliers that per-column thresholds miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.learning.fares import filter_plausible_fares
from tripmart.learning.features import ZONE_PAIR_COLUMNS, log_band, with_features
from tripmart.operators.regression import fit_group_effect_models
from tripmart.sources.schemas import POSITION_COLUMNS, ROUTE_COLUMNS

# Maps each metric to its target column and the groupings used to predict its expected value.
EXPECTATION_SPECS = {
    "distance": (
        "trip_distance",
        [(["pickup_location_id"], 3), (ZONE_PAIR_COLUMNS, 1)],
    ),
    "duration": (
        "minutes",
        [(["distance_band"], 0.1), (["on_weekend", "pickup_hour"], 5)],
    ),
    "fare": (
        "fare_amount",
        [(["rate_code", "distance_band"], 0.1), (["rate_code", "duration_band"], 5)],
    ),
}
ANOMALY_METRICS = (*EXPECTATION_SPECS, "total")
CHARGE_COLUMNS = ("fare_amount", "extra", "tip_amount", "tolls_amount")
# The median absolute deviation of a normal distribution, in standard deviations.
NORMAL_MAD = 0.6745
# Floor on the spread, so differences of about 5% are not anomalous even for low-variance metrics.
MIN_SPREAD = 0.05
# Reversals are a known record type: worth reviewing, but less anomalous than an impossible trip.
REVERSAL_DEVIATION = 5.0
# Each null in these columns counts as MISSING_DEVIATION, since it may mask an anomaly.
RECORDED_COLUMNS = (
    "pickup_ts",
    "dropoff_ts",
    *ROUTE_COLUMNS,
    "trip_distance",
    "fare_amount",
    "total_amount",
)
MISSING_DEVIATION = 4.0

_SCALE = 10


def score_anomalies(trips_df: DataFrame) -> DataFrame:
    """Return one row per trip with its ``anomaly_score``, ``main_reason`` and four deviations.

    Each deviation is a residual divided by a robust estimate of its standard deviation. Distance
    is predicted from the route, duration from distance and pickup time, and fare from rate code,
    distance and duration. The total is compared with the sum of the itemized charges. Trips
    without a positive distance use the distance band predicted for their route.

    A deviation is null if its input is missing; each missing value contributes
    ``MISSING_DEVIATION`` instead. A reversal is scored as the original trip and also contributes
    ``REVERSAL_DEVIATION``. The score is the Euclidean norm of all components and stays below
    about 4 for normal trips.
    """
    residuals_df = _with_residuals(with_features(trips_df))
    mad_exprs = (
        F.percentile_approx(F.abs(metric), 0.5, 1_000) for metric in ANOMALY_METRICS
    )
    mad_values = filter_plausible_fares(residuals_df).agg(*mad_exprs).first()
    deviations = {
        metric: F.col(metric) / max((mad or 0.0) / NORMAL_MAD, MIN_SPREAD)
        for metric, mad in zip(ANOMALY_METRICS, mad_values, strict=True)
    }
    scores = {
        metric: F.coalesce(F.abs(value), F.lit(0.0))
        for metric, value in deviations.items()
    }
    scores["reversal"] = F.when(_is_reversal(), REVERSAL_DEVIATION).otherwise(0.0)
    null_count = sum(F.isnull(name).cast("int") for name in RECORDED_COLUMNS)
    scores["missing_values"] = MISSING_DEVIATION * F.sqrt(null_count)
    max_score = F.greatest(*scores.values())
    reasons = (
        F.when((score == max_score) & (score > 0), metric)
        for metric, score in scores.items()
    )
    return residuals_df.select(
        *POSITION_COLUMNS,
        F.sqrt(sum(score * score for score in scores.values())).alias("anomaly_score"),
        F.coalesce(*reasons).alias("main_reason"),
        *(value.alias(f"{metric}_deviation") for metric, value in deviations.items()),
    )


def _with_residuals(features_df: DataFrame) -> DataFrame:
    """Add a log-scale residual column (actual minus expected) for each of ``ANOMALY_METRICS``."""
    sign = F.when(_is_reversal(), -1).otherwise(1)
    charged = sign * F.col("total_amount")
    itemized = sign * sum(map(F.col, CHARGE_COLUMNS))
    trips_df = features_df.withColumn(
        "total", _signed_log_scale(charged) - _signed_log_scale(itemized)
    )
    targets = {
        metric: (
            _signed_log_scale(
                F.col(target_col) * (sign if target_col in CHARGE_COLUMNS else 1)
            ),
            groupings,
        )
        for metric, (target_col, groupings) in EXPECTATION_SPECS.items()
    }
    for metric, model in fit_group_effect_models(
        filter_plausible_fares(features_df), targets
    ).items():
        if not model.training_rows:
            trips_df = trips_df.withColumn(metric, F.lit(None).cast("double"))
            continue
        trips_df = model.predict(trips_df, metric)
        if metric == "distance":
            predicted_band = log_band(F.expm1(metric) / _SCALE)
            trips_df = trips_df.withColumn(
                "distance_band", F.coalesce("distance_band", predicted_band)
            )
        trips_df = trips_df.withColumn(metric, targets[metric][0] - F.col(metric))
    return trips_df


def _is_reversal() -> Column:
    return (F.col("fare_amount") < 0) & (F.col("total_amount") < 0)


def _signed_log_scale(value: Column) -> Column:
    """Apply a signed log transform, which is also defined for zero and negative values."""
    return F.signum(value) * F.log1p(F.abs(value) * _SCALE)
