"""Predict trip duration from features known at pickup time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import timestamp_ntz_literal
from tripmart.learning.fares import filter_plausible_trips
from tripmart.learning.features import ZONE_PAIR_COLUMNS, with_features
from tripmart.operators.regression import fit_group_effects
from tripmart.sources.schemas import POSITION_COLUMNS

# Grouping columns for the pace model, each with its regularisation strength. Long trips are
# faster, rush hours slower, and some routes slower than their distance and hour explain.
PACE_GROUPINGS = (
    (["distance_band"], 1),
    (["on_weekend", "pickup_hour"], 5),
    (ZONE_PAIR_COLUMNS, 50),
)


def predict_durations(trips: DataFrame, learn_before: date) -> DataFrame:
    """Fit seconds per mile on trips before ``learn_before`` and predict durations from then on."""
    valid_trips = filter_plausible_trips(with_features(trips))
    is_before_cutoff = F.col("pickup_ts") < timestamp_ntz_literal(
        learn_before.isoformat()
    )
    log_pace = F.log(F.col("seconds") / F.col("trip_distance"))
    model = fit_group_effects(
        valid_trips.filter(is_before_cutoff), log_pace, PACE_GROUPINGS
    )
    return model.predict(valid_trips.filter(~is_before_cutoff), "log_pace").select(
        *POSITION_COLUMNS,
        F.col("seconds").alias("actual_seconds"),
        (F.col("trip_distance") * F.exp("log_pace")).alias("predicted_seconds"),
    )
