"""Estimate effective tariffs from the fares charged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.learning.features import with_features
from tripmart.operators.regression import fit_grouped_ols
from tripmart.quality.trips import MAX_AMOUNT, has_plausible_distance

# Minimum and maximum trip duration used for training.
DURATION_RANGE_SECONDS = (60, 10_800)


def filter_plausible_trips(features_df: DataFrame) -> DataFrame:
    """Keep trips with a plausible distance and a duration within ``DURATION_RANGE_SECONDS``."""
    return features_df.filter(
        has_plausible_distance() & F.col("seconds").between(*DURATION_RANGE_SECONDS)
    )


def filter_plausible_fares(features_df: DataFrame) -> DataFrame:
    """Keep trips with a plausible distance, duration and fare."""
    fare = F.col("fare_amount")
    return filter_plausible_trips(features_df).filter((fare > 0) & (fare <= MAX_AMOUNT))


def fit_tariffs(
    features_df: DataFrame, keys: Sequence[str], min_trips: int = 30
) -> DataFrame:
    """Fit each group's base fare, per-mile rate and per-minute rate by least squares."""
    return (
        fit_grouped_ols(
            filter_plausible_fares(features_df),
            keys,
            "fare_amount",
            "trip_distance",
            "minutes",
        )
        .toDF(*keys, "trip_count", "base_fare", "per_mile", "per_minute", "rmse")
        .filter(F.col("trip_count") >= min_trips)
    )


def fit_monthly_tariffs(trips: DataFrame) -> DataFrame:
    """Fit the effective tariff for each pickup month with enough trips."""
    return fit_tariffs(with_features(trips), ["month_start"])
