"""Queries that train models on trips. Predictions cover dates with actuals for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.learning import anomalies, demand, distances, durations, fares, rhythms
from tripmart.model import day_zone_aggregate, fact_rows
from tripmart.sources.folder import DataFolder

HOLDOUT_START = date(2024, 3, 1)
FORECAST_START = date(2024, 3, 4)


def fit_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the base fare, per-mile rate and per-minute rate for each month."""
    return fares.fit_monthly_tariffs(DataFolder(spark, data_dir).trips)


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations for trips on or after ``HOLDOUT_START``."""
    return durations.predict_durations(DataFolder(spark, data_dir).trips, HOLDOUT_START)


def estimate_missing_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing distances, and predict known ones from ``HOLDOUT_START`` for evaluation."""
    return distances.estimate_distances(
        DataFolder(spark, data_dir).trips, HOLDOUT_START
    )


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily pickups per zone from ``FORECAST_START``, alongside actuals."""
    aggregate = day_zone_aggregate(fact_rows(DataFolder(spark, data_dir).trips))
    return demand.forecast_demand(aggregate, FORECAST_START)


def cluster_zones_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return rhythms.cluster_zones(DataFolder(spark, data_dir).trips)


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each trip from its route, time, distance and amounts."""
    return anomalies.score_anomalies(DataFolder(spark, data_dir).trips)
