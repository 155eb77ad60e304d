"""Tests for the ML models: accuracy on holdout trips and absence of target leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import sort_rows, rows, fetch_sql_rows
from tests.samples import make_trip
from tripmart.learning import anomalies, demand, distances, durations, fares
from tripmart.model import day_zone_aggregate, fact_rows
from tripmart.plans import predictions
from tripmart.plans.predictions import FORECAST_START, HOLDOUT_START
from tripmart.sources.folder import DataFolder

TRIPS_WITH_DURATION_SQL = """(SELECT *,
                   (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6
                       AS seconds,
                   tpep_pickup_datetime < DATE '2024-03-01' AS is_history,
                   trip_distance > 0 AND trip_distance <= 100 AS has_distance,
                   has_distance AND seconds BETWEEN 60 AND 10800 AS is_ride FROM trips)"""


@pytest.fixture(params=["small_dir", "medium_dir"])
def realistic_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_tariffs_match_least_squares_fit(spark, medium_dir):
    trips_by_month = fetch_sql_rows(
        medium_dir,
        f"""SELECT date_trunc('month', tpep_pickup_datetime)::DATE,
                   list([1, trip_distance, seconds / 60, fare_amount])
            FROM {TRIPS_WITH_DURATION_SQL} WHERE is_ride AND fare_amount > 0 AND fare_amount <= 1000
            GROUP BY ALL HAVING count(*) >= 30 ORDER BY 1""",
    )
    result = rows(predictions.fit_fare_model(spark, medium_dir))
    for row, (month, trips) in zip(result, trips_by_month, strict=True):
        values = np.array(trips)
        coefficients, (sum_squared_errors,), *_ = np.linalg.lstsq(
            values[:, :3], values[:, 3]
        )
        assert row[:2] == (month, len(trips))
        assert row[2:] == pytest.approx(
            (*coefficients, math.sqrt(sum_squared_errors / len(trips))), rel=1e-9
        )


def test_fare_model_recovers_known_tariff_despite_edge_case_trips(spark):
    def make_metered_trip(pickup, miles, minutes):
        return make_trip(
            pickup,
            miles=miles,
            seconds=minutes * 60,
            fare_amount=3 + 2.5 * miles + minutes / 2,
        )

    dst_trips = [
        make_metered_trip("2024-03-10 01:59", 1 + n % 7, 1 + n) for n in range(29)
    ]
    boundary_trips = [make_metered_trip("2024-03-31 23:59", 100, 180)]
    invalid_trips = [
        make_trip("2024-03-05", **overrides)
        for overrides in (
            {"miles": 0.0},
            {"miles": None},
            {"seconds": 59.9},
            {"fare_amount": -10.0},
        )
    ]
    sparse_month_trips = [
        make_metered_trip("2024-04-01", 1 + n % 7, 1 + n) for n in range(29)
    ]
    collinear_trips = [
        make_metered_trip("2024-05-01", 1 + n, 3 + 3 * n) for n in range(40)
    ]
    trips = samples.make_trips_df(
        spark,
        *dst_trips,
        *boundary_trips,
        *invalid_trips,
        *sparse_month_trips,
        *collinear_trips,
    )

    ((month, *fit_summary),) = fares.fit_monthly_tariffs(trips).collect()
    assert month == date(2024, 3, 1)
    assert fit_summary == pytest.approx([30, 3, 2.5, 0.5, 0], abs=1e-5)


def test_duration_model_beats_constant_speed_baseline(spark, realistic_dir):
    valid_rides_sql = f"FROM {TRIPS_WITH_DURATION_SQL} WHERE is_ride AND"
    ((seconds_per_mile,),) = fetch_sql_rows(
        realistic_dir,
        f"SELECT sum(seconds) / sum(trip_distance) {valid_rides_sql} is_history",
    )
    holdout = fetch_sql_rows(
        realistic_dir,
        f"""SELECT source_file, source_row, seconds, trip_distance
            {valid_rides_sql} NOT is_history ORDER BY 1, 2""",
    )
    result = rows(predictions.predict_trip_duration(spark, realistic_dir))
    assert [row[:3] for row in result] == [row[:3] for row in holdout]
    baseline_error = sum(
        abs(seconds - miles * seconds_per_mile) for *_, seconds, miles in holdout
    )
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in result)
        < 0.6 * baseline_error
    )


def test_distance_model_beats_median_baseline(spark, realistic_dir):
    ((median,),) = fetch_sql_rows(
        realistic_dir,
        f"SELECT median(trip_distance) FROM {TRIPS_WITH_DURATION_SQL} WHERE has_distance AND is_history",
    )
    result = predictions.estimate_missing_distances(spark, realistic_dir)
    holdout = rows(result.filter("row_kind = 'holdout'"))
    baseline_error = sum(abs(miles - median) for *_, miles, _ in holdout)
    assert (
        sum(abs(miles - estimate) for *_, miles, estimate in holdout)
        < 0.2 * baseline_error
    )


def test_forecast_beats_seasonal_naive_baseline(spark, realistic_dir):
    result = np.array(
        [
            row[2:]
            for row in rows(predictions.forecast_zone_demand(spark, realistic_dir))
        ]
    )
    actual, naive, forecast = result.T
    assert np.sum((forecast - actual) ** 2) < 0.75 * np.sum((naive - actual) ** 2)


def test_edge_case_predictions_are_in_valid_range(spark, odd_dir):
    predicted_seconds = [
        row[3] for row in rows(predictions.predict_trip_duration(spark, odd_dir))
    ]
    assert predicted_seconds
    assert all(0 < value < math.inf for value in predicted_seconds)

    expected = fetch_sql_rows(
        odd_dir,
        f"""SELECT source_file, source_row, if(has_distance, 'holdout', 'missing'), trip_distance
            FROM {TRIPS_WITH_DURATION_SQL} WHERE ifnull(trip_distance, 0) = 0 OR (has_distance AND NOT is_history)""",
    )
    result = rows(predictions.estimate_missing_distances(spark, odd_dir))
    assert [row[:4] for row in result] == sort_rows(expected)
    assert all(0 < row[4] <= 100 for row in result)


def test_predictions_are_empty_without_training_data(spark):
    trips = samples.make_trips_df(
        spark, make_trip("2024-03-02"), make_trip("2024-01-02", miles=None)
    )
    assert durations.predict_durations(trips, HOLDOUT_START).isEmpty()
    assert distances.estimate_distances(trips, HOLDOUT_START).isEmpty()


def test_predictions_have_no_target_leakage(spark, small_dir):
    trips = DataFolder(spark, small_dir).trips
    is_holdout = F.to_date("pickup_ts") >= F.lit(HOLDOUT_START)
    perturbations = {
        durations.predict_durations: (
            "dropoff_ts",
            F.expr("dropoff_ts + INTERVAL 1 MINUTE"),
        ),
        distances.estimate_distances: ("trip_distance", F.col("trip_distance") / 2),
    }
    for predict, (column, value) in perturbations.items():
        perturbed_trips = trips.withColumn(
            column, F.when(is_holdout, value).otherwise(F.col(column))
        )
        before, after = (
            {row[:2]: row[-1] for row in rows(predict(df, HOLDOUT_START))}
            for df in (trips, perturbed_trips)
        )
        assert {key: after[key] for key in before} == pytest.approx(before)


def test_forecast_covers_every_zone_and_day_without_lookahead(spark, data_dir):
    daily_rows = fetch_sql_rows(
        data_dir,
        """SELECT pulocationid, tpep_pickup_datetime::DATE AS day, count(*) FROM trips
           WHERE pulocationid IS NOT NULL AND day IS NOT NULL GROUP BY ALL""",
    )
    counts = {(zone_id, day): trip_count for zone_id, day, trip_count in daily_rows}

    def get_trip_count(zone_id, offset):
        return counts.get((zone_id, FORECAST_START + timedelta(offset)), 0)

    result = rows(predictions.forecast_zone_demand(spark, data_dir))
    assert [row[:4] for row in result] == [
        (
            zone_id,
            FORECAST_START + timedelta(offset),
            get_trip_count(zone_id, offset),
            get_trip_count(zone_id, offset % 7 - 7),
        )
        for zone_id in sorted(
            {zone_id for zone_id, day in counts if day < FORECAST_START}
        )
        for offset in range(28)
    ]
    assert all(0 <= row[4] < math.inf for row in result)

    aggregate = day_zone_aggregate(fact_rows(DataFolder(spark, data_dir).trips))
    history_only_result = rows(
        demand.forecast_demand(
            aggregate.filter("pickup_date_key < 20240304"), FORECAST_START
        )
    )
    assert [row[4] for row in history_only_result] == pytest.approx(
        [row[4] for row in result]
    )


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir):
    zones = fetch_sql_rows(
        data_dir,
        """SELECT pulocationid, list(hour(tpep_pickup_datetime)) FROM trips
           WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
           GROUP BY ALL HAVING count(*) >= 20 ORDER BY 1""",
    )
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, hours in zones]
    )
    result = rows(predictions.cluster_zones_by_hour(spark, data_dir))
    zone_ids, counts, peak_hours, labels, reported_distances = map(
        np.array, zip(*result, strict=True)
    )
    assert list(zip(zone_ids, counts, strict=True)) == [
        (zone_id, len(hours)) for zone_id, hours in zones
    ]
    assert list(peak_hours) == list(profiles.argmax(axis=1))

    cluster_ids = sorted(set(labels))
    assert len(cluster_ids) == 4
    assert cluster_ids == [
        zone_ids[labels == cluster_id].min() for cluster_id in cluster_ids
    ]
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert reported_distances == pytest.approx(
        distance_matrix[np.arange(len(zone_ids)), np.searchsorted(cluster_ids, labels)]
    )
    assert reported_distances == pytest.approx(distance_matrix.min(axis=1))


def test_detects_anomalies_within_fixed_limits(spark, medium_dir):
    ((source, target, miles, seconds, fare),) = fetch_sql_rows(
        medium_dir,
        f"""SELECT pulocationid, dolocationid,
                   median(trip_distance), median(seconds), median(fare_amount)
            FROM {TRIPS_WITH_DURATION_SQL} WHERE rate_code = 1 AND pulocationid <> dolocationid
            GROUP BY ALL ORDER BY count(*) DESC, 1, 2 LIMIT 1""",
    )

    def make_injected_trip(
        reason, miles=miles, seconds=seconds, fare=fare, overcharge=0.0
    ):
        amounts = {"fare_amount": fare, "total_amount": fare + 2 + overcharge}
        return make_trip(
            "2024-01-10 13:00",
            file=reason,
            route=(source, target),
            miles=miles,
            seconds=seconds,
            **amounts,
        )

    trips = DataFolder(spark, medium_dir).trips.unionByName(
        samples.make_trips_df(
            spark,
            make_injected_trip("distance", miles * 6, seconds * 3, fare * 4),
            make_injected_trip("duration", seconds=seconds / 8),
            make_injected_trip("fare", fare=fare * 4),
            make_injected_trip("total", overcharge=60.0),
            make_injected_trip("usual"),
        )
    )
    scored = anomalies.score_anomalies(trips).toPandas().set_index("source_file")
    assert len(scored) == trips.count()
    threshold = scored["anomaly_score"].quantile(0.9)
    assert scored.loc["usual", "anomaly_score"] < threshold < 4
    for reason in anomalies.ANOMALY_METRICS:
        assert scored.loc[reason, "main_reason"] == reason
        assert scored.loc[reason, "anomaly_score"] > 4


def test_missing_distance_does_not_mask_anomalies(spark, medium_dir):
    amounts = {"fare_amount": 5_000.0, "total_amount": 5_002.0}
    injected_trips = samples.make_trips_df(
        spark,
        make_trip(file="endless", miles=None, seconds=72_000, **amounts),
        {"source_file": "blank"},
    )
    trips = DataFolder(spark, medium_dir).trips.unionByName(injected_trips)
    scored = anomalies.score_anomalies(trips).toPandas().set_index("source_file")
    assert scored.loc["endless", "anomaly_score"] > scored["anomaly_score"].quantile(
        0.99
    )
    assert scored.loc["endless", "duration_deviation"] > 4
    assert scored.loc["blank", "main_reason"] == "missing_values"


def test_every_edge_case_trip_has_finite_anomaly_score(spark, odd_dir):
    result = rows(predictions.score_trip_anomalies(spark, odd_dir))
    expected_keys = fetch_sql_rows(odd_dir, "SELECT source_file, source_row FROM trips")
    assert [row[:2] for row in result] == sort_rows(expected_keys)
    assert all(0 <= row[2] < math.inf for row in result)
