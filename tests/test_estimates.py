"""Tests comparing approximate queries, and those with no SQL equivalent, against exact results."""

import bisect
import math
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.compare import sort_rows, rows, fetch_sql_rows
from tests.samples import CORE_TYPES, make_trip, write_data_dir
from tripmart.plans import profiles, reports
from tripmart.reports import estimates
from tripmart.session import overridden
from tripmart.sources.folder import DataFolder

CORE_COLUMNS_SQL = ", ".join(CORE_TYPES)
HAS_ROUTE_SQL = "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"
PICKUP_MONTH_SQL = "date_trunc('month', tpep_pickup_datetime)::DATE"


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates(actual, expected, num_exact_columns):
    assert [row[:num_exact_columns] for row in actual] == [
        row[:num_exact_columns] for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[num_exact_columns:] == pytest.approx(
            expected_row[num_exact_columns:], rel=0.05, abs=2
        )


def test_source_profile(spark, data_dir):
    expected = fetch_sql_rows(
        data_dir,
        f"""SELECT source_file, count(*), count(DISTINCT pulocationid),
                   count(DISTINCT (pulocationid, dolocationid)) FILTER ({HAS_ROUTE_SQL}),
                   count(DISTINCT ({CORE_COLUMNS_SQL}))
            FROM trips GROUP BY ROLLUP (source_file)""",
    )
    assert_estimates(
        rows(reports.approx_source_profile(spark, data_dir)), sort_rows(expected), 2
    )


def test_distinct_count_estimates_ignore_duplicates_and_row_order(spark, medium_dir):
    trips = DataFolder(spark, medium_dir).trips
    original_profile, duplicated_profile = (
        rows(estimates.source_profile(df).drop("row_count"))
        for df in (trips, trips.union(trips).repartition(5))
    )
    assert original_profile == duplicated_profile


def test_destination_rollup(spark, data_dir):
    expected = fetch_sql_rows(
        data_dir,
        f"""SELECT pulocationid, {PICKUP_MONTH_SQL} AS month, count(*), count(DISTINCT dolocationid)
            FROM trips WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
            GROUP BY pulocationid, ROLLUP (month)""",
    )
    assert_estimates(
        rows(reports.approx_destination_rollup(spark, data_dir)), sort_rows(expected), 3
    )


def test_distance_quantiles(spark, data_dir):
    expected = fetch_sql_rows(
        data_dir,
        f"""SELECT {PICKUP_MONTH_SQL}, ifnull(borough, 'Unknown'), list(trip_distance ORDER BY trip_distance)
            FROM trips LEFT JOIN zones ON pulocationid = locationid
            WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance IS NOT NULL GROUP BY ALL""",
    )
    actual = rows(reports.approx_distance_quantiles(spark, data_dir))
    for row, (month, borough, distances) in zip(
        actual, sort_rows(expected), strict=True
    ):
        assert row[:3] == (month, borough, len(distances))
        for estimate, p in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            assert estimate in distances
            assert bisect.bisect_left(distances, estimate) <= (p + 0.002) * len(
                distances
            )
            assert bisect.bisect_right(distances, estimate) >= (p - 0.002) * len(
                distances
            )


def test_sample_is_stratified_by_zone(spark, data_dir):
    trips = fetch_sql_rows(
        data_dir,
        """SELECT source_file, source_row, pulocationid, tpep_pickup_datetime, trip_distance
           FROM trips""",
    )
    sample = rows(reports.sample_trips_by_zone(spark, data_dir))
    trips_per_zone = Counter(row[2] for row in trips)
    assert Counter(row[2] for row in sample) == {
        zone_id: math.ceil(n / 100) for zone_id, n in trips_per_zone.items()
    }
    assert len({row[:5] for row in sample} & set(trips)) == len(sample)
    assert sum(row[5] for row in sample) == pytest.approx(len(trips))


def test_stable_keys(spark, data_dir):
    source_rows = sort_rows(
        fetch_sql_rows(
            data_dir, f"SELECT source_file, source_row, {CORE_COLUMNS_SQL} FROM trips"
        )
    )
    content_counts = Counter(row[2:] for row in source_rows)
    actual = rows(profiles.stable_trip_keys(spark, data_dir))

    assert [(*row[:2], row[4]) for row in actual] == [
        (*row[:2], content_counts[row[2:]]) for row in source_rows
    ]
    assert len({row[2] for row in actual}) == len(actual)
    key_content_pairs = {
        (keys[3], row[2:]) for keys, row in zip(actual, source_rows, strict=True)
    }
    assert (
        len(key_content_pairs)
        == len({key for key, _ in key_content_pairs})
        == len(content_counts)
    )
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert rows(profiles.stable_trip_keys(spark, data_dir)) == actual


def test_checksums_depend_only_on_content(spark, tmp_path):
    records = [
        make_trip(),
        make_trip(),
        make_trip(None, miles=None, route=(None, 2), stored_flag=""),
    ]
    loaded = dict.fromkeys(
        ["kept", "reordered", "doubled", "zeroed", "flag lost"], records
    )
    incoming = {
        "renamed": records,
        "reordered": records[::-1],
        "doubled": [*records, make_trip(), make_trip()],
        "zeroed": [*records[:2], records[2] | {"trip_distance": 0.0}],
        "flag lost": [*records[:2], records[2] | {"stored_flag": None}],
    }
    tables = {
        table: [
            row | {"source_file": name}
            for name, trips in files.items()
            for row in trips
        ]
        for table, files in {"trips": loaded, "incoming_trips": incoming}.items()
    }
    actual = rows(profiles.file_checksums(spark, write_data_dir(tmp_path, **tables)))
    assert [row[:4] for row in actual] == [
        ("doubled", 3, 5, "changed"),
        ("flag lost", 3, 3, "changed"),
        ("kept", 3, 0, "loaded_only"),
        ("renamed", 0, 3, "new"),
        ("reordered", 3, 3, "unchanged"),
        ("zeroed", 3, 3, "changed"),
    ]
    checksum = actual[0][4]
    assert [row[4:] for row in actual[2:5]] == [
        (checksum, None),
        (None, checksum),
        (checksum,) * 2,
    ]


def test_zone_flow_rank(spark, data_dir):
    edges = fetch_sql_rows(
        data_dir,
        f"SELECT pulocationid, dolocationid, count(*) FROM trips WHERE {HAS_ROUTE_SQL} GROUP BY ALL",
    )
    traffic = defaultdict(lambda: [0, 0])
    for source, target, trip_count in edges:
        traffic[source][0] += trip_count
        traffic[target][1] += trip_count
    assert rows(reports.zone_flow_rank(spark, data_dir)) == [
        (zone_id, *traffic[zone_id], pytest.approx(score, abs=1e-9))
        for zone_id, score in brute_force.page_rank(edges).items()
    ]


def test_zone_travel_times(spark, data_dir):
    edges = fetch_sql_rows(
        data_dir,
        """SELECT pulocationid, dolocationid, list_sort(list(seconds))[(count(*) + 1) // 2]
           FROM (SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))
                           // 1000000 AS seconds FROM trips)
           WHERE pulocationid <> dolocationid AND seconds >= 60
           GROUP BY pulocationid, dolocationid HAVING count(*) >= 3""",
    )
    direct_costs = {(source, target): cost for source, target, cost in edges}
    assert rows(reports.zone_travel_times(spark, data_dir)) == [
        (*path, direct_costs.get(path[:2]))
        for path in brute_force.shortest_paths(edges)
    ]
