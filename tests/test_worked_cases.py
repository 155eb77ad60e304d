"""Hand-computed edge cases that a query and its SQL equivalent could both get wrong."""

from datetime import date

import pytest

from tests import samples
from tests.compare import rows
from tests.samples import (
    parse_timestamp,
    make_zone_download,
    make_event,
    make_trip,
    make_zone,
)
from tripmart.plans.catalog import get_queries


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on only the given tables and collects its rows."""
    return lambda query_name, **tables: rows(
        get_queries()[query_name](spark, samples.write_data_dir(tmp_path, **tables))
    )


def test_concurrent_trips_include_pickup_time_and_exclude_dropoff_time(answer):
    trips = [
        make_trip("2024-01-10 08:00"),
        make_trip("2024-01-10 08:10"),
        make_trip("2024-01-10 23:50", seconds=600),
        make_trip("2024-01-10 23:55", seconds=86_400),
        make_trip("2024-01-10 08:00", seconds=86_401),
        make_trip("2024-01-10 08:00", seconds=0),
    ]
    assert answer("trips_in_progress", trips=trips) == [
        (date(2024, 1, 10), 2, parse_timestamp("2024-01-10 23:55"), 4),
        (date(2024, 1, 11), 1, parse_timestamp("2024-01-11 00:00"), 1),
    ]


def test_borough_lookup_uses_zone_snapshot_as_of_pickup(answer):
    downloads = [
        *make_zone_download("2024-01-05", make_zone(1, "Old")),
        *make_zone_download("2024-01-10", make_zone(1, "Struck"), make_zone(1, "New")),
        *make_zone_download("2024-01-20", make_zone(2)),
    ]
    pickup_times = [
        "2024-01-01",
        "2024-01-09 23:59:59.999999",
        "2024-01-10",
        "2024-01-20",
        None,
    ]
    trips = [make_trip(time, miles=float(n)) for n, time in enumerate(pickup_times)]
    result = answer("borough_month_as_of", trips=trips, zone_downloads=downloads)
    assert [row[1:] for row in result] == [
        ("New", 1, 2.0),
        ("Old", 2, 0.5),
        ("Unknown", 1, 3.0),
    ]


def test_daily_trend_fills_missing_dates_and_weights_trips_equally(answer):
    trips = [make_trip("2024-01-01", miles=0.0)] * 3 + [
        make_trip("2024-01-07", miles=8.0)
    ]
    result = answer(
        "daily_trend", trips=[*trips, make_trip("2024-01-07 23:59", miles=None)]
    )
    assert [row[1:] for row in result] == [
        (3, 0.0, 3, 0.0, None),
        *[(0, None, 3, 0.0, None)] * 5,
        (2, 8.0, 5, 2.0, None),
        (0, None, 2, 8.0, -3),
    ]


def test_surge_and_drop_thresholds_are_inclusive(answer):
    def make_pickups(zone_key, day, count):
        return [make_trip(f"2024-01-{day:02d}", route=(zone_key, 1))] * count

    trips = (
        make_pickups(1, 1, 12)
        + make_pickups(2, 1, 11)
        + make_pickups(3, 8, 3)
        + make_pickups(4, 8, 2)
    )
    assert answer("unusual_zone_days", trips=trips) == [
        (1, date(2024, 1, 1), 12, 0.0, "surge"),
        (1, date(2024, 1, 8), 0, 3.0, "drop"),
        (2, date(2024, 1, 1), 11, 0.0, "surge"),
        (3, date(2024, 1, 8), 3, 0.0, "surge"),
    ]


def test_cube_distinguishes_null_values_from_subtotals(answer):
    trips = [
        make_trip(miles=0.1),
        make_trip("2024-02-01", miles=0.2),
        make_trip(None, route=(9, 1), miles=None),
    ]
    cube = {
        row[:6]: row[6:]
        for row in answer("measures_cube", trips=trips, zones=[make_zone(1)])
    }
    assert len(cube) == 3 * 3 + 3 * 2 + 2 + 2 + 1
    assert cube["all", "all", None, None, None, None] == (3, 3, 0.3, 30.0, 36.0)
    assert cube["month", "zone", None, None, None, None] == (1, 1, None, 10.0, 12.0)
    assert cube["year", "borough", 2024, None, "North", None] == (2, 2, 0.3, 20.0, 24.0)


def test_schema_drift_ignores_column_order_case_and_duplicates(answer):
    def make_source_file(name, folder, *columns):
        schema = [
            {"column_name": column, "data_type": data_type}
            for column, data_type in columns
        ]
        return {"file_name": name, "folder": folder, "file_schema": schema}

    files = [
        make_source_file("1.parquet", "loaded", ("old", "int")),
        make_source_file("2.parquet", "loaded", ("a", "int"), ("b", "int")),
        make_source_file("zones.csv", "loaded", ("zone", "string")),
        make_source_file(
            "same", "incoming", ("B", "int"), ("a", "int"), ("A", "string"), ("c", None)
        ),
        make_source_file("other", "incoming", ("a", "bigint"), ("b ", "int")),
    ]
    assert answer("schema_drift", source_files=files) == [
        ("other", "a", "retyped", "int", "bigint"),
        ("other", "b", "missing", "int", None),
        ("other", "b ", "added", None, "int"),
    ]


def test_file_overlap_counts_shared_trip_once_per_file_pair(answer):
    loaded_trips = [make_trip(file="a", miles=None)] * 2 + [
        make_trip(file="a"),
        make_trip(None, file="a"),
    ]
    loaded_trips += [make_trip(file="b", miles=None), make_trip(None, file="c")]
    assert answer(
        "file_overlap", trips=loaded_trips, incoming_trips=loaded_trips[:1]
    ) == [
        ("incoming/a", "loaded/a", 1, 1, 2),
        ("incoming/a", "loaded/b", 1, 1, 1),
        ("loaded/a", "loaded/b", 1, 2, 1),
    ]


def test_sliding_window_includes_start_and_excludes_end(answer):
    early_event = make_event(1, "2024-01-10 07:59:59.999999", passenger_count=None)
    events = [
        early_event,
        make_event(2),
        make_event(2),
        make_event(3),
        make_event(4, route=(None, 1)),
    ]
    assert answer("stream_sliding_demand", trip_events=events) == [
        (parse_timestamp("2024-01-10 07:00"), 1, 1, None),
        *[
            (parse_timestamp(f"2024-01-10 07:{minute}"), 1, 3, 2)
            for minute in (15, 30, 45)
        ],
        (parse_timestamp("2024-01-10 08:00"), 1, 2, 2),
    ]


def test_delay_bucket_upper_bound_is_inclusive(answer):
    pickup_times = [
        "10 09:00:01",
        "10 09:00",
        "10 08:00",
        "09 09:00",
        "03 09:00",
        "03 08:59:59.5",
    ]
    events = [make_event(n, f"2024-01-{time}") for n, time in enumerate(pickup_times)]
    result = answer(
        "stream_delivery_monitor", trip_events=events + [make_event(9, None)] * 3
    )
    assert [row[1:] for row in result] == [
        ("day", 1, 1, 86_400),
        ("early", 1, 1, -1),
        ("hour", 2, 2, 3_600),
        ("later", 1, 1, 604_800.5),
        ("no_time", 3, 1, None),
        ("week", 1, 1, 604_800),
    ]
