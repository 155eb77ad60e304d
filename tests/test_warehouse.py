"""Tests for rebuilding, auditing, publishing and recovering the warehouse."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import rows
from tests.samples import (
    FEBRUARY,
    JANUARY,
    parse_timestamp,
    make_zone_download,
    make_trip,
    make_zone,
)
from tripmart import model
from tripmart.errors import DataQualityError, PublishConflictError, StepFailedError
from tripmart.model import AGGREGATE, DIM_DATE, DIM_ZONE, FACT, Star
from tripmart.plans import builds, checks
from tripmart.quality import reconcile
from tripmart.reports import dashboard, rollups
from tripmart.storage.store import Store
from tripmart.warehouse import lookups, rebuild, recovery, tables
from tripmart.warehouse.audit import audit_star_schema
from tripmart.warehouse.facts import get_raw_files

TRIPS = (
    make_trip("2024-12-31 23:50", seconds=1_200, route=(1, 2), miles=2.0),
    make_trip("2025-01-01 08:00", route=(1, 3), miles=1.0),
    make_trip("2025-01-01 09:00", route=(1, 3), miles=1.01),
    make_trip("2025-01-01 10:00", seconds=None, route=(2, 1), miles=0.0),
    make_trip("2025-01-03 10:00", route=(3, 99), miles=6.0),
    make_trip("2025-01-03 10:00", route=(3, 99), miles=6.0),
    make_trip("2025-01-03 11:00", route=(4, 1), miles=None),
    make_trip("2025-01-03 12:00", route=(5, 1), miles=3.0),
    make_trip("2025-01-03 23:55", route=(99, 2), miles=5.0),
    make_trip(
        None,
        route=(None, 1),
        miles=4.0,
        tpep_dropoff_datetime=parse_timestamp("2025-01-03 13:00"),
    ),
)
ZONES = (
    make_zone(1),
    make_zone(2, name="Market"),
    make_zone(3, "South", "Market"),
    make_zone(4, "Unknown", "N/A"),
    make_zone(5, None, None, None),
    make_zone(6, "South", "Park"),
)


@pytest.fixture(scope="module")
def trips(spark):
    return samples.make_trips_df(spark, *TRIPS)


@pytest.fixture(scope="module")
def zones(spark):
    return samples.make_zones_df(spark, *ZONES)


@pytest.fixture(scope="module")
def build(spark, trips, zones):
    return rebuild.rebuild(Store.in_scratch(spark), trips, zones)


def test_control_totals_and_audit_findings(build):
    expected_totals = [
        (AGGREGATE, 8, 8, 10, 9, 28.01),
        (DIM_DATE, 5, 5, None, None, None),
        (DIM_ZONE, 6, 6, None, None, None),
        (FACT, 10, 10, 10, 9, 28.01),
    ]
    assert rows(rebuild.get_control_totals(build)) == expected_totals
    assert rows(rebuild.get_control_totals(replace(build, notes={}))) == expected_totals
    assert build.store.latest().notes["findings"] == [
        "trips without a pickup_zone: 2, expected 0",
        "trips without a dropoff_zone: 2, expected 0",
        "trips without a pickup_date: 1, expected 0",
        "trips without a dropoff_date: 1, expected 0",
    ]


def test_borough_month_rollup_returns_sorted_rows(build):
    assert rollups.borough_month_rollup(Star.published(build)).collect() == [
        (2024, 12, "North", 1, 2.0),
        (2025, 1, "North", 3, 0.67),
        (2025, 1, "South", 2, 6.0),
        (2025, 1, "Ukendt", 2, 4.0),
        (2025, 1, "Unknown", 1, None),
        (None, None, "Ukendt", 1, 4.0),
    ]


def test_dashboard_refresh_does_not_modify_warehouse(build, store):
    published = dashboard.refresh(build, store)
    assert rows(published.read("kpis")) == [(10, pytest.approx(28.01 / 9))]
    assert [count for _, count in rows(published.read("daily_trips"))] == [1, 3, 5]
    assert rows(published.read("borough_trips")) == [
        ("North", 4),
        ("South", 2),
        ("Unknown", 4),
    ]
    assert dict(rows(published.read("top_zones"))) == {
        "Harbor": 3,
        "Market": 3,
        "N/A": 1,
        "Unknown": 3,
    }
    assert build.store.latest().number == build.number


@pytest.mark.parametrize(
    ("table", "damage", "rule"),
    [
        ("calendar", lambda df: df.filter("day != 2"), "days spanned"),
        ("calendar", lambda df: df.union(df), "distinct keys of dim_date"),
        ("fact", lambda df: df.filter("trip_key != 3"), "against raw rows"),
        (
            "fact",
            lambda df: df.withColumn("trip_key", F.lit(1)),
            "distinct keys of fact_trip",
        ),
        ("aggregate", lambda df: df.union(df), "repeated grains of the aggregate: 8"),
        ("aggregate", lambda df: df.fillna(0.01, "distance_sum"), "distance_sum"),
        (
            "aggregate",
            lambda df: df.replace(2, 6, "pickup_zone_key"),
            "other totals: 2",
        ),
    ],
)
def test_audit_rejects_corrupted_table(build, trips, table, damage, rule):
    star = Star.published(build)
    with pytest.raises(DataQualityError, match=rule):
        audit_star_schema(
            replace(star, **{table: damage(getattr(star, table))}), trips
        ).enforce()


def test_duplicate_zone_is_reported_as_non_blocking(spark, tmp_path):
    data_dir = samples.write_data_dir(
        tmp_path, trips=TRIPS, zones=[*ZONES, make_zone(1)]
    )
    failed_checks = rows(
        builds.audit_warehouse(spark, data_dir).filter("NOT passed").drop("passed")
    )
    assert failed_checks[:2] == [
        ("distinct keys of dim_zone", 6, 7, False),
        ("rows after all lookups", 17, 10, False),
    ]
    assert not any(blocking for *_, blocking in failed_checks)


def test_group_reconciliation_detects_mismatch_when_grand_totals_match(build):
    star = Star.published(build)
    remapped_df = star.aggregate.replace(2, 6, "pickup_zone_key")
    assert reconcile.reconcile_totals(star.fact, remapped_df).first()["passed"]
    mismatched_df = reconcile.reconcile_groups(
        star.fact, remapped_df, star.zones
    ).filter("NOT passed")
    assert rows(mismatched_df.select("month", "pickup_borough")) == [
        (1, "North"),
        (1, "South"),
    ]


def test_failure_at_any_step_preserves_previous_version(store, trips, zones):
    steps = []
    rebuild.rebuild(store, trips, zones, on_step=steps.append)
    for index, failing_step in enumerate(steps):
        started_steps = []

        def inject_failure(
            step, failing_step=failing_step, started_steps=started_steps
        ):
            started_steps.append(step)
            if step == failing_step:
                raise OSError("disk full")

        with pytest.raises(
            StepFailedError, match=f"'{failing_step}' failed: disk full"
        ):
            rebuild.rebuild(
                store,
                trips.filter("source_row = 1"),
                zones.limit(1),
                on_step=inject_failure,
            )
        assert started_steps == steps[: index + 1]
        assert [store.latest().read(name).count() for name in model.TABLES] == [
            6,
            5,
            10,
            8,
        ]


@pytest.fixture
def lossy_aggregate(monkeypatch):
    original_aggregate = model.day_zone_aggregate
    monkeypatch.setattr(
        model,
        "day_zone_aggregate",
        lambda df, **kwargs: original_aggregate(df.dropna(), **kwargs),
    )


def test_group_totals_detect_rows_dropped_by_aggregation(
    spark, tmp_path, lossy_aggregate
):
    data_dir = samples.write_data_dir(tmp_path, trips=TRIPS, zones=ZONES)
    groups = (
        checks.check_group_totals(spark, data_dir)
        .filter("fact_state = 'as_built'")
        .collect()
    )
    assert sum(group["fact_trip_count"] for group in groups) == len(TRIPS)
    assert sum(not group["passed"] for group in groups) == 3


@pytest.mark.parametrize(("reading", "partitions"), [(1e14, 1), (1e15, 7), (-1e200, 3)])
def test_extreme_distance_does_not_block_build(
    spark, store, zones, reading, partitions
):
    normal_trips = [
        make_trip(f"2024-01-{1 + n % 9:02d}", miles=n + 0.37) for n in range(50)
    ]
    trips = samples.make_trips_df(
        spark, make_trip("2024-01-01", miles=reading), *normal_trips
    )
    star = Star.published(rebuild.rebuild(store, trips.repartition(partitions), zones))
    assert reconcile.reconcile_totals(star.fact, star.aggregate).first()["passed"]


def test_failed_check_blocks_publish(store, trips, zones, lossy_aggregate):
    with pytest.raises(StepFailedError, match="'checks' failed: trip_count"):
        rebuild.rebuild(store, trips, zones)
    assert store.latest().tables == {}


def test_invalid_inputs_are_rejected_before_any_write(spark, tmp_path):
    empty_trips_path = samples.write_monthly_file(tmp_path / JANUARY)
    zones_path = samples.write_file(tmp_path / "zones.parquet", "zones", ZONES)
    with pytest.raises(StepFailedError, match="'validate' failed.*no_rows"):
        rebuild.rebuild_from_files(
            spark, [empty_trips_path], zones_path, str(tmp_path / "warehouse")
        )
    assert not (tmp_path / "warehouse").exists()


def test_compare_builds_reports_row_differences(build, store, trips, zones):
    other_build = rebuild.rebuild(store, trips.filter("source_row != 5"), zones)
    assert rows(rebuild.compare_builds(build, other_build)) == [
        (AGGREGATE, 8, 8, 1, 1),
        (DIM_DATE, 5, 5, 0, 0),
        (DIM_ZONE, 6, 6, 0, 0),
        (FACT, 10, 9, 1, 0),
    ]


def test_rerun_with_file_listing_rewrites_identical_rows(spark, store, zones):
    # Insert a row from another file to leave a gap in January's source row numbers.
    trips = samples.make_trips_df(
        spark, *TRIPS[:3], make_trip(file=FEBRUARY), *TRIPS[3:]
    )
    first = rebuild.rebuild(store, trips, zones)
    second = rebuild.rebuild(store, trips, zones, files=get_raw_files(store.latest()))
    for name in model.TABLES:
        assert not first.tables[name].shared_parts(second.tables[name])
        assert rows(first.read(name)) == rows(second.read(name))


def test_file_listing_row_count_mismatch_blocks_build(build, store, trips, zones):
    with pytest.raises(
        StepFailedError, match="fact rows against raw rows: 9, expected 10"
    ):
        rebuild.rebuild(
            store, trips.filter("source_row != 5"), zones, files=get_raw_files(build)
        )


def test_replacing_one_table_preserves_other_tables(store, trips):
    tables.replace_aggregate(store, model.fact_rows(trips))
    tables.replace_dim_date(store, trips)
    version = tables.replace_dim_date(store, trips.filter("source_row = 1"))
    assert (version.read(DIM_DATE).count(), version.read(AGGREGATE).count()) == (2, 8)
    assert version.notes["figures"]["dim_date_last_day"] == "2025-01-01"


def test_recovery_from_same_inputs_matches_baseline(spark, build, store, trips, zones):
    baseline_store = Store.in_scratch(spark)
    recovery.save_baseline(build, baseline_store)
    result = recovery.recover(store, trips, zones, baseline_store)
    assert rows(result.figures.groupBy("passed").count()) == [(True, 4)]
    assert rows(result.report.groupBy("reproduced").count()) == [(True, 6)]
    with pytest.raises(PublishConflictError, match="already holds"):
        recovery.recover(store, trips, zones, baseline_store)


def test_zone_upserts_are_idempotent_and_order_independent(spark, store):
    first = make_zone_download("2024-01-01", make_zone(1), make_zone(2))
    second = make_zone_download(
        "2024-02-01",
        make_zone(1, "East"),
        make_zone(1, None),
        make_zone(None),
        make_zone(3),
    )
    for download_rows in (second, first, second):
        version = lookups.upsert_zones(
            store, samples.make_downloads_df(spark, download_rows)
        )
    assert rows(version.read(DIM_ZONE).drop("zone", "service_zone")) == [
        (1, None, parse_timestamp("2024-01-01"), parse_timestamp("2024-02-01"), True),
        (
            2,
            "North",
            parse_timestamp("2024-01-01"),
            parse_timestamp("2024-01-01"),
            False,
        ),
        (
            3,
            "North",
            parse_timestamp("2024-02-01"),
            parse_timestamp("2024-02-01"),
            True,
        ),
    ]


def test_rejected_zone_lookup_preserves_published_build(spark, store, trips):
    valid_df = samples.make_downloads_df(
        spark, make_zone_download("2024-01-01", *ZONES)
    )
    invalid_df = samples.make_downloads_df(
        spark, make_zone_download("2024-02-01", make_zone(1), make_zone(1))
    )
    lookups.validate_and_publish_zones(store, trips, valid_df)
    attempt_df = lookups.validate_and_publish_zones(
        store, trips.filter("source_row = 1"), invalid_df
    )

    assert rows(attempt_df) == [
        (parse_timestamp("2024-02-01"), 1, 1, False, parse_timestamp("2024-01-01"), 6)
    ]
    assert [store.latest().read(name).count() for name in model.TABLES] == [6, 5, 10, 8]
    assert (
        lookups.get_attempt_log_store(store)
        .latest()
        .read(lookups.PUBLISH_ATTEMPTS)
        .count()
        == 2
    )


def test_crash_between_publish_attempts_preserves_first_log_entry(
    spark, store, trips, monkeypatch
):
    original_record = Store.record

    def fail_on_second_version(target_store, version):
        if version.number == 2:
            raise OSError("lost the cluster")
        original_record(target_store, version)

    monkeypatch.setattr(Store, "record", fail_on_second_version)
    downloads = (
        make_zone_download(day, *ZONES) for day in ("2024-01-01", "2024-02-01")
    )
    with pytest.raises(OSError, match="lost the cluster"):
        lookups.validate_and_publish_zones(
            store, trips, samples.make_downloads_df(spark, *downloads)
        )

    (attempt,) = (
        lookups.get_attempt_log_store(store)
        .latest()
        .read(lookups.PUBLISH_ATTEMPTS)
        .collect()
    )
    assert (
        attempt["published"]
        and json.loads(attempt["checks"])["fact_trip_row_count"] == 10
    )
    assert store.latest().read(DIM_ZONE).columns == [
        "zone_key",
        "borough",
        "zone",
        "service_zone",
    ]
