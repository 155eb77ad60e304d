"""Incremental loads replace whole files, preserve other data and recover from interruptions."""

from datetime import date
from pathlib import Path

import pytest

from tests import samples
from tests.compare import rows
from tests.samples import FEBRUARY, JANUARY, MARCH, make_trip, make_zone
from tripmart import model
from tripmart.errors import DataQualityError
from tripmart.model import AGGREGATE, DIM_DATE, DIM_ZONE, FACT, Star
from tripmart.plans import loads
from tripmart.session import overridden
from tripmart.storage.store import Store
from tripmart.warehouse import (
    compaction,
    distinct_trips,
    loading,
    partials,
    rebuild,
    tables,
)
from tripmart.warehouse.audit import audit_star_schema

LOADED_TRIPS = (
    make_trip("2024-01-10", file=JANUARY),
    make_trip("2024-01-10", file=JANUARY),
    make_trip("2024-02-01", file=JANUARY, miles=None),
    make_trip("2024-02-01", file=FEBRUARY, miles=0.1),
    make_trip(None, file=FEBRUARY, route=(None, None)),
)
INCOMING_TRIPS = (
    make_trip("2024-02-02", file=FEBRUARY),
    make_trip("2024-03-05", file=MARCH),
)


@pytest.fixture
def loaded(spark):
    return samples.make_trips_df(spark, *LOADED_TRIPS)


@pytest.fixture
def incoming(spark):
    return samples.make_trips_df(spark, *INCOMING_TRIPS)


def test_incremental_load_keeps_warehouse_consistent(spark, store, loaded, incoming):
    before = loading.load_files(
        store, loaded, samples.make_zones_df(spark, make_zone(1), make_zone(2))
    )
    loading.load_files(store, incoming)
    after = loading.load_files(store, incoming)

    current_df = model.apply_incoming_files(loaded, incoming)
    assert rows(after.read(FACT)) == rows(model.fact_rows(current_df))
    assert (
        audit_star_schema(Star.published(after), current_df).enforce()["findings"] == []
    )
    assert (before.read(DIM_DATE).count(), after.read(DIM_DATE).count()) == (23, 56)
    assert after.tables[FACT].parts[JANUARY] == before.tables[FACT].parts[JANUARY]


def test_rebuilt_warehouse_accepts_new_and_redelivered_files(
    spark, store, loaded, incoming
):
    rebuilt = rebuild.rebuild(
        store, loaded, samples.make_zones_df(spark, make_zone(1), make_zone(2))
    )
    extended = loading.load_files(
        store, incoming.filter(incoming["source_file"] == MARCH)
    )
    assert rebuilt.tables[FACT].parts.items() < extended.tables[FACT].parts.items()
    assert rows(extended.read(FACT))[:5] == rows(rebuilt.read(FACT))

    replaced = loading.load_files(store, incoming)
    current_df = model.apply_incoming_files(loaded, incoming)
    expected_keys = [
        (1, JANUARY),
        (2, JANUARY),
        (3, JANUARY),
        (7, FEBRUARY),
        (8, MARCH),
    ]
    assert rows(replaced.read(FACT).select("trip_key", "source_file")) == expected_keys
    assert (
        audit_star_schema(Star.published(replaced), current_df).enforce()["findings"]
        == []
    )


def test_growth_report_counts_duplicates_and_nulls_in_reused_and_rewritten_partitions(
    spark, store, loaded, incoming
):
    zones_df = samples.make_zones_df(
        spark, make_zone(1), make_zone(1), make_zone(None, None)
    )
    rebuilt = rebuild.rebuild(store, loaded, zones_df)
    late_trip = make_trip("2024-02-01", file=MARCH)
    added_df = samples.make_trips_df(
        spark, late_trip, late_trip, make_trip(None, file=MARCH, miles=None)
    )
    extended = loading.load_files(store, added_df)
    assert rows(rebuild.build_growth_report(rebuilt, extended)) == [
        (AGGREGATE, 3, 4, 2, 8, 10.1),
        (DIM_DATE, 23, 23, 23, None, None),
        (DIM_ZONE, 3, 3, 3, None, None),
        (FACT, 5, 8, 5, 8, 10.1),
    ]

    # January's trips are rewritten to a new partition but still count as unchanged.
    redelivered = loading.load_files(store, incoming)
    assert rows(rebuild.build_growth_report(extended, redelivered)) == [
        (AGGREGATE, 4, 4, 1, 5, 8.0),
        (DIM_DATE, 23, 56, 23, None, None),
        (DIM_ZONE, 3, 3, 3, None, None),
        (FACT, 8, 5, 3, 5, 8.0),
    ]
    noop_report_df = rebuild.build_growth_report(
        redelivered, loading.load_files(store, samples.make_trips_df(spark))
    )
    assert [row[1:4] for row in rows(noop_report_df)] == [
        (size, size, size) for size in (4, 56, 3, 5)
    ]


def test_initial_date_dimension_covers_previously_stored_trips(spark, store, loaded):
    tables.replace_fact(store, loaded, samples.make_zones_df(spark))
    version = loading.load_files(store, samples.make_trips_df(spark, INCOMING_TRIPS[1]))
    assert version.read(DIM_DATE).count() == 56


def test_compaction_balances_date_ranges_and_preserves_rows(spark, store):
    days = [
        None,
        "2009-01-01",
        *["2024-01-05"] * 9,
        *(f"2024-01-{10 + n}" for n in range(20)),
    ]
    trips = [make_trip(day, file=(JANUARY, MARCH)[n % 2]) for n, day in enumerate(days)]
    before = loading.load_files(store, samples.make_trips_df(spark, *trips))
    after = compaction.compact_fact(store, ranges=3)

    assert rows(after.read(FACT)) == rows(before.read(FACT))
    range_sizes_df = (
        compaction.build_range_report(after).groupBy("range_no").sum("fact_rows")
    )
    assert rows(range_sizes_df) == [(0, 1), (1, 10), (2, 10), (3, 10)]
    period_df = compaction.read_period(after, date(2024, 1, 6), date(2024, 1, 19))
    assert period_df.count() == 10 and all(
        "/part=2/" in file for file in period_df.inputFiles()
    )

    redelivered = loading.load_files(
        store, samples.make_trips_df(spark, make_trip(file=MARCH))
    )
    counts_by_file_df = redelivered.read(FACT).groupBy("source_file").count()
    assert rows(counts_by_file_df) == [(JANUARY, 16), (MARCH, 1)]


def test_compaction_is_not_published_if_values_change(store, loaded, monkeypatch):
    before = loading.load_files(store, loaded)
    original_stage = Store.stage

    def stage_with_altered_fare(target_store, name, fact_df, part_by):
        return original_stage(
            target_store, name, fact_df.replace(10.0, 11.0, "fare_amount"), part_by
        )

    monkeypatch.setattr(Store, "stage", stage_with_altered_fare)
    with pytest.raises(DataQualityError, match="differs"):
        compaction.compact_fact(store)
    assert store.latest().number == before.number


def test_loads_only_files_that_pass_validation(spark, tmp_path):
    schema = [
        {"column_name": name, "data_type": dtype}
        for name, dtype in samples.CORE_TYPES.items()
    ]
    misnamed_duplicate = make_trip("2024-01-10", file=MARCH)
    data_dir = samples.write_data_dir(
        tmp_path,
        trips=LOADED_TRIPS,
        incoming_trips=[INCOMING_TRIPS[0], misnamed_duplicate],
        zones=[make_zone(1)],
        source_files=[
            {"file_name": name, "folder": "incoming", "file_schema": schema}
            for name in (FEBRUARY, MARCH)
        ],
    )
    report_df = loads.load_validated_files(spark, data_dir)
    assert rows(report_df) == [(2024, 1, "North", 2, 2.0), (2024, 2, "North", 2, 2.0)]


def test_refresh_retracts_groups_and_sums_of_removed_trips(store, loaded, incoming):
    before = partials.refresh_aggregate(store, loaded)
    for _ in range(2):
        after = partials.refresh_aggregate(store, incoming)
        assert rows(after.read(AGGREGATE)) == [
            (20240110, 1, 2, 4.0, 2),
            (20240201, 1, 1, None, 0),
            (20240202, 1, 1, 2.0, 1),
            (20240305, 1, 1, 2.0, 1),
        ]
    assert (
        after.tables[AGGREGATE].parts["202401"]
        == before.tables[AGGREGATE].parts["202401"]
    )


def test_refresh_leaves_no_rounding_error_after_outlier_correction(spark, store):
    with_outlier_df = samples.make_trips_df(
        spark, make_trip(miles=1.01), make_trip(miles=1e15, file=MARCH)
    )
    partials.refresh_aggregate(store, with_outlier_df)
    corrected_df = samples.make_trips_df(spark, make_trip(miles=2.02, file=MARCH))
    refreshed = partials.refresh_aggregate(store, corrected_df)
    assert rows(refreshed.read(AGGREGATE)) == [(20240110, 1, 2, 3.03, 2)]


def test_partial_aggregates_are_combined_only_when_all_exist(store, loaded):
    partials.store_partials(store, loaded.filter(loaded["source_file"] == JANUARY))
    with pytest.raises(DataQualityError, match=FEBRUARY):
        partials.combine_partials(store, loaded)
    assert partials.COMBINED_AGGREGATE not in store.latest().tables

    partials.store_partials(store, loaded)
    assert rows(
        partials.combine_partials(store, loaded).read(partials.COMBINED_AGGREGATE)
    ) == [
        (20240110, 1, 2, 4.0, 2, 1),
        (20240201, 1, 2, 0.1, 1, 2),
        (None, None, 1, 2.0, 1, 1),
    ]


def test_backfill_resumes_from_uncommitted_file(store, loaded):
    def interrupt_on_february(file):
        if file == FEBRUARY:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        loading.backfill(store, loaded, before_commit=interrupt_on_february)
    interrupted = store.latest()
    assert rows(loading.build_backfill_report(interrupted)) == [(JANUARY, 1, 3, 2, 4.0)]

    assert loading.backfill(store, loaded) == [FEBRUARY]
    finished = store.latest()
    assert (
        finished.tables[FACT].parts[JANUARY] == interrupted.tables[FACT].parts[JANUARY]
    )
    assert rows(finished.read(FACT)) == rows(model.fact_rows(loaded))

    assert loading.backfill(store, loaded) == []
    assert store.latest().number == finished.number


def test_date_dimension_excludes_dates_from_uncommitted_file(spark, store):
    def interrupt_on_march(file):
        if file == MARCH:
            raise InterruptedError

    trips_df = samples.make_trips_df(
        spark, make_trip("2024-01-10"), make_trip("2031-01-10", file=MARCH)
    )
    with pytest.raises(InterruptedError):
        loading.backfill(store, trips_df, before_commit=interrupt_on_march)
    assert rows(store.latest().read(DIM_DATE).select("date_key")) == [(20240110,)]


def test_single_file_backfill_completes_on_second_run(spark, tmp_path):
    data_dir = samples.write_data_dir(tmp_path, trips=[make_trip()])
    assert rows(loads.resume_backfill(spark, data_dir)) == [(JANUARY, 2, 1, 1, 2.0)]


def test_trip_deduplication_keeps_first_occurrence(spark, store, loaded):
    new_trip = make_trip("2024-01-11", file=MARCH)
    incoming_df = samples.make_trips_df(
        spark, new_trip, new_trip | {"source_file": FEBRUARY}, LOADED_TRIPS[4]
    )
    distinct_trips.store_distinct_trips(store, loaded)
    first_report_df = distinct_trips.merge_distinct_trips(store, incoming_df)
    rerun_report_df = distinct_trips.merge_distinct_trips(store, incoming_df)

    assert rows(first_report_df) == [(FEBRUARY, 2, 1, 1, 0), (MARCH, 1, 0, 0, 1)]
    assert rows(rerun_report_df) == [(FEBRUARY, 2, 2, 0, 0), (MARCH, 1, 1, 0, 0)]
    stored_df = (
        store.latest()
        .read(distinct_trips.DISTINCT_TRIPS)
        .select("source_file", "source_row")
    )
    assert rows(stored_df) == [
        (JANUARY, 1),
        (JANUARY, 3),
        (FEBRUARY, 2),
        (FEBRUARY, 4),
        (FEBRUARY, 5),
    ]


def test_store_distinct_trips_avoids_one_file_per_task(spark, store):
    trips_df = samples.make_trips_df(
        spark, *(make_trip(miles=float(n)) for n in range(200))
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        distinct_trips.store_distinct_trips(store, trips_df)
    assert len(list(Path(store.root).rglob("*.parquet"))) == 1
