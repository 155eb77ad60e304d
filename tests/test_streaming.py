"""Test streaming jobs across batches, restarts, replays and failures."""

import itertools
import json
import os
import random
import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.compare import rows
from tests.samples import (
    FEBRUARY,
    JANUARY,
    parse_timestamp,
    make_event,
    make_message,
    make_payload,
    make_trip,
)
from tripmart.errors import PublishConflictError
from tripmart.model import AGGREGATE
from tripmart.session import overridden
from tripmart.storage.store import Store, Table
from tripmart.streaming import events, files, job, messages, replay, settlement
from tripmart.streaming.decoding import DECODING_SETTINGS, decode_messages
from tripmart.streaming.job import StreamOptions

OPTIONS = StreamOptions(files_per_batch=1, state_partitions=2)

# Synthetic payloads, most deliberately invalid, paired with the expected rejection reason.
VALIDATION_CASES = [
    (f" \n{make_payload()}\t", None),
    (make_payload(pulocationid=-(2**63), trip_distance=1e22, fare_amount="ten"), None),
    (
        make_payload(
            " ",
            pulocationid=None,
            trip_distance=None,
            note={"pulocationid": "x" * 30_000},
        ),
        None,
    ),
    (None, "malformed"),
    ("", "malformed"),
    ("null", "malformed"),
    ('"text"', "malformed"),
    (f"[{make_payload()}]", "malformed"),
    (make_payload()[:-1], "malformed"),
    (make_payload() + " x", "malformed"),
    (make_payload() + "]", "malformed"),
    (make_payload() + "," + make_payload(), "malformed"),
    (make_payload() + ',{"seal":1}]', "malformed"),
    (make_payload().replace('"', "'"), "malformed"),
    (make_payload(trip_distance=float("nan")), "malformed"),
    ("{}", "bad_id"),
    (make_payload(""), "bad_id"),
    (make_payload(12, None), "bad_id"),
    (make_payload().replace("event_id", "Event_ID"), "bad_id"),
    (make_payload(pickup="2023-02-29T08:00:00"), "bad_pickup_time"),
    (make_payload(pickup="2024-04-01T24:00:00"), "bad_pickup_time"),
    (make_payload(pickup="2024-04-01T08:00:60"), "bad_pickup_time"),
    (make_payload(pickup="2024-04-01T08:00:00\n"), "bad_pickup_time"),
    (make_payload(pickup="2024-4-1T08:00:00"), "bad_pickup_time"),
    (make_payload(pickup=1712945000, pulocationid="x"), "bad_pickup_time"),
    (make_payload(pulocationid="12"), "bad_zone"),
    (make_payload(pulocationid=12.0), "bad_zone"),
    (make_payload(pulocationid=True), "bad_zone"),
    (make_payload(pulocationid=2**63, trip_distance="x"), "bad_zone"),
    (make_payload(trip_distance="1.5"), "bad_distance"),
    (make_payload(trip_distance={"miles": 1}), "bad_distance"),
]


@pytest.fixture
def deliver(tmp_path, store):
    """Return a helper that writes one landing file per batch and runs a job to process them."""
    file_ids = itertools.count()

    def run(stream_job, table, *batches):
        for batch in batches:
            samples.write_file(
                tmp_path / "landing" / f"{next(file_ids)}.parquet", table, batch
            )
        stream_job.start(str(tmp_path / "landing"), store, OPTIONS).awaitTermination()
        return store.latest()

    return run


def test_decoding_reports_first_applicable_rejection_reason(spark):
    records = [
        make_message(offset, payload)
        for offset, (payload, _) in enumerate(VALIDATION_CASES)
    ]
    decoded_df = decode_messages(
        samples.make_df(spark, "trip_messages", records)
    ).orderBy("log_offset")
    assert decoded_df.select("payload", "reason").collect() == VALIDATION_CASES


def test_malformed_detection_matches_strict_json_parser(spark):
    rng = random.Random(5)
    nested = {"a": [1, True, None], "b": {"c": "d"}}
    base_payload = make_payload(
        pulocationid=7, fare_amount=nested, note=nested, seal="x", trip_distance=[0.5]
    )

    def fuzz_payload():
        payload = base_payload
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(payload) + 1)
            inserted = rng.choice(["", *'{}[]",:\\ \t0-.eab'])
            payload = (
                payload[:position] + inserted + payload[position + rng.randrange(3) :]
            )
        return payload

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    messages_df = samples.make_df(
        spark, "trip_messages", [make_message(n, fuzz_payload()) for n in range(20_000)]
    )
    with overridden(spark, DECODING_SETTINGS):
        actual = decode_messages(messages_df).select("payload", "reason").collect()
    assert [
        payload
        for payload, reason in actual
        if is_json_object(payload) == (reason == "malformed")
    ] == []


def test_each_message_is_routed_to_exactly_one_table(deliver):
    valid_message = make_message(
        1,
        make_payload(
            pulocationid=7, trip_distance=2, fare_amount="ten", total_amount=9.95
        ),
    )
    deliver(messages.message_validation(), "trip_messages", [valid_message])
    version = deliver(
        messages.message_validation(), "trip_messages", [make_message(2, "PING")]
    )

    expected_fields = (
        "a",
        parse_timestamp("2024-04-01 08:00"),
        None,
        7,
        None,
        None,
        2.0,
        None,
        9.95,
    )
    assert rows(version.read(messages.VALID_MESSAGES)) == [
        (1, parse_timestamp("2024-04-02"), *expected_fields)
    ]
    assert rows(version.read(messages.QUARANTINE)) == [
        (2, parse_timestamp("2024-04-02"), "PING", "malformed")
    ]


def test_deduplication_keeps_lowest_offset_regardless_of_arrival_order(deliver):
    def make_batch(offset):
        return [
            make_message(
                offset,
                make_payload(
                    pickup=f"2024-0{offset}-01T08:00:00", trip_distance=offset
                ),
            )
        ]

    for offset, min_offset in ((5, 5), (3, 3), (4, 3), (1, 1)):
        version = deliver(
            messages.message_warehouse(), "trip_messages", make_batch(offset)
        )
        assert rows(version.read(AGGREGATE)) == [
            (20240001 + min_offset * 100, None, 1, min_offset, 1)
        ]


@pytest.mark.parametrize("forget_after", [None, "60 days"])
def test_late_events_are_not_dropped_after_far_future_event(deliver, forget_after):
    future_event = make_event(1, "2031-01-01")
    late_event = make_event(2, "2012-01-01")
    untimed_event = make_event(3, None)
    stream_job = events.distinct_events(forget_after)
    deliver(stream_job, "trip_events", [future_event, future_event, untimed_event])
    version = deliver(
        stream_job,
        "trip_events",
        [late_event, future_event],
        [untimed_event, late_event],
    )
    assert rows(version.read(events.EVENTS).select("event_id")) == [(1,), (2,)]
    assert rows(version.read(events.UNTIMED_EVENTS).select("event_id")) == [(3,)]


def test_batch_is_reprocessed_after_failure_before_publish(deliver, store):
    stream_job = events.day_zone_totals()

    def stage_and_fail(version, batch_df):
        stream_job.stage_batch(version, batch_df)
        raise OSError("lost the cluster")

    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        deliver(
            replace(stream_job, stage_batch=stage_and_fail),
            "trip_events",
            [make_event(1)],
        )
    assert store.latest().tables == {}
    assert rows(deliver(stream_job, "trip_events").read(AGGREGATE)) == [
        (20240110, 1, 1, 2.0, 1, 0)
    ]


def test_batch_failing_after_publish_is_counted_exactly_once(deliver, monkeypatch):
    original_record = Store.record

    def record_and_fail(store, version):
        original_record(store, version)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch:
        patch.setattr(Store, "record", record_and_fail)
        with pytest.raises(StreamingQueryException, match="lost the cluster"):
            deliver(events.day_zone_totals(), "trip_events", [make_event(1)])
    version = deliver(
        events.day_zone_totals(),
        "trip_events",
        [make_event(1), make_event(2, sent="2024-02-01")],
    )
    assert rows(version.read(AGGREGATE)) == [(20240110, 1, 2, 4.0, 2, 1)]


def test_restart_with_missing_checkpoint_raises_conflict(deliver, store):
    deliver(events.day_zone_totals(), "trip_events", [make_event(1)])
    shutil.rmtree(Path(store.root) / "_progress")
    with pytest.raises(PublishConflictError, match="progress"):
        deliver(events.day_zone_totals(), "trip_events", [make_event(2)])


def test_zone_enters_top_k_with_cumulative_count(deliver):
    def make_pickups(zone_id, event_ids):
        return [make_event(event_id, route=(zone_id, 1)) for event_id in event_ids]

    ranking_job = events.top_zones(k=1)
    first_version = deliver(
        ranking_job, "trip_events", make_pickups(1, [1, 2]) + make_pickups(2, [3])
    )
    second_version = deliver(ranking_job, "trip_events", make_pickups(2, [3, 4, 5]))
    assert rows(first_version.read(events.RANKING).drop("pickup_date")) == [(1, 1, 2)]
    assert rows(second_version.read(events.RANKING).drop("pickup_date")) == [(2, 1, 3)]


def test_stream_settings_apply_to_state_store_without_changing_session(
    spark, deliver, store
):
    original_conf = spark.conf.getAll
    deliver(events.distinct_events(), "trip_events", [make_event(1)])
    assert spark.conf.getAll == original_conf
    assert len(list(Path(store.root).rglob("1.changelog"))) == OPTIONS.state_partitions


def test_small_partitions_are_compacted_as_batches_accumulate(
    spark, store, monkeypatch
):
    monkeypatch.setattr(job, "BATCHES_PER_PART", 3)
    version = store.latest()
    for batch_id in range(7):
        version = version.publish(
            {
                "ids": job.stage_append(
                    version, "ids", spark.range(batch_id, batch_id + 1)
                )
            }
        )
    assert len(version.tables["ids"].parts) == 3
    assert rows(version.read("ids")) == [(batch_id,) for batch_id in range(7)]


def test_each_file_is_ingested_once_regardless_of_age(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target_dir = str(tmp_path / "target")

    def ingest():
        files.ingest_trip_files(spark, str(landing_dir), target_dir).awaitTermination()
        return rows(
            files.ingested_fact(spark, target_dir).select("source_file", "source_row")
        )

    samples.write_monthly_file(landing_dir / FEBRUARY, make_trip(), make_trip())
    assert ingest() == [(FEBRUARY, 1), (FEBRUARY, 2)]
    os.utime(samples.write_monthly_file(landing_dir / JANUARY, make_trip()), (1e9, 1e9))
    assert ingest() == ingest() == [(JANUARY, 1), (FEBRUARY, 1), (FEBRUARY, 2)]


def test_ingestion_handles_schema_drift_and_rejects_invalid_files(
    spark, tmp_path, store
):
    landing_dir = tmp_path / "landing"
    samples.write_monthly_file(landing_dir / "trips [1] 100%", make_trip())
    drifted_path = samples.write_monthly_file(
        landing_dir / FEBRUARY, make_trip(miles=3.5)
    )
    samples.cast_file_columns(
        drifted_path, passenger_count=pa.float64(), trip_distance=pa.string()
    )
    # Write three deliberately invalid files.
    incomplete_table = samples.table("trips", [make_trip()]).drop_columns(
        ["dolocationid"]
    )
    pq.write_table(incomplete_table, landing_dir / "narrow.parquet")
    pq.write_table(
        incomplete_table.append_column("DOLocationID", [["depot"]]),
        landing_dir / "wordy.parquet",
    )
    (landing_dir / "torn.parquet").write_bytes(b"PAR1 and no more of it")

    for _ in range(2):
        files.ingest_trip_files(spark, str(landing_dir), store.root).awaitTermination()
    assert rows(store.latest().read(AGGREGATE)) == [(20240110, 1, 2, 5.5, 2)]
    assert [
        reason for _, reason in rows(store.latest().read(files.REJECTED_FILES))
    ] == [
        "missing columns: dolocationid",
        "not a readable Parquet file",
        "values that cannot be converted in: dolocationid",
    ]


@pytest.mark.parametrize(("trips", "landed"), [(1, [1, 1]), (6, [2, 4, 6])])
def test_single_file_is_replayed_in_multiple_batches(spark, trips, landed):
    trips_df = samples.make_trips_df(spark, *[make_trip()] * trips)
    row_counts = []

    def start_fake_query(landing_dir):
        row_counts.append(
            spark.read.option("recursiveFileLookup", True).parquet(landing_dir).count()
        )
        return SimpleNamespace(awaitTermination=lambda: None)

    replay.replay(trips_df, replay.assign_batches_by_file(trips_df), start_fake_query)
    assert row_counts == landed


def test_event_is_counted_immediately_and_reconciled_with_file_record(tmp_path, store):
    file_ids = itertools.count()

    def ingest(source, table, records):
        samples.write_file(
            tmp_path / "in" / source / f"{next(file_ids)}.parquet", table, records
        )
        settlement.settled_trips().start(
            str(tmp_path / "in"), store, OPTIONS
        ).awaitTermination()
        return rows(
            store.latest().read(AGGREGATE).drop("pickup_date_key", "pickup_zone_key")
        )

    assert ingest(
        "feed", "trip_events", [make_event(1), make_event(1), make_event(2, None)]
    ) == [(1, 2.0, 1, 1)]
    assert ingest("files", "trips", [make_trip(), make_trip()]) == [(2, 4.0, 2, 0)]
    assert ingest(
        "feed", "trip_events", [make_event(1), make_event(3), make_event(4)]
    ) == [(3, 6.0, 3, 1)]


@pytest.fixture
def settle(tmp_path, store):
    """Return a helper that writes file records and events as one batch and runs settlement."""
    file_ids = itertools.count()

    def run(file_records, feed_events):
        file_name = f"{next(file_ids)}.parquet"
        samples.write_file(
            tmp_path / "in" / settlement.FILES / file_name, "trips", file_records
        )
        samples.write_file(
            tmp_path / "in" / settlement.FEED / file_name, "trip_events", feed_events
        )
        settlement.settled_trips().start(
            str(tmp_path / "in"), store, OPTIONS
        ).awaitTermination()
        return store.latest()

    return run


@pytest.mark.parametrize("order", [list, reversed])
def test_settlement_of_edge_cases_is_order_independent(settle, monkeypatch, order):
    monkeypatch.setattr(job, "BATCHES_PER_PART", 2)
    sparse_fields = {
        "pickup": "2024-02-01",
        "seconds": None,
        "route": (None, None),
        "miles": None,
    }
    batches = [
        ([], []),
        (
            [make_trip(), make_trip(None)],
            [make_event(1), make_event(1), make_event(2), make_event(3, None)],
        ),
        (
            [],
            [
                make_event(2),
                make_event(4, **sparse_fields),
                make_event(5, **sparse_fields),
            ],
        ),
        ([make_trip(**sparse_fields), make_trip(None), make_trip("2024-03-01")], []),
        (
            [make_trip(), make_trip()],
            [make_event(6), make_event(7, "2024-03-01", miles=0.5)],
        ),
    ]
    for file_records, feed_events in order(batches):
        version = settle(file_records, feed_events)
    assert rows(version.read(AGGREGATE)) == [
        (20240110, 1, 3, 6.0, 3, 0),
        (20240201, None, 2, None, 0, 1),
        (20240301, 1, 2, 2.5, 2, 1),
        (None, 1, 2, 4.0, 2, 0),
    ]


def test_earlier_records_are_read_only_when_new_records_can_match(settle, monkeypatch):
    scanned_partitions = set()
    original_read = Table.read

    def read_and_track_partitions(table):
        scanned_partitions.update(table.parts)
        return original_read(table)

    def reads_first_batch(file_records, feed_events):
        scanned_partitions.clear()
        settle(file_records, feed_events)
        return "batch-1" in scanned_partitions

    monkeypatch.setattr(Table, "read", read_and_track_partitions)
    settle([make_trip("2024-01-01")], [make_event(1, "2024-02-01")])
    assert not reads_first_batch(
        [make_trip("2024-01-01")], [make_event(2, "2024-02-01")]
    )
    assert reads_first_batch([make_trip("2024-02-01")], [])
    assert reads_first_batch([], [make_event(3, "2024-01-01")])


def test_each_payload_is_parsed_once(spark, small_dir):
    messages_df = spark.read.parquet(f"{small_dir}/trip_messages.parquet")
    plan = (
        messages.message_warehouse()
        .transform(messages_df)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.toString().count("from_json") == 1
