"""Queries that replay a stored feed through a streaming job with restarts and return its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.model import AGGREGATE, FACT, Star
from tripmart.operators.frames import union_with_label
from tripmart.reports.rollups import borough_month_rollup
from tripmart.sources.folder import DataFolder
from tripmart.storage.store import Store, Version
from tripmart.streaming import events, files, messages, settlement
from tripmart.streaming.dimensions import with_dimensions
from tripmart.streaming.job import StreamJob
from tripmart.streaming.replay import (
    assign_batches_by_file,
    assign_batches_by_range,
    replay,
    replay_sources,
    assign_random_batches,
)


def stream_trip_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate raw messages, then aggregate them by day and zone."""
    return _replay_messages(spark, data_dir, messages.message_warehouse()).read(
        AGGREGATE
    )


def stream_quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined raw messages with their rejection reasons."""
    return _replay_messages(spark, data_dir, messages.message_validation()).read(
        messages.QUARANTINE
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event feed, dropping events without a pickup time."""
    return _replay_events(spark, data_dir, events.distinct_events()).read(events.EVENTS)


def stream_day_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed by day and zone, assigning late events to their event-time date."""
    return _replay_events(spark, data_dir, events.day_zone_totals()).read(AGGREGATE)


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event delivery lag and duplicate delivery counts per day."""
    return _replay_events(spark, data_dir, events.delivery_monitor()).read(
        events.DELIVERIES.name
    )


def stream_borough_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's trip count and mean distance per month and pickup borough."""
    job = events.borough_kpis(DataFolder(spark, data_dir).zones)
    kpis = _replay_events(spark, data_dir, job).read(events.BOROUGH_MONTHS.name)
    return kpis.drop("distance_sum", "distance_count")


def stream_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's twenty busiest pickup zones in the feed."""
    return _replay_events(spark, data_dir, events.top_zones()).read(events.RANKING)


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's demand per pickup zone over a one-hour window sliding every 15 minutes."""
    return _replay_events(spark, data_dir, events.sliding_demand()).read(
        events.SLIDING_DEMAND.name
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a landing folder into the fact table and count rows per file and pickup date."""
    return files.ingest_summary(
        _replay_files(spark, data_dir, files.trip_files()).read(FACT)
    )


def stream_settle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the files and event feed together by day and zone, with provisional trip counts."""
    data = DataFolder(spark, data_dir)
    store = Store.in_scratch(spark)
    trips = data.raw("trips")
    job = settlement.settled_trips()
    sources = {
        settlement.FILES: (trips, assign_batches_by_file(trips)),
        settlement.FEED: (data.raw("trip_events"), assign_random_batches()),
    }
    replay_sources(sources, lambda landing: job.start(landing, store))
    return store.latest().read(AGGREGATE)


def report_streamed_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report for two streamed warehouses: one from files and one from events."""
    zones = DataFolder(spark, data_dir).zones
    builds = {
        "files": _replay_files(
            spark, data_dir, with_dimensions(files.trip_files(), zones)
        ),
        "feed": _replay_events(
            spark, data_dir, with_dimensions(events.day_zone_totals(), zones)
        ),
    }
    reports = {
        name: borough_month_rollup(Star.published(build))
        for name, build in builds.items()
    }
    return union_with_label("source", reports)


def _replay_files(spark: SparkSession, data_dir: str, job: StreamJob) -> Version:
    trips = DataFolder(spark, data_dir).raw("trips")
    return _replay_stream(trips, assign_batches_by_file(trips), job)


def _replay_events(spark: SparkSession, data_dir: str, job: StreamJob) -> Version:
    return _replay_stream(
        DataFolder(spark, data_dir).raw("trip_events"), assign_random_batches(), job
    )


def _replay_messages(spark: SparkSession, data_dir: str, job: StreamJob) -> Version:
    message_log = DataFolder(spark, data_dir).raw("trip_messages")
    return _replay_stream(
        message_log, assign_batches_by_range(message_log, F.col("log_offset")), job
    )


def _replay_stream(rows: DataFrame, batch_id: Column, job: StreamJob) -> Version:
    store = Store.in_scratch(rows.sparkSession)
    replay(rows, batch_id, lambda landing: job.start(landing, store))
    return store.latest()
