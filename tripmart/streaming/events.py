"""Streaming jobs for the live feed of decoded trip events, which has at-least-once delivery.

Each job keeps only the columns it needs in state. Aggregates live in the stored table and every
micro-batch is merged into it, so an event updates its period no matter how late it arrives.
``forget_after`` bounds the state; see ``dedup.deduplicate_stream``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import (
    date_key,
    day_of,
    hours_interval,
    month_start,
    seconds_between,
)
from tripmart.functions.measures import pooled_mean
from tripmart.model import (
    AGGREGATE,
    GRAIN,
    rolled_up_totals,
    trip_totals,
    with_zone_or_unknown,
)
from tripmart.operators.frames import union_with_label
from tripmart.sources.raw import conform_trips
from tripmart.sources.schemas import EVENT_SCHEMA
from tripmart.storage.store import Table, Version
from tripmart.streaming.dedup import deduplicate_stream
from tripmart.streaming.job import StreamJob, stage_append
from tripmart.warehouse.partials import DAY_ZONE_SUMMARY
from tripmart.warehouse.summaries import SummaryTable

EVENTS = "trip_events"
UNTIMED_EVENTS = "events_without_pickup_time"
RANKING = "top_zones_per_day"

LATE_AFTER_HOURS = 24
# Buckets for the delay between pickup and send time, with their upper bounds in hours.
DELAY_BUCKET_HOURS = {"hour": 1, "day": 24, "week": 168}

LIVE_DAY_ZONE = SummaryTable(
    AGGREGATE,
    GRAIN,
    merge=lambda: [*rolled_up_totals(), *_sum_columns("late_trips")],
    period=DAY_ZONE_SUMMARY.period,
)
DELIVERIES = SummaryTable(
    "deliveries_per_day",
    ("sent_date", "delay_class"),
    merge=lambda: [
        *_sum_columns("deliveries", "event_count"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    ],
    period=lambda: month_start("sent_date"),
    size="deliveries",
)
BOROUGH_MONTHS = SummaryTable(
    "borough_month_kpis",
    ("month_start", "borough"),
    merge=lambda: [
        *rolled_up_totals(),
        pooled_mean("distance_sum", "distance_count").alias("avg_distance"),
    ],
    period=lambda: F.year("month_start"),
)
ZONE_COUNTS = SummaryTable(
    "trips_per_day_and_zone",
    ("pickup_date", "pickup_zone_key"),
    merge=lambda: _sum_columns("trip_count"),
    period=lambda: month_start("pickup_date"),
)
SLIDING_DEMAND = SummaryTable(
    "sliding_demand",
    ("window_start", "pickup_zone_key"),
    merge=lambda: _sum_columns("trip_count", "passengers"),
    period=lambda: month_start("window_start"),
)


def distinct_events(forget_after: str | None = None) -> StreamJob:
    """Store each event once in ``EVENTS``, or in ``UNTIMED_EVENTS`` if it has no pickup time."""

    def stage_batch(version: Version, events: DataFrame) -> Mapping[str, Table]:
        has_pickup_time = F.isnotnull("pickup_ts")
        return {
            EVENTS: stage_append(version, EVENTS, events.filter(has_pickup_time)),
            UNTIMED_EVENTS: stage_append(
                version, UNTIMED_EVENTS, events.filter(~has_pickup_time)
            ),
        }

    return StreamJob(
        EVENT_SCHEMA,
        lambda stream: deduplicate_stream(conform_trips(stream), forget_after),
        stage_batch,
    )


def day_zone_totals(forget_after: str | None = None) -> StreamJob:
    """Maintain the day-by-zone aggregate, including a count of events that were sent late."""

    def aggregate_batch(events: DataFrame) -> DataFrame:
        is_late = F.col("sent_at") - F.col("pickup_ts") > hours_interval(
            LATE_AFTER_HOURS
        )
        keyed_df = events.withColumn("pickup_date_key", date_key("pickup_ts"))
        return keyed_df.groupBy(*GRAIN).agg(
            *trip_totals(), F.count_if(is_late).alias("late_trips")
        )

    transform = _deduplicated_pickups_transform(
        ["sent_at", "trip_distance"], forget_after
    )
    return _summary_job(LIVE_DAY_ZONE, transform, aggregate_batch)


def delivery_monitor(forget_after: str | None = None) -> StreamJob:
    """Count deliveries and distinct events by send date and delay bucket."""

    def transform(stream: DataFrame) -> DataFrame:
        deliveries = conform_trips(stream).select("event_id", "sent_at", "pickup_ts")
        new_events = deduplicate_stream(deliveries, forget_after)
        return union_with_label("is_new_event", {False: deliveries, True: new_events})

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return (
            batch.withColumn("delay", seconds_between("pickup_ts", "sent_at"))
            .groupBy(
                day_of("sent_at").alias("sent_date"), _delay_bucket(F.col("delay"))
            )
            .agg(
                F.count_if(~F.col("is_new_event")).alias("deliveries"),
                F.count_if("is_new_event").alias("event_count"),
                F.max("delay").alias("max_delay_seconds"),
            )
        )

    return _summary_job(DELIVERIES, transform, aggregate_batch)


def borough_kpis(zones: DataFrame, forget_after: str | None = None) -> StreamJob:
    """Maintain trip counts and mean distance by month and pickup borough, looked up in ``zones``."""

    def aggregate_batch(events: DataFrame) -> DataFrame:
        by_month_and_zone = events.groupBy(
            month_start("pickup_ts").alias("month_start"), "pickup_zone_key"
        )
        enriched_df = with_zone_or_unknown(
            by_month_and_zone.agg(*trip_totals()), zones, "pickup"
        )
        return enriched_df.withColumnRenamed("pickup_borough", "borough")

    return _summary_job(
        BOROUGH_MONTHS,
        _deduplicated_pickups_transform(["trip_distance"], forget_after),
        aggregate_batch,
    )


def top_zones(k: int = 20, forget_after: str | None = None) -> StreamJob:
    """Maintain each day's top ``k`` pickup zones by trip count in ``RANKING``.

    Counts for all zones are stored too, so a zone that enters the top ``k`` has its full count.
    """

    def stage_batch(version: Version, events: DataFrame) -> Mapping[str, Table]:
        updates_df = (
            events.dropna(subset="pickup_zone_key")
            .groupBy(day_of("pickup_ts").alias("pickup_date"), "pickup_zone_key")
            .agg(F.count("*").alias("trip_count"))
        )
        upsert_result = ZONE_COUNTS.upsert(version, updates_df)
        rank_window = Window.partitionBy("pickup_date").orderBy(
            F.desc("trip_count"), "pickup_zone_key"
        )
        ranking_df = (
            upsert_result.touched_rows()
            .select(
                *ZONE_COUNTS.keys,
                F.row_number().over(rank_window).alias("zone_rank"),
                "trip_count",
            )
            .filter(F.col("zone_rank") <= k)
        )
        staged_ranking = version.store.stage(RANKING, ranking_df, ZONE_COUNTS.period())
        return {
            ZONE_COUNTS.name: upsert_result.table,
            RANKING: version.table_or_empty(RANKING, staged_ranking.schema).updated(
                staged_ranking
            ),
        }

    return StreamJob(
        EVENT_SCHEMA, _deduplicated_pickups_transform([], forget_after), stage_batch
    )


def sliding_demand(
    length: str = "60 minutes",
    slide: str = "15 minutes",
    forget_after: str | None = None,
) -> StreamJob:
    """Maintain trip and passenger counts per pickup zone over sliding windows of pickup time."""

    def aggregate_batch(events: DataFrame) -> DataFrame:
        windowed_df = events.dropna(subset="pickup_zone_key").withColumn(
            "window_start", F.window("pickup_ts", length, slide)["start"]
        )
        return windowed_df.groupBy(*SLIDING_DEMAND.keys).agg(
            F.count("*").alias("trip_count"),
            F.sum("passenger_count").alias("passengers"),
        )

    return _summary_job(
        SLIDING_DEMAND,
        _deduplicated_pickups_transform(["passenger_count"], forget_after),
        aggregate_batch,
    )


def _summary_job(
    summary: SummaryTable,
    transform: Callable[[DataFrame], DataFrame],
    aggregate_batch: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    def stage_batch(version: Version, batch: DataFrame) -> Mapping[str, Table]:
        return {summary.name: summary.upsert(version, aggregate_batch(batch)).table}

    return StreamJob(EVENT_SCHEMA, transform, stage_batch)


def _deduplicated_pickups_transform(
    extra_cols: Sequence[str], forget_after: str | None
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that drops events without a pickup time and deduplicates the rest.

    The output contains the event ID, pickup time, pickup zone and ``extra_cols``.
    """

    def transform(stream: DataFrame) -> DataFrame:
        zone_key = F.col("pickup_location_id").alias("pickup_zone_key")
        pickups_df = conform_trips(stream).filter(F.isnotnull("pickup_ts"))
        return deduplicate_stream(
            pickups_df.select("event_id", "pickup_ts", zone_key, *extra_cols),
            forget_after,
        )

    return transform


def _sum_columns(*names: str) -> Sequence[Column]:
    return [F.sum(name).alias(name) for name in names]


def _delay_bucket(delay_seconds: Column) -> Column:
    bucket = F.when(delay_seconds.isNull(), "no_time").when(delay_seconds < 0, "early")
    for name, max_hours in DELAY_BUCKET_HOURS.items():
        bucket = bucket.when(delay_seconds <= max_hours * 3_600, name)
    return bucket.otherwise("later").alias("delay_class")
