"""Maintain a single aggregate from both the live event feed and the monthly files.

A trip is counted as provisional when its event arrives and is settled when a matching file record
arrives. Trips have no ID, so records are matched on their column values: a trip's count is the
greater of its file record count and its distinct event count.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripmart.functions.clock import date_key
from tripmart.functions.measures import total
from tripmart.model import AGGREGATE, GRAIN, rolled_up_totals
from tripmart.operators.frames import union_with_label
from tripmart.session import create_local_df
from tripmart.sources.raw import conform_trips
from tripmart.sources.schemas import (
    EVENT_SCHEMA,
    TRIP_FILE_SCHEMA,
    TRIP_IDENTITY_COLUMNS,
)
from tripmart.storage.scratch import materialize, release
from tripmart.storage.store import Table, Version, partition_name
from tripmart.streaming.dedup import deduplicate_stream
from tripmart.streaming.job import StreamJob, batch_partition_name, stage_append
from tripmart.warehouse.partials import DAY_ZONE_SUMMARY
from tripmart.warehouse.summaries import SummaryTable

FILES, FEED = "files", "feed"
# Record counts from each source, per micro-batch and trip.
LEDGER = "trip_records"

SETTLED_SUMMARY = SummaryTable(
    AGGREGATE,
    GRAIN,
    merge=lambda: [
        *rolled_up_totals(),
        total("provisional_trips").alias("provisional_trips"),
    ],
    period=DAY_ZONE_SUMMARY.period,
)

_DATE_KEY_COLUMN = "pickup_date_key"


def settled_trips(forget_after: str | None = None) -> StreamJob:
    """Build a job that reconciles and aggregates trips from the ``files`` and ``feed`` folders."""

    def transform(files: DataFrame, feed: DataFrame) -> DataFrame:
        timestamped_events = conform_trips(feed).filter(F.isnotnull("pickup_ts"))
        unique_events = deduplicate_stream(
            timestamped_events.select("event_id", *TRIP_IDENTITY_COLUMNS), forget_after
        )
        records = union_with_label(
            "is_filed", {True: conform_trips(files), False: unique_events}
        )
        return records.select("is_filed", *TRIP_IDENTITY_COLUMNS)

    schemas = {FILES: TRIP_FILE_SCHEMA, FEED: EVENT_SCHEMA}
    return StreamJob(schemas, transform, _stage_batch, cache_batch=False)


def _stage_batch(version: Version, records: DataFrame) -> Mapping[str, Table]:
    is_file_record = F.col("is_filed")
    observation = Observation()
    dated_records = records.withColumn(_DATE_KEY_COLUMN, date_key("pickup_ts")).observe(
        observation,
        F.collect_set(F.when(is_file_record, F.col(_DATE_KEY_COLUMN))).alias(
            "filed_days"
        ),
        F.collect_set(F.when(~is_file_record, F.col(_DATE_KEY_COLUMN))).alias(
            "fed_days"
        ),
    )
    counts = dated_records.groupBy(_DATE_KEY_COLUMN, *TRIP_IDENTITY_COLUMNS).agg(
        F.count_if(is_file_record).alias("filed"),
        F.count_if(~is_file_record).alias("fed"),
    )
    ledger = stage_append(
        version, LEDGER, counts.sortWithinPartitions(_DATE_KEY_COLUMN)
    )
    batch_counts = ledger.only([batch_partition_name(version)]).read()

    # Matching records share a date. Ledger files are sorted by date, which enables data skipping.
    if days := _get_days_to_reconcile(version, **observation.get):
        trip_deltas = _compute_reconciled_deltas(
            version.read(LEDGER).filter(F.col(_DATE_KEY_COLUMN).isin(days)),
            batch_counts,
        )
    else:
        trip_deltas = _compute_standalone_deltas(batch_counts)

    aggregate_deltas = materialize(_changes(trip_deltas))
    tables = {
        AGGREGATE: SETTLED_SUMMARY.upsert(version, aggregate_deltas).table,
        LEDGER: ledger,
    }
    release(aggregate_deltas)
    return tables


def _get_days_to_reconcile(
    version: Version, filed_days: list[int], fed_days: list[int]
) -> list[int]:
    """Return the batch's date keys that need reconciling against earlier records.

    A file record can only settle a provisional trip, and an event can only duplicate a settled
    one. Every event has a pickup time, so a file record with a null date never matches.
    """
    if AGGREGATE not in version.tables:
        return []
    batch_days = create_local_df(
        version.store.spark,
        [(key,) for key in filed_days + fed_days],
        f"{_DATE_KEY_COLUMN} int",
    )
    periods = {
        period
        for (period,) in batch_days.select(
            partition_name(SETTLED_SUMMARY.period())
        ).collect()
    }
    stored_aggregate = version.tables[AGGREGATE].only(sorted(periods)).read()

    day = F.col(_DATE_KEY_COLUMN)
    provisional_count = F.col("provisional_trips")
    may_settle = day.isin(filed_days) & (provisional_count > 0)
    may_duplicate = day.isin(fed_days) & (provisional_count < F.col("trip_count"))
    return [
        key
        for (key,) in stored_aggregate.filter(may_settle | may_duplicate)
        .select(day)
        .distinct()
        .collect()
    ]


def _compute_reconciled_deltas(
    previous_counts: DataFrame, batch_counts: DataFrame
) -> DataFrame:
    """Compute the increase in each trip's count after adding the batch to earlier records."""

    def reconciled_count(condition: Column) -> Column:
        return F.greatest(
            *(total(F.when(condition, F.col(source))) for source in ("filed", "fed"))
        )

    is_new = F.col("is_new")
    return (
        union_with_label("is_new", {False: previous_counts, True: batch_counts})
        .groupBy(_DATE_KEY_COLUMN, *TRIP_IDENTITY_COLUMNS)
        .agg(
            (reconciled_count(F.lit(True)) - reconciled_count(~is_new)).alias(
                "trip_count"
            ),
            total(F.when(is_new, F.col("filed"))).alias("newly_filed"),
        )
    )


def _compute_standalone_deltas(batch_counts: DataFrame) -> DataFrame:
    """Compute per-trip deltas for a batch that cannot match any earlier record."""
    count_delta = F.greatest("filed", "fed")
    return batch_counts.withColumns(
        {"trip_count": count_delta, "newly_filed": F.col("filed")}
    )


def _changes(trip_deltas: DataFrame) -> DataFrame:
    """Aggregate per-trip deltas by pickup date and zone."""
    count_delta = F.col("trip_count")
    return (
        trip_deltas.withColumns(
            {
                "pickup_zone_key": F.col("pickup_location_id"),
                "distance_sum": count_delta * F.col("trip_distance"),
                "distance_count": F.when(F.isnotnull("trip_distance"), count_delta),
                "provisional_trips": count_delta - F.col("newly_filed"),
            }
        )
        .groupBy(*GRAIN)
        .agg(*SETTLED_SUMMARY.merge())
    )
