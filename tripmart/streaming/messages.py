"""Streaming jobs for the raw trip message log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import date_key
from tripmart.model import AGGREGATE, GRAIN, TOTAL_COLUMNS, day_zone_aggregate
from tripmart.sources.schemas import MESSAGE_SCHEMA
from tripmart.storage.store import Table, Version
from tripmart.streaming.decoding import (
    DECODING_SETTINGS,
    VALIDATED_FIELDS,
    decode_messages,
)
from tripmart.streaming.dedup import keep_earliest_records
from tripmart.streaming.job import StreamJob, stage_append
from tripmart.warehouse.partials import DAY_ZONE_SUMMARY

VALID_MESSAGES = "valid_messages"
QUARANTINE = "quarantined_messages"
COUNTED_MESSAGES = "counted_messages"

QUARANTINE_COLUMNS = ("log_offset", "received_at", "payload", "reason")
COUNTED_COLUMNS = ("event_id", "log_offset", "first_seen", *GRAIN, "trip_distance")


def message_validation() -> StreamJob:
    """Route decoded messages to ``VALID_MESSAGES``, or to ``QUARANTINE`` with a rejection reason."""

    def stage_batch(version: Version, decoded_df: DataFrame) -> Mapping[str, Table]:
        valid_df = decoded_df.filter(F.isnull("reason")).drop("payload", "reason")
        return {
            VALID_MESSAGES: stage_append(version, VALID_MESSAGES, valid_df),
            QUARANTINE: stage_append(
                version, QUARANTINE, _filter_invalid_messages(decoded_df)
            ),
        }

    return StreamJob(MESSAGE_SCHEMA, decode_messages, stage_batch, DECODING_SETTINGS)


def message_warehouse() -> StreamJob:
    """Validate messages, deduplicate them by event ID and maintain the day-by-zone aggregate.

    For each ID, the message with the lowest ``log_offset`` takes precedence, even if it arrives
    after another has already been counted.
    """
    return StreamJob(
        MESSAGE_SCHEMA, _decode_and_deduplicate, _stage_message_batch, DECODING_SETTINGS
    )


def _filter_invalid_messages(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(F.isnotnull("reason")).select(*QUARANTINE_COLUMNS)


def _decode_and_deduplicate(messages: DataFrame) -> DataFrame:
    """Decode messages, then deduplicate valid ones by event ID and invalid ones by offset.

    Both go through the same stateful operator, so each payload is read and parsed only once.
    Only invalid messages retain their payload.
    """
    is_valid = F.isnull("reason")
    decoded_df = decode_messages(messages, VALIDATED_FIELDS).select(
        F.when(is_valid, F.col("event_id")).alias("event_id"),
        F.when(~is_valid, F.col("log_offset")).alias("invalid_at"),
        "log_offset",
        date_key("pickup_ts").alias("pickup_date_key"),
        F.col("pickup_location_id").alias("pickup_zone_key"),
        "trip_distance",
        "received_at",
        F.when(~is_valid, F.col("payload")).alias("payload"),
        "reason",
    )
    return keep_earliest_records(decoded_df, ["event_id", "invalid_at"], "log_offset")


def _stage_message_batch(version: Version, batch: DataFrame) -> Mapping[str, Table]:
    valid_df = batch.filter(F.isnull("reason"))
    updates_df = day_zone_aggregate(valid_df)
    replacements_df = valid_df.filter("overtakes")
    if COUNTED_MESSAGES in version.tables and replacements_df.count():
        superseded_totals = day_zone_aggregate(
            _read_superseded_messages(version, replacements_df)
        )
        updates_df = updates_df.union(
            superseded_totals.withColumns(
                {name: -F.col(name) for name in TOTAL_COLUMNS}
            )
        )
    return {
        AGGREGATE: DAY_ZONE_SUMMARY.upsert(version, updates_df).table,
        COUNTED_MESSAGES: stage_append(
            version, COUNTED_MESSAGES, valid_df.select(*COUNTED_COLUMNS)
        ),
        QUARANTINE: stage_append(version, QUARANTINE, _filter_invalid_messages(batch)),
    }


def _read_superseded_messages(
    version: Version, replacements_df: DataFrame
) -> DataFrame:
    """Read the currently counted message for each replaced ID. Only needed for out-of-order logs.

    All messages for an ID share a ``first_seen``, so predicate pushdown can skip other batches.
    """
    batch_times = [
        ts for (ts,) in replacements_df.select("first_seen").distinct().collect()
    ]
    return (
        version.read(COUNTED_MESSAGES)
        .filter(F.col("first_seen").isin(batch_times))
        .join(replacements_df, "event_id", "left_semi")
        .groupBy("event_id")
        .agg(F.min_by(F.struct(*GRAIN, "trip_distance"), "log_offset").alias("message"))
        .select("message.*")
    )
