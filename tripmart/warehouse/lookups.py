"""Load new downloads of the zone lookup into the warehouse."""

import json
import logging
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import model
from tripmart.functions.clock import to_epoch_micros, timestamp_ntz_literal
from tripmart.model import AGGREGATE, DIM_DATE, DIM_ZONE, FACT
from tripmart.quality.lookups import (
    deduplicate_downloads,
    count_key_violations,
    lookup_join_stats,
)
from tripmart.session import create_local_df
from tripmart.sources.schemas import ZONE_LABELS
from tripmart.storage.store import Store, Table, Version, partition_name
from tripmart.warehouse import audit
from tripmart.warehouse.facts import StagedFact, stage_full_fact

log = logging.getLogger(__name__)

PUBLISH_ATTEMPTS = "publish_attempts"
ATTEMPT_SCHEMA = (
    "downloaded_at timestamp_ntz, bad_keys bigint, unmatched_trips bigint, published boolean, "
    "live_download timestamp_ntz, live_zone_rows bigint"
)


def upsert_zones(store: Store, downloads: DataFrame) -> Version:
    """Upsert one or more downloads into the stored zone dimension.

    Each zone takes its labels from the latest download containing it. Zones missing from later
    downloads are retained with ``in_latest`` set to false, since historical trips reference them.
    The upsert is idempotent and independent of how downloads are ordered or batched.
    """
    previous = store.latest()
    key_violations = count_key_violations(downloads).collect()
    for downloaded_at, _, null_keys, duplicate_keys in key_violations:
        if null_keys or duplicate_keys:
            log.warning(
                "download %s has %d null and %d repeated ids",
                downloaded_at,
                null_keys,
                duplicate_keys,
            )
    download_times = [
        previous.notes.get("latest_download"),
        *(row[0].isoformat() for row in key_violations),
    ]
    latest_download = max(filter(None, download_times), default=None)

    download_ts = F.col("downloaded_at")
    zone_records = deduplicate_downloads(downloads).select(
        "zone_key",
        *ZONE_LABELS,
        download_ts.alias("first_seen"),
        download_ts.alias("last_seen"),
    )
    if DIM_ZONE in previous.tables:
        zone_records = zone_records.unionByName(
            previous.read(DIM_ZONE), allowMissingColumns=True
        )
    zones = (
        zone_records.groupBy("zone_key")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(F.struct("last_seen", *ZONE_LABELS)).alias("newest"),
        )
        .select("zone_key", "first_seen", "newest.*")
        .select("zone_key", *ZONE_LABELS, "first_seen", "last_seen")
        .withColumn(
            "in_latest",
            F.col("last_seen").eqNullSafe(timestamp_ntz_literal(latest_download)),
        )
    )
    return previous.publish(
        {DIM_ZONE: store.stage(DIM_ZONE, zones)}, {"latest_download": latest_download}
    )


def validate_and_publish_zones(
    store: Store, trips: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Validate each download, oldest first, and publish it as the zone dimension for ``trips``.

    A download with null or duplicate IDs is rejected, leaving the live build unchanged; unmatched
    trips only log a warning. The fact table, date dimension and aggregate do not depend on the
    lookup, so they are written once and shared by all candidates.

    Returns one row per attempt. Before a candidate is published, its row is written to the attempt
    log (see ``get_attempt_log_store``) with the shared tables' metrics in ``checks``.
    """
    version = store.latest()
    fact = stage_full_fact(store, trips)
    shared_tables, audit_metadata = _stage_trip_tables(store, fact)
    download_id = to_epoch_micros("downloaded_at")
    candidates = store.stage(
        DIM_ZONE,
        downloads.select("zone_key", *ZONE_LABELS, "downloaded_at"),
        download_id,
    )
    join_stats = lookup_join_stats(shared_tables[FACT].read(), candidates.read())
    download_stats = join_stats.withColumn(
        "part", partition_name(download_id)
    ).collect()
    dimensions = replace(candidates, schema=model.dim_zone(downloads).schema)

    attempts = []
    for stats in sorted(download_stats, key=lambda row: row["downloaded_at"]):
        downloaded_at = stats["downloaded_at"]
        unmatched_count = stats["unmatched_trips"]
        invalid_key_count = stats["null_keys"] + stats["repeated_keys"]
        live_lookup = (
            _get_live_lookup_metadata(version)
            if invalid_key_count
            else (downloaded_at, stats["zone_rows"])
        )
        attempts.append(
            (
                downloaded_at,
                invalid_key_count,
                unmatched_count,
                not invalid_key_count,
                *live_lookup,
            )
        )
        _record_attempt(store, attempts[-1], audit_metadata["figures"])
        if invalid_key_count:
            log.warning(
                "refused download %s: %d bad keys", downloaded_at, invalid_key_count
            )
            continue
        if unmatched_count:
            log.warning(
                "download %s leaves %d trips unmatched", downloaded_at, unmatched_count
            )
        lookup_metadata = {
            "live_download": downloaded_at.isoformat(),
            "zone_rows": stats["zone_rows"],
        }
        version = version.publish(
            {DIM_ZONE: dimensions.only([stats["part"]]), **shared_tables},
            audit_metadata | fact.notes | lookup_metadata,
            replace_all=True,
        )
    return create_local_df(store.spark, attempts, ATTEMPT_SCHEMA)


def get_attempt_log_store(store: Store) -> Store:
    """Return the store that logs publish attempts, separate from the versions readers see."""
    return Store(store.spark, f"{store.root}/_attempts")


def _stage_trip_tables(
    store: Store, fact: StagedFact
) -> tuple[dict[str, Table], dict[str, Any]]:
    fact_df = fact.table.read()
    aggregate_df, calendar_df = model.build_aggregate_and_calendar(fact_df)
    aggregate = store.stage(AGGREGATE, aggregate_df)
    calendar = store.stage(DIM_DATE, calendar_df)
    checks = (
        audit.audit_calendar(calendar.read())
        + audit.audit_fact(fact_df, fact.raw_rows)
        + audit.audit_aggregate(fact_df, aggregate.read())
    )
    return {
        DIM_DATE: calendar,
        FACT: fact.table,
        AGGREGATE: aggregate,
    }, checks.enforce()


def _get_live_lookup_metadata(version: Version) -> tuple[datetime | None, int | None]:
    if "live_download" not in version.notes:
        return None, None
    return (
        datetime.fromisoformat(version.notes["live_download"]),
        version.notes["zone_rows"],
    )


def _record_attempt(store: Store, attempt: tuple, metrics: dict[str, Any]) -> None:
    previous = get_attempt_log_store(store).latest()
    record = (*attempt, json.dumps(metrics))
    attempt_df = create_local_df(
        store.spark, [record], f"{ATTEMPT_SCHEMA}, checks string"
    )
    staged = previous.store.stage(
        PUBLISH_ATTEMPTS, attempt_df, F.lit(previous.number + 1)
    )
    previous.publish(
        {
            PUBLISH_ATTEMPTS: previous.table_or_empty(
                PUBLISH_ATTEMPTS, staged.schema
            ).updated(staged)
        }
    )
