"""Maintain the day-by-zone aggregate incrementally, using one partial aggregate per trip file.

Each partial stores one file's contribution. When a file is reloaded, the affected months are
re-aggregated from the partials without scanning trips from any other file. Old values are never
subtracted, so corrections do not leave residual floating-point error.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import model
from tripmart.errors import DataQualityError, PublishConflictError
from tripmart.functions.measures import floor_divide
from tripmart.model import (
    AGGREGATE,
    GRAIN,
    TOTAL_COLUMNS,
    rolled_up_totals,
    trip_totals,
)
from tripmart.quality.reconcile import compare_metrics, totals_with_tolerance
from tripmart.storage.store import Store, Table, Version, partition_name
from tripmart.warehouse.audit import audit_grain
from tripmart.warehouse.summaries import SummaryTable

PARTIALS = "aggregate_trip_file_day_zone"
COMBINED_AGGREGATE = "combined_trip_day_zone"
MAX_FILES_IN_ERROR = 20

DAY_ZONE_SUMMARY = SummaryTable(
    AGGREGATE,
    GRAIN,
    merge=rolled_up_totals,
    period=lambda: floor_divide("pickup_date_key", 100),
)


def refresh_aggregate(store: Store, trips: DataFrame) -> Version:
    """Incrementally refresh the aggregate from ``trips``, which must contain complete files."""
    previous = store.latest()
    return previous.publish(stage_refresh(previous, model.fact_rows(trips)))


def stage_refresh(version: Version, fact: DataFrame) -> dict[str, Table]:
    """Stage the partials and the aggregate, updated with the source files in ``fact``."""
    if (AGGREGATE in version.tables) != (PARTIALS in version.tables):
        raise PublishConflictError(
            f"the aggregate in {version.store.root} is not kept through partials"
        )
    incoming = stage_partials(version.store, fact)
    existing = version.table_or_empty(PARTIALS, incoming.schema)
    partials = existing.updated(incoming)

    partition_col = partition_name(DAY_ZONE_SUMMARY.period())
    changed_rows = incoming.read().union(existing.only(incoming.parts).read())
    affected_partitions = [
        name for (name,) in changed_rows.select(partition_col).distinct().collect()
    ]
    rewritten = DAY_ZONE_SUMMARY.stage(
        version.store, partials.read().filter(partition_col.isin(affected_partitions))
    )
    audit_grain(rewritten.read()).enforce()
    aggregate = version.table_or_empty(AGGREGATE, rewritten.schema)
    return {
        PARTIALS: partials,
        AGGREGATE: aggregate.without(affected_partitions).updated(rewritten),
    }


def stage_partials(store: Store, fact: DataFrame) -> Table:
    """Stage partial aggregates of ``fact``, partitioned by source file."""
    partials = model.day_zone_aggregate(fact, "source_file").hint(
        "rebalance", "source_file"
    )
    return store.stage(PARTIALS, partials, "source_file")


def store_partials(store: Store, trips: DataFrame) -> Version:
    """Add or overwrite the partial aggregate for each file in ``trips``, to be combined later."""
    previous = store.latest()
    if AGGREGATE in previous.tables:
        raise PublishConflictError(
            f"the partials in {store.root} belong to its aggregate; refresh that"
        )
    incoming = stage_partials(store, model.fact_rows(trips))
    partials = previous.table_or_empty(PARTIALS, incoming.schema)
    return previous.publish({PARTIALS: partials.updated(incoming)})


def combine_partials(store: Store, trips: DataFrame) -> Version:
    """Validate that the partials exactly match the files in ``trips``, then combine and publish.

    ``partial_count`` is the number of source files that contribute to each row.
    """
    previous = store.latest()
    partials = previous.read(PARTIALS)
    _validate_partials(partials, trips)
    combined = partials.groupBy(*GRAIN).agg(
        *rolled_up_totals(), F.count("*").alias("partial_count")
    )
    staged = store.stage(COMBINED_AGGREGATE, combined)
    return previous.publish(
        {COMBINED_AGGREGATE: staged}, audit_grain(staged.read()).enforce()
    )


def _validate_partials(partials: DataFrame, trips: DataFrame) -> None:
    """Require one partial per file, with unique grain keys and totals that match its raw rows."""
    partial_totals = (
        partials.groupBy("source_file", *GRAIN)
        .agg(*rolled_up_totals(), F.count("*").alias("copies"))
        .groupBy("source_file")
        .agg(*totals_with_tolerance(), F.max("copies").alias("copies"))
    )
    raw_totals = trips.groupBy("source_file").agg(
        *trip_totals(), F.lit(1).alias("copies")
    )
    comparison = compare_metrics(
        {"raw": raw_totals, "partial": partial_totals},
        ["source_file"],
        [*TOTAL_COLUMNS, "copies"],
    )
    if (
        mismatches := comparison.filter(~F.col("passed"))
        .orderBy("source_file")
        .take(MAX_FILES_IN_ERROR)
    ):
        file_names = ", ".join(row["source_file"] for row in mismatches)
        raise DataQualityError(
            f"partials are missing, unexpected or out of date for {file_names}"
        )
