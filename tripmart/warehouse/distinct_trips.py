"""Maintain a table of trips deduplicated within and across deliveries."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import month_start
from tripmart.functions.measures import total
from tripmart.operators.frames import union_with_label
from tripmart.sources.schemas import POSITION_COLUMNS, TRIP_IDENTITY_COLUMNS
from tripmart.storage.scratch import materialize
from tripmart.storage.store import Store, Table, Version, partition_name

DISTINCT_TRIPS = "distinct_trips"
DISTINCT_TRIP_COLUMNS = (*POSITION_COLUMNS, *TRIP_IDENTITY_COLUMNS)


def store_distinct_trips(store: Store, trips: DataFrame) -> Version:
    """Overwrite the table with deduplicated trips, keeping the first row by file and position."""
    previous = store.latest()
    deduplicated = trips.groupBy(*TRIP_IDENTITY_COLUMNS).agg(
        F.min(F.struct(*POSITION_COLUMNS)).alias("first")
    )
    return previous.publish(
        {
            DISTINCT_TRIPS: _stage_monthly_partitions(
                previous, deduplicated.select("*", "first.*")
            )
        }
    )


def merge_distinct_trips(store: Store, trips: DataFrame) -> DataFrame:
    """Insert new trips and return per-file counts of inserted and duplicate rows.

    New trips are deduplicated, keeping the first row by file and position. Duplicates share a
    pickup month, so only partitions for the months in ``trips`` are read. Existing partitions are
    never rewritten.
    """
    previous = store.latest()
    table = previous.table_or_empty(
        DISTINCT_TRIPS, trips.select(*DISTINCT_TRIP_COLUMNS).schema
    )
    months = trips.select(month_start("pickup_ts").alias("month")).distinct()
    affected_months = {
        name for (name,) in months.select(partition_name("month")).collect()
    }
    existing = table.only(
        partition
        for partition in table.parts
        if partition.partition("@")[0] in affected_months
    )

    classified_trips = materialize(_classify_incoming_trips(trips, existing.read()))
    previous.publish(
        {
            DISTINCT_TRIPS: table.updated(
                _stage_monthly_partitions(previous, classified_trips.filter("inserted"))
            )
        }
    )
    return (
        classified_trips.groupBy("source_file")
        .agg(
            F.sum("copies").alias("offered"),
            total(F.when(F.col("already_stored"), F.col("copies"))).alias(
                "already_stored"
            ),
            F.count_if("inserted").alias("inserted"),
        )
        .withColumn("repeated_in_batch", F.expr("offered - already_stored - inserted"))
    )


def _stage_monthly_partitions(version: Version, trips: DataFrame) -> Table:
    """Stage trips in partitions named ``<month>@<version>`` to avoid replacing existing ones."""
    month = month_start("pickup_ts")
    rebalanced = trips.select(*DISTINCT_TRIP_COLUMNS, month.alias("month")).hint(
        "rebalance", "month"
    )
    staged = version.store.stage(DISTINCT_TRIPS, rebalanced.drop("month"), month)
    partitions = {
        f"{month}@{version.number + 1}": folder
        for month, folder in staged.parts.items()
    }
    return replace(staged, parts=partitions)


def _classify_incoming_trips(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one row per incoming file and trip, with ``already_stored`` and ``inserted`` flags.

    Duplicates are aggregated first, so each trip's window has at most one row per file.
    """
    incoming_counts = incoming.groupBy("source_file", *TRIP_IDENTITY_COLUMNS).agg(
        F.min("source_row").alias("source_row"), F.count("*").alias("copies")
    )
    dedup_window = Window.partitionBy(*TRIP_IDENTITY_COLUMNS).orderBy(
        F.desc("is_stored"), "source_file"
    )
    return (
        union_with_label(
            "is_stored",
            {False: incoming_counts, True: existing.select(*TRIP_IDENTITY_COLUMNS)},
        )
        .withColumn("already_stored", F.first("is_stored").over(dedup_window))
        .withColumn("inserted", F.row_number().over(dedup_window) == 1)
        .filter(~F.col("is_stored"))
    )
