"""Queries that run initial and incremental loads of trip files."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tripmart.model import AGGREGATE, FACT, Star
from tripmart.reports.rollups import borough_month_rollup
from tripmart.sources.folder import DataFolder
from tripmart.storage.store import Store
from tripmart.warehouse import compaction, loading, partials
from tripmart.warehouse.distinct_trips import merge_distinct_trips, store_distinct_trips


def load_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming files, replacing any with the same name, and return the fact table."""
    data = DataFolder(spark, data_dir)
    store = Store.in_scratch(spark)
    loading.load_files(store, data.trips)
    return loading.load_files(store, data.incoming_trips).read(FACT)


def load_validated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the incoming monthly files, load those that pass and return the main report."""
    data = DataFolder(spark, data_dir)
    store = Store.in_scratch(spark)
    loading.load_files(store, data.trips, data.zones)
    loading.validate_and_load_files(
        store, data.incoming_trips, data.raw("source_files")
    )
    return borough_month_rollup(Star.published(store.latest()))


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill halfway, with one file written but not committed, then resume it."""
    trips = DataFolder(spark, data_dir).trips
    store = Store.in_scratch(spark)
    files = loading.list_files(trips)
    midpoint = len(files) // 2

    def fail_at_midpoint(file_name: str) -> None:
        if file_name == files[midpoint].name:
            raise InterruptedError("stopped for the drill")

    with suppress(InterruptedError):
        loading.backfill(
            store,
            trips,
            files=files,
            files_per_write=midpoint + 1,
            before_commit=fail_at_midpoint,
        )
    loading.backfill(store, trips, files=files)
    return loading.build_backfill_report(store.latest())


def compact_fact_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a fact table partitioned by file into 16 date ranges; report each date's range."""
    store = Store.in_scratch(spark)
    loading.load_files(store, DataFolder(spark, data_dir).trips)
    return compaction.build_range_report(compaction.compact_fact(store, ranges=16))


def refresh_day_zone_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored aggregate after an incremental refresh from the incoming files."""
    data = DataFolder(spark, data_dir)
    store = Store.in_scratch(spark)
    partials.refresh_aggregate(store, data.trips)
    return partials.refresh_aggregate(store, data.incoming_trips).read(AGGREGATE)


def merge_partial_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored, validated per-file partial aggregates into the day-by-zone aggregate."""
    trips = DataFolder(spark, data_dir).trips
    store = Store.in_scratch(spark)
    partials.store_partials(store, trips)
    return partials.combine_partials(store, trips).read(partials.COMBINED_AGGREGATE)


def merge_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming files into a store of deduplicated trips and return per-file counts."""
    data = DataFolder(spark, data_dir)
    store = Store.in_scratch(spark)
    store_distinct_trips(store, data.trips)
    return merge_distinct_trips(store, data.incoming_trips)
