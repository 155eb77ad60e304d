"""Queries that build and publish the warehouse, and scenarios that verify its guarantees."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import model
from tripmart.errors import StepFailedError
from tripmart.operators.frames import union_with_label
from tripmart.quality.lookups import latest_download
from tripmart.reports import dashboard
from tripmart.sources.folder import DataFolder
from tripmart.storage.store import Store, Version
from tripmart.warehouse import (
    analysis,
    audit,
    loading,
    lookups,
    rebuild,
    recovery,
    tables,
)
from tripmart.warehouse.facts import BUNDLED_FILES, get_raw_files

log = logging.getLogger(__name__)


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish all four tables, and return the control totals for each."""
    return rebuild.get_control_totals(_run_initial_build(DataFolder(spark, data_dir)))


def rebuild_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published row counts after a build, a rebuild that fails midway, and its retry."""
    data = DataFolder(spark, data_dir)
    store = _run_initial_build(data).store
    counts_by_run = {1: _count_published_rows(store)}

    def fail_before_aggregate(step: str) -> None:
        if step == model.AGGREGATE:
            raise InterruptedError("stopped for the drill")

    updated_trips = model.apply_incoming_files(data.trips, data.incoming_trips)
    try:
        rebuild.rebuild(store, updated_trips, data.zones, on_step=fail_before_aggregate)
    except StepFailedError as exc:
        if not isinstance(exc.__cause__, InterruptedError):
            raise
        log.warning("%s", exc)
    counts_by_run[2] = _count_published_rows(store)

    rebuild.rebuild(store, updated_trips, data.zones)
    counts_by_run[3] = _count_published_rows(store)
    return union_with_label("run_no", counts_by_run)


def rebuild_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build twice into the same store and compare the stored rows to verify idempotency."""
    data = DataFolder(spark, data_dir)
    first_build = _run_initial_build(data)
    rebuild.rebuild(
        first_build.store, data.trips, data.zones, files=get_raw_files(first_build)
    )
    return rebuild.compare_builds(first_build, first_build.store.latest())


def recover_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost warehouse with the latest lookup and compare its report to the baseline."""
    data = DataFolder(spark, data_dir)
    baseline_store = Store.in_scratch(spark)
    recovery.save_baseline(_run_initial_build(data), baseline_store)
    zones = latest_download(data.zone_downloads)
    target = Store.in_scratch(spark)
    return recovery.recover(
        target, data.trips, zones, baseline_store, allow_empty=True
    ).report


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every warehouse audit rule against the tables of a published build."""
    data = DataFolder(spark, data_dir)
    return audit.audit_star_schema(
        model.Star.published(_run_initial_build(data)), data.trips
    ).report()


def check_and_report_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a published warehouse against its raw trips, and union its four reports."""
    data = DataFolder(spark, data_dir)
    result = analysis.analyse_warehouse(
        spark, _run_initial_build(data).store.root, [data.path("trips")]
    )
    common_columns = ["year", "month", "trip_count"]
    reports = {}
    for name, report in result.reports.items():
        label, mean = (
            F.col(column) for column in report.columns if column not in common_columns
        )
        reports[name] = report.select(
            "year",
            "month",
            label.alias("label"),
            "trip_count",
            mean.alias("mean_value"),
        )
    return union_with_label("report", reports)


def extend_rebuilt_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new months into a rebuilt warehouse and report the changes per table."""
    data = DataFolder(spark, data_dir)
    baseline = _run_initial_build(data)
    new_trips = data.incoming_trips.filter(
        ~F.col("source_file").isin(baseline.notes[BUNDLED_FILES])
    )
    return rebuild.build_growth_report(
        baseline, loading.load_files(baseline.store, new_trips)
    )


def build_dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the zone dimension from CSV text, using strict parsing."""
    lines = DataFolder(spark, data_dir).raw("zone_csv_lines")
    return tables.replace_dim_zone(Store.in_scratch(spark), lines).read(model.DIM_ZONE)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a contiguous date dimension covering every pickup and dropoff date."""
    trips = DataFolder(spark, data_dir).trips
    return tables.replace_dim_date(Store.in_scratch(spark), trips).read(model.DIM_DATE)


def build_fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the fact table: one row per raw trip, with surrogate keys starting at 1."""
    data = DataFolder(spark, data_dir)
    version = tables.replace_fact(Store.in_scratch(spark), data.trips, data.zones)
    return version.read(model.FACT).drop("source_file")


def build_day_zone_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store trip totals per pickup date and pickup zone."""
    fact = model.fact_rows(DataFolder(spark, data_dir).trips)
    return tables.replace_aggregate(Store.in_scratch(spark), fact).read(model.AGGREGATE)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard datasets from a published warehouse and return their base table."""
    build = _run_initial_build(DataFolder(spark, data_dir))
    return dashboard.refresh(build, Store.in_scratch(spark)).read(dashboard.BASE_TABLE)


def upsert_dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone dimension after upserting the earlier downloads and then the latest."""
    downloads = DataFolder(spark, data_dir).zone_downloads
    store = Store.in_scratch(spark)
    latest_zones = latest_download(downloads)
    lookups.upsert_zones(
        store, downloads.join(latest_zones, "downloaded_at", "left_anti")
    )
    return lookups.upsert_zones(store, latest_zones).read(model.DIM_ZONE)


def publish_checked_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each lookup download in order; report which were published and which was live."""
    data = DataFolder(spark, data_dir)
    return lookups.validate_and_publish_zones(
        Store.in_scratch(spark), data.trips, data.zone_downloads
    )


def _run_initial_build(data: DataFolder) -> Version:
    warehouse_root = Store.in_scratch(data.spark).root
    return rebuild.rebuild_from_files(
        data.spark,
        [data.path("trips")],
        data.path("zones"),
        warehouse_root,
        allow_empty=True,
    )


def _count_published_rows(store: Store) -> DataFrame:
    version = store.latest()
    counts = {
        name: version.read(name).agg(F.count("*").alias("row_count"))
        for name in model.TABLES
    }
    return union_with_label("table_name", counts)
