"""Queries that check the star schema and reconcile its layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import model
from tripmart.functions.clock import date_from_key
from tripmart.operators.frames import union_with_label
from tripmart.quality import checks, lookups, reconcile
from tripmart.sources.folder import DataFolder
from tripmart.sources.schemas import MEASURES
from tripmart.storage.scratch import materialize


def check_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness in the zone dimension, fact table, latest lookup and event feed."""
    data = DataFolder(spark, data_dir)
    key_specs = {
        model.DIM_ZONE: (model.dim_zone(data.zones), "zone_key"),
        model.FACT: (model.fact_trip(data.trips), "trip_key"),
        "latest_lookup": (lookups.latest_download(data.zone_downloads), "zone_key"),
        "trip_events": (data.trip_events, "event_id"),
    }
    return union_with_label(
        "table_name",
        {name: checks.key_uniqueness(*spec) for name, spec in key_specs.items()},
    )


def check_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date dimension's size, date range and coverage of loaded and incoming trips."""
    data = DataFolder(spark, data_dir)
    calendar = model.dim_date(data.trips)
    tables = {"trips": data.trips, "incoming_trips": data.incoming_trips}
    coverage = {
        name: checks.calendar_coverage(calendar, df) for name, df in tables.items()
    }
    return union_with_label("checked_table", coverage)


def check_row_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and fact row counts per file to find missing or stale months."""
    data = DataFolder(spark, data_dir)
    raw_trips = model.apply_incoming_files(data.trips, data.incoming_trips)
    return reconcile.row_parity(raw_trips, model.fact_rows(data.trips))


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan trips for the raw pickup zone and the fact table's four foreign keys."""
    data = DataFolder(spark, data_dir)
    fk_columns = [
        f"{role}_{kind}_key" for role in model.ROLES for kind in ("zone", "date")
    ]
    fact = model.fact_rows(data.trips, key=["pickup_location_id"])
    fk_counts = materialize(
        checks.key_counts(fact, ["pickup_location_id", *fk_columns])
    )
    date_keys = fk_counts.filter(F.col("column").isin(*model.DATE_KEYS))
    calendar = model.dim_date(date_keys, [date_from_key(F.col("key").cast("int"))])
    raw_fks = {
        "raw_pickup_zone": checks.ForeignKey(
            "pickup_location_id", data.zones, "zone_key"
        )
    }
    return checks.orphan_counts(
        fk_counts, raw_fks | checks.star_foreign_keys(data.zones, calendar)
    )


def check_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for fan-out when joining trips to the current lookup and to each download."""
    data = DataFolder(spark, data_dir)
    return lookups.join_fanout(
        model.fact_rows(data.trips), data.zones, data.zone_downloads
    )


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate grain keys in a rebuilt aggregate and in one appended to file by file."""
    fact = model.fact_rows(DataFolder(spark, data_dir).trips)
    aggregates = {
        "rebuilt": model.day_zone_aggregate(fact),
        "appended": model.day_zone_aggregate(fact, "source_file"),
    }
    return union_with_label(
        "aggregate_kind",
        {kind: checks.grain_counts(df, model.GRAIN) for kind, df in aggregates.items()},
    )


def check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile aggregate and fact totals, before and after loading new files into the fact."""
    data = DataFolder(spark, data_dir)
    aggregate = model.day_zone_aggregate(model.fact_rows(data.trips))
    return union_with_label(
        "fact_state",
        {
            state: reconcile.reconcile_totals(model.fact_rows(trips), aggregate)
            for state, trips in _fact_snapshots(data).items()
        },
    )


def check_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals per month and pickup borough to find mismatches that grand totals hide."""
    data = DataFolder(spark, data_dir)
    aggregate = model.day_zone_aggregate(model.fact_rows(data.trips))
    results_by_state = {
        state: reconcile.reconcile_groups(model.fact_rows(trips), aggregate, data.zones)
        for state, trips in _fact_snapshots(data).items()
    }
    sort_order = map(F.asc_nulls_last, ("fact_state", *reconcile.MONTH_AND_BOROUGH))
    return union_with_label("fact_state", results_by_state).orderBy(*sort_order)


def check_null_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and zeros separately for each measure in the fact table."""
    return checks.null_zero_counts(
        model.fact_rows(DataFolder(spark, data_dir).trips), MEASURES
    )


def reconcile_stream_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the trips missing from the event feed and those missing from the files."""
    data = DataFolder(spark, data_dir)
    return reconcile.reconcile_feed(data.trip_events, data.trips)


def _fact_snapshots(data: DataFolder) -> dict[str, DataFrame]:
    return {
        "as_built": data.trips,
        "after_load": model.apply_incoming_files(data.trips, data.incoming_trips),
    }
