"""Queries that profile and validate raw sources and incoming files before they are used."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.quality import deliveries, lookups, profile, trips
from tripmart.sources.folder import DataFolder
from tripmart.sources.validation import validate_listed_files


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each expected raw file exists, is not zero bytes and has at least one row."""
    data = DataFolder(spark, data_dir)
    return validate_listed_files(
        data.raw("source_files"), data.trips, data.incoming_trips, data.zones
    )


def explore_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, date range and zone lookup coverage of the raw trips."""
    data = DataFolder(spark, data_dir)
    return profile.source_overview(data.trips, data.zones)


def describe_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column names and data types of the raw trips and the zone lookup."""
    data = DataFolder(spark, data_dir)
    return profile.describe_schemas(
        {name: data.raw(name) for name in ("trips", "zones")}
    )


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw trips, selected deterministically."""
    return profile.preview(DataFolder(spark, data_dir).raw("trips"))


def profile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's null count, range and mean per file to help spot anomalous months."""
    return profile.measure_profile(_loaded_and_incoming_trips(spark, data_dir))


def validate_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each incoming file for a name/content mismatch, missing columns and file overlap."""
    data = DataFolder(spark, data_dir)
    return deliveries.validate_incoming_files(
        data.incoming_trips, data.trips, data.raw("source_files")
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List added, missing or retyped columns in incoming files versus the latest loaded month."""
    return deliveries.schema_drift(DataFolder(spark, data_dir).raw("source_files"))


def file_month_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pickup months that each file actually contains."""
    return deliveries.months_in_files(_loaded_and_incoming_trips(spark, data_dir))


def file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of files with overlapping trips that would be double-counted."""
    return deliveries.file_overlap(_loaded_and_incoming_trips(spark, data_dir))


def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's content checksum and report whether a redelivery changed it."""
    return deliveries.file_checksums(_loaded_and_incoming_trips(spark, data_dir))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips removed or added by a redelivered file."""
    data = DataFolder(spark, data_dir)
    return deliveries.redelivery_diff(data.trips, data.incoming_trips)


def zone_lookup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes between consecutive lookup downloads and the trips they affect."""
    data = DataFolder(spark, data_dir)
    return lookups.lookup_changes(data.zone_downloads, data.trips)


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone IDs that are referenced by trips but missing from the lookup."""
    data = DataFolder(spark, data_dir)
    return lookups.unmatched_zone_ids(data.trips, data.zones, data.zone_downloads)


def stable_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a position-based and a content-based key per trip, both stable across reloads."""
    return trips.stable_keys(DataFolder(spark, data_dir).trips)


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips within or across files."""
    return trips.duplicate_trips(DataFolder(spark, data_dir).trips)


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate records caused by resending the same trip with clock drift."""
    return trips.near_duplicate_groups(DataFolder(spark, data_dir).trips)


def suspect_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trips with unusual times, zones, distances or amounts, listing every reason."""
    data = DataFolder(spark, data_dir)
    return trips.suspect_trips(data.trips, data.zones)


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of duplicates, reversals and implausible trips on monthly metrics."""
    return trips.cleaning_impact(DataFolder(spark, data_dir).trips)


def _loaded_and_incoming_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return deliveries.union_with_folder(data.trips, data.incoming_trips)
