"""Access a data folder that stores each raw table as ``<name>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.raw import (
    conform_trips,
    conform_zones,
    read_source,
    read_trips,
    read_zones,
)


class DataFolder:
    """The raw tables in a data folder, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.root}/{table}.parquet"

    def raw(self, table: str) -> DataFrame:
        """Read a table with its original column names and types."""
        return read_source(self.spark, self.path(table))

    @cached_property
    def trips(self) -> DataFrame:
        """Trips from the monthly files that are already loaded."""
        return read_trips(self.spark, [self.path("trips")])

    @cached_property
    def incoming_trips(self) -> DataFrame:
        """Trips from newly delivered files."""
        return read_trips(self.spark, [self.path("incoming_trips")])

    @cached_property
    def trip_events(self) -> DataFrame:
        """All events from the live feed, including redeliveries."""
        return conform_trips(self.raw("trip_events"))

    @cached_property
    def zones(self) -> DataFrame:
        """The current zone lookup."""
        return read_zones(self.spark, self.path("zones"))

    @cached_property
    def zone_downloads(self) -> DataFrame:
        """Later full snapshots of the zone lookup, identified by ``downloaded_at``."""
        return conform_zones(self.raw("zone_downloads"))
