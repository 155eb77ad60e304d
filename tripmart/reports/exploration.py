"""Explore raw trip and zone lookup files without building a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.frames import union_all
from tripmart.quality import profile
from tripmart.reports import locations
from tripmart.sources.raw import (
    base_name,
    conform_trips,
    conform_zones,
    read_by_schema,
    read_source,
)
from tripmart.sources.schemas import TRIP_IDENTITY_COLUMNS


def explore(
    spark: SparkSession, trips_path: str, zones_path: str
) -> dict[str, DataFrame]:
    """Return exploratory reports on the raw trips and zones, keyed by title. Nothing is written.

    Each distinct trip file schema is described separately and labelled with its first file.
    """
    scans = read_by_schema(spark, [trips_path])
    raw_zones = read_source(spark, zones_path)
    conformed = (conform_trips(raw, file) for file, raw in scans.items())
    trips = union_all(df.select(*TRIP_IDENTITY_COLUMNS) for df in conformed)
    zones = conform_zones(raw_zones, zones_path)
    schema_groups = {
        f"trips like {base_name(file)}" if len(scans) > 1 else "trips": raw
        for file, raw in scans.items()
    }
    return {
        "overview": profile.source_overview(trips, zones),
        "columns": profile.describe_schemas({**schema_groups, "zones": raw_zones}),
        **{
            f"first {label}": profile.preview(raw)
            for label, raw in schema_groups.items()
        },
        "first zones": profile.preview(raw_zones),
        "busiest locations": locations.top_locations(trips),
        "busiest locations, labelled": locations.top_locations_labelled(trips, zones),
        "busiest matched zones": locations.top_matched_zones(trips, zones),
    }
