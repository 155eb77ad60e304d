"""Top pickup locations by trip count, computed directly from raw trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import rounded_mean
from tripmart.operators.frames import top_k


def top_locations(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` pickup IDs with their mean distance. Null IDs form their own group."""
    has_distance = F.isnotnull("trip_distance").cast("long")
    locations = trips.groupBy("pickup_location_id").agg(
        F.count("*").alias("trip_count"),
        rounded_mean("trip_distance", has_distance).alias("avg_distance"),
    )
    return top_k(locations, k, "trip_count", ["pickup_location_id"])


def top_locations_labelled(
    trips: DataFrame, zones: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` pickup IDs with zone labels, keeping IDs missing from the lookup."""
    return _top_pickup_groups(
        trips, zones, "left", ["pickup_location_id", "borough", "zone"], k
    )


def top_matched_zones(trips: DataFrame, zones: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` (borough, zone) pairs, counting only trips that match the lookup."""
    return _top_pickup_groups(trips, zones, "inner", ["borough", "zone"], k)


def _top_pickup_groups(
    trips: DataFrame, zones: DataFrame, how: str, keys: list[str], k: int
) -> DataFrame:
    trip_counts = (
        trips.groupBy("pickup_location_id")
        .count()
        .join(
            zones.withColumnRenamed("zone_key", "pickup_location_id"),
            "pickup_location_id",
            how,
        )
        .groupBy(*keys)
        .agg(F.sum("count").alias("trip_count"))
    )
    return top_k(trip_counts, k, "trip_count", keys)
