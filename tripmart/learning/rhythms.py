"""Cluster zones by their hourly demand profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import total
from tripmart.operators.clustering import k_means
from tripmart.storage.scratch import materialize


def build_hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Build a ``profile`` of 24 hourly trip shares per pickup zone with at least ``min_trips``."""
    trip_count = F.sum("count")
    hourly_shares = (
        total(F.when(F.col("hour") == hour, F.col("count"))) / trip_count
        for hour in range(24)
    )
    return (
        trips.filter(F.isnotnull("pickup_ts") & F.isnotnull("pickup_location_id"))
        .groupBy(
            F.col("pickup_location_id").alias("zone_key"),
            F.hour("pickup_ts").alias("hour"),
        )
        .count()
        .groupBy("zone_key")
        .agg(trip_count.alias("trip_count"), F.array(*hourly_shares).alias("profile"))
        .filter(F.col("trip_count") >= min_trips)
    )


def cluster_zones(trips: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster zones by their hourly profile. Each cluster's id is its lowest zone key."""
    zones = k_means(materialize(build_hourly_profiles(trips)), "profile", num_clusters)
    cluster_ids = zones.groupBy("cluster").agg(F.min("zone_key").alias("cluster_id"))
    peak_hour = (F.array_position("profile", F.array_max("profile")) - 1).cast("int")
    return zones.join(cluster_ids, "cluster").select(
        "zone_key",
        "trip_count",
        peak_hour.alias("peak_hour"),
        "cluster_id",
        "centre_distance",
    )
