"""Origin-destination reports: borough flows, net inflow per zone and route graph analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import day_of, seconds_between
from tripmart.functions.measures import exact_sum, pooled_mean, total
from tripmart.model import ROLES, trip_totals, with_zone_or_unknown
from tripmart.operators.frames import union_all
from tripmart.operators.graphs import page_rank, shortest_paths
from tripmart.operators.quantiles import exact_quantiles
from tripmart.sources.schemas import ROUTE_COLUMNS
from tripmart.storage.scratch import materialize

MIN_TRIP_SECONDS = 60
MIN_TRIPS_PER_LEG = 3


def borough_flows(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, mean distance and revenue per pickup and dropoff borough pair."""
    routes = fact.groupBy("pickup_zone_key", "dropoff_zone_key").agg(
        *trip_totals(), exact_sum("total_amount").alias("total_sum")
    )
    for role in ROLES:
        routes = with_zone_or_unknown(routes, zones, role)
    trip_count = F.sum("trip_count")
    return routes.groupBy("pickup_borough", "dropoff_borough").agg(
        trip_count.alias("trip_count"),
        (
            trip_count / F.sum(trip_count).over(Window.partitionBy("pickup_borough"))
        ).alias("origin_share"),
        pooled_mean("distance_sum", "distance_count").alias("avg_distance"),
        exact_sum("total_sum").alias("total_sum"),
    )


def zone_day_balance(trips: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per zone and day, with daily and cumulative net inflow."""
    endpoints = (
        F.struct(
            F.col(f"{role}_location_id").alias("zone_key"),
            day_of(f"{role}_ts").alias("date_day"),
            F.lit(role == "pickup").alias("is_pickup"),
        )
        for role in ROLES
    )
    cumulative_window = Window.partitionBy("zone_key").orderBy("date_day")
    return (
        trips.select(F.inline(F.array(*endpoints)))
        .dropna()
        .groupBy("zone_key", "date_day")
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
        .withColumn("running_net", F.sum("net_inflow").over(cumulative_window))
    )


def route_counts(trips: DataFrame) -> DataFrame:
    """Count trips per route, an ordered pair of non-null pickup and dropoff zone IDs."""
    return (
        _drop_null_routes(trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.count("*").alias("trips"))
    )


def route_statistics(trips: DataFrame) -> DataFrame:
    """Compute each route's exact duration and distance quantiles, which are robust to outliers."""
    trip_durations = (
        _drop_null_routes(trips)
        .filter(F.col("dropoff_ts") > F.col("pickup_ts"))
        .withColumn("seconds", seconds_between("pickup_ts", "dropoff_ts"))
    )
    quantiles = {
        "median_seconds": ("seconds", 0.5),
        "p90_seconds": ("seconds", 0.9),
        "median_distance": ("trip_distance", 0.5),
    }
    rank_window = Window.partitionBy("pickup_location_id").orderBy(
        F.desc("seconds_count"), "dropoff_location_id"
    )
    return exact_quantiles(trip_durations, ROUTE_COLUMNS, quantiles).select(
        *ROUTE_COLUMNS,
        F.col("seconds_count").alias("trip_count"),
        F.row_number().over(rank_window).alias("destination_rank"),
        *quantiles,
    )


def zone_flow_rank(trips: DataFrame) -> DataFrame:
    """Score zones with PageRank over the route graph, weighting edges by trip count."""
    edges = materialize(route_counts(trips).toDF("source", "target", "weight"))
    traffic = union_all(
        edges.select(F.col(endpoint).alias("zone_key"), F.col("weight").alias(name))
        for endpoint, name in {"source": "trips_out", "target": "trips_in"}.items()
    )
    return (
        traffic.groupBy("zone_key")
        .agg(total("trips_out").alias("trips_out"), total("trips_in").alias("trips_in"))
        .join(page_rank(edges).toDF("zone_key", "flow_score"), "zone_key")
    )


def zone_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the shortest-path travel time from each zone to every reachable zone.

    Edges (legs) are routes with at least ``MIN_TRIPS_PER_LEG`` trips, weighted by median duration.
    """
    trip_durations = trips.select(
        F.col("pickup_location_id").alias("source"),
        F.col("dropoff_location_id").alias("target"),
        (F.col("dropoff_ts") - F.col("pickup_ts"))
        .cast("long")
        .cast("double")
        .alias("seconds"),
    ).filter(
        (F.col("source") != F.col("target")) & (F.col("seconds") >= MIN_TRIP_SECONDS)
    )
    edges = materialize(
        exact_quantiles(
            trip_durations, ["source", "target"], {"median": ("seconds", 0.5)}
        )
        .filter(F.col("seconds_count") >= MIN_TRIPS_PER_LEG)
        .select("source", "target", F.col("median").cast("long").alias("cost"))
    )
    return (
        shortest_paths(edges)
        .toDF("from_zone", "to_zone", "best_seconds", "legs")
        .join(
            edges.toDF("from_zone", "to_zone", "direct_seconds"),
            ["from_zone", "to_zone"],
            "left",
        )
    )


def _drop_null_routes(trips: DataFrame) -> DataFrame:
    return trips.filter(
        F.isnotnull("pickup_location_id") & F.isnotnull("dropoff_location_id")
    )
