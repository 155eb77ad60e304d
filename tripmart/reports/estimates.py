"""Approximate statistics for very large inputs, using mergeable sketches and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import day_of, month_start
from tripmart.functions.measures import total
from tripmart.model import with_zone_or_unknown
from tripmart.operators.frames import union_all
from tripmart.operators.sampling import stratified_sample
from tripmart.reports.flows import route_counts
from tripmart.sources.schemas import (
    POSITION_COLUMNS,
    ROUTE_COLUMNS,
    TRIP_IDENTITY_COLUMNS,
)
from tripmart.storage.store import Store, Version

# HyperLogLog sketches with 2**14 registers: at most 16 KB and a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
DISTANCE_QUANTILES = {"p50_distance": 0.5, "p90_distance": 0.9, "p99_distance": 0.99}
DESTINATION_SKETCHES = "destination_sketch_day_zone"


def source_profile(trips: DataFrame) -> DataFrame:
    """Count rows and estimate distinct locations, routes and trips, per file and overall.

    The grand total row (null ``source_file``) is computed by merging the per-file sketches.
    """
    has_route = F.isnotnull("pickup_location_id") & F.isnotnull("dropoff_location_id")
    sketch_inputs = {
        "approx_pickup_locations": F.col("pickup_location_id"),
        "approx_routes": F.when(has_route, F.xxhash64(*ROUTE_COLUMNS)),
        "approx_distinct_trips": F.xxhash64(
            *map(F.isnull, TRIP_IDENTITY_COLUMNS), *TRIP_IDENTITY_COLUMNS
        ),
    }
    file_sketches = trips.groupBy("source_file").agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(value, SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    grand_total = file_sketches.agg(
        total("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    estimates = {name: _estimate_cardinality(F.col(name)) for name in sketch_inputs}
    return union_all([file_sketches, grand_total]).withColumns(estimates)


def distance_quantiles(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of trip distance per month and pickup borough."""
    valid_trips = fact.filter(F.isnotnull("pickup_ts") & F.isnotnull("trip_distance"))
    estimates = F.percentile_approx(
        "trip_distance", list(DISTANCE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_zone_or_unknown(valid_trips, zones, "pickup")
        .groupBy(
            month_start("pickup_ts").alias("month_start"),
            F.col("pickup_borough").alias("borough"),
        )
        .agg(
            F.count("*").alias("distance_count"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(DISTANCE_QUANTILES)
            ),
        )
    )


def frequent_routes(trips: DataFrame, one_in: int = 500) -> DataFrame:
    """Return routes that account for at least ``1 / one_in`` of all trips with a non-null route.

    The counts are exact. Route cardinality is low enough that each task's partial aggregate is no
    larger than a heavy-hitter sketch would be.
    """
    routes = route_counts(trips)
    return (
        routes.withColumn("routed_trips", routes.agg(F.sum("trips")).scalar())
        .filter(F.col("trips") * one_in >= F.col("routed_trips"))
        .withColumnRenamed("trips", "approx_trips")
    )


def store_destination_sketches(store: Store, trips: DataFrame) -> Version:
    """Publish the trip count and an HLL sketch of destinations per pickup date and zone."""
    previous = store.latest()
    sketches = (
        trips.filter(F.isnotnull("pickup_ts") & F.isnotnull("pickup_location_id"))
        .groupBy(
            day_of("pickup_ts").alias("pickup_date"),
            F.col("pickup_location_id").alias("pickup_zone_key"),
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.hll_sketch_agg("dropoff_location_id", SKETCH_BITS).alias("destinations"),
        )
    )
    return previous.publish(
        {DESTINATION_SKETCHES: store.stage(DESTINATION_SKETCHES, sketches)}
    )


def destination_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate each zone's distinct destinations per month and overall (null ``month_start``)."""
    periods = F.array(month_start("pickup_date"), F.lit(None))
    return (
        sketches.withColumn("month_start", F.explode(periods))
        .groupBy("pickup_zone_key", "month_start")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            _estimate_cardinality(F.hll_union_agg("destinations")).alias(
                "approx_destinations"
            ),
        )
    )


def sample_by_zone(trips: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Draw a deterministic, weighted stratified sample with at least one trip per pickup zone."""
    projected = trips.select(
        *POSITION_COLUMNS, "pickup_location_id", "pickup_ts", "trip_distance"
    )
    return stratified_sample(
        projected, ["pickup_location_id"], POSITION_COLUMNS, one_in=one_in, seed=seed
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate cardinality using only the HLL sketch's registers.

    An unmerged sketch also holds state that depends on insertion order. Merging it with itself
    discards that state, so the estimate is independent of partitioning.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
