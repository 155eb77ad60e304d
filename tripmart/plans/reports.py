"""Queries for analytical reports and dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.model import (
    Star,
    day_zone_aggregate,
    fact_rows,
    build_aggregate_and_calendar,
)
from tripmart.reports import (
    dashboard,
    estimates,
    flows,
    history,
    locations,
    rollups,
    trends,
    usage,
)
from tripmart.sources.folder import DataFolder
from tripmart.storage.scratch import materialize
from tripmart.storage.store import Store


def top_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest pickup locations with their mean trip distance."""
    return locations.top_locations(DataFolder(spark, data_dir).trips)


def top_locations_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty busiest pickup locations with lookup labels, including unmatched ones."""
    data = DataFolder(spark, data_dir)
    return locations.top_locations_labelled(data.trips, data.zones)


def top_matched_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty busiest pickup zones that are named in the lookup."""
    data = DataFolder(spark, data_dir)
    return locations.top_matched_zones(data.trips, data.zones)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per trip, with pickup and dropoff zone and date attributes."""
    data = DataFolder(spark, data_dir)
    return rollups.denormalize_trips(Star.view(data.trips, data.zones))


def pickup_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and mean distance per pickup borough and month, for known zones and dates."""
    data = DataFolder(spark, data_dir)
    return rollups.borough_month_means(
        fact_rows(data.trips), data.zones, "pickup", "trip_distance", "avg_distance"
    )


def dropoff_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly trips and mean total amount per dropoff borough, for known zones and dates."""
    data = DataFolder(spark, data_dir)
    return rollups.borough_month_means(
        fact_rows(data.trips), data.zones, "dropoff", "total_amount", "avg_total_amount"
    )


def borough_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: count and mean distance of all trips per month and pickup borough."""
    return rollups.borough_month_rollup(_summarized_star(spark, data_dir))


def zone_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip count and mean distance per month and pickup zone name (first twenty rows)."""
    return rollups.zone_month_rollup(_summarized_star(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's total trip count and mean distance."""
    return dashboard.kpis(_dashboard_base(spark, data_dir))


def dashboard_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's trip counts per pickup day."""
    return dashboard.daily_trips(_dashboard_base(spark, data_dir))


def dashboard_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's trip counts per pickup borough."""
    return dashboard.borough_trips(_dashboard_base(spark, data_dir))


def dashboard_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's top twenty pickup zone names by trip count."""
    return dashboard.top_zones(_dashboard_base(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip count and mean distance for every calendar day, with seven-day metrics."""
    aggregate, calendar = build_aggregate_and_calendar(
        fact_rows(DataFolder(spark, data_dir).trips)
    )
    return trends.daily_trend(aggregate, materialize(calendar))


def borough_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's share of monthly trips and its month-over-month change."""
    data = DataFolder(spark, data_dir)
    return trends.borough_month_change(
        day_zone_aggregate(fact_rows(data.trips)), data.zones
    )


def top_zones_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's twenty busiest pickup zones with their previous month's rank."""
    data = DataFolder(spark, data_dir)
    return trends.top_zones_per_month(
        day_zone_aggregate(fact_rows(data.trips)), data.zones
    )


def unusual_zone_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in a zone's daily pickups versus the same weekday in recent weeks."""
    return trends.unusual_zone_days(
        day_zone_aggregate(fact_rows(DataFolder(spark, data_dir).trips))
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand per service zone, weekday and hour."""
    data = DataFolder(spark, data_dir)
    return usage.weekday_hour_profile(data.trips, data.zones)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, revenue, reversals and tips per month and payment type."""
    return usage.payment_mix(DataFolder(spark, data_dir).trips)


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day."""
    return usage.trips_in_progress(DataFolder(spark, data_dir).trips)


def measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all four measures at every level of the time and location hierarchies."""
    data = DataFolder(spark, data_dir)
    return rollups.measures_cube(data.trips, data.zones)


def borough_month_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month and borough, using the lookup version as of each pickup."""
    data = DataFolder(spark, data_dir)
    return history.borough_month_as_of(data.trips, data.zone_downloads)


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report origin-destination flows for every pair of pickup and dropoff boroughs."""
    data = DataFolder(spark, data_dir)
    return flows.borough_flows(fact_rows(data.trips), data.zones)


def zone_day_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pickup and dropoff counts per zone and day."""
    return flows.zone_day_balance(DataFolder(spark, data_dir).trips)


def route_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for the typical duration and distance of each route."""
    return flows.route_statistics(DataFolder(spark, data_dir).trips)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by their long-run visit probability in a random walk over passenger flows."""
    return flows.zone_flow_rank(DataFolder(spark, data_dir).trips)


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times between zones, including pairs connected only by multi-hop paths."""
    return flows.zone_travel_times(DataFolder(spark, data_dir).trips)


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of locations, routes and trips per file and overall."""
    return estimates.source_profile(DataFolder(spark, data_dir).trips)


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance quantiles per month and pickup borough."""
    data = DataFolder(spark, data_dir)
    return estimates.distance_quantiles(fact_rows(data.trips), data.zones)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of all trips."""
    return estimates.frequent_routes(DataFolder(spark, data_dir).trips)


def approx_destination_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct destination counts per zone and period from stored daily sketches."""
    trips = DataFolder(spark, data_dir).trips
    version = estimates.store_destination_sketches(Store.in_scratch(spark), trips)
    return estimates.destination_rollup(version.read(estimates.DESTINATION_SKETCHES))


def sample_trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted 1% sample, stratified to cover every pickup zone."""
    return estimates.sample_by_zone(DataFolder(spark, data_dir).trips)


def _summarized_star(spark: SparkSession, data_dir: str) -> Star:
    data = DataFolder(spark, data_dir)
    return Star.summarized(data.trips, data.zones)


def _dashboard_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.labelled_day_zones(_summarized_star(spark, data_dir))
