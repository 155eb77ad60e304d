"""Monthly and geographic rollups over the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import month_start
from tripmart.functions.measures import exact_sum, rounded_mean
from tripmart.model import ROLES, Star, rolled_up_totals, with_zone
from tripmart.sources.schemas import MEASURES, POSITION_COLUMNS, ZONE_LABELS

# Placeholder for a null borough or zone name in the monthly reports (Danish for "unknown").
MISSING_LABEL = "Ukendt"

TIME_LEVELS = {"month": ("year", "month"), "year": ("year",), "all": ()}
PLACE_LEVELS = {"zone": ("borough", "zone"), "borough": ("borough",), "all": ()}
CUBE_AMOUNTS = {
    "distance_sum": "trip_distance",
    "fare_sum": "fare_amount",
    "total_sum": "total_amount",
}


def monthly_totals(
    star: Star, daily_zone_totals: DataFrame, label_col: str
) -> DataFrame:
    """Roll up daily zone totals by year, month and pickup label without dropping any trips.

    ``avg_distance`` weights every trip equally; it is not a mean of daily means.
    """
    return (
        star.resolve(daily_zone_totals, "pickup")
        .groupBy(
            F.col("pickup_year").alias("year"),
            F.col("pickup_month").alias("month"),
            label_col,
        )
        .agg(
            *rolled_up_totals(),
            rounded_mean("distance_sum", "distance_count").alias("avg_distance"),
        )
    )


def borough_month_rollup(star: Star, null_label: str = MISSING_LABEL) -> DataFrame:
    """Return monthly trip count and mean distance per pickup borough, busiest first each month."""
    return _monthly_report(star, "pickup_borough", null_label, None)


def zone_month_rollup(
    star: Star, limit: int | None = 20, null_label: str = MISSING_LABEL
) -> DataFrame:
    """Return the monthly rollup per pickup zone name. ``limit`` caps total rows, not each month."""
    return _monthly_report(star, "pickup_zone", null_label, limit)


def borough_month_means(
    fact: DataFrame, zones: DataFrame, role: str, measure: str, output_col: str
) -> DataFrame:
    """Aggregate the fact table to trip count and mean ``measure`` by a role's borough and month.

    Unlike the rollups, this counts only trips with a timestamp and a known zone for that role.
    """
    monthly_zone_totals = (
        fact.filter(F.isnotnull(f"{role}_ts"))
        .groupBy(month_start(f"{role}_ts").alias("month_start"), f"{role}_zone_key")
        .agg(
            F.count("*").alias("trips"),
            exact_sum(measure).alias("sum"),
            F.count(measure).alias("values"),
        )
    )
    return (
        _with_year_and_month(with_zone(monthly_zone_totals, zones, role, "inner"))
        .groupBy(f"{role}_borough", "year", "month")
        .agg(
            F.sum("trips").alias("trip_count"),
            rounded_mean("sum", "values").alias(output_col),
        )
        .orderBy(*_report_order(f"{role}_borough"))
    )


def monthly_reports(star: Star) -> dict[str, DataFrame]:
    """Return reports by name: both rollups, plus both fact reports if the fact table exists."""
    mean_cols_by_role = {
        "pickup": ("trip_distance", "avg_distance"),
        "dropoff": ("total_amount", "avg_total_amount"),
    }
    fact_reports = {
        f"{role}_borough": borough_month_means(star.fact, star.zones, role, *mean_cols)
        for role, mean_cols in mean_cols_by_role.items()
        if star.fact is not None
    }
    return fact_reports | {
        "borough_rollup": borough_month_rollup(star),
        "zone_rollup": zone_month_rollup(star),
    }


def denormalize_trips(star: Star) -> DataFrame:
    """Join the date and zone dimensions for pickup and dropoff, keeping one row for every trip."""
    id_cols = [
        name for name in ("trip_key", *POSITION_COLUMNS) if name in star.fact.columns
    ]
    return star.resolve(star.resolve(star.fact, "pickup"), "dropoff").select(
        *id_cols,
        *(f"{role}_{label}" for role in ROLES for label in ZONE_LABELS),
        *(f"{role}_{part}" for role in ROLES for part in ("date", "weekday")),
        *MEASURES,
    )


def measures_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate all four measures at every time and location level for drill-down.

    The nine grouping sets are computed from monthly zone totals rather than individual trips.
    """
    monthly_zone_totals = trips.groupBy(
        month_start("pickup_ts").alias("month_start"),
        F.col("pickup_location_id").alias("zone_key"),
    ).agg(
        F.count("*").alias("trip_count"),
        F.sum("passenger_count").alias("passengers"),
        *(exact_sum(measure).alias(name) for name, measure in CUBE_AMOUNTS.items()),
    )
    keys = [*TIME_LEVELS["month"], *PLACE_LEVELS["zone"]]
    grouping_sets = [
        [*time, *place]
        for time in TIME_LEVELS.values()
        for place in PLACE_LEVELS.values()
    ]
    return (
        _with_year_and_month(monthly_zone_totals.join(zones, "zone_key", "left"))
        .groupingSets(grouping_sets, *keys)
        .agg(
            _rollup_level("month", "year").alias("time_level"),
            _rollup_level("zone", "borough").alias("place_level"),
            F.sum("trip_count").alias("trip_count"),
            F.sum("passengers").alias("passengers"),
            *(exact_sum(name).alias(name) for name in CUBE_AMOUNTS),
        )
        .select(
            "time_level",
            "place_level",
            *keys,
            "trip_count",
            "passengers",
            *CUBE_AMOUNTS,
        )
    )


def _monthly_report(
    star: Star, label_col: str, null_label: str, limit: int | None
) -> DataFrame:
    """Build a sorted monthly report, filling null labels last so they never merge with real ones."""
    report = monthly_totals(star, star.aggregate, label_col).orderBy(
        *_report_order(label_col)
    )
    if limit is not None:
        report = report.limit(limit)
    labelled = report.fillna(null_label, label_col)
    return labelled.select("year", "month", label_col, "trip_count", "avg_distance")


def _with_year_and_month(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"year": F.year("month_start"), "month": F.month("month_start")}
    )


def _report_order(label_col: str) -> list[Column]:
    ascending = F.asc_nulls_last
    return [
        ascending("year"),
        ascending("month"),
        F.desc("trip_count"),
        ascending(label_col),
    ]


def _rollup_level(fine_col: str, coarse_col: str) -> Column:
    level = F.when(F.grouping(fine_col) == 0, fine_col).when(
        F.grouping(coarse_col) == 0, coarse_col
    )
    return level.otherwise("all")
