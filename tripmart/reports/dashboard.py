"""Dashboard datasets for two KPIs and three charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import pooled_mean, total
from tripmart.model import UNKNOWN, Star
from tripmart.operators.frames import top_k
from tripmart.storage.store import Store, Version

BASE_TABLE = "labelled_day_zones"


def labelled_day_zones(star: Star) -> DataFrame:
    """Build the dashboard's base table: the aggregate enriched with date, borough and zone name.

    Null labels are filled with ``Unknown``, so they are grouped with any real label of that name.
    """
    return (
        star.resolve(star.aggregate, "pickup")
        .select(
            "pickup_date",
            F.col("pickup_borough").alias("borough"),
            "pickup_zone",
            "trip_count",
            "distance_sum",
            "distance_count",
        )
        .fillna(UNKNOWN, ["borough", "pickup_zone"])
    )


def kpis(base: DataFrame) -> DataFrame:
    """Return a single row with the total trip count and mean distance."""
    return base.agg(
        total("trip_count").alias("total_trips"),
        pooled_mean("distance_sum", "distance_count").alias("avg_distance"),
    )


def daily_trips(base: DataFrame) -> DataFrame:
    """Count trips per pickup date, in date order. Null dates cannot be plotted and are dropped."""
    return _count_trips_by(base.dropna(subset="pickup_date"), "pickup_date").orderBy(
        "pickup_date"
    )


def borough_trips(base: DataFrame) -> DataFrame:
    """Count trips per pickup borough, sorted by descending trip count."""
    return _count_trips_by(base, "borough").orderBy(F.desc("trip_count"), "borough")


def top_zones(base: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` pickup zones by trip count, grouped by name even across boroughs."""
    return top_k(_count_trips_by(base, "pickup_zone"), k, "trip_count", ["pickup_zone"])


DATASETS = {
    "kpis": kpis,
    "daily_trips": daily_trips,
    "borough_trips": borough_trips,
    "top_zones": top_zones,
}


def refresh(build: Version, store: Store) -> Version:
    """Publish the base table and all ``DATASETS`` for a warehouse build as a single version."""
    previous = store.latest()
    staged_base = store.stage(BASE_TABLE, labelled_day_zones(Star.published(build)))
    base = staged_base.read()
    datasets = {
        name: store.stage(name, transform(base)) for name, transform in DATASETS.items()
    }
    return previous.publish(
        {BASE_TABLE: staged_base, **datasets}, {"warehouse_version": build.number}
    )


def _count_trips_by(base: DataFrame, key: str) -> DataFrame:
    return base.groupBy(key).agg(F.sum("trip_count").alias("trip_count"))
