"""Trip features that the models use as grouping keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import month_start, seconds_between
from tripmart.sources.schemas import ROUTE_COLUMNS

BANDS_PER_DOUBLING = 6
SATURDAY = 5
# Undirected route key. Pooling both directions doubles the training data for each distance.
ZONE_PAIR_COLUMNS = ("lower_zone", "higher_zone")


def with_features(trips: DataFrame) -> DataFrame:
    """Add duration, pickup time and zone pair features, plus distance and duration bands."""
    has_both_zones = F.isnotnull("pickup_location_id") & F.isnotnull(
        "dropoff_location_id"
    )
    return trips.withColumn(
        "seconds", seconds_between("pickup_ts", "dropoff_ts")
    ).withColumns(
        {
            "minutes": F.col("seconds") / 60,
            "month_start": month_start("pickup_ts"),
            "pickup_hour": F.hour("pickup_ts"),
            "on_weekend": F.weekday("pickup_ts") >= SATURDAY,
            "lower_zone": F.when(has_both_zones, F.least(*ROUTE_COLUMNS)),
            "higher_zone": F.greatest(*ROUTE_COLUMNS),
            "distance_band": log_band("trip_distance"),
            "duration_band": log_band("seconds"),
        }
    )


def log_band(measure: Column | str) -> Column:
    """Bucket a measure into logarithmic bands about 12% wide; null for non-positive values."""
    return F.floor(F.log2(measure) * BANDS_PER_DOUBLING)
