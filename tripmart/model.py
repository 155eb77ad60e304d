"""The star schema: two dimensions, the trip fact table and the day-by-zone aggregate.

No cleansing is applied on load. Duplicate trips, nulls and unknown zones are preserved so that
every layer reconciles with the raw files and the data quality checks can report them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName
from tripmart.functions.clock import date_key, day_of, date_from_key, weekday_name
from tripmart.functions.measures import exact_sum, total
from tripmart.operators.frames import prefix_columns
from tripmart.operators.keys import FileExtent, with_dense_key
from tripmart.sources.schemas import MEASURES, POSITION_COLUMNS, ZONE_LABELS
from tripmart.storage.scratch import materialize
from tripmart.storage.store import Version

DIM_ZONE = "dim_zone"
DIM_DATE = "dim_date"
FACT = "fact_trip"
AGGREGATE = "aggregate_trip_day_zone"
TABLES = (DIM_ZONE, DIM_DATE, FACT, AGGREGATE)

ROLES = ("pickup", "dropoff")
TIMESTAMP_COLUMNS = ("pickup_ts", "dropoff_ts")
DATE_KEYS = ("pickup_date_key", "dropoff_date_key")
GRAIN = ("pickup_date_key", "pickup_zone_key")
TOTAL_COLUMNS = ("trip_count", "distance_count", "distance_sum")
DATE_RANGE_COLUMNS = ("first_day", "last_day")
UNKNOWN = "Unknown"


def dim_zone(zones: DataFrame) -> DataFrame:
    """Build the zone dimension, keeping duplicate and null ids for the data quality checks."""
    return zones.select("zone_key", *ZONE_LABELS)


def dim_date(
    rows: DataFrame, time_cols: Sequence[ColumnOrName] = TIMESTAMP_COLUMNS
) -> DataFrame:
    """Build the date dimension over the full range of ``time_cols``, including days without trips.

    Its size depends on the date range (about 37,000 rows per century), not on the trip count.
    """
    dates = rows.agg(*date_range_aggs(time_cols)).select(
        F.explode(F.sequence(*DATE_RANGE_COLUMNS)).alias("date_day")
    )
    return _build_calendar(dates)


def date_range_aggs(
    time_cols: Sequence[ColumnOrName] = TIMESTAMP_COLUMNS,
) -> list[Column]:
    """Return aggregate expressions for the earliest and latest date across ``time_cols``."""
    return [
        day_of(F.array_min(F.array(*map(F.min, time_cols)))).alias("first_day"),
        day_of(F.array_max(F.array(*map(F.max, time_cols)))).alias("last_day"),
    ]


def date_key_range_aggs() -> list[Column]:
    """Return date range aggregates over date keys, which are far cheaper to scan than timestamps."""
    return [
        date_from_key(F.min(F.least(*DATE_KEYS))).alias("first_day"),
        date_from_key(F.max(F.greatest(*DATE_KEYS))).alias("last_day"),
    ]


def fact_rows(trips: DataFrame, key: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    """Project each trip to a fact row, with the ``key`` columns first.

    Zone and date keys are derived rather than looked up, so no join or shuffle is needed.
    """
    return trips.select(
        *key,
        *(F.col(f"{role}_location_id").alias(f"{role}_zone_key") for role in ROLES),
        *(date_key(f"{role}_ts").alias(f"{role}_date_key") for role in ROLES),
        *MEASURES,
        *TIMESTAMP_COLUMNS,
    )


def fact_trip(
    trips: DataFrame, files: Sequence[FileExtent] | None = None, after: int = 0
) -> DataFrame:
    """Build the fact table with ``source_file`` and a surrogate ``trip_key`` from ``after + 1``."""
    keyed = with_dense_key(
        trips, "trip_key", *POSITION_COLUMNS, files=files, after=after
    )
    return fact_rows(keyed, ["trip_key", "source_file"])


def trip_totals() -> list[Column]:
    """Return additive trip aggregates. Unlike a mean, sums and counts can be rolled up further."""
    return [
        F.count("*").alias("trip_count"),
        exact_sum("trip_distance").alias("distance_sum"),
        F.count("trip_distance").alias("distance_count"),
    ]


def rolled_up_totals() -> list[Column]:
    """Return aggregate expressions that roll up existing ``trip_totals`` columns."""
    return [
        total("trip_count").alias("trip_count"),
        F.when(F.sum("distance_count") != 0, exact_sum("distance_sum")).alias(
            "distance_sum"
        ),
        total("distance_count").alias("distance_count"),
    ]


def day_zone_aggregate(
    fact: DataFrame, *also_by: str, beside: Sequence[Column] = ()
) -> DataFrame:
    """Compute trip totals and ``beside`` aggregates by pickup date and zone, keeping null keys."""
    return fact.groupBy(*also_by, *GRAIN).agg(*trip_totals(), *beside)


def apply_incoming_files(loaded: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming files into the raw layer, replacing all rows with the same ``source_file``."""
    incoming_files = materialize(incoming.select("source_file").distinct())
    unchanged = loaded.join(incoming_files, "source_file", "left_anti")
    return unchanged.unionByName(incoming, allowMissingColumns=True)


def with_zone(
    rows: DataFrame, zones: DataFrame, role: str, how: str = "left"
) -> DataFrame:
    """Join the zone dimension on ``<role>_zone_key``, adding ``<role>_borough`` and other labels.

    Duplicate ids in the lookup fan out to one output row per match.
    """
    return rows.join(prefix_columns(dim_zone(zones), role), f"{role}_zone_key", how)


def with_zone_or_unknown(rows: DataFrame, zones: DataFrame, role: str) -> DataFrame:
    """Apply ``with_zone``, defaulting to ``Unknown`` for null labels and unmatched ids."""
    label_cols = [f"{role}_{label}" for label in ZONE_LABELS]
    return with_zone(rows, zones, role).fillna(UNKNOWN, label_cols)


@dataclass(frozen=True)
class Star:
    """The four tables of one warehouse, in the order of ``TABLES``.

    A streaming warehouse has no ``fact``, and a view over raw trips has no ``calendar``.
    """

    zones: DataFrame
    calendar: DataFrame | None
    fact: DataFrame | None
    aggregate: DataFrame

    @classmethod
    def published(cls, version: Version) -> "Star":
        """Read the tables of a published version."""
        fact = version.read(FACT) if FACT in version.tables else None
        return cls(
            version.read(DIM_ZONE),
            version.read(DIM_DATE),
            fact,
            version.read(AGGREGATE),
        )

    @classmethod
    def view(cls, trips: DataFrame, zones: DataFrame) -> "Star":
        """Build a lazily evaluated star schema over raw data."""
        fact = fact_rows(trips)
        return cls(dim_zone(zones), None, fact, day_zone_aggregate(fact))

    @classmethod
    def summarized(cls, trips: DataFrame, zones: DataFrame) -> "Star":
        """Like ``view``, but materialize the aggregate once for the reports that query it.

        The calendar contains only the aggregate's dates, so the materialized size bounds it too.
        """
        fact = fact_rows(trips)
        aggregate = materialize(day_zone_aggregate(fact))
        date_keys = aggregate.select("pickup_date_key").distinct()
        calendar = _build_calendar(
            date_keys.select(date_from_key("pickup_date_key").alias("date_day"))
        )
        return cls(dim_zone(zones), calendar, fact, aggregate)

    def resolve(self, rows: DataFrame, role: str) -> DataFrame:
        """Left-join the zone and date dimensions for ``role``, prefixing their columns with it.

        If there is no calendar, the date attributes are derived from the date key.
        """
        rows = with_zone(rows, self.zones, role)
        if self.calendar is None:
            day = date_from_key(f"{role}_date_key")
            parts = {"date": day, **_date_parts(day)}
            return rows.withColumns(
                {f"{role}_{name}": part for name, part in parts.items()}
            )
        calendar = prefix_columns(
            self.calendar.withColumnRenamed("date_day", "date"), role
        )
        return rows.join(calendar, f"{role}_date_key", "left")


def build_aggregate_and_calendar(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the day-by-zone aggregate and the full date dimension in one scan of ``fact``."""
    summary = materialize(day_zone_aggregate(fact, beside=date_key_range_aggs()))
    return summary.drop(*DATE_RANGE_COLUMNS), dim_date(summary, DATE_RANGE_COLUMNS)


def _build_calendar(dates: DataFrame) -> DataFrame:
    keyed = dates.select(date_key("date_day").alias("date_key"), "date_day")
    return keyed.withColumns(_date_parts(F.col("date_day")))


def _date_parts(day: Column) -> dict[str, Column]:
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "weekday": weekday_name(day),
    }
