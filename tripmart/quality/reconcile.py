"""Reconcile data across layers: raw files, fact table, aggregate table and the live feed."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import day_of
from tripmart.functions.measures import floor_divide, rounding_tolerance, total
from tripmart.model import TOTAL_COLUMNS, rolled_up_totals, trip_totals, with_zone
from tripmart.operators.frames import (
    count_occurrences,
    prefix_columns,
    cross_join_all,
    union_all,
)
from tripmart.operators.joins import join_null_safe
from tripmart.quality.trips import split_by_date_overlap
from tripmart.sources.schemas import TRIP_IDENTITY_COLUMNS

MONTH_AND_BOROUGH = ("year", "month", "pickup_borough")


def compare_metrics(
    summaries: Mapping[str, DataFrame], keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compare two summaries, returning ``<side>_<metric>`` columns and a ``passed`` flag.

    Uses a full outer join on ``keys``; both the join and the comparisons are null-safe.
    Without keys, each summary must have exactly one row. Either side may provide a rounding
    tolerance in a ``<metric>_allowance`` column.
    """
    left, right = (prefix_columns(df, side, keys) for side, df in summaries.items())
    joined = (
        join_null_safe(left, right, keys, "full")
        if keys
        else cross_join_all(left, right)
    )

    def metric_matches(metric: str) -> Column:
        left_value, right_value = (F.col(f"{side}_{metric}") for side in summaries)
        tolerances = {f"{side}_{metric}_allowance" for side in summaries} & set(
            joined.columns
        )
        is_close = (
            F.coalesce(F.abs(left_value - right_value) <= F.col(c), F.lit(False))
            for c in tolerances
        )
        return reduce(or_, is_close, left_value.eqNullSafe(right_value))

    metric_columns = (f"{side}_{metric}" for metric in metrics for side in summaries)
    return joined.select(
        *keys,
        *metric_columns,
        reduce(and_, map(metric_matches, metrics)).alias("passed"),
    )


def totals_with_tolerance() -> list[Column]:
    """Return ``rolled_up_totals`` plus a tolerance for floating-point error in large sums."""
    return [
        *rolled_up_totals(),
        rounding_tolerance("distance_sum").alias("distance_sum_allowance"),
    ]


def row_parity(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare raw and fact row counts per file and in a grand total row (null ``source_file``)."""
    file_counts = count_occurrences(
        {"raw_rows": raw, "fact_rows": fact}, ["source_file"]
    )
    grand_total = file_counts.agg(
        total("raw_rows").alias("raw_rows"), total("fact_rows").alias("fact_rows")
    )
    return union_all([file_counts, grand_total]).withColumn(
        "counts_match", F.col("raw_rows") == F.col("fact_rows")
    )


def reconcile_totals(fact: DataFrame, aggregate: DataFrame) -> DataFrame:
    """Compare fact and aggregate trip count, distance count and distance sum in a single row."""
    summaries = {
        "fact": fact.agg(*trip_totals()),
        "aggregate": aggregate.agg(*totals_with_tolerance()),
    }
    return compare_metrics(summaries, [], TOTAL_COLUMNS)


def reconcile_groups(
    fact: DataFrame, aggregate: DataFrame, zones: DataFrame
) -> DataFrame:
    """Reconcile totals per month and pickup borough to catch errors that cancel out overall."""
    return reconcile_month_zones(month_zone_totals(fact), aggregate, zones)


def month_zone_totals(fact: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute fact table totals and any ``extra_aggs`` per month and pickup zone."""
    return fact.groupBy(_month_key(), "pickup_zone_key").agg(
        *trip_totals(), *extra_aggs
    )


def reconcile_month_zones(
    fact_totals: DataFrame, aggregate: DataFrame, zones: DataFrame
) -> DataFrame:
    """Run the ``reconcile_groups`` check on precomputed ``month_zone_totals``.

    Months are derived from the date keys, as the date dimension may be as stale as the aggregate.
    """
    year = floor_divide("month_key", 100).cast("int").alias("year")
    month = F.pmod("month_key", 100).cast("int").alias("month")
    summaries = {
        side: with_zone(df, zones, "pickup")
        .groupBy(year, month, "pickup_borough")
        .agg(*totals_with_tolerance())
        for side, df in {
            "aggregate": aggregate.select("*", _month_key()),
            "fact": fact_totals,
        }.items()
    }
    return compare_metrics(summaries, MONTH_AND_BOROUGH, TOTAL_COLUMNS)


def reconcile_feed(events: DataFrame, trips: DataFrame) -> DataFrame:
    """Count matched, feed-only and file-only trips per pickup date.

    Redelivered events are deduplicated. Any remaining duplicate trips are matched one-to-one.
    """
    feed = events.select("event_id", *TRIP_IDENTITY_COLUMNS).distinct()
    candidates, non_overlapping = split_by_date_overlap(trips, events)
    counts = count_occurrences(
        {"in_feed": feed, "in_files": candidates}, TRIP_IDENTITY_COLUMNS
    )
    file_only = non_overlapping.select(
        "pickup_ts", F.lit(0).alias("in_feed"), F.lit(1).alias("in_files")
    )
    matched_count = F.least("in_feed", "in_files")
    return (
        union_all([counts, file_only])
        .groupBy(day_of("pickup_ts").alias("pickup_date"))
        .agg(
            F.sum(matched_count).alias("matched"),
            F.sum(F.col("in_feed") - matched_count).alias("only_in_feed"),
            F.sum(F.col("in_files") - matched_count).alias("only_in_files"),
        )
    )


def _month_key() -> Column:
    return floor_divide("pickup_date_key", 100).alias("month_key")
