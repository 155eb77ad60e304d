"""Compact the stored fact table into balanced range partitions by pickup date.

Files are delivered monthly but contain trips from other months, so a query for one period has to
scan all of them. After compaction, it reads only the partitions that overlap the period.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.errors import DataQualityError
from tripmart.functions.identity import multiset_fingerprint
from tripmart.model import FACT, TOTAL_COLUMNS, trip_totals
from tripmart.operators.frames import union_with_label
from tripmart.quality.reconcile import compare_metrics
from tripmart.storage.scratch import materialize
from tripmart.storage.store import Store, Version
from tripmart.warehouse.facts import BUNDLE_MARKER, BUNDLED_FILES, mark_as_bundles

DATE_KEY_COLUMN = "pickup_date_key"
UNDATED_RANGE_ID = 0
# Metadata entry mapping each partition folder to its range ID and first and last date keys.
DATE_RANGES = "date_ranges"


def compact_fact(store: Store, ranges: int = 16) -> Version:
    """Republish the fact table in at most ``ranges`` date partitions, plus one for null dates.

    A date is never split, so a partition can exceed an even share of rows, but by less than its
    last date's row count. Nothing is published if any date's totals or fingerprint change.
    """
    if ranges < 1:
        raise ValueError("there must be at least one range")
    previous = store.latest()
    fact = previous.read(FACT)
    original_totals = materialize(_compute_daily_control_totals(fact))
    bounds = _compute_range_bounds(original_totals, ranges)

    range_id_expr = F.when(F.isnull(DATE_KEY_COLUMN), UNDATED_RANGE_ID)
    for range_id, _, max_key in bounds:
        range_id_expr = range_id_expr.when(F.col(DATE_KEY_COLUMN) <= max_key, range_id)
    staged = store.stage(FACT, fact.hint("rebalance", DATE_KEY_COLUMN), range_id_expr)

    control_totals = {
        "old": original_totals,
        "new": _compute_daily_control_totals(staged.read()),
    }
    comparison = compare_metrics(
        control_totals, [DATE_KEY_COLUMN], [*TOTAL_COLUMNS, "fingerprint"]
    )
    if mismatch := comparison.filter(~F.col("passed")).first():
        raise DataQualityError(
            f"the rewritten fact differs from the old one: {mismatch.asDict()}"
        )

    source_files = [name for (name,) in fact.select("source_file").distinct().collect()]
    ranges_by_id = {
        str(date_range[0]): date_range
        for date_range in [(UNDATED_RANGE_ID, None, None), *bounds]
    }
    metadata = {
        DATE_RANGES: {
            folder: ranges_by_id[partition]
            for partition, folder in staged.parts.items()
        },
        BUNDLED_FILES: sorted(source_files),
    }
    return previous.publish({FACT: mark_as_bundles(staged)}, metadata)


def read_period(version: Version, start_date: date, end_date: date) -> DataFrame:
    """Read trips picked up in the inclusive date range, pruning range partitions outside it."""
    start_key, end_key = (
        day.year * 10_000 + day.month * 100 + day.day for day in (start_date, end_date)
    )
    pruned_folders = {
        folder
        for folder, (_, min_key, max_key) in version.notes.get(DATE_RANGES, {}).items()
        if min_key is None or max_key < start_key or min_key > end_key
    }
    fact = version.tables[FACT]
    partitions = {
        name: folder
        for name, folder in fact.parts.items()
        if folder not in pruned_folders
    }
    return (
        replace(fact, parts=partitions)
        .read()
        .filter(F.col(DATE_KEY_COLUMN).between(start_key, end_key))
    )


def build_range_report(version: Version) -> DataFrame:
    """Report the range ID and control totals per pickup date for a newly compacted fact table."""
    fact = version.tables[FACT]
    range_ids = {
        UNDATED_RANGE_ID,
        *(range_id for range_id, _, _ in version.notes[DATE_RANGES].values()),
    }
    return (
        union_with_label(
            "range_no",
            {
                range_id: fact.only([f"{BUNDLE_MARKER}{range_id}"]).read()
                for range_id in range_ids
            },
        )
        .groupBy(DATE_KEY_COLUMN, "range_no")
        .agg(*trip_totals())
        .withColumnRenamed("trip_count", "fact_rows")
        .select(
            DATE_KEY_COLUMN, "range_no", "fact_rows", "distance_count", "distance_sum"
        )
    )


def _compute_daily_control_totals(fact: DataFrame) -> DataFrame:
    fingerprint = multiset_fingerprint(fact.columns).alias("fingerprint")
    return fact.groupBy(DATE_KEY_COLUMN).agg(*trip_totals(), fingerprint)


def _compute_range_bounds(
    daily_totals: DataFrame, ranges: int
) -> list[tuple[int, int, int]]:
    """Bucket dates by preceding row count and return each range's ID and min and max date keys."""
    date_window = Window.orderBy(DATE_KEY_COLUMN)
    preceding_rows = F.sum("trip_count").over(date_window) - F.col("trip_count")
    total_rows = F.sum("trip_count").over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    range_id = F.call_function("div", preceding_rows * ranges, total_rows) + 1
    bucketed_dates = daily_totals.filter(F.isnotnull(DATE_KEY_COLUMN)).select(
        DATE_KEY_COLUMN, range_id.alias("number")
    )
    return sorted(
        map(
            tuple,
            bucketed_dates.groupBy("number")
            .agg(F.min(DATE_KEY_COLUMN), F.max(DATE_KEY_COLUMN))
            .collect(),
        )
    )
