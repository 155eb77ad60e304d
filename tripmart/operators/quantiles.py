"""Exact per-group quantiles that scale to arbitrarily large groups."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.measures import floor_divide
from tripmart.operators.frames import union_all
from tripmart.operators.joins import join_skewed_groups
from tripmart.storage.scratch import materialize, release

# Bins are logarithmic. Coarse bins have a relative width of about 25%, so partial aggregation
# reduces each task's rows to a few counts per group. Fine bins hold few distinct values.
COARSE_BINS_PER_LOG_UNIT = 4
FINE_BINS_PER_LOG_UNIT = 16_384
# Coarse bins with more values than this are split into fine bins before sorting.
MOST_ORDERED_VALUES = 1_000_000


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Return one row per group with the quantiles specified as ``name: (double column, fraction)``.

    Uses the nearest-rank method: the p-quantile of n non-null values is the value at ascending
    rank ceil(p * n). ``<column>_count`` holds n for each column. All-null groups are omitted.

    No group is shuffled to a single task. The first pass builds a coarse histogram to locate each
    quantile's bin. Later passes refine only those bins, and only if they contain more than one
    distinct value.
    """
    columns = list(dict.fromkeys(column for column, _ in quantiles.values()))
    value = F.col("_value")
    values = df.select(
        *keys, F.posexplode(F.array(*columns)).alias("_column", "_value")
    ).filter(value.isNotNull())
    quantile_specs = [
        (columns.index(column), fraction) for column, fraction in quantiles.values()
    ]
    parent_bin = _log_bin(COARSE_BINS_PER_LOG_UNIT)
    bins = materialize(
        _quantile_bins(values.withColumn("_bin", parent_bin), keys, quantile_specs)
    )
    max_bin_size = (
        bins.filter(F.col("_low") < F.col("_high")).agg(F.max("_count")).first()[0] or 0
    )
    for child_bin, size_threshold in (
        (_log_bin(FINE_BINS_PER_LOG_UNIT), MOST_ORDERED_VALUES),
        (value, 0),
    ):
        if max_bin_size > size_threshold:
            previous_bins = bins
            bins = materialize(_refine_bins(values, bins, keys, parent_bin, child_bin))
            release(previous_bins)
            parent_bin = child_bin

    quantile_values = bins.withColumnRenamed("_low", "_value")
    return quantile_values.groupBy(*keys).agg(
        *(
            F.max(
                F.when(F.col("_column") == index, F.col("_total")).otherwise(0)
            ).alias(f"{column}_count")
            for index, column in enumerate(columns)
        ),
        *(
            F.max(F.when(F.col("_quantile") == index, value)).alias(name)
            for index, name in enumerate(quantiles)
        ),
    )


def _quantile_bins(
    values: DataFrame, keys: Sequence[str], quantile_specs: Sequence[tuple[int, float]]
) -> DataFrame:
    """Find the bin containing each requested quantile and the quantile's ``_rank`` within it."""
    cumulative_window = Window.partitionBy(*keys, "_column").orderBy("_bin")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = [
        F.when(
            F.col("_column") == column_index,
            _quantile_rank(fraction, F.col("_total")) - F.col("_below"),
        )
        for column_index, fraction in quantile_specs
    ]
    return (
        values.groupBy(*keys, "_column", "_bin")
        .agg(*_bin_stats())
        .withColumns(
            {
                "_below": F.sum("_count").over(cumulative_window) - F.col("_count"),
                "_total": F.sum("_count").over(group_window),
            }
        )
        .select("*", F.posexplode(F.array(*ranks)).alias("_quantile", "_rank"))
        .filter(F.col("_rank").between(1, F.col("_count")))
        .drop("_below")
    )


def _refine_bins(
    values: DataFrame,
    bins: DataFrame,
    keys: Sequence[str],
    parent_bin: Column,
    child_bin: Column,
) -> DataFrame:
    """Replace each bin that has multiple distinct values with the child bin holding its quantile."""
    is_unresolved = F.col("_low") < F.col("_high")
    bin_keys = [*keys, "_column", "_bin"]
    quantile_info = F.struct("_quantile", "_rank", "_total", "_low", "_high")
    unresolved = (
        bins.filter(is_unresolved)
        .groupBy(*bin_keys, "_count")
        .agg(F.collect_list(quantile_info).alias("_in"))
    )
    binned = values.withColumns({"_bin": parent_bin, "_task": F.spark_partition_id()})

    quantile_keys = [*keys, "_column", "_quantile"]
    preceding_count = F.sum("_count").over(
        Window.partitionBy(*quantile_keys).orderBy("_bin")
    ) - F.col("_count")
    refined = (
        join_skewed_groups(
            binned, unresolved, bin_keys, size="_count", row_id=["_value", "_task"]
        )
        .select(*keys, "_column", "_value", F.inline("_in"))
        .filter(F.col("_value").between(F.col("_low"), F.col("_high")))
        .groupBy(*quantile_keys, "_rank", "_total", child_bin.alias("_bin"))
        .agg(*_bin_stats())
        .withColumn("_rank", F.col("_rank") - preceding_count)
        .filter(F.col("_rank").between(1, F.col("_count")))
    )
    return union_all([bins.filter(~is_unresolved), refined])


def _log_bin(bins_per_log_unit: int) -> Column:
    value = F.col("_value")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * bins_per_log_unit)


def _bin_stats() -> list[Column]:
    return [
        F.count("*").alias("_count"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _quantile_rank(fraction: float, count: Column) -> Column:
    """Compute ceil(fraction * count) with integers, since 0.07 * 100 > 7 in floating point."""
    if not 0 < fraction <= 1:
        raise ValueError(f"a quantile must be above 0 and at most 1, not {fraction}")
    ratio = Fraction(str(fraction))
    return -floor_divide(-count * ratio.numerator, ratio.denominator)
