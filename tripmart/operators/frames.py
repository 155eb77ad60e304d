"""Helpers for combining, ranking and comparing DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import total


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each one's mapping key."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def cross_join_all(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rename every column not in ``keep`` to ``<prefix>_<name>``."""
    return df.toDF(
        *(name if name in keep else f"{prefix}_{name}" for name in df.columns)
    )


def top_k(
    df: DataFrame, k: int, order_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows by ``order_col`` descending, then ``tiebreakers``, nulls last."""
    return df.orderBy(F.desc(order_col), *map(F.asc_nulls_last, tiebreakers)).limit(k)


def count_occurrences(
    dfs: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Count the rows in each DataFrame for every distinct combination of ``columns``.

    This compares multisets without a join: nulls match each other, and duplicates are
    pre-aggregated before the shuffle.
    """
    labelled = union_with_label(
        "_side", {side: df.select(*columns) for side, df in enumerate(dfs.values())}
    )
    return labelled.groupBy(*columns).agg(
        *(
            F.count_if(F.col("_side") == side).alias(name)
            for side, name in enumerate(dfs)
        )
    )


def compare_contents(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return one row with each table's total and unmatched row counts, including duplicates."""
    counts = count_occurrences(
        {"rows_first": first, "rows_second": second}, first.columns
    )
    count_diff = F.col("rows_first") - F.col("rows_second")
    return counts.agg(
        total("rows_first").alias("rows_first"),
        total("rows_second").alias("rows_second"),
        total(F.greatest(count_diff, F.lit(0))).alias("rows_lost"),
        total(F.greatest(-count_diff, F.lit(0))).alias("rows_gained"),
    )
