"""Checks for key uniqueness, table grain, date coverage and referential integrity."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import day_of
from tripmart.functions.identity import bitmap_count_distinct, bitmap_bucket
from tripmart.functions.measures import total
from tripmart.model import ROLES, TIMESTAMP_COLUMNS
from tripmart.operators.frames import (
    count_occurrences,
    cross_join_all,
    union_with_label,
    union_all,
)
from tripmart.session import create_local_df


class ForeignKey(NamedTuple):
    """A column that references a dimension key."""

    column: str
    dimension: DataFrame
    key: str


def star_foreign_keys(zones: DataFrame, calendar: DataFrame) -> dict[str, ForeignKey]:
    """Return the fact table's four foreign keys to the zone and date dimensions."""
    return {
        f"{role}_{dim_name}": ForeignKey(
            f"{role}_{dim_name}_key", dimension, f"{dim_name}_key"
        )
        for dim_name, dimension in {"zone": zones, "date": calendar}.items()
        for role in ROLES
    }


def key_uniqueness(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return one row comparing a table's row count with its exact distinct key count.

    The last of ``key_columns`` must be an integer column. A null in it fails the check.
    """
    *prefix_columns, id_column = key_columns
    bucket_counts = df.groupBy(
        *prefix_columns, bitmap_bucket(id_column).alias("word")
    ).agg(F.count("*").alias("rows"), bitmap_count_distinct(id_column).alias("keys"))
    return bucket_counts.agg(
        total("rows").alias("row_count"),
        total("keys").alias("distinct_keys"),
        total(F.when(F.isnull("word"), F.col("rows"))).alias("null_keys"),
    ).withColumn("is_unique", F.col("row_count") == F.col("distinct_keys"))


def grain_counts(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return one row with the counts of rows, distinct grain keys and duplicated grain keys."""
    return (
        df.groupBy(*grain)
        .count()
        .agg(
            total("count").alias("row_count"),
            F.count("*").alias("distinct_grains"),
            F.count_if(F.col("count") > 1).alias("duplicate_groups"),
        )
    )


def calendar_summary(calendar: DataFrame) -> DataFrame:
    """Return one row with the date dimension's row count, distinct key count and span in days.

    All three are equal when there are no gaps or duplicates.
    """
    first_day = F.min("date_day")
    last_day = F.max("date_day")
    return calendar.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("date_key").alias("distinct_keys"),
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        F.coalesce(F.datediff(last_day, first_day) + 1, F.lit(0)).alias("span_days"),
    )


def calendar_coverage(calendar: DataFrame, trips: DataFrame) -> DataFrame:
    """Summarize the date dimension in one row, counting uncovered trip dates and unused days."""
    dates = trips.select(
        F.explode(F.array(*map(day_of, TIMESTAMP_COLUMNS))).alias("date_day")
    ).dropna()
    coverage = count_occurrences({"listed": calendar, "used": dates}, ["date_day"]).agg(
        F.count_if(F.col("listed") == 0).alias("uncovered_days"),
        F.count_if(F.col("used") == 0).alias("unused_days"),
    )
    summary = calendar_summary(calendar).withColumnRenamed("row_count", "day_count")
    return cross_join_all(summary.drop("span_days"), coverage)


def join_foreign_keys(
    df: DataFrame, foreign_keys: Mapping[str, ForeignKey]
) -> tuple[DataFrame, dict[str, Column]]:
    """Left join ``df`` to each dimension's key counts, preserving its row count.

    Return the joined DataFrame and named aggregate expressions that measure referential integrity.
    ``<relation>_orphans`` counts rows with no matching key, and ``<relation>_null_keys`` counts the
    subset with a null foreign key. ``rows_after_lookup`` is the row count that left joins to all
    dimensions would produce. It is computed by multiplying per-key match counts, so duplicate
    dimension keys do not cause a row explosion in the check itself.
    """
    metrics = {"checked_rows": F.count("*")}
    for name, (column, dimension, key) in foreign_keys.items():
        dim_key_counts = dimension.groupBy(key).count().toDF(column, f"_{name}")
        df = df.join(dim_key_counts, column, "left")
        metrics[f"{name}_orphans"] = F.count_if(F.isnull(f"_{name}"))
        metrics[f"{name}_null_keys"] = F.count_if(F.isnull(column))
    fan_out = math.prod(F.coalesce(f"_{name}", F.lit(1)) for name in foreign_keys)
    return df, metrics | {"rows_after_lookup": total(fan_out)}


def key_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per key value in each of the integer ``columns``, in a single scan."""
    key_columns = [F.col(name).cast("long") for name in columns]
    counts = (
        df.unpivot([], key_columns, "column", "key").groupBy("column", "key").count()
    )
    return counts.withColumnRenamed("count", "rows")


def orphan_counts(
    fk_counts: DataFrame, foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Return one row per foreign key, counting the rows whose key is null or unmatched.

    ``fk_counts`` is the output of ``key_counts``. It is matched to the dimensions with a union and
    group-by, so dimensions of any size are supported.
    """
    names = create_local_df(
        fk_counts.sparkSession, [(name,) for name in foreign_keys], "relation string"
    )
    keys_by_relation = {
        name: union_all(
            [
                fk_counts.filter(F.col("column") == column),
                dimension.select(
                    F.col(key).alias("key"), F.isnotnull(key).alias("is_listed")
                ),
            ]
        )
        for name, (column, dimension, key) in foreign_keys.items()
    }
    return (
        union_all([union_with_label("relation", keys_by_relation), names])
        .groupBy("relation", "key")
        .agg(F.sum("rows").alias("rows"), F.count_if("is_listed").alias("matches"))
        .groupBy("relation")
        .agg(
            total("rows").alias("checked_rows"),
            total(F.when(F.col("matches") == 0, F.col("rows"))).alias("orphan_rows"),
            total(F.when(F.isnull("key"), F.col("rows"))).alias("null_key_rows"),
        )
    )


def null_zero_counts(fact: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count nulls and zeros separately per measure, since averages skip nulls but include zeros."""
    measure_stats = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count("*").alias("fact_rows"),
            F.count(name).alias("rows_with_value"),
            F.count_if(F.isnull(name)).alias("rows_with_null"),
            F.count_if(F.col(name) == 0).alias("rows_with_zero"),
        )
        for name in measures
    )
    return fact.agg(F.array(*measure_stats).alias("measures")).select(
        F.inline("measures")
    )
