"""Null-safe joins and salted joins for skewed keys.

Lookups elsewhere in the library are plain joins without a broadcast hint. Their small side is
materialized, so Spark checks its size against ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a shuffle join, with adaptive skew handling, if it exceeds the threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.storage.scratch import materialize

HOT_GROUP_ROWS = 5_000
SALTS_PER_PARTITION = 8
# Caps the size of the only forced broadcast. Any group outside the largest 1,000 holds less than
# 0.1% of the rows and is joined without salting.
MAX_HOT_GROUPS = 1_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left or full equi-join, keeping one copy of each join key."""
    right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    joined = left.join(
        right, [F.col(key).eqNullSafe(F.col(f"_right_{key}")) for key in keys], how
    )
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, f"_right_{key}") for key in keys}
        )
    return joined.drop(*(f"_right_{key}" for key in keys))


def join_skewed_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    *,
    size: str,
    row_id: Sequence[str],
    how: str = "inner",
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Join each row to its group, salting hot keys to spread them across tasks.

    ``groups`` has one row per value of ``keys``, including nulls, with its row count in the
    ``size`` column. It is scanned more than once, so it should be materialized. Groups with more
    than ``hot_rows`` rows are salted by a hash of ``row_id``.
    """
    hot_groups = groups.filter(F.col(size) > hot_rows)
    if hot_groups.isEmpty():
        return join_null_safe(df, groups, keys, how)

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.least(
        F.ceil(F.col(size) / hot_rows), F.lit(num_partitions * SALTS_PER_PARTITION)
    )
    largest_groups = hot_groups.orderBy(F.desc(size), *keys).limit(MAX_HOT_GROUPS)
    salt_counts = F.broadcast(largest_groups.select(*keys, num_salts.alias("_slices")))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = join_null_safe(side, salt_counts, keys, "left").fillna(
            1, "_slices"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_slices")

    return join_null_safe(
        add_salt(df, F.pmod(F.xxhash64(*row_id), "_slices")),
        materialize(
            add_salt(groups, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)))
        ),
        [*keys, "_salt"],
        how,
    ).drop("_salt")
