"""Exact-size stratified sampling that is independent of partitioning and row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.measures import floor_divide
from tripmart.operators.joins import join_null_safe
from tripmart.storage.scratch import materialize

SAMPLE_HASH_BITS = 52


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    row_id: Sequence[str],
    *,
    one_in: int,
    seed: int = 0
) -> DataFrame:
    """Sample ceil(n / ``one_in``) of each stratum's n rows and add their ``sample_weight``.

    Selects the rows with the lowest hash of ``seed`` and ``row_id`` without sorting a full stratum.
    The cutoff lies near 1 / ``one_in`` of the hash range, so hashes are counted in buckets that
    narrow towards that point. Buckets below the cutoff are selected in full. Only the cutoff
    bucket, whose size is about the square root of the sample size, needs to be ranked.
    """
    row_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *row_id), 64 - SAMPLE_HASH_BITS
    )
    offset = F.col("_lot") - 2**SAMPLE_HASH_BITS // one_in
    bucketed = df.withColumn("_lot", row_hash).withColumn(
        "_band", F.floor(F.signum(offset) * F.log2(F.abs(offset) + 1))
    )

    stratum_window = Window.partitionBy(*strata)
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = floor_divide(stratum_size + (one_in - 1), one_in)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_band")) - F.col(
        "count"
    )
    cutoff_buckets = materialize(
        bucketed.groupBy(*strata, "_band")
        .count()
        .withColumns(
            {
                "_places": sample_size - preceding_count,
                "sample_weight": stratum_size / sample_size,
            }
        )
        .filter(F.col("_places").between(1, F.col("count")))
        .select(*strata, F.col("_band").alias("_last_band"), "_places", "sample_weight")
    )

    # Rows below the cutoff bucket are always selected. Salting by hash gives each its own window
    # partition, so one scan handles both these rows and the cutoff bucket.
    salt = F.when(F.col("_band") < F.col("_last_band"), F.col("_lot"))
    rank = F.row_number().over(
        Window.partitionBy(*strata, salt).orderBy("_lot", *row_id)
    )
    return (
        join_null_safe(bucketed, cutoff_buckets, strata, "inner")
        .filter(F.col("_band") <= F.col("_last_band"))
        .withColumn("_wins", salt.isNotNull() | (rank <= F.col("_places")))
        .filter("_wins")
        .select(*df.columns, "sample_weight")
    )
