"""Deterministically shuffle a corpus into shards of equal row counts.

Rows are numbered in id order, and a Feistel permutation maps each row number to a position in the
shuffled corpus. Dividing the position by the shard count gives the slot (quotient) and the shard
(remainder).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import add_row_numbers, integer_divide, unpack_row, pack_row
from tripmart.llm.permutation import permute, unpermute


def assign_shards(
    docs: DataFrame, num_shards: int = 8, *, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``row_number``, a zero-based ``shard`` and a contiguous zero-based ``slot`` within it.

    Shard sizes differ by at most one row. The result depends on the rows and the seed, not on input
    order or partitioning. Null ids sort last, and ties on id are broken by a content hash.
    Duplicate rows get separate slots. Null, empty and long texts pass through unchanged, and empty
    input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = pack_row(docs, id=F.col(id_column))
    content_hash = F.xxhash64(F.col("row").cast("string"))
    numbered, row_count = add_row_numbers(
        packed.withColumn("content", content_hash), ["id", "content"]
    )

    position = permute(
        F.col("number"), F.lit(max(row_count, 1)), _permutation_key(seed)
    )
    permuted = numbered.select(
        "row", F.col("number").alias("row_number"), position.alias("place")
    )
    shard_columns = {
        "shard": (F.col("place") % num_shards).cast("int"),
        "slot": integer_divide("place", num_shards),
    }
    return unpack_row(
        permuted.withColumns(shard_columns), ["row_number", *shard_columns]
    )


def row_number_at(
    shard: Column, slot: Column, row_count: int, num_shards: int, seed: int = 0
) -> Column:
    """Return the row number ``assign_shards`` maps to a shard and slot, without reading data."""
    return unpermute(
        slot * num_shards + shard, F.lit(row_count), _permutation_key(seed)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard`` and sorted by ``slot``.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _permutation_key(seed: int) -> Column:
    return F.lit(seed).cast("long")
