"""Sample sources to target weights and distribute the mix across shuffled shards.

Each source is a repeating stream of its documents in a seeded order. The stream is read up to the
source's target and split into blocks of equal word count. A hypergeometric splitting tree decides
how many blocks of each source a shard gets, and a permutation decides which ones, so every block is
assigned exactly once. Each shard is then shuffled independently.

Documents are never split: each belongs to the block containing its middle word. The source summary
has one row per source and is processed in a single task.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.frames import (
    add_row_numbers,
    integer_divide,
    store,
    unpack_row,
    words,
    pack_row,
)
from tripmart.llm.permutation import permute
from tripmart.llm.splitting import split_quotas
from tripmart.operators.joins import join_null_safe
from tripmart.session import create_local_df

# Running totals use window partitions of at most this many rows, regardless of source size.
SPAN_ROWS = 4_096


@dataclass(frozen=True)
class SourceMix:
    """A weighted mix of sources.

    ``sources`` has one row per ``source``, with its ``source_size``, ``target`` and block
    ``quota``. ``copies`` has one row per sampled copy of a document, with its ``number`` in
    ``numbered``, zero-based ``epoch``, ``block`` and ``mix_shard``.
    """

    sources: DataFrame
    copies: DataFrame
    numbered: DataFrame
    seed: int

    def documents(self, provenance: bool = True) -> DataFrame:
        """Return one row per sampled copy, ordered by shard.

        ``provenance`` adds the ``epoch`` and ``mix_shard`` columns.
        """
        shuffle_key = F.xxhash64(F.lit(self.seed), "number", "epoch")
        sampled = self.numbered.select("number", "row").join(self.copies, "number")
        return unpack_row(
            sampled.orderBy("mix_shard", shuffle_key),
            ["epoch", "mix_shard"] if provenance else [],
        )

    def usage(self) -> DataFrame:
        """Return every input row with its ``size``, ``source_size``, ``target`` and ``taken``.

        ``taken`` is the total word count across the row's sampled copies.
        """
        repeats = self.copies.groupBy("number").agg(F.count("*").alias("repeats"))
        doc_usage = self.numbered.join(repeats, "number", "left").withColumn(
            "taken", F.col("size") * F.coalesce("repeats", F.lit(0))
        )
        enriched = join_null_safe(doc_usage, self.sources, ["source"], "inner")
        return unpack_row(enriched, ["size", "source_size", "target", "taken"])


def word_count(text_column: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.array_size(words(text_column)), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    share: float = 1.5,
    max_repeats: int = 2,
    shards: int = 8,
    block_words: int = 2_048,
    seed: int = 0,
    size: Column | None = None,
    source_column: str = "source",
) -> SourceMix:
    """Sample ``share`` times the corpus word count, allocated across sources by ``weights``.

    ``weights`` is a mapping of source to weight, or a DataFrame with ``source`` and ``weight``
    columns. No document is sampled more than ``max_repeats`` times; any resulting shortfall is
    redistributed to the other sources by weight. Each source's sampled word count is within about
    half a document of its target. ``size`` measures a document and defaults to the word count of
    ``text``.

    Null is treated as a regular source. Sources without a positive weight and documents without
    words (null or empty) are never sampled. Duplicate rows count as separate documents, and ids
    only affect the seeded order. The mix is deterministic for the same rows and seed, and empty
    input gives an empty mix.
    """
    if share < 0 or min(max_repeats, shards, block_words) < 1:
        raise ValueError(
            "share must not be negative, and the counts must be at least 1"
        )
    if isinstance(weights, Mapping):
        weight_rows = ((source, float(weight)) for source, weight in weights.items())
        weights = create_local_df(
            docs.sparkSession, weight_rows, "source string, weight double"
        )

    size = F.greatest(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    packed = pack_row(docs, source=F.col(source_column).cast("string"), size=size)
    shuffle_key = F.xxhash64(F.lit(seed), F.col("row").cast("string"))
    numbered, _ = add_row_numbers(
        packed.withColumn("lot", shuffle_key), ["source", "lot"]
    )

    sizes = numbered.select(
        "source", integer_divide("number", SPAN_ROWS).alias("span"), "number", "size"
    )
    spans = store(sizes.groupBy("source", "span").agg(F.sum("size").alias("size")))
    sources = store(
        _compute_targets(spans, weights, share, max_repeats).withColumn(
            "quota", F.ceil(F.col("target") / block_words)
        )
    )
    blocks = _assign_blocks(sizes, spans, sources, max_repeats, block_words)
    return SourceMix(
        sources,
        store(_assign_blocks_to_shards(blocks, sources, shards, seed)),
        numbered,
        seed,
    )


def _compute_targets(
    spans: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    source_sizes = spans.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(
        F.col("source").cast("string").alias("source")
    ).agg(F.sum("weight").alias("weight"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = F.when(weight > 0, F.col("source_size") * max_repeats).otherwise(0)

    # Water-filling: sources are exhausted in order of `capacity / weight`. Each row computes the
    # words per unit weight assuming that only the preceding sources are exhausted. A wrong
    # assumption underestimates the rate, so the maximum is the true rate.
    exhaustion_order = Window.orderBy(F.try_divide(capacity, weight), "source")
    full_window = exhaustion_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = exhaustion_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_words = share * F.sum("source_size").over(full_window) - (
        F.sum(capacity).over(running_window) - capacity
    )
    remaining_weight = F.sum(weight).over(full_window) - (
        F.sum(weight).over(running_window) - weight
    )
    target = F.least(capacity, weight * F.max("rate").over(full_window)).cast("double")
    return (
        join_null_safe(source_sizes, source_weights, ["source"], "left")
        .withColumn("rate", F.try_divide(remaining_words, remaining_weight))
        .select("source", "source_size", target.alias("target"))
    )


def _preceding_word_count(partition_columns: list[str], order_column: str) -> Column:
    running_window = (
        Window.partitionBy(*partition_columns)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(running_window) - F.col("size")


def _assign_blocks(
    sizes: DataFrame,
    spans: DataFrame,
    sources: DataFrame,
    max_repeats: int,
    block_words: int,
) -> DataFrame:
    """Return one row per document copy within its source's target, with its assigned block."""
    span_offsets = spans.select(
        "source", "span", _preceding_word_count(["source"], "span").alias("span_start")
    )
    span_offsets = join_null_safe(span_offsets, sources, ["source"], "inner")
    doc_offsets = sizes.withColumn(
        "start", _preceding_word_count(["source", "span"], "number")
    )
    midpoint = F.col("span_start") + F.col("start") + integer_divide("size", 2)
    position = F.col("epoch") * F.col("source_size") + midpoint
    return (
        join_null_safe(doc_offsets, span_offsets, ["source", "span"], "inner")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .filter((F.col("size") > 0) & (position < F.col("target")))
        .withColumn("block", integer_divide(position, block_words))
        .select("source", "quota", "number", "epoch", "block")
    )


def _assign_blocks_to_shards(
    blocks: DataFrame, sources: DataFrame, shards: int, seed: int
) -> DataFrame:
    """Assign each block to the shard whose draw range contains its permuted index in the source."""
    # Bucket by the average blocks per shard to turn the range join into an equi-join.
    bucket_width = F.ceil(F.col("quota") / shards)
    first_draw = F.col("first_draw")
    last_draw = F.col("first_draw") + F.col("draws") - 1
    bucket = F.explode(
        F.sequence(
            integer_divide(first_draw, bucket_width),
            integer_divide(last_draw, bucket_width),
        )
    )
    shard_ranges = store(
        join_null_safe(
            split_quotas(sources, shards, seed), sources, ["source"], "inner"
        ).select("source", "shard", "first_draw", "draws", bucket.alias("cell"))
    )
    permuted_index = permute(
        F.col("block"), F.col("quota"), F.xxhash64(F.lit(seed), "source")
    )
    permuted_blocks = blocks.withColumn("draw", permuted_index).withColumn(
        "cell", integer_divide("draw", bucket_width)
    )
    return (
        join_null_safe(permuted_blocks, shard_ranges, ["source", "cell"], "inner")
        .filter(F.col("draw").between(first_draw, last_draw))
        .select("number", "epoch", "source", "block", F.col("shard").alias("mix_shard"))
    )
