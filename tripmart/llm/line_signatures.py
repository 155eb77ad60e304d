"""Compute the per-line signatures used to filter candidates in a similarity join.

A word's key packs its frequency level above the low ``WORD_BITS`` bits of its hash, so keys sort
rarest first. Word counts are pre-aggregated before the shuffle, and each line's signature is
computed in the task that reads it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import prevent_inlining
from tripmart.llm.hashed_table import HashedTable
from tripmart.session import overridden

LEVELS_PER_DOUBLING = 2
WORD_BITS = 40
# Tolerance so that rounding errors do not exclude a pair exactly at the threshold.
EPSILON = 1e-9
# Lines with at least this many words use a 128-bit bitmap instead of a 64-bit one.
WIDE_BITMAP_WORDS = 64

_WHITESPACE_CHARS = "\t\v\f\r"
_BIT_MASKS = [1 << bit for bit in range(63)] + [-1 << 63]
# Spark's fast aggregation hash map holds 65,536 keys by default; further keys need two lookups.
_COUNT_AGG_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19"}


def line_signatures(texts: DataFrame, threshold: float, counter_bits: int) -> DataFrame:
    """Compute a signature per non-blank line from ``doc``, ``checksum`` and ``text`` columns.

    ``place`` packs the checksum above the line number. ``line_hash`` and ``size`` describe the
    line's word set. Each word toggles one bit in ``bits``, and half of all words also toggle it in
    ``half_bits``. ``prefix`` holds the keys of the rarest words; a similar line must contain at
    least one of them.
    """
    frequency_table = _build_frequency_table(texts, counter_bits)

    def build_sort_key(hash_: Column) -> Column:
        # Spark only sorts an array without boxing if its elements are non-nullable.
        level = F.coalesce(frequency_table.unpaged(hash_), F.lit(0))
        return F.shiftleft(level, WORD_BITS).bitwiseOR(
            hash_.bitwiseAND((1 << WORD_BITS) - 1)
        )

    size = F.size("hashes")
    sorted_keys = F.sort_array(F.transform("hashes", build_sort_key))
    return _hash_line_words(texts).select(
        "doc",
        "place",
        F.aggregate("hashes", F.lit(0).cast("long"), _xor).alias("line_hash"),
        size.alias("size"),
        _bitmap(_BIT_MASKS).alias("bits"),
        F.when(size >= WIDE_BITMAP_WORDS, _bitmap([0] * 64 + _BIT_MASKS)).alias(
            "half_bits"
        ),
        F.slice(sorted_keys, 1, prefix_length(size, threshold)).alias("prefix"),
    )


def split_normalized_lines() -> Column:
    """Split ``text`` into lines, normalising whitespace so that word splitting needs no regex."""
    text = F.col("text")
    text_bytes = text.cast("binary")
    has_other_whitespace = F.greatest(
        *(F.contains(text_bytes, F.lit(char.encode())) for char in _WHITESPACE_CHARS)
    )
    normalized = F.when(
        has_other_whitespace, F.regexp_replace(text, f"[{_WHITESPACE_CHARS}]", " ")
    ).otherwise(text)
    return F.split(normalized, "\n")


def encode_line_position(line_number: Column) -> Column:
    """Pack the document checksum and line number into one value that preserves their sort order."""
    return F.shiftleft(F.col("checksum").cast("long"), 32) + line_number


def prefix_length(size: Column, overlap_ratio: float) -> Column:
    """Return the prefix length needed to intersect any subset with ``overlap_ratio`` of the words."""
    return (size - F.ceil(size * overlap_ratio - EPSILON) + 1).cast("int")


def _build_frequency_table(texts: DataFrame, counter_bits: int) -> HashedTable:
    """Count words by hash bucket and store each count as a log-scale frequency level."""
    hashes = (
        texts.select(F.explode(split_normalized_lines()).alias("line"))
        .select(F.explode(F.split("line", " ")).alias("word"))
        .filter(F.col("word") != "")
        .select(F.xxhash64("word").alias("hash"))
    )
    level = F.floor(LEVELS_PER_DOUBLING * F.log2(F.count("*")))
    with overridden(texts.sparkSession, _COUNT_AGG_CONF):
        return HashedTable(hashes, level, counter_bits)


def _hash_line_words(texts: DataFrame) -> DataFrame:
    """Compute the distinct word ``hashes`` of each non-blank line."""
    hashes = F.transform(F.split("line", " "), lambda word: F.xxhash64(word))
    distinct_hashes = F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))
    # If the checksum were inlined, Spark would rehash the whole text for each of its lines.
    checksum = prevent_inlining(F.col("checksum")).alias("checksum")
    return (
        texts.select("doc", "text", checksum)
        .select(
            "doc",
            "checksum",
            F.posexplode(split_normalized_lines()).alias("number", "line"),
        )
        .filter(F.ltrim("line") != "")
        .select(
            "doc",
            encode_line_position(F.col("number")).alias("place"),
            distinct_hashes.alias("hashes"),
        )
    )


def _xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)


def _bitmap(masks: list[int]) -> Column:
    """Build a bitmap by XORing the ``masks`` selected by the low bits of each of ``hashes``."""

    def toggle_bit(acc: Column, hash_: Column) -> Column:
        return _xor(acc, F.lit(masks)[hash_.bitwiseAND(len(masks) - 1)])

    return F.aggregate("hashes", F.lit(0).cast("long"), toggle_bit)
