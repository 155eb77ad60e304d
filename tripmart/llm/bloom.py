"""A blocked Bloom filter over 64-bit hashes (Putze, Sanders and Singler, 2007).

Each key maps to one block of eight 64-bit words (a cache line) and sets one bit in each word. The
filter is built with a Spark aggregation and probed in batches inside tasks.
"""

from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS = 8
BLOCK_BYTES = 8 * BLOCK_WORDS
_BITS_PER_PROBE = 6


def build_filter(
    hashes: DataFrame, expected_keys: int, bits_per_key: int, max_bytes: int
) -> np.ndarray:
    """Build a filter sized for ``expected_keys`` values of ``hash``, one row of words per block.

    The size is capped at ``max_bytes``, with a minimum of one block. Additional keys only increase
    the false positive rate.
    """
    required_blocks = ceil(expected_keys * bits_per_key / 8 / BLOCK_BYTES)
    num_blocks = max(1, min(required_blocks, max_bytes // BLOCK_BYTES))
    bit_positions = (
        F.shiftrightunsigned("hash", 64 - _BITS_PER_PROBE * (word_index + 1))
        .bitwiseAND(63)
        .cast("int")
        for word_index in range(BLOCK_WORDS)
    )
    words = (
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), pos))
        for pos in bit_positions
    )
    populated_blocks = (
        hashes.groupBy(F.pmod("hash", F.lit(num_blocks))).agg(*words).toArrow()
    )

    block_indices, *columns = (column.to_numpy() for column in populated_blocks.columns)
    bloom_filter = np.zeros((num_blocks, BLOCK_WORDS), np.int64)
    bloom_filter[block_indices] = np.column_stack(columns)
    return bloom_filter


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible; false negatives are not."""
    bit_positions = (
        hashes[:, None] >> 64 - _BITS_PER_PROBE * np.arange(1, BLOCK_WORDS + 1) & 63
    )
    return (bloom_filter[hashes % len(bloom_filter)] >> bit_positions & 1).all(axis=1)
