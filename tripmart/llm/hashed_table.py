"""A compact hash-to-byte lookup table that built-in expressions can query without a join."""

import struct
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A table has 2 ** bits one-byte slots, so at most 4 MB are collected and sent to tasks.
FEWEST_BITS, MOST_BITS = 2, 22
# Up to this size, inlining the table as a single literal adds at most 0.5 MB to a query plan.
MAX_UNPAGED_BITS = 18

# The fastest byte-to-integer conversion in Spark takes the top byte of the CRC32, which is a
# bijection. This is the inverse mapping: index n holds the byte that decodes to n.
_BYTES_BY_CRC32 = sorted(range(256), key=lambda byte: zlib.crc32(bytes([byte])))
_NUM_CHUNKS = 100


class HashedTable:
    """Buckets rows by ``hash`` and stores one aggregate (0 to 255) per slot; empty slots are 0."""

    def __init__(self, rows: DataFrame, aggregate: Column, bits: int):
        self._bits = min(max(bits, FEWEST_BITS), MOST_BITS)
        hex_entry = F.lpad(F.hex(F.shiftleft("slot", 8) + F.col("value")), 8, "0")
        chunks = (
            rows.groupBy(F.shiftrightunsigned("hash", 64 - self._bits).alias("slot"))
            .agg(aggregate.alias("value"))
            .groupBy(F.col("slot") % _NUM_CHUNKS)
            .agg(F.unhex(F.concat_ws("", F.collect_list(hex_entry))))
        )
        table = bytearray(_BYTES_BY_CRC32[:1]) * (1 << self._bits)
        for _, entries in chunks.collect():
            for (packed,) in struct.iter_unpack(">I", entries):
                table[packed >> 8] = _BYTES_BY_CRC32[packed % 256]

        self._table = table
        # Split into pages: a single literal would be printed in full in every plan Spark retains.
        self._page_size = len(table) >> FEWEST_BITS
        page_starts = range(0, len(table), self._page_size)
        self._pages = F.array(
            *(F.lit(table[start : start + self._page_size]) for start in page_starts)
        )

    @classmethod
    def marking(cls, rows: DataFrame) -> "HashedTable":
        """Build a table mapping each ``hash`` to 1, with few false positives if size permits."""
        return cls(rows, F.lit(1), (8 * rows.count()).bit_length())

    def __getitem__(self, hash_: Column) -> Column:
        page = self._pages[F.shiftrightunsigned(hash_, 64 - FEWEST_BITS)]
        offset = F.shiftrightunsigned(hash_, 64 - self._bits).bitwiseAND(
            self._page_size - 1
        )
        return _read(page, offset)

    def unpaged(self, hash_: Column) -> Column:
        """Return ``self[hash_]`` in fewer steps, for higher-order functions, which lack codegen."""
        if self._bits > MAX_UNPAGED_BITS:
            return self[hash_]
        return _read(F.lit(self._table), F.shiftrightunsigned(hash_, 64 - self._bits))


def _read(page: Column, offset: Column) -> Column:
    return F.shiftright(F.crc32(F.substring(page, offset.cast("int") + 1, 1)), 24)
