"""Deterministic keys and fingerprints derived only from row values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of independent 64-bit hashes combined into a fingerprint.
FINGERPRINT_HASH_COUNT = 2


def source_row_key(
    file_col: str = "source_file", row_col: str = "source_row"
) -> Column:
    """Build a key from file name and row number. Row numbers have no ``#``, so keys cannot collide."""
    return F.concat_ws("#", file_col, row_col)


def content_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of numeric and timestamp columns, encoding nulls as empty fields."""
    fields = []
    for name in columns:
        text = F.col(name).cast("string")
        # Normalize -0.0 (a reversed zero amount), which equals 0.0 but casts to a different string.
        normalized = F.replace(
            F.concat(text, F.lit("|")), F.lit("-0.0|"), F.lit("0.0|")
        )
        fields.append(F.coalesce(normalized, F.lit("|")))
    return F.sha2(F.concat(*fields), 256)


def bitmap_bucket(key: str) -> Column:
    """Return a key's bitmap bucket of 64 consecutive integers. See ``bitmap_count_distinct``."""
    return F.shiftright(key, 6)


def bitmap_count_distinct(key: str) -> Column:
    """Return the exact distinct key count for rows grouped by ``bitmap_bucket``.

    Each key sets one bit, so counting dense keys shuffles only one row per 64 keys.
    """
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key, 64).cast("int")
    )
    return F.bit_count(F.bit_or(bitmask))


def multiset_fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent checksum.

    Row hashes are summed, which allows partial aggregation and keeps duplicates from cancelling
    out. Spark's hash skips nulls, so null flags distinguish ``(x, null)`` from ``(null, x)``.
    """
    fields = [*(F.isnull(name) for name in columns), *columns]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(salt), *fields).cast("decimal(28,0)"))
        for salt in range(FINGERPRINT_HASH_COUNT)
    ]
    return F.sha2(F.concat_ws("|", F.count("*"), *hash_sums), 256)
