"""A keyed permutation of the integers in ``[0, count)``, as a column expression.

A Feistel network permutes a domain whose size is ``count`` rounded up to a perfect square.
Out-of-range results are permuted again until they are in range (cycle walking), which keeps the
mapping bijective (Black and Rogaway, 2002). Any task can compute the permutation or its inverse
without a lookup table.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.llm.frames import integer_divide

FEISTEL_ROUNDS = 8


def permute(index: Column, count: Column, key: Column) -> Column:
    """Return the position of ``index`` in the permutation of ``[0, count)`` defined by ``key``."""
    radix = _half_domain_size(count)

    def apply_round(value: Column, round_num: Column) -> Column:
        high = integer_divide(value, radix)
        low = value % radix
        return (
            low * radix + (high + _round_function(low, round_num, key, radix)) % radix
        )

    return _cycle_walk(
        index, count, F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), apply_round
    )


def unpermute(position: Column, count: Column, key: Column) -> Column:
    """Return the index that ``permute`` maps to ``position``."""
    radix = _half_domain_size(count)

    def invert_round(value: Column, round_num: Column) -> Column:
        high = integer_divide(value, radix)
        low = value % radix
        return (
            F.pmod(low - _round_function(high, round_num, key, radix), radix) * radix
            + high
        )

    return _cycle_walk(
        position, count, F.sequence(F.lit(FEISTEL_ROUNDS), F.lit(1)), invert_round
    )


def _half_domain_size(count: Column) -> Column:
    return F.ceil(F.sqrt(count))


def _round_function(
    half: Column, round_num: Column, key: Column, radix: Column
) -> Column:
    return F.pmod(F.xxhash64(key, round_num, half), radix)


def _cycle_walk(
    start: Column,
    count: Column,
    rounds: Column,
    apply_round: Callable[[Column, Column], Column],
) -> Column:
    def apply_network(value: Column) -> Column:
        return F.aggregate(rounds, value, apply_round)

    def walk_until_in_range(initial: Column) -> Column:
        # Cycle walking never revisits a value, so the out-of-range count bounds the iterations.
        iterations = F.sequence(
            F.lit(1), _half_domain_size(count) * _half_domain_size(count) - count
        )
        result = F.aggregate(
            iterations,
            initial,
            lambda acc, _: F.when(acc < count, acc).otherwise(apply_network(acc)),
        )
        return F.when(initial < count, initial).otherwise(result)

    return F.aggregate(rounds, start.cast("long"), apply_round, walk_until_in_range)
