"""Exact sums and means of distances and monetary amounts.

Floating-point sums depend on row order, so warehouse layers would not reconcile to the cent.
Taxi meters record values in hundredths, so these aggregates sum integer values instead, splitting
each amount into two limbs: a high limb in multiples of ``_LIMB_BASE`` units and a low limb with
the remainder in hundredths. Totals are exact up to 1e20 units and are cast to double only at the
end. Beyond that, the high limb loses precision like any double, so extreme outliers do not cause
an overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName, as_column

_LIMB_BASE = 2**14


def to_hundredths(amount: ColumnOrName) -> Column:
    """Convert an amount to the nearest whole number of hundredths."""
    return F.rint(as_column(amount) * 100)


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum a group's amounts exactly and return the nearest double, or null if there are none."""
    high_sum, low_sum = _limb_sums(amount)
    decimal_sum = (
        high_sum.try_cast("long").cast("decimal(19,0)") * _LIMB_BASE
        + low_sum.cast("decimal(19,0)") / 100
    )
    return F.coalesce(decimal_sum.cast("double"), high_sum * _LIMB_BASE)


def sum_of_hundredths(amount: ColumnOrName) -> Column:
    """Sum a group's amounts in hundredths, for use in division."""
    high_sum, low_sum = _limb_sums(amount)
    return high_sum * (100 * _LIMB_BASE) + low_sum


def rounding_tolerance(partial_sums: ColumnOrName) -> Column:
    """Return the error bound between a group's stored partial sums and its source total.

    A double can no longer resolve hundredths at 7e13. The bound stays below 0.01 up to 1e13.
    """
    return F.sum(F.abs(partial_sums) * 2.0**-50)


def total(count: ColumnOrName) -> Column:
    """Sum a group's counts, returning 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def pooled_mean(partial_sums: ColumnOrName, counts: ColumnOrName) -> Column:
    """Aggregate partial sums and counts into a mean that weights every source value equally."""
    return F.try_divide(sum_of_hundredths(partial_sums), F.sum(counts) * 100)


def rounded_mean(partial_sums: ColumnOrName, counts: ColumnOrName) -> Column:
    """Return a group's ``pooled_mean`` to two decimals, rounding half away from zero.

    Rounding is done in hundredths, where ties are exact: a double can represent 100.5 but not 1.005.
    """
    return F.round(F.try_divide(sum_of_hundredths(partial_sums), F.sum(counts))) / 100


def floor_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for every bigint."""
    dividend = as_column(dividend)
    truncated = F.call_function("div", dividend, F.lit(divisor))
    return truncated - (dividend % divisor < 0).cast("long")


def _limb_sums(amount: ColumnOrName) -> tuple[Column, Column]:
    amount = as_column(amount)
    high_limb = F.rint(amount / _LIMB_BASE)
    return F.sum(high_limb), F.sum(
        F.floor(to_hundredths(amount - high_limb * _LIMB_BASE))
    )
