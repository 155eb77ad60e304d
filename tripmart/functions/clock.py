"""Date and duration expressions for timezone-naive timestamps.

Taxi meters record local time without a time zone. ``date_format``, ``date_trunc`` and
``timestampdiff`` convert these timestamps through the session time zone, which shifts them around
daylight saving time transitions, so this module avoids those functions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName, as_column

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MICROS_PER_SECOND = 1_000_000


def day_of(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def month_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(day_of(time), "month")


def date_key(time: ColumnOrName) -> Column:
    """Convert a timestamp to its date dimension key, an integer in yyyyMMdd format."""
    date_col = day_of(time)
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a yyyyMMdd date key to a date."""
    key = as_column(key)
    year = F.floor(key / 10_000).cast("int")
    return F.make_date(year, (F.pmod(key, 10_000) / 100).cast("int"), F.pmod(key, 100))


def weekday_name(date_col: ColumnOrName) -> Column:
    """Return the full English weekday name for a date."""
    return F.elt(F.weekday(date_col) + 1, *map(F.lit, WEEKDAYS))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar months, negative if ``end`` is in an earlier month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def hours_interval(hours: int) -> Column:
    """Return an interval of whole hours for comparison with timestamp differences."""
    return F.make_dt_interval(hours=F.lit(hours))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock duration from ``start`` to ``end`` in integer microseconds."""
    microsecond = F.expr("INTERVAL '0.000001' SECOND")
    return F.call_function("div", as_column(end) - as_column(start), microsecond)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock duration from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def to_epoch_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to integer microseconds since 1970-01-01, ignoring time zones."""
    return micros_between(timestamp_ntz_literal("1970-01-01"), time)


def timestamp_ntz_literal(iso_string: str | None) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO 8601 string."""
    return F.lit(iso_string).cast("timestamp_ntz")
