"""Date arithmetic in the session time zone, which the library sets to UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, trunc, unix_micros

from buyerlens.functions.columns import ColumnOrName

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate to the first day of the month."""
    return trunc(timestamp, "month")


def calendar_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return calendar days from ``start`` to ``end``. For example, 23:50 to 00:10 counts as one day."""
    return datediff(end, start).cast("long")


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    return elapsed_micros(start, end) / MICROS_PER_SECOND


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed time in fractional days of 86,400 seconds."""
    return elapsed_micros(start, end) / (SECONDS_PER_DAY * MICROS_PER_SECOND)
