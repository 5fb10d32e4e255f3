"""Parse exported strings into typed values. Malformed input becomes null regardless of ANSI mode.

Each cast is guarded by a regex because Spark's casts are too permissive: they accept ``NaN`` and ``12d``
as amounts, a bare number as a year, and a time-only string as a timestamp on the current date.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, octet_length, substring_index, trim, when

_INTEGER_PATTERN = r"^\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"
_AMOUNT_PATTERN = r"^\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_DATE_PREFIX_PATTERN = r"^\s*+(?!0000)\d{4}-\d\d?-\d"
_INFINITY = float("inf")


def read_text(text: Column) -> Column:
    """Trim surrounding spaces and convert empty strings to null. Tabs and line breaks are preserved."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def read_integer(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fraction. ``+4``, ``04`` and ``4.7`` all parse as 4."""
    # Fast path: nearly all positions, installments and scores are a single digit and can skip the regex.
    is_digit = (octet_length(text) == 1) & text.between("0", "9")
    return (
        when(is_digit, text)
        .when(text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1))
        .try_cast("int")
    )


def read_amount(text: Column) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent."""
    # Adding zero normalizes -0.0 to 0.0, so both are treated as the same value downstream.
    parsed = when(text.rlike(_AMOUNT_PATTERN), text).try_cast("double") + 0.0
    return nullif(nullif(parsed, lit(_INFINITY)), lit(-_INFINITY))


def read_time(text: Column) -> Column:
    """Parse a year-first date with optional time, fractional seconds and offset. Defaults to the session time zone."""
    return when(text.rlike(_DATE_PREFIX_PATTERN), text).try_cast("timestamp_ltz")
