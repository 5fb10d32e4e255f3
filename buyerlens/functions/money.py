"""Exact arithmetic on monetary amounts.

Floating-point sums are order-dependent, so the last cent could vary with partitioning. Amounts are
therefore summed as decimals and cast to double only on output. Values that would overflow the
decimal type are summed separately as doubles, so every finite amount is included.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    negative,
    rint,
    signum,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from buyerlens.functions.columns import ColumnOrName, column, named

AMOUNT_TYPE = "decimal(28,6)"
TOTAL_TYPE = "decimal(38,6)"

# Amounts of this magnitude or greater overflow AMOUNT_TYPE.
_AMOUNT_OVERFLOW_LIMIT = 1e22

# Upper bound on the relative error of a double-precision quotient.
_DOUBLE_TOLERANCE = 1e-15


@dataclass(frozen=True)
class Amount:
    """A monetary amount: an ``exact`` decimal plus an ``excess`` double that is null unless a value overflows.

    In a DataFrame, the two parts are stored in the columns ``<name>`` and ``<name>_excess``.
    """

    exact: Column
    excess: Column

    @classmethod
    def of(cls, value: ColumnOrName) -> Amount:
        """Create an amount from a double, using its decimal representation to six places."""
        overflows = F.abs(column(value)) >= _AMOUNT_OVERFLOW_LIMIT
        return cls(
            exact(when(overflows, 0.0).otherwise(column(value))),
            when(overflows, column(value)),
        )

    @classmethod
    def at(cls, name: str) -> Amount:
        """Reference the amount stored in the columns ``<name>`` and ``<name>_excess``."""
        return cls(*map(col, amount_columns(name)))

    def map(self, func: Callable[[Column], Column]) -> Amount:
        """Apply a linear operation, such as a sum or filter, to both parts."""
        return Amount(func(self.exact), func(self.excess))

    def sum(self) -> Amount:
        """Return the aggregate sum, or null if there are no amounts."""
        return self.map(F.sum)

    def total(self, condition: Column | None = None) -> Amount:
        """Return the aggregate sum, optionally filtered by ``condition``, or 0 if there are no amounts."""
        return (
            (
                self
                if condition is None
                else self.map(lambda part: when(condition, part))
            )
            .sum()
            .or_zero()
        )

    def running(self, window: WindowSpec) -> Amount:
        """Return the sum over a window."""
        return self.map(lambda part: F.sum(part).over(window))

    def or_zero(self) -> Amount:
        return Amount(coalesce(self.exact, lit(0)), self.excess)

    def __add__(self, other: Amount) -> Amount:
        return Amount(
            self.exact + other.exact,
            coalesce(self.excess + other.excess, self.excess, other.excess),
        )

    def __mul__(self, factor: Column | int) -> Amount:
        return self.map(lambda part: part * factor)

    def __sub__(self, other: Amount) -> Amount:
        return self + other.map(negative)

    def columns(self, name: str) -> dict[str, Column]:
        """Return both parts keyed by column name, for use in ``withColumns``."""
        return dict(zip(amount_columns(name), (self.exact, self.excess)))

    def named(self, name: str) -> list[Column]:
        """Return both parts as aliased columns, for use in ``select`` or ``agg``."""
        return named(self.columns(name))

    def double(self, decimals: int | None = None) -> Column:
        """Combine both parts into a double for output, optionally rounded half away from zero."""
        exact_part = (
            self.exact.cast("double")
            if decimals is None
            else round_half_up(self.exact, decimals)
        )
        return exact_part + coalesce(self.excess, lit(0.0))

    def per(self, divisor: Amount | Column, decimals: int) -> Column:
        """Divide by an amount or count, as in ``rounded_ratio``. The result is approximate if either has an excess."""
        divisor = (
            divisor
            if isinstance(divisor, Amount)
            else Amount(divisor, lit(None).cast("double"))
        )
        approx_ratio = F.round(ratio(self.double(), divisor.double()), decimals)
        has_excess = (self.excess != 0) | (divisor.excess != 0)
        return when(has_excess, approx_ratio).otherwise(
            rounded_ratio(self.exact, divisor.exact, decimals)
        )


def amount_columns(name: str) -> tuple[str, str]:
    """Return the names of the two columns that store an ``Amount``."""
    return name, f"{name}_excess"


def amount_fields(name: str) -> str:
    """Return the DDL schema fragment for the two columns of an ``Amount``."""
    return f"{name} {TOTAL_TYPE}, {amount_columns(name)[1]} double"


def exact(value: ColumnOrName) -> Column:
    """Cast a number below 10^22 to a decimal with scale 6. Use ``Amount`` for monetary values of any size."""
    return column(value).cast(AMOUNT_TYPE)


def total(amount: ColumnOrName) -> Column:
    """Return the aggregate sum of decimals or counts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a decimal half away from zero and cast it to double."""
    return F.round(value, decimals).cast("double")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(column(numerator).cast("double"), denominator)


def rounded_mean(integer_sum: Column, count: Column, decimals: int) -> Column:
    """Return ``integer_sum / count`` rounded exactly, half away from zero, or null if the count is 0."""
    scale = 10**decimals
    rounding_offset = when(integer_sum < 0, -count).otherwise(count)
    return (
        call_function(
            "div",
            integer_sum * (2 * scale) + rounding_offset,
            when(count > 0, count * 2),
        )
        / scale
    )


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return the exact quotient of decimals or counts, rounded half away from zero, or null if the denominator is 0.

    Decimal division is slow and rounds implicitly, which can cause double-rounding errors. The division
    therefore uses doubles, and near-ties are resolved by cross-multiplying the decimals.
    """
    scale = 10**decimals
    scaled_ratio = ratio(numerator, denominator) * scale
    magnitude = F.abs(scaled_ratio)
    lower = floor(magnitude)
    is_near_tie = (F.abs(magnitude - lower - 0.5) <= magnitude * _DOUBLE_TOLERANCE) & (
        magnitude < 1 / _DOUBLE_TOLERANCE
    )
    dividend = F.abs(numerator).cast(TOTAL_TYPE)
    divisor = F.abs(denominator).cast(TOTAL_TYPE)
    rounds_up = dividend * (2 * scale) >= divisor * (lower * 2 + 1)
    rounded = when(
        is_near_tie, signum(scaled_ratio) * (lower + rounds_up.cast("int"))
    ).otherwise(rint(scaled_ratio))
    # Adding zero normalizes -0.0 to 0.0.
    return rounded / scale + 0.0


def amounts_as_doubles(df: DataFrame) -> DataFrame:
    """Collapse each ``Amount`` column pair into a single double column for output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    converted = df.withColumns(
        {name: Amount.at(name).double() for name in decimal_cols}
    )
    return converted.drop(*(amount_columns(name)[1] for name in decimal_cols))
