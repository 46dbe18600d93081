"""Numeric column expressions that handle null and non-finite values."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def double_literal(value: float | None) -> Column:
    """Return a DOUBLE literal, or a typed null for ``None``."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def finite_or_zero(value: Column | str) -> Column:
    return finite(value).otherwise(0.0)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def total(value: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int = 4
) -> Column:
    """Divide two counts and round half up. Decimal division avoids floating-point error on ties."""
    ratio = F.try_divide(
        *(as_column(count).cast("decimal(19,0)") for count in (numerator, denominator))
    )
    return F.round(ratio, decimals).cast("double")


@dataclass(frozen=True)
class Range:
    """Minimum and maximum of a column. Both are None if it has no finite values."""

    low: float | None
    high: float | None

    def rescale(self, value: Column | str, upper: float) -> Column:
        """Min-max scale the value to ``[0, upper]``, or return null if the range has no width.

        Divide before multiplying: in the reverse order, floating-point error pushes some values
        that should equal a threshold just above it.
        """
        if self.low is None or self.low == self.high:
            return double_literal(None)
        return finite((as_column(value) - self.low) / (self.high - self.low) * upper)
