"""Helpers for rates, growth and code formatting. Undefined results are null, never NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, lpad, try_divide, when


def finite(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    return when(F.abs(value) < math.inf, value)


def not_below_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)


def per_unit(count: Column, units: Column, per: float) -> Column:
    """Return ``count`` per ``per`` units, such as people or square metres; null if ``units`` is 0 or null."""
    return try_divide(count * float(per), units)


def from_per_unit(rate: Column, units: Column, per: float) -> Column:
    """Convert a rate back to a count; the inverse of ``per_unit``."""
    return rate * units / float(per)


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percent change from ``previous`` to ``current``, dividing by 1 if ``previous`` is 0."""
    return (current - previous) * 100.0 / when(previous == 0, 1).otherwise(previous)


def zero_pad(code: Column, width: Column | int) -> Column:
    """Cast ``code`` to a string and left-pad it with zeros to ``width``, without truncating."""
    digits = code.cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), lit("0"))
