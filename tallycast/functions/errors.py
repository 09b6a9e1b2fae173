"""Forecast error measures. Each takes the actual value and the forecast."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

ErrorMeasure = Callable[[Column, Column], Column]


def power_error(actual: Column, forecast: Column, power: int = 2) -> Column:
    """Return the signed error raised to ``power`` (the squared error by default)."""
    return F.pow(actual - forecast, power)


def percent_error(actual: Column, forecast: Column) -> Column:
    """Return the error as a percentage of ``actual``, or null if ``actual`` is 0."""
    return try_divide((actual - forecast) * 100.0, actual)


def absolute_percent_error(actual: Column, forecast: Column) -> Column:
    return F.abs(percent_error(actual, forecast))


ERROR_MEASURES: Mapping[str, ErrorMeasure] = MappingProxyType(
    {
        "sq_error": power_error,
        "perc_error": percent_error,
        "abs_perc_error": absolute_percent_error,
    }
)
