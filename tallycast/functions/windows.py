"""Sliding-window functions evaluated at one ``index`` of a series. Periods count elements, not days.

They use only lookups and sums, which support Spark code generation. Use them with ``pos`` in
``to_cells``, or with ``map_indices`` to produce a complete series.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, least, pmod, zeroifnull


def rate(
    values: Column,
    index: Column,
    periods: int = 1,
    order: int = 1,
    reverse: bool = False,
    per_period: bool = False,
) -> Column:
    """Return the finite difference over ``periods`` elements: velocity (``order`` 1), acceleration (2), etc.

    With ``reverse``, the time axis is reversed, so an increasing series has a negative rate. With
    ``per_period``, each difference is divided by ``periods``. Returns null if a required value is missing.
    """
    if periods < 1 or order < 1:
        raise ValueError("periods and order must be at least 1")
    step = periods if reverse else -periods
    diff = _sum(
        get(values, index + k * step) * ((-1) ** k * math.comb(order, k))
        for k in range(order + 1)
    )
    return diff / periods**order if per_period else diff


def moving_total(values: Column, index: Column, size: int) -> Column:
    """Return the sum of up to ``size`` elements ending at ``index``, ignoring nulls."""
    return _sum(zeroifnull(value) for value in _trailing_values(values, index, size))


def moving_average(values: Column, index: Column, size: int) -> Column:
    """Return the mean of the ``size`` elements ending at ``index``, or null if any is missing."""
    return _sum(_trailing_values(values, index, size)) / size


def gaussian_smooth(
    values: Column, index: Column, sigma: float, truncate: float = 4.0
) -> Column:
    """Return the Gaussian-weighted mean, truncating the kernel at ``truncate`` standard deviations per side.

    Both boundaries are reflected (c b a | a b c | c b a), which preserves the series total. Returns
    null if the window contains a null.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")
    radius = int(truncate * sigma + 0.5)
    kernel = {
        offset: math.exp(-0.5 * (offset / sigma) ** 2)
        for offset in range(-radius, radius + 1)
    }
    total_weight = sum(kernel.values())
    period = 2 * F.size(values)
    last_phase = period - 1

    def get_reflected_value(offset: int) -> Column:
        phase = pmod(index + offset, period)
        return values[least(phase, last_phase - phase)]

    return _sum(
        get_reflected_value(offset) * (weight / total_weight)
        for offset, weight in kernel.items()
    )


def _trailing_values(values: Column, index: Column, size: int) -> list[Column]:
    if size < 1:
        raise ValueError("size must be at least 1")
    return [get(values, index - lag) for lag in range(size)]


def _sum(terms: Iterable[Column]) -> Column:
    return functools.reduce(operator.add, terms)
