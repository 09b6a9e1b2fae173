"""Normalize counts by population and area so they are comparable across regions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

from tallycast.functions.arithmetic import from_per_unit, per_unit


class Scaler(NamedTuple):
    """Express a count as a rate per ``per`` units of the region attribute ``divisor``."""

    divisor: str
    per: float


# Per 1,000 people, and per 1,000 square metres of land. By default both apply, in this order.
SCALERS = {"population": Scaler("pop", 1000), "area": Scaler("aland", 1000)}
DEFAULT_SCALERS = tuple(SCALERS.values())


def scale(count: Column, scalers: Sequence[Scaler] = DEFAULT_SCALERS) -> Column:
    """Apply the scalers in order. The result is null where a divisor is null or 0."""
    for divisor, per in scalers:
        count = per_unit(count, col(divisor), per)
    return count


def unscale(value: Column, scalers: Sequence[Scaler] = DEFAULT_SCALERS) -> Column:
    """Invert ``scale`` by undoing the scalers in reverse order."""
    for divisor, per in reversed(scalers):
        value = from_per_unit(value, col(divisor), per)
    return value
