"""Invertible transforms that reduce skewness in counts: logarithms and the Yeo-Johnson family."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expm1, ln, log1p, rint, signum, when

from tallycast.functions.arithmetic import finite


@dataclass(frozen=True)
class Logarithm:
    """A logarithm with the given ``base``, optionally adding one to the value first."""

    base: float
    plus_one: bool

    def apply(self, value: Column) -> Column:
        """Return the logarithm, or null for values outside its domain."""
        return (log1p(value) if self.plus_one else ln(value)) / math.log(self.base)

    def undo(self, value: Column) -> Column:
        """Invert the logarithm and round to a whole number, because the original values are counts."""
        natural_log = value * math.log(self.base)
        return finite(rint(expm1(natural_log) if self.plus_one else exp(natural_log)))


# Supported logarithms, keyed by name.
LOGARITHMS = {
    "log": Logarithm(math.e, plus_one=False),
    "log1p": Logarithm(math.e, plus_one=True),
    "log2": Logarithm(2, plus_one=False),
    "log2_1p": Logarithm(2, plus_one=True),
    "log10": Logarithm(10, plus_one=False),
    "log10_1p": Logarithm(10, plus_one=True),
}


def yeo_johnson(value: Column, exponent: Column) -> Column:
    """Apply the power transform of Yeo and Johnson (2000), which preserves sign and order."""
    return yeo_johnson_of_log(signum(value), log1p(F.abs(value)), exponent)


def yeo_johnson_of_log(sign: Column, log_magnitude: Column, exponent: Column) -> Column:
    """Compute ``yeo_johnson`` from a value's sign and ``log_magnitude = ln(1 + |value|)``."""
    power = _exponent_for_sign(sign, exponent)
    return sign * when(power == 0, log_magnitude).otherwise(
        expm1(power * log_magnitude) / power
    )


def inverse_yeo_johnson(value: Column, exponent: Column) -> Column:
    """Invert ``yeo_johnson``, returning null if ``value`` is outside the transform's range."""
    power = _exponent_for_sign(value, exponent)
    magnitude = F.abs(value)
    log_magnitude = when(power == 0, magnitude).otherwise(
        log1p(power * magnitude) / power
    )
    return finite(signum(value) * expm1(log_magnitude))


def _exponent_for_sign(sign: Column, exponent: Column) -> Column:
    return when(sign < 0, 2 - exponent).otherwise(exponent)
