"""The main forecasting model: a piecewise-linear trend plus weekly and yearly seasonality."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, sin, transform

from tallycast.forecasting.models import PARAMETERS_COL, Model, predict_steps
from tallycast.functions.expressions import array_literal, prevent_inlining
from tallycast.functions.series import total
from tallycast.kernels.additive import FitSettings, FourierTerm, fit_batch


class Seasonality(NamedTuple):
    """A ``period``-day seasonal component, enabled when a series spans ``min_days`` and has ``min_values`` values."""

    period: float
    harmonics: int
    min_days: int
    min_values: int


WEEKLY = Seasonality(period=7, harmonics=3, min_days=14, min_values=8)
YEARLY = Seasonality(period=365.25, harmonics=10, min_days=730, min_values=56)


@dataclass(frozen=True)
class AdditiveModel(Model):
    """Fit a piecewise-linear trend plus seasonality to each series independently, ignoring nulls.

    ``bends``, ``bend_range``
        The number of potential trend changepoints, and the leading fraction of the history they span.
    ``bend_scale``, ``season_scale``
        Prior scales. Larger values make the trend and the seasonality more flexible.
    ``tail_weight``
        Inverse degrees of freedom of the noise; 0 means Gaussian noise. Heavy tails make the fit
        robust to reporting backlogs and skipped days. They only apply beyond the sampling noise
        expected of counts, so sparse cases in small regions keep their full weight.

    Series are sent to Python in Arrow batches without a shuffle, and only the fitted parameters are returned.
    """

    bends: int = 25
    bend_range: float = 0.8
    bend_scale: float = 0.05
    season_scale: float = 10.0
    tail_weight: float = 0.25
    seasons: tuple[Seasonality, ...] = (WEEKLY, YEARLY)

    def __post_init__(self) -> None:
        if (
            min(self.bend_scale, self.season_scale) <= 0
            or min(self.bends, self.tail_weight) < 0
        ):
            raise ValueError(
                "The scales must be positive, and bends and tail_weight must not be negative"
            )
        if not 0 <= self.bend_range <= 1:
            raise ValueError("bend_range must lie between 0 and 1")

    def fit(self, series_df: DataFrame, horizon: int) -> DataFrame:
        # Spark can fail to plan a Python UDF when a transform's array lambdas are inlined into its arguments.
        prepared_df = series_df.withColumn("values", prevent_inlining(col("values")))
        return prepared_df.withColumn(PARAMETERS_COL, self.parameters(col("values")))

    def parameters(self, values: Column) -> Column:
        """Build the parameters column for ``fit``. Several such columns share one round trip to Python."""
        settings = FitSettings(
            self._waves(),
            self.bends,
            self.bend_range,
            self.bend_scale,
            self.season_scale,
            self.tail_weight,
        )

        @arrow_udf("array<double>")
        def fit_additive(
            dates: pa.Array, values: pa.Array, origins: pa.Array
        ) -> pa.Array:
            return fit_batch(dates, values, origins, settings)

        return fit_additive("dates", values, "origin")

    def predict(self, parameters: Column, horizon: int) -> Column:
        fourier_terms = self._waves()
        frequencies = array_literal(
            [term.frequency for term in fourier_terms], "double"
        )
        phases = array_literal([term.phase for term in fourier_terms], "double")

        def predict_step(params: Column, step: Column) -> Column:
            level = params[0]
            slope = params[1]
            weights = F.slice(params, 3, len(fourier_terms))
            seasonal_terms = transform(
                weights,
                lambda weight, i: weight * sin(frequencies[i] * step + phases[i]),
            )
            return level + slope * step + total(seasonal_terms)

        return predict_steps(parameters, horizon, predict_step)

    def _waves(self) -> tuple[FourierTerm, ...]:
        """Return a sine and a cosine term per harmonic, in ascending order of required history."""
        return tuple(
            FourierTerm(
                2 * math.pi * harmonic / season.period,
                phase,
                season.min_days,
                season.min_values,
            )
            for season in sorted(self.seasons, key=lambda season: season.min_days)
            for harmonic in range(1, season.harmonics + 1)
            for phase in (0.0, math.pi / 2)
        )
