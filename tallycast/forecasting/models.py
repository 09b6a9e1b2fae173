"""Closed-form per-series models. Fitting and forecasting run as array expressions in the JVM."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    raise_error,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from tallycast.functions.arithmetic import finite, not_below_zero
from tallycast.functions.expressions import bind_once
from tallycast.functions.series import mean, drop_nulls, tail, total

PARAMETERS_COL = "parameters"

# Observations as (t, y, day): t is days since the origin, and day is the position in the period (null if y is null).
_POINTS_SQL = """zip_with(dates, values, (date, y) -> named_struct(
    't', double(datediff(date, origin)), 'y', y, 'day', if(y IS NULL, NULL, pmod(datediff(date, origin), {period}))))"""

# The centroid of the `points` array and its centered sums of squares and cross-products.
_MOMENTS_SQL = """
    aggregate(points, named_struct('t', 0D, 'y', 0D, 'tt', 0D, 'ty', 0D),
        (s, p) -> named_struct('t', s.t + p.t, 'y', s.y + p.y, 'tt', s.tt + p.t * p.t, 'ty', s.ty + p.t * p.y),
        s -> if(size(points) = 0, NULL, named_struct(
            't', s.t / size(points), 'y', s.y / size(points),
            'tt', s.tt - s.t * s.t / size(points), 'ty', s.ty - s.t * s.y / size(points))))"""


class Model(ABC):
    """Base class for forecasting models. Instances hold settings only; fitted parameters are stored in a column."""

    @abstractmethod
    def fit(self, series_df: DataFrame, horizon: int) -> DataFrame:
        """Add ``PARAMETERS_COL``, which holds everything needed to forecast without the history."""

    @abstractmethod
    def predict(self, parameters: Column, horizon: int) -> Column:
        """Return an array of forecasts for the ``horizon`` days after the origin, with nulls where unknown."""


class FixedHorizonModel(Model):
    """A model that stores its forecasts during ``fit`` and so cannot predict beyond the fitted horizon."""

    def predict(self, parameters: Column, horizon: int) -> Column:
        horizon_error = raise_error(
            f"The model was fitted for fewer than {horizon} steps"
        )
        return when(size(parameters) < horizon, horizon_error).otherwise(
            transform(F.slice(parameters, 1, horizon), finite)
        )


def predict_steps(
    parameters: Column, horizon: int, predict_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``predict_fn(parameters, step)`` for steps 1 to ``horizon``."""
    return transform(
        array_repeat(parameters, horizon),
        lambda params, index: predict_fn(params, index + 1),
    )


@dataclass(frozen=True)
class Naive(Model):
    """Forecast the historical mean for every step, clipping negative values to 0."""

    def fit(self, series_df: DataFrame, horizon: int) -> DataFrame:
        return series_df.withColumn(PARAMETERS_COL, self.level(col("values")))

    @staticmethod
    def level(values: Column) -> Column:
        """Return the constant forecast value: the mean, clipped at 0."""
        return bind_once(mean(values), not_below_zero)

    def predict(self, parameters: Column, horizon: int) -> Column:
        return array_repeat(parameters, horizon)


@dataclass(frozen=True)
class RecursiveModel(Model):
    """Apply ``statistic`` to the history, append the result, and repeat for every step.

    ``statistic`` maps an array of non-null values to a number. It receives the latest ``lookback``
    values, or all of them if unset. Negative results are fed back unchanged but clipped to 0 in the output.
    """

    statistic: Callable[[Column], Column]
    lookback: int | None = None

    def fit(self, series_df: DataFrame, horizon: int) -> DataFrame:
        return series_df.withColumn(
            PARAMETERS_COL, self._visible(drop_nulls(col("values")))
        )

    def predict(self, parameters: Column, horizon: int) -> Column:
        def append_forecast(history: Column, _step: Column) -> Column:
            next_value = when(
                get(history, 0).isNotNull(), self.statistic(self._visible(history))
            )
            return concat(history, array(next_value.cast("double")))

        # The cast makes the array elements nullable again; without it Spark would read an appended null as 0.
        extended = aggregate(
            sequence(lit(1), lit(horizon)),
            parameters.cast("array<double>"),
            append_forecast,
        )
        return transform(F.slice(extended, -horizon, horizon), not_below_zero)

    def _visible(self, history: Column) -> Column:
        return history if self.lookback is None else tail(history, self.lookback)


@dataclass(frozen=True)
class LinearTrendModel(Model):
    """Least-squares regression with a shared slope over calendar days and one intercept per day of ``period``.

    Period 1 fits a straight line; period 7 adds weekly seasonality. The slope is 0 if no day of
    the period has at least two observations, and a day with no observations is forecast as null.
    """

    period: int = 1

    def fit(self, series_df: DataFrame, horizon: int) -> DataFrame:
        by_day_sql = f"""transform(array_repeat({_POINTS_SQL.format(period=self.period)}, {self.period}),
                               (points, day) -> filter(points, point -> point.day = day))"""

        def solve(moments: Column) -> Column:
            fallback_slope = when(size(drop_nulls(moments)) > 0, 0.0)
            slope = coalesce(
                try_divide(total(moments["ty"]), total(moments["tt"])), fallback_slope
            )
            return struct(slope.alias("slope"), moments.alias("centres"))

        return series_df.withColumn(
            PARAMETERS_COL,
            bind_once(
                expr(f"transform({by_day_sql}, points -> {_MOMENTS_SQL})"), solve
            ),
        )

    def predict(self, parameters: Column, horizon: int) -> Column:
        def predict_step(params: Column, step: Column) -> Column:
            centroid = params["centres"][step % self.period]
            return centroid["y"] + params["slope"] * (step - centroid["t"])

        return predict_steps(parameters, horizon, predict_step)
