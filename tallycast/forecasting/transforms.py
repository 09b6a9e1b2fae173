"""Preprocessing transforms applied to series before model fitting."""

from __future__ import annotations

import functools
from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    expr,
    rint,
    size,
    transform,
    zip_with,
)

from tallycast.forecasting.series import get_peer_keys
from tallycast.functions.expressions import array_literal, bind_once
from tallycast.functions.scales import LOGARITHMS, inverse_yeo_johnson, yeo_johnson
from tallycast.functions.series import (
    difference,
    map_indices,
    last,
    mean,
    running_total,
    tail,
)
from tallycast.functions.windows import gaussian_smooth, rate
from tallycast.operators.panel import Calendar, to_cells
from tallycast.operators.power_fit import fit_exponents
from tallycast.storage.scratch import materialize

TRANSFORM_STATE_COL = "memory"


class Transform(ABC):
    """A series-to-series transform. Instances hold only configuration, so they are safe to share."""

    @abstractmethod
    def apply(self, series: DataFrame) -> DataFrame:
        """Return the transformed series."""


class InvertibleTransform(Transform):
    """A transform that can be inverted on a forecast. ``apply`` may store the required state in ``TRANSFORM_STATE_COL``."""

    @abstractmethod
    def undo(self, forecast: Column, state: Column) -> Column:
        """Convert an array of forecasts back to the scale of this transform's input."""


@dataclass(frozen=True)
class LogTransform(InvertibleTransform):
    """A log transform selected by name. The inverse rounds to whole counts."""

    name: str = "log1p"

    def __post_init__(self) -> None:
        if self.name not in LOGARITHMS:
            raise ValueError(
                f"name must be one of {list(LOGARITHMS)}, not {self.name!r}"
            )

    def apply(self, series: DataFrame) -> DataFrame:
        return series.withColumn(
            "values", transform("values", LOGARITHMS[self.name].apply)
        )

    def undo(self, forecast: Column, state: Column) -> Column:
        return transform(forecast, LOGARITHMS[self.name].undo)


@dataclass(frozen=True)
class FirstDifference(InvertibleTransform):
    """First-order differencing. The inverse is a cumulative sum starting from the series' last value."""

    def apply(self, series: DataFrame) -> DataFrame:
        values = col("values")
        return series.withColumns(
            {TRANSFORM_STATE_COL: last(values), "values": difference(values)}
        )

    def undo(self, forecast: Column, state: Column) -> Column:
        return running_total(forecast, start=state)


@dataclass(frozen=True)
class DropEmptyDates(InvertibleTransform):
    """Drop the dates on which every series in a peer group is null.

    The input is scanned twice. Disable ``store_input`` when recomputing it is cheaper than materializing it.
    If the ``empty_dates`` are already known, pass them so that the input is scanned only once.
    """

    store_input: bool = True
    empty_dates: Calendar | None = None

    def apply(self, series: DataFrame) -> DataFrame:
        # Fast path: differencing leaves the leading dates empty, so slice them off without checking every element.
        filtered_cols = {
            name: expr(
                f"""if(slice(dates, 1, array_size(_empty)) = _empty,
                                slice({name}, array_size(_empty) + 1, array_size({name})),
                                filter({name}, (cell, i) -> NOT array_contains(_empty, dates[i])))"""
            )
            for name in ("dates", "values")
        }
        return self._with_empty_dates(series).withColumns(filtered_cols).drop("_empty")

    def undo(self, forecast: Column, state: Column) -> Column:
        return forecast

    def _with_empty_dates(self, series: DataFrame) -> DataFrame:
        if self.empty_dates is not None:
            return series.withColumn("_empty", array_literal(self.empty_dates, "date"))
        series, peer_keys = (
            materialize(series, "series") if self.store_input else series
        ), get_peer_keys(series)
        date_counts_df = (
            to_cells(series, peer_keys, "values")
            .groupBy(*peer_keys, "date")
            .agg(expr("count(values) AS n"))
        )
        empty_dates_df = date_counts_df.groupBy(*peer_keys).agg(
            expr("sort_array(collect_list(date) FILTER (WHERE n = 0)) AS _empty")
        )
        return _with_peer_summary(series, empty_dates_df)


@dataclass(frozen=True)
class YeoJohnson(InvertibleTransform):
    """A power transform with one exponent per date, fitted across the peer group, without standardising.

    Future dates have no fitted exponent, so an n-step forecast is inverted using the mean
    of the last n exponents. The inverse rounds to whole counts.
    """

    def apply(self, series: DataFrame) -> DataFrame:
        series, peer_keys = materialize(series, "series"), get_peer_keys(series)
        exponents_df = fit_exponents(
            to_cells(series, peer_keys, "values"), "values", [*peer_keys, "date"]
        )
        exponents_by_date = expr(
            f"sort_array(collect_list(struct(date, exponent))).exponent AS {TRANSFORM_STATE_COL}"
        )
        fitted_df = _with_peer_summary(
            series, exponents_df.groupBy(*peer_keys).agg(exponents_by_date)
        )
        return fitted_df.withColumn(
            "values", zip_with("values", TRANSFORM_STATE_COL, yeo_johnson)
        )

    def undo(self, forecast: Column, state: Column) -> Column:
        def invert_forecast(values: Column) -> Column:
            exponent = self.future_exponent(state, size(values))
            return zip_with(values, array_repeat(exponent, size(values)), self.restore)

        return bind_once(forecast, invert_forecast)

    @staticmethod
    def future_exponent(exponents: Column, horizon: Column | int) -> Column:
        """Return the exponent used to invert a forecast of ``horizon`` steps."""
        return mean(tail(exponents, horizon))

    @staticmethod
    def restore(value: Column, exponent: Column) -> Column:
        """Invert the transform for a single value."""
        return rint(inverse_yeo_johnson(value, exponent))


@dataclass(frozen=True)
class RateOfChange(Transform):
    """First- or higher-order rate of change; see ``functions.windows.rate``."""

    periods: int = 1
    order: int = 1
    reverse: bool = False
    per_period: bool = False

    def apply(self, series: DataFrame) -> DataFrame:
        return series.withColumn(
            "values",
            map_indices(col("values"), functools.partial(rate, **asdict(self))),
        )


@dataclass(frozen=True)
class GaussianSmoother(Transform):
    """Gaussian smoothing; see ``functions.windows.gaussian_smooth``."""

    sigma: float = 2.0
    truncate: float = 4.0

    def apply(self, series: DataFrame) -> DataFrame:
        smoothed = map_indices(
            col("values"), functools.partial(gaussian_smooth, **asdict(self))
        )
        return series.withColumn("values", smoothed)


def _with_peer_summary(series: DataFrame, summary: DataFrame) -> DataFrame:
    """Left-join one summary row per peer group. The calendar bounds its array sizes, so it is safe to broadcast."""
    return series.join(broadcast(summary), get_peer_keys(series), "left")
