"""Run a single-series forecasting function, such as one from another library, on every region."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf

from tallycast.forecasting.models import PARAMETERS_COL, FixedHorizonModel
from tallycast.functions.expressions import prevent_inlining


@dataclass(frozen=True)
class PerSeriesModel(FixedHorizonModel):
    """Call ``forecast(history, future_dates)`` once per series in a pandas UDF.

    ``history`` holds the series' non-null values indexed by date, and the result must have one number per
    date in ``future_dates``. A series with fewer than ``min_values`` values is forecast as null. The
    function's dependencies must be installed on the executors.
    """

    forecast: Callable[[pd.Series, pd.DatetimeIndex], ArrayLike]
    min_values: int = 2

    def fit(self, series_df: DataFrame, horizon: int) -> DataFrame:
        forecast_fn = self.forecast
        min_values = self.min_values

        def forecast_series(
            dates: np.ndarray, values: np.ndarray, origin: pd.Timestamp
        ) -> np.ndarray:
            history = pd.Series(values, pd.to_datetime(dates), dtype=float).dropna()
            if len(history) < min_values:
                return np.full(horizon, np.nan)
            future_dates = pd.date_range(origin, periods=horizon + 1)[1:]
            return np.asarray(forecast_fn(history, future_dates), dtype=float).reshape(
                horizon
            )

        @pandas_udf("array<double>")
        def forecast_batch(
            dates: pd.Series, values: pd.Series, origins: pd.Series
        ) -> pd.Series:
            return pd.Series(list(map(forecast_series, dates, values, origins)))

        prepared_df = series_df.withColumn("values", prevent_inlining(col("values")))
        return prepared_df.withColumn(
            PARAMETERS_COL, forecast_batch("dates", "values", "origin")
        )
