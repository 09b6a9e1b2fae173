"""Forecast pipelines that combine transforms with a model, built directly or from step names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallycast.forecasting.additive import AdditiveModel
from tallycast.forecasting.boosted import GradientBoostedModel
from tallycast.forecasting.models import (
    PARAMETERS_COL,
    Model,
    Naive,
    RecursiveModel,
    LinearTrendModel,
)
from tallycast.forecasting.series import explode_forecasts
from tallycast.forecasting.transforms import (
    TRANSFORM_STATE_COL,
    DropEmptyDates,
    FirstDifference,
    InvertibleTransform,
    LogTransform,
    RateOfChange,
    GaussianSmoother,
    Transform,
    YeoJohnson,
)
from tallycast.functions.series import last, mean, median

StepRegistry = Mapping[str, Transform | Model]

# Default step registry. To add a custom step, pass ``{**STEPS, "name": step}`` wherever a registry is accepted.
STEPS: StepRegistry = MappingProxyType(
    {
        "logtrans": LogTransform("log1p"),
        "first_diff": FirstDifference(),
        "dropna": DropEmptyDates(),
        "power": YeoJohnson(),
        "rate": RateOfChange(),
        "smooth": GaussianSmoother(),
        "naive": Naive(),
        "last": RecursiveModel(last, lookback=1),
        "median": RecursiveModel(median),
        "mean_7": RecursiveModel(mean, lookback=7),
        "trend": LinearTrendModel(),
        "seasonal": LinearTrendModel(period=7),
        "additive": AdditiveModel(),
        "boosted": GradientBoostedModel(),
    }
)


@dataclass(frozen=True)
class ForecastPipeline:
    """Apply ``transforms`` in order, forecast with ``model``, and invert the transforms in reverse order."""

    model: Model
    transforms: Sequence[InvertibleTransform] = ()

    def __post_init__(self) -> None:
        if not isinstance(self.model, Model):
            raise ValueError(f"A chain must end in a model, not in {self.model!r}")
        for step in self.transforms:
            if not isinstance(step, InvertibleTransform):
                raise ValueError(
                    f"Only transforms that can be undone may precede the model, not {step!r}"
                )

    @classmethod
    def named(
        cls, step_names: Sequence[str], registry: StepRegistry = STEPS
    ) -> ForecastPipeline:
        """Build a pipeline from step names: zero or more transforms followed by a model."""
        if not step_names or any(name not in registry for name in step_names):
            raise ValueError(
                f"Steps must be among {list(registry)}, not {list(step_names)}"
            )
        *transforms, model = (registry[name] for name in step_names)
        return cls(model, tuple(transforms))

    def fit(self, series_df: DataFrame, horizon: int) -> DataFrame:
        """Replace each series' history with its fitted state.

        The state consists of ``parameters``, ``n_values`` (the number of non-null model inputs) and
        a ``memory_<index>`` column for each stateful transform.
        """
        _validate_horizon(horizon)
        series_df = series_df.withColumn(
            "values", expr("CAST(values AS array<double>)")
        )
        for index, transform in enumerate(self.transforms):
            series_df = transform.apply(series_df).withColumnRenamed(
                TRANSFORM_STATE_COL, self.memory_column(index)
            )
        prepared_df = series_df.withColumn(
            "n_values", expr("size(array_compact(values))")
        )
        return self.model.fit(prepared_df, horizon).drop("dates", "values")

    def predict(self, fitted_df: DataFrame, horizon: int) -> DataFrame:
        """Add the ``forecast`` array column to the result of ``fit``."""
        _validate_horizon(horizon)
        forecast = self.model.predict(col(PARAMETERS_COL), horizon)
        for index, transform in reversed(list(enumerate(self.transforms))):
            forecast = transform.undo(forecast, col(self.memory_column(index)))
        return fitted_df.withColumn("forecast", forecast)

    def forecast(self, series_df: DataFrame, horizon: int) -> DataFrame:
        """Fit and predict, returning one row per series and ``step`` with ``date``, ``yhat`` and the fitted state."""
        return explode_forecasts(self.predict(self.fit(series_df, horizon), horizon))

    def extend(self, series_df: DataFrame, horizon: int) -> DataFrame:
        """Fit and predict, returning the original columns plus a ``forecast`` array column."""
        with_backup_df = series_df.selectExpr(
            "*", "dates AS _dates", "values AS _values"
        )
        predicted_df = self.predict(self.fit(with_backup_df, horizon), horizon)
        restored_df = predicted_df.withColumnsRenamed(
            {"_dates": "dates", "_values": "values"}
        )
        return restored_df.select(*series_df.columns, "forecast")

    @staticmethod
    def memory_column(index: int) -> str:
        return f"{TRANSFORM_STATE_COL}_{index}"


def _validate_horizon(horizon: int) -> None:
    if horizon < 1:
        raise ValueError("The horizon must be at least 1")
