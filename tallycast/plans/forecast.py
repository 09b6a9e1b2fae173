"""Forecast job: build features from the raw inputs and forecast every region."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, when

from tallycast.forecasting.chain import STEPS, ForecastPipeline, StepRegistry
from tallycast.forecasting.models import Naive
from tallycast.functions.series import last
from tallycast.operators.panel import FILL_STRATEGIES
from tallycast.operators.scaling import SCALERS, unscale
from tallycast.plans.features import Features, build_features
from tallycast.plans.plugins import NO_PLUGINS, Plugins
from tallycast.schema import LEVELS, TARGETS
from tallycast.sources.inputs import Inputs
from tallycast.storage.table import Table


@dataclass(frozen=True)
class Settings:
    """Configuration for a forecast run.

    ``level``, ``targets``, ``horizon``
        Geographic level, target columns, and forecast horizon in days.
    ``steps``
        Pipeline step names: the transforms in order, followed by one model.
    ``get_diff``
        Model daily counts rather than cumulative ones.
    ``scale_data``, ``scalers``
        Whether to scale the counts, and which ``SCALERS`` to apply, in order.
    ``fill``
        Fill strategy for days without a report; one of ``FILL_STRATEGIES``.
    """

    level: str = "county"
    targets: tuple[str, ...] = ("cases",)
    horizon: int = 14
    steps: tuple[str, ...] = ("additive",)
    get_diff: bool = True
    scale_data: bool = True
    scalers: tuple[str, ...] = tuple(SCALERS)
    fill: str = "zero"

    def __post_init__(self) -> None:
        _validate_choices("level", [self.level], LEVELS)
        _validate_choices("targets", self.targets, TARGETS)
        _validate_choices("scalers", self.scalers, SCALERS)
        _validate_choices("fill", [self.fill], FILL_STRATEGIES)
        if self.horizon < 1:
            raise ValueError("The horizon must be at least 1")

    @classmethod
    def from_dict(cls, values: dict) -> Settings:
        """Create settings from JSON or command-line values, converting lists to tuples."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in values.items()
            }
        )

    def features(self, inputs: Inputs, plugins: Plugins = NO_PLUGINS) -> Features:
        """Build the dimension and panel for these settings."""
        scalers = [SCALERS[name] for name in self.scalers]
        return build_features(
            inputs, self.level, self.targets, self.fill, scalers, plugins=plugins
        )

    def series(self, features: Features, keep: Sequence[str] = ()) -> DataFrame:
        """Return the series to model, including the region attributes listed in ``keep``."""
        return features.series(
            *self.targets, get_diff=self.get_diff, scale_data=self.scale_data, keep=keep
        )


@dataclass(frozen=True)
class ForecastRun:
    """Result of a run: its ``features`` (reports, dimension and panel), forecast and output table."""

    features: Features
    forecast: DataFrame
    table: Table


def run_forecast(
    inputs: Inputs,
    settings: Settings,
    output_dir: str,
    registry: StepRegistry = STEPS,
    plugins: Plugins = NO_PLUGINS,
) -> ForecastRun:
    """Forecast every region from the inputs and write the result to ``<level>_forecast``.

    ``yhat`` is in the modelled units, and ``yhat_count`` is the unscaled value. For comparison,
    ``baseline`` is the series mean and ``last_total`` is its last cumulative count. The table is
    partitioned by target and last panel date (``origin``). A rerun for the same date overwrites
    that partition; earlier forecasts are retained so that they can be scored later.
    """
    pipeline = ForecastPipeline.named(settings.steps, registry)
    features = settings.features(inputs, plugins)
    divisors = [scaler.divisor for scaler in features.scalers]
    last_totals = (
        when(col("target") == target, last(col(target))) for target in settings.targets
    )
    reference_cols = {
        "last_total": coalesce(*last_totals),
        "baseline": Naive.level(col("values")),
    }
    series_df = settings.series(
        features, keep=sorted({*divisors, *settings.targets})
    ).withColumns(reference_cols)
    forecast_df = pipeline.forecast(series_df.drop(*settings.targets), settings.horizon)
    yhat_count = unscale(
        col("yhat"), features.scalers if settings.scale_data else ()
    ).alias("yhat_count")
    output_df = forecast_df.select(
        "target",
        "geoid",
        "origin",
        "step",
        "date",
        *reference_cols,
        "n_values",
        "yhat",
        yhat_count,
    )
    partitions = [
        f"{target}_{origin}"
        for target in settings.targets
        for origin in features.calendar[-1:]
    ]
    table = Table(inputs.spark, f"{output_dir}/{settings.level}_forecast")
    table.replace_parts(
        output_df,
        concat_ws("_", "target", "origin"),
        drop=partitions,
        latest_settings=asdict(settings),
    )
    return ForecastRun(features, table.read(partitions), table)


def _validate_choices(
    name: str, values: Sequence[str], allowed: Collection[str]
) -> None:
    if not values or set(values) - set(allowed) or len(set(values)) < len(values):
        raise ValueError(
            f"{name} must be chosen from {list(allowed)}, not {list(values)}"
        )
