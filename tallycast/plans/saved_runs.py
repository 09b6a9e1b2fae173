"""Save and restore fitted runs so that they can forecast later without refitting."""

from __future__ import annotations

import re
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast.forecasting.chain import STEPS, ForecastPipeline, StepRegistry
from tallycast.forecasting.series import explode_forecasts
from tallycast.plans.forecast import Settings
from tallycast.plans.plugins import NO_PLUGINS, Plugins
from tallycast.sources.inputs import Inputs
from tallycast.storage.table import Table, write_table


@dataclass(frozen=True)
class SavedRun:
    """A restored run. ``fitted`` has one row per series with its region's attributes and fitted state."""

    settings: Settings
    chain: ForecastPipeline
    fitted: DataFrame
    dimension: DataFrame

    def forecast(self, horizon: int | None = None) -> DataFrame:
        """Forecast using only the saved state. ``horizon`` defaults to the run's configured horizon."""
        return explode_forecasts(
            self.chain.predict(
                self.fitted, self.settings.horizon if horizon is None else horizon
            )
        )


def save_run(
    inputs: Inputs,
    settings: Settings,
    output_dir: str,
    run_id: str,
    registry: StepRegistry = STEPS,
    plugins: Plugins = NO_PLUGINS,
) -> Table:
    """Fit a run and save it to ``runs/<run_id>``, atomically overwriting any run with the same ID."""
    path = _run_path(output_dir, run_id)
    pipeline = ForecastPipeline.named(settings.steps, registry)
    features = settings.features(inputs, plugins)
    attributes = [name for name in features.dimension.columns if name != "geoid"]
    fitted_df = pipeline.fit(
        settings.series(features, keep=attributes), settings.horizon
    )
    return write_table(
        fitted_df, path, settings=asdict(settings), attributes=attributes
    )


def restore_run(
    spark: SparkSession, output_dir: str, run_id: str, registry: StepRegistry = STEPS
) -> SavedRun:
    """Load a saved run. Raises ``MissingTableError`` if the run was never committed."""
    table = Table(spark, _run_path(output_dir, run_id))
    fitted_df = table.read()
    settings = Settings.from_dict(table.properties["settings"])
    dimension_df = fitted_df.filter(col("target") == settings.targets[0]).select(
        "geoid", *table.properties["attributes"]
    )
    return SavedRun(
        settings,
        ForecastPipeline.named(settings.steps, registry),
        fitted_df,
        dimension_df,
    )


def _run_path(output_dir: str, run_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", run_id):
        raise ValueError(
            f"A run id consists of letters, digits, dots, dashes and underscores: {run_id!r}"
        )
    return f"{output_dir}/runs/{run_id}"
