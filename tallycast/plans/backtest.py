"""Backtest jobs that run all folds in one pass, or commit each fold so an interrupted run can resume."""

from __future__ import annotations

import functools
import json
import logging
from collections import ChainMap
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallycast.forecasting.backtest import expanding_folds
from tallycast.forecasting.chain import STEPS, ForecastPipeline, StepRegistry
from tallycast.functions.errors import ERROR_MEASURES, ErrorMeasure
from tallycast.plans.features import Features
from tallycast.plans.forecast import Settings
from tallycast.plans.plugins import NO_PLUGINS, Plugins
from tallycast.reporting.errors import ERROR_REPORT_SCHEMA, error_reports
from tallycast.session import run_in_parallel
from tallycast.sources.inputs import Inputs
from tallycast.storage.scratch import materialize
from tallycast.storage.table import Table, write_table

log = logging.getLogger(__name__)


class SettingsMismatchError(ValueError):
    """A result folder was started with other settings or other dates."""


def run_backtest(
    inputs: Inputs,
    settings: Settings,
    folds: int,
    output: str,
    keep_training: bool = True,
    registry: StepRegistry = STEPS,
    plugins: Plugins = NO_PLUGINS,
) -> Table:
    """Run a backtest on the raw inputs and write ``<level>_backtest``, partitioned by fold.

    Each row holds the actuals and forecasts for one series and fold, plus its training values if
    ``keep_training`` is set. Use ``explode_holdout`` to get one row per holdout date.
    """
    pipeline = ForecastPipeline.named(settings.steps, registry)
    series = settings.series(settings.features(inputs, plugins), keep=["pop"])
    forecasts = pipeline.extend(
        expanding_folds(series, folds, settings.horizon), settings.horizon
    )
    output_df = forecasts if keep_training else forecasts.drop("dates", "values")
    path = f"{output}/{settings.level}_backtest"
    return write_table(
        output_df, path, col("fold"), settings=asdict(settings), folds=folds
    )


def write_error_report(
    backtest: Table,
    measures: Mapping[str, ErrorMeasure] = ERROR_MEASURES,
    selected: str | None = None,
) -> Table:
    """Overwrite ``<backtest>_report`` with the ``error_reports`` of any model's stored backtest, one per partition."""
    table = Table(backtest.spark, f"{backtest.path}_report")
    schema = StructType.fromDDL(ERROR_REPORT_SCHEMA)
    reports = error_reports(backtest.read(), measures, selected)
    write_tasks = (
        functools.partial(table.stage, df.to(schema), name)
        for name, df in reports.items()
    )
    return table.commit(
        ChainMap(*run_in_parallel(backtest.spark, *write_tasks)),
        schema,
        drop=table.parts,
    )


class ResumableBacktestRun:
    """A backtest run that commits each fold separately to ``<level>_resumable_backtest``.

    A fold is complete if and only if its partition is committed, so partial output from an
    interrupted run is never read. Each row records the ``run_no`` of the run that wrote it.
    """

    def __init__(
        self,
        features: Features,
        settings: Settings,
        folds: int,
        output: str,
        registry: StepRegistry = STEPS,
    ):
        self._chain = ForecastPipeline.named(settings.steps, registry)
        self._series = settings.series(features)
        self._folds = folds
        self._horizon = settings.horizon
        panel_settings = {
            "fill": features.fill,
            "scalers": features.scalers,
            "calendar": features.calendar,
        }
        self._identity = json.dumps(
            {**asdict(settings), "folds": folds, **panel_settings}, default=str
        )
        self.table = Table(
            self._series.sparkSession, f"{output}/{settings.level}_resumable_backtest"
        )
        if self.table.properties.get("identity", self._identity) != self._identity:
            raise SettingsMismatchError(
                f"{self.table.path} was started with other settings or other dates"
            )
        self.run_no = self.table.properties.get("runs", 0) + 1

    @property
    def pending_folds(self) -> list[int]:
        """The folds that no run has committed yet."""
        return [
            fold for fold in range(self._folds) if str(fold) not in self.table.parts
        ]

    def fold_rows(self, fold: int) -> DataFrame:
        """Return a fold's actuals and forecasts, with one row per series."""
        fold_df = expanding_folds(
            self._stored_series, self._folds, self._horizon
        ).filter(col("fold") == fold)
        forecasts = self._chain.extend(fold_df, self._horizon)
        return forecasts.drop("dates", "values").withColumn("run_no", lit(self.run_no))

    def run_fold(self, fold: int) -> None:
        """Compute one fold and commit it."""
        self.table.replace_parts(
            self.fold_rows(fold), str(fold), identity=self._identity, runs=self.run_no
        )

    def run(self) -> Table:
        """Run all pending folds. Completed folds are not recomputed or rewritten."""
        log.info(
            "Run %d of %s has these folds to do: %s",
            self.run_no,
            self.table.path,
            self.pending_folds,
        )
        for fold in self.pending_folds:
            self.run_fold(fold)
        return self.table

    @functools.cached_property
    def _stored_series(self) -> DataFrame:
        return materialize(self._series, "backtest-series")
