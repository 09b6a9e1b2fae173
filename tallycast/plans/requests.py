"""Batch job that processes users' forecast requests."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, collect_set, count, expr, lit
from pyspark.sql.types import StructType

from tallycast.forecasting.backtest import expanding_folds, explode_holdout
from tallycast.forecasting.chain import ForecastPipeline, StepRegistry
from tallycast.forecasting.requests import REQUEST_STEPS, validate_requests
from tallycast.forecasting.series import to_series
from tallycast.forecasting.transforms import (
    DropEmptyDates,
    FirstDifference,
    LogTransform,
    Transform,
)
from tallycast.operators.panel import Calendar, to_cells
from tallycast.operators.scaling import DEFAULT_SCALERS
from tallycast.plans.features import build_features
from tallycast.session import run_in_parallel
from tallycast.sources.inputs import Inputs
from tallycast.storage.scratch import materialize
from tallycast.storage.table import Table, write_table

MAX_CONCURRENT_REQUESTS = 8
REQUEST_FORECAST_SCHEMA = (
    "request_id bigint, geoid string, step int, date date, yhat double"
)
REQUEST_BACKTEST_SCHEMA = "request_id bigint, fold int, geoid string, step int, date date, y double, yhat double"

# Computes a request's result from its pipeline, series and horizon.
RequestHandler = Callable[[ForecastPipeline, DataFrame, int], DataFrame]


def run_requests(
    inputs: Inputs, output_dir: str, registry: StepRegistry = REQUEST_STEPS
) -> Table:
    """Write the forecast for each valid request to its own partition of ``request_forecasts``.

    Invalid requests are written to ``refused_requests`` with a rejection reason. Each level's panel
    is built once, and requests are fetched and run against it in small batches. Requests share no
    fitted state, and all results are published in one commit.
    """
    return _process_requests(
        inputs,
        output_dir,
        registry,
        "request_forecasts",
        REQUEST_FORECAST_SCHEMA,
        ForecastPipeline.forecast,
    )


def backtest_requests(
    inputs: Inputs, folds: int, output_dir: str, registry: StepRegistry = REQUEST_STEPS
) -> Table:
    """Like ``run_requests``, but refit each full pipeline on every expanding fold and write ``request_backtests``."""

    def backtest(
        pipeline: ForecastPipeline, series_df: DataFrame, horizon: int
    ) -> DataFrame:
        # Unlike ``extend``, this avoids carrying a copy of the training data through steps that materialize their input.
        return explode_holdout(
            pipeline.predict(
                pipeline.fit(expanding_folds(series_df, folds, horizon), horizon),
                horizon,
            )
        )

    return _process_requests(
        inputs,
        output_dir,
        registry,
        "request_backtests",
        REQUEST_BACKTEST_SCHEMA,
        backtest,
    )


def _process_requests(
    inputs: Inputs,
    output_dir: str,
    registry: StepRegistry,
    table_name: str,
    schema_ddl: str,
    handler: RequestHandler,
) -> Table:
    spark = inputs.spark
    validated_df = validate_requests(inputs["forecast_requests"], registry)
    write_table(
        validated_df.filter("NOT accepted").drop("accepted"),
        f"{output_dir}/refused_requests",
    )
    accepted_df = validated_df.filter("accepted").fillna(
        True, ["get_diff", "scale_data"]
    )
    panels = _requested_panels(inputs, accepted_df)
    table = Table(spark, f"{output_dir}/{table_name}")
    schema = StructType.fromDDL(schema_ddl)

    def stage_request(request: Row, pipeline: ForecastPipeline) -> dict[str, str]:
        result_df = handler(
            pipeline,
            _build_request_series(request, panels[request.geo_level]),
            request.n_forecast,
        )
        return table.stage(
            result_df.withColumn("request_id", lit(request.request_id)).to(schema),
            str(request.request_id),
        )

    def stage_level(level: str, batch: Sequence[Row]) -> list[dict[str, str]]:
        level_requests = [request for request in batch if request.geo_level == level]
        pipelines = _build_request_chains(panels[level], level_requests, registry)
        return run_in_parallel(
            spark,
            *(
                functools.partial(stage_request, *pair)
                for pair in zip(level_requests, pipelines, strict=True)
            ),
        )

    staged_partitions: dict[str, str] = {}
    requests = accepted_df.toLocalIterator()
    while batch := list(itertools.islice(requests, MAX_CONCURRENT_REQUESTS)):
        partitions_by_level = run_in_parallel(
            spark, *(functools.partial(stage_level, level, batch) for level in panels)
        )
        for partition in itertools.chain(*partitions_by_level):
            staged_partitions.update(partition)
    return table.commit(staged_partitions, schema, drop=table.parts)


def _build_request_series(
    request: Row, panel_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    scalers = DEFAULT_SCALERS if request.scale_data else ()
    return to_series(
        panel_df, request.target, get_diff=request.get_diff, scalers=scalers, keep=keep
    )


def _build_request_chains(
    panel_df: DataFrame, requests: Sequence[Row], registry: StepRegistry
) -> list[ForecastPipeline]:
    """Build each request's pipeline, precomputing the dates for ``DropEmptyDates`` where possible.

    This applies when only log and difference transforms precede that step. They never look ahead,
    so a date is empty in a fold if and only if it is empty in the full panel.
    """
    pipelines = [
        ForecastPipeline.named(request.ts_steps, registry) for request in requests
    ]
    prefixes = {}
    for index, pipeline in enumerate(pipelines):
        prefix = tuple(
            itertools.takewhile(
                lambda step: type(step) in (LogTransform, FirstDifference),
                pipeline.transforms,
            )
        )
        if pipeline.transforms[: len(prefix) + 1] == (*prefix, DropEmptyDates()):
            prefixes[index] = prefix
    for index, dates in _find_empty_dates(panel_df, requests, prefixes).items():
        pipeline = pipelines[index]
        prefix = prefixes[index]
        steps = (
            *prefix,
            DropEmptyDates(empty_dates=dates),
            *pipeline.transforms[len(prefix) + 1 :],
        )
        pipelines[index] = ForecastPipeline(pipeline.model, steps)
    return pipelines


def _find_empty_dates(
    panel_df: DataFrame,
    requests: Sequence[Row],
    prefixes: Mapping[int, Sequence[Transform]],
) -> dict[int, Calendar]:
    """Map each request index to the dates where all its series are null after its leading transforms, in one scan."""
    if not prefixes:
        return {}
    column_names = {index: f"values_{index}" for index in prefixes}
    for index, name in column_names.items():
        series_df = _build_request_series(
            requests[index], panel_df, keep=panel_df.drop("geoid", "dates").columns
        )
        series_df = series_df.withColumn(
            "values", expr("CAST(values AS array<double>)")
        )
        for step in prefixes[index]:
            series_df = step.apply(series_df)
        panel_df = series_df.select(*panel_df.columns, col("values").alias(name))
    count_exprs = (count(name).alias(name) for name in column_names.values())
    daily_counts = sorted(
        to_cells(panel_df, [], *column_names.values())
        .groupBy("date")
        .agg(*count_exprs)
        .collect()
    )
    return {
        index: tuple(row.date for row in daily_counts if not row[name])
        for index, name in column_names.items()
    }


def _requested_panels(inputs: Inputs, requests_df: DataFrame) -> dict[str, DataFrame]:
    """Materialize a panel for each requested level, with only the requested targets."""

    def materialize_panel(level: str, targets: Sequence[str]) -> DataFrame:
        count_cols = [*targets, *(f"new_{target}" for target in targets)]
        panel_df = build_features(inputs, level, targets).panel
        return materialize(
            panel_df.select("geoid", "pop", "aland", "dates", *count_cols),
            f"{level}-panel",
        )

    targets_by_level = dict(
        requests_df.groupBy("geo_level").agg(collect_set("target")).collect()
    )
    panels = run_in_parallel(
        inputs.spark,
        *(
            functools.partial(materialize_panel, *entry)
            for entry in targets_by_level.items()
        ),
    )
    return dict(zip(targets_by_level, panels, strict=True))
