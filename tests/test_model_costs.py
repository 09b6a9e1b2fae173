"""Test that forecasts and backtests avoid unnecessary recomputation and materialization."""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.sql.functions import col, lit

from tallycast.forecasting.chain import ForecastPipeline
from tallycast.forecasting.requests import REQUEST_STEPS
from tallycast.forecasting.selection import forecast_with_models
from tallycast.forecasting.series import explode_forecasts, to_observed_series
from tallycast.forecasting.transforms import DropEmptyDates
from tallycast.plans.features import load_level_reports
from tallycast.plans.requests import backtest_requests
from tallycast.queries.forecasts import TUNING_GRID
from tallycast.schema import SCHEMAS
from tallycast.storage.scratch import materialize
from tallycast.storage.table import Table
from tests.support import (
    assert_same_rows,
    day,
    physical_plan,
    make_county_reports,
    make_series_df,
)


def test_requests_materialize_folds_only_between_cross_region_steps(
    spark, awkward, output, monkeypatch
):
    materialized_columns = []

    def materialize_spy(df, label):
        materialized_columns.append(df.columns)
        return materialize(df, label)

    monkeypatch.setattr("tallycast.forecasting.transforms.materialize", materialize_spy)
    requests = [
        (
            n,
            "state",
            "cases",
            False,
            False,
            3,
            ["first_diff", *["dropna"] * n, "seasonal"],
        )
        for n in (1, 2)
    ]
    inputs = awkward.replacing(
        forecast_requests=spark.createDataFrame(requests, SCHEMAS["forecast_requests"])
    )
    table = backtest_requests(inputs, 2, output)
    assert len(materialized_columns) == 1 and "_values" not in materialized_columns[0]
    assert not table.read(["1"]).isEmpty()
    assert_same_rows(
        table.read(["1"]).drop("request_id"), table.read(["2"]).drop("request_id")
    )


@pytest.mark.parametrize("kept", ["true", "false"])
def test_requests_scan_panel_once_and_match_per_fold_dropna(
    spark, awkward, output, monkeypatch, kept
):
    plans, original_stage = [], Table.stage

    def stage_spy(table, df, part):
        if "yhat" in df.columns:
            plans.append(physical_plan(df))
        return original_stage(table, df, part)

    # Synthetic panel with a duplicate region, a null geoid, zero or null populations, and a day when all counts drop.
    cases = [1, 3, 4, 8, 9, 2, 6, 7, 11, 12, 15, 19]
    daily = [
        None,
        *(current - previous for previous, current in itertools.pairwise(cases)),
    ]
    rows = [
        (geoid, pop, 5, [*map(day, range(12))], cases, daily)
        for geoid, pop in (("a", 0), ("a", 0), (None, None))
    ]
    schema = "geoid string, pop long, aland long, dates array<date>, cases array<long>, new_cases array<long>"
    panel = materialize(spark.createDataFrame(rows, schema).filter(kept), "panel")
    monkeypatch.setattr(
        "tallycast.plans.requests._requested_panels", lambda *_: {"state": panel}
    )
    monkeypatch.setattr(Table, "stage", stage_spy)
    requests = [
        (
            1,
            "state",
            "cases",
            False,
            False,
            2,
            ["first_diff", "logtrans", "dropna", "first_diff", "naive"],
        ),
        (2, "state", "cases", True, False, 3, ["dropna", "seasonal"]),
        (3, "state", "cases", True, True, 1, ["dropna", "first_diff", "naive"]),
        (4, "state", "cases", False, False, 1, ["dropna", "logtrans", "naive"]),
    ]
    inputs = awkward.replacing(
        forecast_requests=spark.createDataFrame(requests, SCHEMAS["forecast_requests"])
    )
    actual = backtest_requests(inputs, 3, output).read()
    assert len(plans) == len(requests) and all(
        plan.count("FileScan") == 1 and "Exchange" not in plan for plan in plans
    )
    per_fold_steps = {**REQUEST_STEPS, "dropna": DropEmptyDates(store_input=False)}
    assert_same_rows(
        actual, backtest_requests(inputs, 3, output, per_fold_steps).read(), near_zero=0
    )
    assert actual.count() == panel.count() * 3 * 7


def test_observed_series_does_not_rebuild_history_per_element(spark, awkward):
    reports_with_gap = make_county_reports(spark, range(1), range(5)).filter(
        col("date") != day(2)
    )
    histories = load_level_reports(
        awkward.replacing(county_reports=reports_with_gap), "county"
    ).histories(["cases"])
    values = to_observed_series(histories, "cases", lit(day(4))).select("values")
    lambda_body = (
        physical_plan(values).partition("lambdafunction")[2].partition("\n")[0]
    )
    assert lambda_body and not re.search(r"reports#\d+\.(date|cases)", lambda_body)
    assert values.collect() == [([None, 1_000, None, 1_000],)]


def test_tuning_grid_uses_single_arrow_eval_and_matches_individual_forecasts(spark):
    series = make_series_df(
        spark,
        {str(n): [n * t + t % 7 + t * t % 5 for t in range(40)] for n in range(3)},
    )
    combined_df = forecast_with_models(series, TUNING_GRID, 3)
    assert physical_plan(combined_df).count("ArrowEvalPython") == 1
    columns = "geoid", "step", "yhat"
    for name, model in TUNING_GRID.items():
        model_df = explode_forecasts(combined_df).filter(col("model") == name)
        assert_same_rows(
            model_df.select(*columns),
            ForecastPipeline(model).forecast(series, 3).select(*columns),
        )
