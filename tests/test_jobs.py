"""Test batch job outputs, idempotency and failure recovery."""

from __future__ import annotations

import dataclasses

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array_max, col

from tallycast import cli
from tallycast.forecasting.backtest import explode_folds, explode_holdout
from tallycast.forecasting.chain import STEPS, ForecastPipeline
from tallycast.forecasting.models import RecursiveModel
from tallycast.operators.panel import panel_from_reports, to_cells
from tallycast.plans import loading, maintenance
from tallycast.plans.backtest import (
    ResumableBacktestRun,
    SettingsMismatchError,
    run_backtest,
)
from tallycast.plans.features import load_level_reports
from tallycast.plans.forecast import Settings, run_forecast
from tallycast.plans.reports import publish_reports
from tallycast.plans.requests import backtest_requests, run_requests
from tallycast.plans.saved_runs import restore_run, save_run
from tallycast.queries.backtests import CELL_COLUMNS, NAIVE_BACKTEST
from tallycast.schema import SCHEMAS
from tallycast.sources.feed import FEED_HEADER, line_order, parse_feed
from tallycast.sources.inputs import Inputs
from tallycast.storage.table import MissingTableError, Table
from tallycast.streaming.feed import ingest_landing_folder
from tests import brute_force
from tests.support import assert_same_rows, day, to_pandas


class Stopped(Exception):
    """Simulated job failure after data is written but before it is committed."""


def run_until_commit(monkeypatch, job) -> None:
    def fail_commit(*_args, **_kwargs):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "commit", fail_commit)
        job()


def test_rows_without_region_are_quarantined(spark, awkward, output):
    loading.write_reports(load_level_reports(awkward, "county"), output)
    quarantine = Table(spark, f"{output}/county_reports_quarantine").read()
    assert_same_rows(
        quarantine, awkward["county_reports"].where("state IS NULL OR county IS NULL")
    )


def test_feed_ingestion_is_idempotent(awkward, output):
    lines = awkward["feed_lines"]
    loading.ingest_feed(lines.where("line_id < 6"), output)
    for _ in range(2):
        assert [
            table.read().count() for table in loading.ingest_feed(lines, output)
        ] == [8, 4]


def test_landing_files_are_ingested_exactly_once_in_order(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The second data line of each file is deliberately malformed.
    for name, cases in [("b.csv", 1), ("a.csv", 3), ("a.csv", 3)]:
        (landing_dir / name).write_text(
            f"{FEED_HEADER}\r\n{day(0)},x,y,,{cases},\r\nbroken\r\n{day(0)},x,y,,{cases + 1},"
        )
        feed_table = ingest_landing_folder(spark, str(landing_dir), output)
    quarantine = Table(spark, f"{output}/feed_quarantine")
    assert [row.cases for row in feed_table.read().orderBy(line_order()).collect()] == [
        1,
        2,
        3,
        4,
    ]
    assert sorted(quarantine.read().select("file_name", "line").collect()) == [
        ("a.csv", "broken"),
        ("b.csv", "broken"),
    ]


def test_streaming_and_batch_ingestion_keys_do_not_collide(
    spark, awkward, tmp_path, output
):
    (landing_dir := tmp_path / "landing").mkdir()
    (landing_dir / "feed_0.csv").write_text(
        "".join(f"{day(offset)},x,y,,1,\n" for offset in range(20))
    )
    loading.ingest_feed(awkward["feed_lines"].where("line_id < 6"), output)
    ingest_landing_folder(spark, str(landing_dir), output)
    feed_table, _ = loading.ingest_feed(awkward["feed_lines"], output)
    assert feed_table.read().count() == 8 + 20


def test_incremental_feed_upsert_is_atomic_and_idempotent(
    spark, awkward, awkward_sql, output, monkeypatch
):
    def get_changes(condition: str):
        parsed = parse_feed(awkward["feed_lines"].where(condition))
        return maintenance.get_latest_feed_changes(
            parsed, awkward["ignored_territories"]
        )

    history = loading.write_reports(load_level_reports(awkward, "county"), output)
    run_until_commit(
        monkeypatch, lambda: maintenance.merge_changes(history, get_changes("true"))
    )
    assert_same_rows(
        Table(spark, history.path).read(), awkward_sql["load_county_reports"]
    )

    for batch_filter in ("line_id < 2", "line_id BETWEEN 2 AND 6", "line_id > 6"):
        maintenance.merge_changes(history, get_changes(batch_filter))
    version = history.version
    assert {
        row.action
        for row in maintenance.merge_changes(history, get_changes("true")).collect()
    } == {"confirmed"}
    assert history.version == version
    expected = awkward_sql["upsert_feed"].drop_columns("action")
    assert_same_rows(history.read().select(expected.column_names), expected)


def test_panel_refresh_matches_full_rebuild_and_is_idempotent(spark, awkward, output):
    for job in ("load", "update"):
        cli.main([job, "--inputs", awkward.folder, "--output", output])
    history = Table(spark, f"{output}/county_reports")
    panel_table = Table(spark, f"{output}/county_panel")
    refreshed, rebuilt = (
        to_cells(panel, ["geoid"], "cases", "deaths", "new_cases", "new_deaths")
        for panel in (
            maintenance.read_panel(panel_table),
            panel_from_reports(history.read()),
        )
    )
    assert_same_rows(refreshed, rebuilt)

    changes = maintenance.get_latest_feed_changes(
        parse_feed(awkward["feed_lines"]), awkward["ignored_territories"]
    )
    assert (
        maintenance.refresh_panel(panel_table, changes).count(),
        panel_table.version,
    ) == (0, 2)
    revision = changes.where(col("date") == day(45)).withColumn(
        "cases", col("cases") + 1
    )
    changed = (
        maintenance.refresh_panel(panel_table, revision)
        .select("date", "change")
        .collect()
    )
    assert (changed, panel_table.version) == (
        [(day(45), "changed"), (day(46), "changed")],
        3,
    )


def test_forecast_rerun_overwrites_only_matching_target_and_date_partition(
    spark, awkward, output
):
    settings = Settings(targets=("cases", "deaths"), horizon=5, steps=("naive",))
    earlier_reports = awkward["county_reports"].where(col("date") <= day(50))
    run_forecast(
        Inputs(spark, awkward.folder, county_reports=earlier_reports), settings, output
    )
    run_forecast(awkward, settings, output)
    run = run_forecast(
        awkward, dataclasses.replace(settings, targets=("cases",), horizon=2), output
    )
    n_regions = run.features.dimension.count()
    horizons = {
        part: run.table.read([part]).count() / n_regions for part in run.table.parts
    }
    assert horizons == {
        f"cases_{day(50)}": 5,
        f"deaths_{day(50)}": 5,
        f"cases_{day(61)}": 2,
        f"deaths_{day(61)}": 5,
    }
    assert run.forecast.count() == 2 * n_regions


def test_per_capita_forecast_includes_unscaled_counts(awkward, awkward_sql, output):
    settings = Settings(
        level="state", horizon=1, steps=("naive",), scalers=("population",)
    )
    forecast = (
        to_pandas(run_forecast(awkward, settings, output).forecast)
        .set_index("geoid")
        .sort_index()
    )
    means = (
        to_pandas(awkward_sql["state_features"])
        .groupby("geoid")["new_cases"]
        .mean()
        .clip(lower=0)
    )
    population = (
        to_pandas(awkward_sql["state_dimension"]).set_index("geoid")["pop"].sort_index()
    )
    np.testing.assert_allclose(forecast["yhat_count"], means)
    np.testing.assert_allclose(forecast["yhat"], means * 1_000 / population)


def build_requested_panel(sql, req) -> pd.DataFrame:
    cells = to_pandas(sql[f"{req.geo_level}_features"]).merge(
        to_pandas(sql[f"{req.geo_level}_dimension"]), on="geoid"
    )
    cells["value"] = cells[
        req.target if req.get_diff is False else f"new_{req.target}"
    ].astype(float)
    if req.scale_data is not False:
        cells["value"] *= 1e6 / (cells["pop"].astype(float) * cells["aland"]).replace(
            0, np.nan
        )
    return cells.assign(date=pd.to_datetime(cells["date"])).pivot(
        index="date", columns="geoid", values="value"
    )


def test_request_backtests_match_pandas_reference_for_each_fold(
    awkward, awkward_sql, output
):
    table = backtest_requests(awkward, 5, output)
    assert len(table.parts) == 5
    for req in (
        awkward["forecast_requests"]
        .where(col("request_id").isin(table.parts))
        .collect()
    ):
        panel = build_requested_panel(awkward_sql, req)
        cells = to_pandas(table.read([str(req.request_id)]))
        for fold, indices in enumerate(np.array_split(np.arange(len(panel)), 5)):
            end = indices[-1] + 1
            training = panel.iloc[: end - req.n_forecast]
            holdout = panel.iloc[end - req.n_forecast : end]
            future_dates = pd.date_range(
                training.index[-1], periods=req.n_forecast + 1
            )[1:]
            result = cells[cells["fold"] == fold].pivot(index="date", columns="geoid")
            assert list(result.index) == list(holdout.index.date)
            np.testing.assert_allclose(result["y"], holdout)
            expected = brute_force.chain_forecast(training, req.ts_steps, future_dates)
            np.testing.assert_allclose(result["yhat"], expected, atol=1e-9)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_request_forecasts_match_pandas_reference(request, spark, tables, output):
    inputs = Inputs(spark, request.getfixturevalue(f"{tables}_folder"))
    sql = request.getfixturevalue(f"{tables}_sql")
    table = run_requests(inputs, output)
    reasons = to_pandas(sql["check_forecast_requests"]).set_index("request_id")[
        "reason"
    ]
    rejected_df = Table(spark, f"{output}/refused_requests").read()
    assert (
        dict(rejected_df.select("request_id", "reason").collect())
        == reasons.dropna().to_dict()
    )
    assert table.parts == sorted(map(str, reasons.index[reasons.isna()]))

    for req in (
        inputs["forecast_requests"].where(col("request_id").isin(table.parts)).collect()
    ):
        panel = build_requested_panel(sql, req)
        future_dates = pd.date_range(panel.index[-1], periods=req.n_forecast + 1)[1:]
        result = to_pandas(table.read([str(req.request_id)])).pivot(
            index="date", columns="geoid", values="yhat"
        )
        assert list(result.index) == list(future_dates.date)
        np.testing.assert_allclose(
            result,
            brute_force.chain_forecast(panel, req.ts_steps, future_dates),
            atol=1e-10,
        )


def test_requests_support_custom_steps(spark, awkward, awkward_sql, output):
    requests_df = spark.createDataFrame(
        [(1, "state", "cases", False, False, 1, ["peak"])], SCHEMAS["forecast_requests"]
    )
    registry = {**STEPS, "peak": RecursiveModel(array_max)}
    table = run_requests(
        Inputs(spark, awkward.folder, forecast_requests=requests_df), output, registry
    )
    peaks = to_pandas(awkward_sql["state_features"]).groupby("geoid")["cases"].max()
    assert dict(table.read().select("geoid", "yhat").collect()) == peaks.to_dict()


def test_saved_run_requires_commit_and_can_be_overwritten(
    spark, awkward, awkward_sql, output, monkeypatch
):
    run_until_commit(
        monkeypatch, lambda: save_run(awkward, Settings(), output, "daily")
    )
    with pytest.raises(MissingTableError):
        restore_run(spark, output, "daily")

    for settings in (
        Settings(steps=("power", "mean_7"), horizon=3),
        Settings(steps=("first_diff", "additive")),
    ):
        save_run(awkward, settings, output, "daily")
        run = restore_run(spark, output, "daily")
        expected = ForecastPipeline.named(settings.steps).forecast(
            settings.series(settings.features(awkward)), settings.horizon
        )
        assert run.settings == settings and all(
            output in path for path in run.forecast().inputFiles()
        )
        assert_same_rows(
            *(
                df.select("geoid", "step", "date", "yhat")
                for df in (run.forecast(), expected)
            )
        )
    assert_same_rows(run.dimension, awkward_sql["county_dimension"])


def test_invalid_settings_and_run_ids_fail_fast(awkward, output):
    for invalid in (
        {"level": "town"},
        {"targets": ()},
        {"targets": ("Cases",)},
        {"horizon": 0},
        {"fill": "mean"},
    ):
        with pytest.raises(ValueError):
            Settings(**invalid)
    with pytest.raises(ValueError):
        save_run(awkward, Settings(), output, "../elsewhere")


def test_backtest_stores_training_values_per_fold(awkward, awkward_sql, output):
    table = run_backtest(awkward, NAIVE_BACKTEST, 5, output)
    assert table.parts == list("01234")
    assert_same_rows(
        explode_folds(table.read()).drop("target"), awkward_sql["expanding_folds"]
    )


def test_resumed_backtest_skips_completed_folds_and_rejects_changed_settings(
    awkward, awkward_sql, output, monkeypatch
):
    features = NAIVE_BACKTEST.features(awkward)
    initial_run = ResumableBacktestRun(features, NAIVE_BACKTEST, 5, output)
    initial_run.run_fold(0)
    run_until_commit(monkeypatch, initial_run.run)

    resumed_run = ResumableBacktestRun(features, NAIVE_BACKTEST, 5, output)
    assert resumed_run.pending_folds == [1, 2, 3, 4]
    table = resumed_run.run()
    assert sorted(table.read(["0"]).inputFiles()) == sorted(
        initial_run.table.read().inputFiles()
    )
    assert_same_rows(
        explode_holdout(table.read()).select(*CELL_COLUMNS),
        awkward_sql["naive_backtest"],
    )
    assert (
        ResumableBacktestRun(features, NAIVE_BACKTEST, 5, output).run().version
        == table.version
    )
    with pytest.raises(SettingsMismatchError):
        ResumableBacktestRun(
            features, dataclasses.replace(NAIVE_BACKTEST, horizon=3), 5, output
        )


def test_publish_writes_18_titled_datasets_without_stale_rows(spark, awkward, output):
    publish_reports(awkward, output)
    earlier_reports = {
        name: awkward[name].where(col("date") <= day(50))
        for name in ("county_reports", "state_reports")
    }
    table = publish_reports(Inputs(spark, awkward.folder, **earlier_reports), output)
    titles = table.properties["titles"]
    assert table.parts == sorted(titles) and len(set(titles.values())) == 18
    assert titles["state_deaths_total"].endswith(str(day(50)))
    assert table.read().selectExpr("max(date)").first()[0] == day(50)
    report = to_pandas(table.read(["county_cases_week_sum"]))
    assert set(report["report"]) == {"county_cases_week_sum"} and set(
        report["map_class"].dropna()
    ) == {1, 2, 3, 4, 5}


@pytest.mark.parametrize(
    ("commands", "table"),
    [
        (["ingest"], "feed_quarantine"),
        (["features --level state --fill forward"], "state_dimension_losses"),
        (
            [
                "forecast --level state --steps logtrans trend --cumulative --unscaled --horizon 3"
            ],
            "state_forecast",
        ),
        (
            [
                "save weekly --level state --steps seasonal",
                "restore weekly --horizon 2",
            ],
            "restored_forecasts/weekly",
        ),
        (
            ["backtest --level state --steps naive --folds 2 --resume"],
            "state_resumable_backtest_errors",
        ),
        (["query unit_population"], "unit_population"),
    ],
)
def test_cli_writes_output_tables(
    spark, awkward_folder, output, capsys, commands, table
):
    for command in commands:
        cli.main([*command.split(), "--inputs", awkward_folder, "--output", output])
    assert f"{output}/{table} " in capsys.readouterr().out
    assert Table(spark, f"{output}/{table}").read().count() > 0
