"""Test post-update jobs, backtest reports and plugins against adapted reference SQL."""

from __future__ import annotations

import dataclasses

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from tallycast import cli
from tallycast.forecasting.backtest import explode_holdout
from tallycast.operators.scaling import Scaler
from tallycast.plans.backtest import run_backtest, write_error_report
from tallycast.plans.forecast import Settings, run_forecast
from tallycast.plans.plugins import Plugins, make_census_variable_step
from tallycast.queries import backtests, forecasts, panels, reports
from tallycast.queries.definitions import sql_definition, sql_sources
from tallycast.schema import SCHEMAS
from tallycast.sources.feed import FEED_HEADER
from tallycast.storage.table import Table
from tests.support import assert_same_rows, day, to_pandas


def sql_with_merged_feed(sql_results, query_name: str):
    """Run a reference query against the upserted reports instead of the initially loaded ones."""
    region_names_sql = f"""SELECT geoid, date, state, county, -1 AS line_id FROM ({sql_definition("load_county_reports")})
        UNION ALL
        SELECT state || ', ' || county, date, state, county, line_id FROM ({sql_definition("ingest_feed_files")})"""
    sql_results.connection.sql(f"""CREATE TABLE IF NOT EXISTS merged AS
        SELECT *, 0 AS report_id FROM ({sql_definition("upsert_feed")}) JOIN ({region_names_sql}) USING (geoid, date)
        QUALIFY line_id = max(line_id) OVER (PARTITION BY geoid, date)""")
    return sql_results.run(
        sql_definition(query_name, load_county_reports="SELECT * FROM merged")
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_forecast_after_incremental_update_matches_full_rebuild(request, spark, tables):
    sql_results = request.getfixturevalue(f"{tables}_sql")
    result_df = forecasts.update_and_forecast(
        spark, request.getfixturevalue(f"{tables}_folder")
    )
    baseline_df = result_df.where("step <= 7").selectExpr(
        "target", "geoid", "step", "date", "baseline AS yhat"
    )
    # Exclude the county with an 18-digit edge-case count, whose mean suffers floating-point precision loss.
    mean_forecasts = (
        baseline_df,
        spark.createDataFrame(sql_with_merged_feed(sql_results, "naive_forecast")),
    )
    assert_same_rows(
        *(df.where("geoid <> 'Ash, North'") for df in mean_forecasts), near_zero=0
    )

    features_by_region = spark.createDataFrame(
        sql_with_merged_feed(sql_results, "county_features")
    ).groupBy("geoid")
    expected_df = features_by_region.agg(
        F.max("date"), max_by("deaths", "date"), count("scaled_deaths").cast("int")
    )
    actual_df = result_df.where("step = 14 AND target = 'deaths'").select(
        "geoid", "origin", "last_total", "n_values"
    )
    assert_same_rows(actual_df, expected_df.toDF(*actual_df.columns))
    assert actual_df.first().origin == max(
        sql_results["stream_feed_files"]["date"].to_pylist()
    )
    assert result_df.where("(n_values < 2) <> (yhat IS NULL)").isEmpty()


def test_reports_after_incremental_update_match_full_rebuild(
    spark, sample_folder, sample_sql
):
    expected = sql_with_merged_feed(sample_sql, "publish_reports")
    assert_same_rows(
        reports.update_and_publish(spark, sample_folder), expected, near_zero=1e-7
    )


def test_cli_ingests_csv_files_and_writes_current_forecast(
    spark, awkward_folder, tmp_path, output
):
    for subdir, day_offsets in (("history", range(5)), ("landing", range(5, 8))):
        (tmp_path / subdir).mkdir()
        lines = [
            FEED_HEADER,
            *(f"{day(offset)},Town,Élm,22001,{3 * offset},0" for offset in day_offsets),
        ]
        (tmp_path / subdir / "counts.csv").write_text("\n".join(lines))
    path_args = ["--inputs", awkward_folder, "--output", output]
    cli.main(
        [
            "update",
            *path_args,
            "--files",
            "county_reports",
            f"{tmp_path}/history",
            f"--landing={tmp_path}/landing",
        ]
    )
    cli.main(["forecast", *path_args, "--current", "--unscaled", "--horizon", "1"])
    forecast_df = (
        Table(spark, f"{output}/county_forecast").read().where("geoid = 'Élm, Town'")
    )
    assert forecast_df.select("origin", "last_total", "yhat").collect() == [
        (day(7), 21, pytest.approx(3))
    ]


def test_main_backtest_error_report_matches_reference_sql(
    spark, awkward, awkward_sql, output
):
    backtest = run_backtest(awkward, backtests.MAIN_BACKTEST, 5, output)
    awkward_sql.connection.register(
        "tested",
        explode_holdout(backtest.read()).select(*backtests.CELL_COLUMNS).toArrow(),
    )
    report = write_error_report(backtest)
    boxplot_columns = "n, q1, q3, whisker_low, whisker_high"
    for partition, query_name, actual_columns, expected_exprs in [
        (
            "folds",
            "backtest_fold_errors",
            "value, n",
            "metric, fold::TEXT, error, n_cells - undefined_cells",
        ),
        (
            "boxes",
            "backtest_error_boxes",
            f"value, {boxplot_columns}",
            f"metric, date::TEXT, median, {boxplot_columns}",
        ),
        (
            "extremes",
            "best_worst_forecasts",
            "value, geoid",
            "side, rank::TEXT, mape, geoid",
        ),
        (
            "overlay",
            "backtest_overlay",
            "actual",
            "series, fold || '/' || date, if(kind = 'actual', value, NULL)",
        ),
        (
            "overlay",
            "backtest_overlay",
            "value",
            "series, fold || '/' || date, if(kind = 'actual', NULL, value)",
        ),
    ]:
        columns = ["name", "item", *actual_columns.split(", ")]
        expected = awkward_sql.run(
            f"SELECT {expected_exprs} FROM ({sql_definition(query_name, naive_backtest='FROM tested')})"
        )
        assert_same_rows(
            report.read([partition]).select(columns),
            expected.rename_columns(columns),
            near_zero=1e-7,
        )

    custom_report = write_error_report(
        backtest, {"bias": lambda y, yhat: yhat - y}, selected="Ash, North"
    )
    assert {row.name for row in custom_report.read().collect()} == {
        "bias",
        "all",
        "Ash, North",
        "best",
        "worst",
    }


def test_plugin_features_match_adapted_reference_sql(spark, sample_folder, sample_sql):
    trimmed_from_clause = (
        "FROM (SELECT * REPLACE (trim(county, ' ') AS county) FROM county_reports)"
    )
    sql_overrides = {
        "keyed_county_reports": sql_sources()["keyed_county_reports"].replace(
            "FROM county_reports", trimmed_from_clause
        ),
        "unit_population": sql_sources()["unit_population"].replace(
            "sum(pop)", "max(pop)"
        ),
    }
    features_sql, dimension_sql = (
        sql_definition(name, **sql_overrides)
        for name in ("county_features", "county_dimension")
    )
    expected = sample_sql.run(
        f"""
        SELECT geoid, date, pop, s.aland + awater AS total_area, new_cases,
               new_cases * 1e5 / nullif(pop, 0) * 1e6 / nullif(total_area, 0) AS scaled
        FROM ({features_sql}) JOIN ({dimension_sql}) USING (geoid) JOIN ({sql_definition("merged_shapes")}) s USING (fips)"""
    )
    assert_same_rows(panels.plugin_features(spark, sample_folder), expected)


def test_forecast_and_backtest_apply_ordered_plugins_and_extra_census_variable(
    spark, awkward, awkward_sql, output
):
    census_response_df = spark.createDataFrame(
        [(9, None, '[["state","HOMES"],["1","20"],["22","4"]]')],
        SCHEMAS["state_census"],
    )
    inputs = awkward.replacing(
        state_census=awkward["state_census"].union(census_response_df)
    )
    steps = {
        "homes": make_census_variable_step("HOMES", "homes"),
        "double": lambda df, _: df.withColumn("cases", col("cases") * 2),
        "add_one": lambda df, _: df.withColumn("cases", col("cases") + 1),
    }
    plugins = Plugins(
        steps,
        clean_up=["add_one", "double"],
        enrich=["homes"],
        scalers=[Scaler("homes", 1)],
    )
    settings = Settings(
        level="state", horizon=1, steps=("last",), get_diff=False, fill="forward"
    )
    latest_cases = (
        to_pandas(awkward_sql["load_state_reports"])
        .sort_values("date")
        .groupby("geoid")["cases"]
        .last()
    )
    expected = (latest_cases[["Ash", "Élm"]] + 1) * 2 / [20, 4]
    forecast_df = run_forecast(inputs, settings, output, plugins=plugins).forecast
    holdout_df = explode_holdout(
        run_backtest(inputs, settings, 1, output, plugins=plugins).read()
    )
    np.testing.assert_allclose(
        to_pandas(forecast_df.orderBy("geoid"))["yhat"], expected
    )
    np.testing.assert_allclose(to_pandas(holdout_df.orderBy("geoid"))["y"], expected)
    with pytest.raises(ValueError, match="triple"):
        dataclasses.replace(plugins, clean_up=["triple"])
