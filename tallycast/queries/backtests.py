"""Backtests of daily county cases over five expanding folds, each with a one-week holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.forecasting import backtest, selection
from tallycast.forecasting.additive import WEEKLY, AdditiveModel
from tallycast.forecasting.chain import STEPS, ForecastPipeline
from tallycast.forecasting.series import to_series
from tallycast.functions.errors import ERROR_MEASURES
from tallycast.operators.quantiles import (
    QUARTILES,
    approx_quantiles,
    compute_box_plot_stats,
)
from tallycast.plans import requests
from tallycast.plans.backtest import run_backtest, write_error_report
from tallycast.plans.features import Features, load_level_reports, build_observed_panel
from tallycast.plans.forecast import Settings
from tallycast.queries.common import (
    FOLDS,
    WEEK_AHEAD,
    create_job_output_path,
    build_mapped_county_features,
    mapped_daily_cases,
    reported_daily_cases,
)
from tallycast.reporting import charts
from tallycast.schema import TARGETS
from tallycast.sources.inputs import Inputs
from tallycast.storage.scratch import materialize

CELL_COLUMNS = ("fold", "geoid", "step", "date", "y", "yhat")
COMPARISON_MODELS = {name: STEPS[name] for name in ("naive", "trend", "seasonal")}
MAIN_BACKTEST = Settings(horizon=WEEK_AHEAD, scale_data=False)
NAIVE_BACKTEST = Settings(horizon=WEEK_AHEAD, steps=("naive",), scale_data=False)


def expanding_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training and test cells of every fold.

    Each fold is a longer prefix of the history, so a model is never tested on dates that precede its
    training data.
    """
    folds_df = backtest.expanding_folds(
        mapped_daily_cases(spark, folder), FOLDS, WEEK_AHEAD
    )
    return backtest.explode_folds(folds_df).drop("target")


def county_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return actuals and forecasts for the additive trend and seasonality model."""
    table = run_backtest(
        Inputs(spark, folder), MAIN_BACKTEST, FOLDS, create_job_output_path(spark)
    )
    return backtest.explode_holdout(table.read()).select(*CELL_COLUMNS)


def backtest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main model's fold errors, box plots, overlays and best and worst counties from one backtest."""
    table = run_backtest(
        Inputs(spark, folder), MAIN_BACKTEST, FOLDS, create_job_output_path(spark)
    )
    return write_error_report(table).read().drop("target")


def backtest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return actuals and forecasts for every accepted request's pipeline, refitted on each of five expanding folds."""
    return requests.backtest_requests(
        Inputs(spark, folder), FOLDS, create_job_output_path(spark)
    ).read()


def compare_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the main model's errors by step on the archive's last eight weeks, with and without yearly seasonality.

    Only the archive spans the two years needed to fit yearly seasonality and measure its effect.
    """
    inputs = Inputs(spark, folder)
    archive = load_level_reports(
        inputs.replacing(county_reports=inputs["county_archive"]), "county"
    )
    daily_df = to_series(
        build_observed_panel(archive, ["cases"], fill="forward"), "cases"
    )
    models = {
        "yearly": AdditiveModel(),
        "weekly_only": AdditiveModel(seasons=(WEEKLY,)),
    }
    return selection.compare_models(daily_df, models, 1, 8 * WEEK_AHEAD).drop("target")


def state_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return actuals and additive model forecasts for daily cases and deaths by state."""
    settings = Settings(
        level="state", targets=TARGETS, horizon=WEEK_AHEAD, scale_data=False
    )
    table = run_backtest(
        Inputs(spark, folder), settings, FOLDS, create_job_output_path(spark)
    )
    return backtest.explode_holdout(table.read()).select("target", *CELL_COLUMNS)


def naive_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return actuals and forecasts for the mean baseline."""
    table = run_backtest(
        Inputs(spark, folder),
        NAIVE_BACKTEST,
        FOLDS,
        create_job_output_path(spark),
        keep_training=False,
    )
    return backtest.explode_holdout(table.read()).select(*CELL_COLUMNS)


def backtest_cell_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline's squared, percentage and absolute percentage error for every test cell.

    Percentage errors are null where the actual value is 0.
    """
    return backtest.with_errors(_baseline_cells(spark, folder)).select(
        *CELL_COLUMNS, *ERROR_MEASURES
    )


def backtest_fold_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline's error per fold and metric.

    ``undefined_cells`` counts the cells excluded from the mean.
    """
    return backtest.aggregate_fold_errors(_baseline_cells(spark, folder)).drop("target")


def backtest_error_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact box plot statistics of the baseline's errors across counties, per metric and test date.

    These show the spread, which the mean error does not capture.
    """
    cells_df = materialize(
        _baseline_cells(spark, folder).select("date", "y", "yhat"), "holdout-cells"
    )
    return compute_box_plot_stats(
        backtest.unpivot_errors(cells_df), "error", ["metric", "date"]
    )


def approx_error_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quartiles of the baseline's absolute percentage errors, per state and step.

    Quantile sketches need only one pass, regardless of the number of counties in a state.
    """
    errors_df = backtest.with_errors(_baseline_cells(spark, folder))
    return approx_quantiles(
        errors_df, "abs_perc_error", ["state", "step"], QUARTILES, rank_error=0.005
    )


def backtest_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fold's history and baseline forecast for the county average and the most populous county."""
    features = build_mapped_county_features(spark, folder, "cases")
    return charts.overlay(
        _run_baseline_backtest(features, FOLDS),
        charts.most_populous(features.dimension),
        by=["fold"],
    )


def best_worst_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best and ten worst counties by baseline MAPE over the last week."""
    ranked_df = backtest.get_best_and_worst_regions(
        _baseline_cells(spark, folder, folds=1)
    )
    return ranked_df.select("side", "rank", "geoid", "mape", "n_cells")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare errors by step for three models: mean, linear trend, and trend with weekly seasonality."""
    daily_df = mapped_daily_cases(spark, folder)
    return selection.compare_models(
        daily_df, COMPARISON_MODELS, FOLDS, WEEK_AHEAD
    ).drop("target")


def best_model_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next week's daily cases with each county's best backtested model from ``COMPARISON_MODELS``.

    Ties are broken in favour of the simpler model.
    """
    daily_df = materialize(mapped_daily_cases(spark, folder), "daily-cases")
    forecast_df = selection.best_model_forecast(
        daily_df, COMPARISON_MODELS, FOLDS, WEEK_AHEAD
    )
    return forecast_df.select("geoid", "step", "date", "model", "mse", "yhat")


def boosted_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return actuals and boosted-tree forecasts for the last week, which is held out from training."""
    holdout_df = backtest.expanding_folds(
        reported_daily_cases(spark, folder), 1, WEEK_AHEAD
    )
    cells_df = backtest.explode_holdout(
        ForecastPipeline.named(["boosted"]).extend(holdout_df, WEEK_AHEAD)
    )
    return cells_df.select("geoid", "step", "date", "y", "yhat")


def _run_baseline_backtest(features: Features, folds: int) -> DataFrame:
    folds_df = backtest.expanding_folds(
        features.series("cases", keep=["state"]), folds, WEEK_AHEAD
    )
    return ForecastPipeline.named(["naive"]).extend(folds_df, WEEK_AHEAD)


def _baseline_cells(spark: SparkSession, folder: str, folds: int = FOLDS) -> DataFrame:
    return backtest.explode_holdout(
        _run_baseline_backtest(
            build_mapped_county_features(spark, folder, "cases"), folds
        )
    )
