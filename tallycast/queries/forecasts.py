"""County- and state-level forecast queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallycast.forecasting import selection
from tallycast.forecasting.additive import AdditiveModel
from tallycast.forecasting.chain import STEPS, ForecastPipeline
from tallycast.forecasting.requests import validate_requests
from tallycast.forecasting.series import (
    explode_forecasts,
    keep_latest_dates,
    to_observed_series,
    to_series,
)
from tallycast.forecasting.transforms import YeoJohnson
from tallycast.functions.series import last
from tallycast.operators.scaling import unscale
from tallycast.plans.daily import update_history
from tallycast.plans.features import build_features
from tallycast.plans.forecast import Settings, run_forecast
from tallycast.plans.requests import run_requests
from tallycast.plans.saved_runs import restore_run, save_run
from tallycast.queries.common import (
    WEEK_AHEAD,
    county_reports,
    create_job_output_path,
    build_mapped_county_features,
    mapped_daily_cases,
    reported_daily_cases,
)
from tallycast.reporting import charts
from tallycast.schema import TARGETS
from tallycast.sources.inputs import Inputs
from tallycast.storage.scratch import materialize

TWO_WEEKS_AHEAD = 14
OUTLOOK_DAYS = (1, 3, 7, 30)

LOG_DRIFT = Settings(
    horizon=WEEK_AHEAD,
    steps=("logtrans", "first_diff", "naive"),
    get_diff=False,
    scale_data=False,
)

# Hyperparameter candidates, ordered simplest first so that ties go to the simpler model.
TUNING_GRID = {
    "straight_no_season": AdditiveModel(bends=0, seasons=()),
    "straight": AdditiveModel(bends=0),
    "default_no_season": AdditiveModel(seasons=()),
    "default": AdditiveModel(),
    "flexible": AdditiveModel(bend_scale=0.5, bend_range=0.95),
}


def county_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast two weeks of scaled daily cases per county with the additive trend and seasonality model.

    This is the main job. Each county is fitted independently, and ``yhat`` is neither clipped nor rounded.
    It is null for counties with fewer than two values, such as those with no population data.
    """
    return _run(spark, folder, Settings()).select("geoid", "step", "date", "yhat")


def state_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast two weeks of scaled daily cases and deaths per state with the additive model."""
    return _run(spark, folder, Settings(level="state", targets=TARGETS))


def update_and_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job: merge the feed, then forecast two weeks of scaled cases and deaths per county.

    The forecast origin is the feed's latest date. The dimension and features are built only from the
    updated stored history.
    """
    output_path = create_job_output_path(spark)
    run = run_forecast(
        update_history(Inputs(spark, folder), output_path),
        Settings(targets=TARGETS),
        output_path,
    )
    columns = "target geoid step origin date last_total n_values baseline yhat".split()
    return run.forecast.select(columns)


def naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast one week of scaled daily cases and deaths using each county's historical mean.

    This is the baseline for evaluating other models. Negative means are clipped to 0.
    """
    settings = Settings(targets=TARGETS, horizon=WEEK_AHEAD, steps=("naive",))
    return _run(spark, folder, settings).drop("n_values")


def log_diff_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast one week of cumulative cases using each county's mean relative growth rate (``drift``).

    The series is log-transformed and differenced before averaging, and the transforms are then inverted
    in reverse order.
    """
    cumulative_df = LOG_DRIFT.series(
        build_mapped_county_features(spark, folder, "cases")
    )
    forecast_df = ForecastPipeline.named(LOG_DRIFT.steps).forecast(
        cumulative_df, WEEK_AHEAD
    )
    return forecast_df.selectExpr(
        "geoid", "step", "date", "parameters AS drift", "yhat"
    )


def save_and_restore_run(spark: SparkSession, folder: str) -> DataFrame:
    """Save a ``log_diff_forecast`` run, then restore it and forecast 30 days.

    ``last_z`` and ``drift`` are the saved model state; the raw tables are not read again.
    """
    output_path = create_job_output_path(spark)
    save_run(Inputs(spark, folder), LOG_DRIFT, output_path, "log-drift")
    forecast_df = restore_run(spark, output_path, "log-drift").forecast(horizon=30)
    last_z_col = ForecastPipeline.memory_column(LOG_DRIFT.steps.index("first_diff"))
    return forecast_df.selectExpr(
        "geoid",
        "step",
        "date",
        "pop",
        f"{last_z_col} AS last_z",
        "parameters AS drift",
        "yhat",
    )


def forecast_in_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each county's daily case history and mean forecast as one series, both scaled and unscaled."""
    scaling_cols = ["pop", "aland"]
    scaled_df = build_mapped_county_features(spark, folder, "cases").series(
        "cases", scale_data=True, keep=scaling_cols
    )
    combined_df = charts.history_and_forecast(
        ForecastPipeline.named(["naive"]).extend(scaled_df, WEEK_AHEAD),
        ["geoid", *scaling_cols],
    )
    value = col("value")
    return combined_df.select(
        "geoid", "date", "kind", value.alias("scaled"), unscale(value).alias("value")
    )


def forecast_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily cases and a two-week additive forecast for the county average and the most populous county."""
    features = build_mapped_county_features(spark, folder, "cases")
    forecast_df = ForecastPipeline.named(["additive"]).extend(
        features.series("cases"), TWO_WEEKS_AHEAD
    )
    return charts.overlay(forecast_df, charts.most_populous(features.dimension), by=[])


def check_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each forecast request and return its status and any rejection reason.

    Validating up front prevents one invalid request from failing a run after data preparation.
    """
    return validate_requests(Inputs(spark, folder)["forecast_requests"]).select(
        "request_id", "accepted", "reason"
    )


def run_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run all accepted requests and return their forecasts.

    Each request specifies its level, target, horizon, transforms and model. Transforms are inverted on
    the forecast, but scaling is not.
    """
    return run_requests(Inputs(spark, folder), create_job_output_path(spark)).read()


def trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast one week of daily cases per county with a linear trend."""
    return _run_linear_forecast(spark, folder, "trend")


def trend_weekday_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast one week of daily cases per county with a linear trend and weekly seasonality."""
    return _run_linear_forecast(spark, folder, "seasonal")


def recursive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively forecast two weeks of daily cases using the last value, the median and the 7-day mean."""
    models = {name: STEPS[name] for name in ("last", "median", "mean_7")}
    forecast_df = selection.forecast_with_models(
        reported_daily_cases(spark, folder), models, TWO_WEEKS_AHEAD
    )
    return explode_forecasts(forecast_df).selectExpr(
        "model AS method", "geoid", "step", "date", "yhat"
    )


def gappy_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast two weeks of daily cases with the additive model, fitted only on observed days.

    Missing values are not imputed, so gaps cause no spurious spikes and each county has its own date range.
    """
    reports = county_reports(spark, folder)
    origin = lit(max(reports.calendar, default=None)).cast("date")
    observed_df = to_observed_series(reports.histories(["cases"]), "cases", origin)
    forecast_df = ForecastPipeline.named(["additive"]).forecast(
        observed_df, TWO_WEEKS_AHEAD
    )
    return forecast_df.select("geoid", "step", "date", "n_values", "yhat")


def power_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast one week of daily cases per county using last week's mean on the Yeo-Johnson scale.

    Future dates have no fitted exponent, so the inverse transform uses the mean of last week's
    exponents.
    """
    last_week_df = keep_latest_dates(reported_daily_cases(spark, folder, "forward"), 7)
    clipped_df = last_week_df.withColumn(
        "values", expr("transform(values, value -> if(value < 0, 0, value))")
    )
    forecast_df = ForecastPipeline.named(["power", "naive"]).forecast(
        materialize(clipped_df, "last-week"), WEEK_AHEAD
    )
    mean_exponent = YeoJohnson.future_exponent(
        col(ForecastPipeline.memory_column(0)), WEEK_AHEAD
    )
    return forecast_df.select(
        "geoid", "step", "date", mean_exponent.alias("mean_exponent"), "yhat"
    )


def boosted_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast one week of daily cases with boosted trees trained across all counties.

    Unlike the other models, this is a global model, so each county benefits from the others' history.
    """
    forecast_df = ForecastPipeline.named(["boosted"]).forecast(
        reported_daily_cases(spark, folder), WEEK_AHEAD
    )
    return forecast_df.select("geoid", "step", "date", "yhat")


def tune_county_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the additive model per county and forecast two weeks of daily cases.

    Each candidate in ``TUNING_GRID`` is backtested over three expanding-window folds, and the
    ``setting`` with the lowest ``mse`` is refitted on the full history.
    """
    daily_df = materialize(mapped_daily_cases(spark, folder), "daily-cases")
    forecast_df = selection.best_model_forecast(
        daily_df, TUNING_GRID, folds=3, horizon=TWO_WEEKS_AHEAD
    )
    return forecast_df.selectExpr(
        "geoid", "step", "date", "model AS setting", "mse", "yhat"
    )


def forecast_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each county's cumulative cases 1, 3, 7 and 30 days ahead, in total and per 1,000 people.

    Daily forecasts from a linear trend with weekly seasonality are added to the latest known total.
    """
    features = build_features(
        Inputs(spark, folder), "county", ["cases"], fill="forward"
    )
    panel_df = features.panel.filter("NOT silent").withColumn(
        "latest_total", last(col("cases"))
    )
    daily_df = to_series(panel_df, "cases", keep=["pop", "latest_total"])
    forecast_df = ForecastPipeline.named(["seasonal"]).extend(
        daily_df, max(OUTLOOK_DAYS)
    )
    return charts.outlook(forecast_df, "latest_total", OUTLOOK_DAYS)


def _run(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    run = run_forecast(Inputs(spark, folder), settings, create_job_output_path(spark))
    return run.forecast.select("target", "geoid", "step", "date", "n_values", "yhat")


def _run_linear_forecast(spark: SparkSession, folder: str, model: str) -> DataFrame:
    forecast_df = ForecastPipeline.named([model]).forecast(
        reported_daily_cases(spark, folder), WEEK_AHEAD
    )
    return forecast_df.select("geoid", "step", "date", "parameters.slope", "yhat")
