"""Queries that build the datasets for maps and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, concat_ws

from tallycast.forecasting.chain import ForecastPipeline
from tallycast.functions.series import tail
from tallycast.operators.quantiles import approx_quantiles
from tallycast.operators.scaling import Scaler
from tallycast.plans import reports
from tallycast.plans.daily import update_history, with_stored_history
from tallycast.plans.drawable import REGION_KEY, publish_maps
from tallycast.plans.features import build_features, build_levels
from tallycast.queries.common import (
    WEEK_AHEAD,
    create_job_output_path,
    build_mapped_county_features,
    mapped_daily_cases,
    reported_daily_cases,
)
from tallycast.reporting import charts, weekly
from tallycast.reporting.maps import (
    MAP_DATES,
    MAP_MEASURES,
    TOTAL_MEASURE,
    WEEKLY_MEASURES,
)
from tallycast.schema import TARGETS
from tallycast.sources.inputs import Inputs
from tallycast.storage.scratch import materialize

RATE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def report_cumulative_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative cases and deaths per capita by state and by county on the latest date.

    Regions with no report on that date have a null value, so stale totals are not shown as
    current.
    """
    return reports.build_all_maps(
        _build_recent_panels(spark, folder, 1), TOTAL_MEASURE
    ).drop("measure")


def report_weekly_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Return last week's cases and deaths per capita and their week-on-week change, by state and by county.

    Rates are per 100,000 people for states and per 1,000 for counties.
    """
    return reports.build_all_maps(
        _build_recent_panels(spark, folder, MAP_DATES), WEEKLY_MEASURES
    )


def map_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each region a colour class on each of the twelve maps.

    Values are binned into five classes using natural breaks. Missing values are not assigned a
    class.
    """
    return reports.build_classified_maps(
        _build_recent_panels(spark, folder, MAP_DATES)
    ).drop("as_of")


def forecast_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Build the eight weekly maps and their colour classes from the additive model's forecast for next week.

    Gaps are forward-filled so that a missing day does not distort the comparison week.
    """
    return reports.build_forecast_maps(
        build_levels(Inputs(spark, folder), fill="forward"),
        ForecastPipeline.named(["additive"]),
    )


def report_mean_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean daily cases and deaths across all counties, with a moving average over 7 dates."""
    return charts.mean_series(
        build_mapped_county_features(spark, folder, *TARGETS).series(*TARGETS)
    )


def report_top_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-capita series for the top ten counties by weekly count and by weekly growth."""
    daily_df = build_mapped_county_features(spark, folder, *TARGETS).series(
        *TARGETS, keep=["pop"]
    )
    top_counties_df = weekly.top_region_series(materialize(daily_df, "daily-series"))
    return top_counties_df.select(
        "target", "measure", "geoid", "date", "rank", "score", "value", "moving_avg"
    )


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return all 18 datasets.

    Each has a title and can be read independently. A rerun replaces all of them atomically.
    """
    return (
        reports.publish_reports(Inputs(spark, folder), create_job_output_path(spark))
        .read()
        .drop("map_class", "class_max")
    )


def update_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the 18 datasets from the stored history, then merge the feed and republish them.

    County maps advance to the feed's latest date, and revisions update earlier dates in the series.
    The feed contains only county reports, so states, shapes and populations are prepared once.
    """
    inputs = Inputs(spark, folder)
    output_path = create_job_output_path(spark)
    stored_inputs = with_stored_history(inputs, output_path)
    features_by_level = build_levels(stored_inputs)
    reports.publish_reports(stored_inputs, output_path, features_by_level)
    updated_inputs = update_history(inputs, output_path)
    features_by_level["county"] = build_features(
        updated_inputs, "county", places=features_by_level["county"].places
    )
    return (
        reports.publish_reports(updated_inputs, output_path, features_by_level)
        .read()
        .drop("map_class", "class_max")
    )


def drawable_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six map values and WKT geometry of each mapped state, county and reporting unit.

    Counties use their redrawn polygons where available, and a unit's geometry is the union of its members.
    """
    geometries_df, maps_df = (
        table.read()
        for table in publish_maps(Inputs(spark, folder), create_job_output_path(spark))
    )
    value_cols = [
        f"{target}_{measure}" for target in TARGETS for measure in MAP_MEASURES
    ]
    named_maps_df = maps_df.withColumn("name", concat_ws("_", "target", "measure"))
    pivoted_df = (
        named_maps_df.groupBy(REGION_KEY).pivot("name", value_cols).max("value")
    )
    return geometries_df.join(pivoted_df, REGION_KEY).select(
        *geometries_df.columns[:4], *value_cols, *geometries_df.columns[4:]
    )


def plugin_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish county maps and top-ten rankings of the peak daily count over the last 14 dates.

    Maps are per 100,000 people and rankings are unscaled. This demonstrates a custom measure and window.
    """
    peak_measure = weekly.Measure(lambda daily, window: array_max(tail(daily, window)))
    features = build_mapped_county_features(spark, folder, *TARGETS)
    scalers = [Scaler("pop", 100_000)]
    table = reports.publish_measures(
        features,
        create_job_output_path(spark),
        {"peak": peak_measure},
        14,
        scalers,
        top_scalers=(),
    )
    return table.read().select(
        "report", "target", "geoid", "date", "score", "rank", "value"
    )


def heatmap_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily cases and a one-week forecast for all counties, ordered by their latest count."""
    daily_df = materialize(reported_daily_cases(spark, folder), "daily-cases")
    return charts.heatmap(
        ForecastPipeline.named(["seasonal"]).extend(daily_df, WEEK_AHEAD)
    )


def weekly_growth_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each county's weekly cases and week-on-week change as of every date.

    This backfills what the weekly maps would have shown on each day.
    """
    history_df = weekly.growth_history(mapped_daily_cases(spark, folder, keep=["pop"]))
    return history_df.select(
        "geoid", "date", "week_sum", "prev_sum", "week_per_1000", "growth"
    )


def top_counties_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's top ten counties by cases per capita last week, along with the statewide rate."""
    features = build_features(
        Inputs(spark, folder), "county", ["cases"], last_dates=weekly.WEEK + 1
    )
    top_counties_df = weekly.top_per_state(
        features.series("cases", keep=["state", "pop"])
    )
    return top_counties_df.select(
        "state", "rank", "geoid", "week_sum", "week_per_1000", "state_per_1000"
    )


def approx_rate_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of weekly cases per capita across counties for each date."""
    history_df = weekly_growth_history(spark, folder)
    return approx_quantiles(
        history_df, "week_per_1000", ["date"], RATE_QUANTILES, rank_error=0.001
    )


def _build_recent_panels(
    spark: SparkSession, folder: str, dates: int
) -> dict[str, DataFrame]:
    return reports.get_panels_by_level(
        build_levels(Inputs(spark, folder), last_dates=dates)
    )
