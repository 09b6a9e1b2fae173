"""Streaming jobs, backfilled by replaying the stored tables in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.queries.common import (
    create_job_output_path,
    build_mapped_county_features,
)
from tallycast.schema import SCHEMAS
from tallycast.session import run_in_parallel
from tallycast.sources.inputs import Inputs
from tallycast.storage.scratch import materialize
from tallycast.streaming import county
from tallycast.streaming.feed import feed_reports
from tallycast.streaming.runner import replay_as_stream


def stream_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid feed record for each county and date.

    Rejected lines are quarantined once and never overwrite a valid record.
    """
    return (
        feed_reports(
            *_load_stream_inputs(spark, folder, "feed_lines"),
            create_job_output_path(spark),
        )
        .catch_up()
        .read()
        .drop("file_time")
    )


def stream_latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each county's latest cumulative counts and cases per 1,000 people.

    A late-arriving report for an earlier date does not overwrite one for a later date.
    """
    (reports_stream, ignored_territories_df), dimension_df = run_in_parallel(
        spark,
        lambda: _load_stream_inputs(spark, folder),
        lambda: materialize(
            build_mapped_county_features(spark, folder).dimension, "dimension"
        ),
    )
    return (
        county.latest_totals(
            reports_stream,
            ignored_territories_df,
            dimension_df,
            create_job_output_path(spark),
        )
        .catch_up()
        .read()
    )


def stream_daily_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in each county's counts between consecutive reports.

    A late-arriving or revised report also corrects the increment of the following report.
    """
    table = county.daily_increments(
        *_load_stream_inputs(spark, folder), create_job_output_path(spark)
    ).catch_up()
    return table.read().select("geoid", "date", "prev_date", "new_cases", "new_deaths")


def stream_weekly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each county's new cases per calendar week and their week-on-week change."""
    table = county.weekly_growth(
        *_load_stream_inputs(spark, folder), create_job_output_path(spark)
    ).catch_up()
    return table.read().select("geoid", "week_start", "total", "week_sum", "growth")


def stream_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum county reports by state and date.

    Revisions replace the previous count to avoid double counting.
    """
    return (
        county.state_totals(
            *_load_stream_inputs(spark, folder), create_job_output_path(spark)
        )
        .catch_up()
        .read()
    )


def stream_naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast one week from each county's latest report using its mean daily increase."""
    return (
        county.naive_forecast(
            *_load_stream_inputs(spark, folder), create_job_output_path(spark)
        )
        .catch_up()
        .read()
    )


def _load_stream_inputs(
    spark: SparkSession, folder: str, table: str = "county_reports"
) -> tuple[DataFrame, DataFrame]:
    """Return ``table`` as a streaming DataFrame, along with the ignored territories."""
    inputs = Inputs(spark, folder)
    return (
        replay_as_stream(spark, inputs.path(table), SCHEMAS[table]),
        inputs["ignored_territories"],
    )
