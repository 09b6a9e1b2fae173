"""Shared helpers for the query modules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallycast.forecasting.series import to_series
from tallycast.plans.features import (
    Features,
    build_features,
    load_level_reports,
    build_observed_panel,
)
from tallycast.sources.inputs import Inputs
from tallycast.sources.reports import Reports
from tallycast.storage.scratch import scratch_path

WEEK_AHEAD = 7
FOLDS = 5


def create_job_output_path(spark: SparkSession) -> str:
    """Return a new scratch path for the output tables of a job run as a query."""
    return scratch_path(spark, "output")


def county_reports(spark: SparkSession, folder: str) -> Reports:
    """Load the county report history."""
    return load_level_reports(Inputs(spark, folder), "county")


def build_reporting_county_panel(
    spark: SparkSession, folder: str, *targets: str, fill: str = "zero"
) -> DataFrame:
    """Build the panel of ``targets`` for all counties with reports."""
    return build_observed_panel(county_reports(spark, folder), targets, fill)


def reported_daily_cases(
    spark: SparkSession, folder: str, fill: str = "zero"
) -> DataFrame:
    """Return the daily case series for all counties with reports."""
    return to_series(
        build_reporting_county_panel(spark, folder, "cases", fill=fill), "cases"
    )


def build_mapped_county_features(
    spark: SparkSession, folder: str, *targets: str
) -> Features:
    """Build the dimension and the panel of ``targets`` for all counties with a shape record."""
    return build_features(Inputs(spark, folder), "county", targets)


def mapped_daily_cases(
    spark: SparkSession, folder: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the daily case series for all counties with a shape record, including the attributes in ``keep``."""
    return build_mapped_county_features(spark, folder, "cases").series(
        "cases", keep=keep
    )
