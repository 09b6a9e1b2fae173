"""Tables updated incrementally from the stream of county reports.

The highest ``report_id`` is kept for each region and date, however late it arrives. There is no
watermark, so results don't depend on batching or arrival order. Spark's state store holds only
bounded state, one row per region; state per region and date is stored in the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    expr,
    lag,
    struct,
    when,
    zeroifnull,
)

from tallycast.functions.arithmetic import growth_percent, not_below_zero, per_unit
from tallycast.operators.latest import keep_latest
from tallycast.schema import REPORT_KEY, TARGETS
from tallycast.sources.reports import (
    publication_delay,
    region_names,
    filter_region_rows,
    state_length,
)
from tallycast.storage.scratch import cached
from tallycast.storage.table import Table
from tallycast.storage.upsert import month_partition, get_affected_partitions, upsert
from tallycast.streaming.runner import TableStream
from tallycast.streaming.timeline import Timeline, region_window

INCREMENTS_SCHEMA = (
    "geoid string, date date, report_id bigint, cases bigint, deaths bigint, "
    "prev_date date, new_cases bigint, new_deaths bigint, next_period date"
)
WEEKLY_SCHEMA = (
    "geoid string, week_start date, date date, report_id bigint, total bigint, "
    "week_sum bigint, growth double, next_period date"
)
STATE_TOTALS_SCHEMA = "state string, date date, n_regions bigint, cases bigint, deaths bigint, n_late bigint"


def latest_totals(
    reports: DataFrame, ignored: DataFrame, dimension: DataFrame, output: str
) -> TableStream:
    """Build the ``latest_totals`` stream: each region's latest report by date, with its cases per 1,000 people."""
    latest = (
        filter_region_rows(reports, ignored)
        .groupBy("geoid")
        .agg(F.max(struct("date", "report_id", *TARGETS)).alias("latest"))
        .join(dimension.select("geoid", "pop"), "geoid", "left")
        .select(
            "geoid",
            "latest.*",
            per_unit(col("latest.cases"), col("pop"), 1_000).alias("cases_per_1000"),
        )
    )
    return TableStream(
        latest, f"{output}/latest_totals", latest.schema, _upsert_regions
    )


def naive_forecast(
    reports: DataFrame, ignored: DataFrame, output: str, horizon: int = 7
) -> TableStream:
    """Build the ``running_forecast`` stream: each region's mean daily increase, projected past its latest report."""
    endpoints = (
        filter_region_rows(reports, ignored)
        .groupBy("geoid")
        .agg(
            expr(
                "max(struct(-unix_date(date) AS earliness, report_id, date, cases)) AS earliest"
            ),
            expr("max(struct(date, report_id, cases)) AS latest"),
        )
    )
    daily_increase = expr(
        "try_divide(latest.cases - earliest.cases, datediff(latest.date, earliest.date))"
    )
    forecast = endpoints.withColumn(
        "step", expr(f"explode(sequence(1, {horizon}))")
    ).select(
        "geoid",
        "step",
        date_add("latest.date", "step").alias("date"),
        not_below_zero(daily_increase).alias("yhat"),
    )
    return TableStream(
        forecast, f"{output}/running_forecast", forecast.schema, _upsert_regions
    )


def daily_increments(
    reports: DataFrame, ignored: DataFrame, output: str
) -> TableStream:
    """Build the ``daily_increments`` stream: deltas between a region's current reports. Date gaps aren't filled."""
    window = region_window("date")
    derived = {
        "prev_date": lag("date").over(window),
        **{
            f"new_{target}": col(target) - lag(target).over(window)
            for target in TARGETS
        },
    }
    timeline = Timeline(period="date", version=["report_id"], derived=derived)
    df = filter_region_rows(reports, ignored).select(*REPORT_KEY, "report_id", *TARGETS)
    return TableStream(
        df, f"{output}/daily_increments", INCREMENTS_SCHEMA, timeline.update
    )


def weekly_growth(reports: DataFrame, ignored: DataFrame, output: str) -> TableStream:
    """Build the ``weekly_growth`` stream: closing total, new cases and their growth per region and calendar week."""
    window = region_window("week_start")

    def lag_one_week(column_name: str) -> Column:
        is_adjacent = datediff("week_start", lag("week_start").over(window)) == 7
        return when(is_adjacent, lag(column_name).over(window))

    derived = {
        "week_sum": col("total") - lag_one_week("total"),
        "growth": growth_percent(col("week_sum"), lag_one_week("week_sum")),
    }
    timeline = Timeline(
        period="week_start", version=["date", "report_id"], derived=derived
    )
    df = filter_region_rows(reports, ignored).selectExpr(
        "geoid",
        "date_sub(date, weekday(date)) AS week_start",
        "date",
        "report_id",
        "cases AS total",
    )
    return TableStream(df, f"{output}/weekly_growth", WEEKLY_SCHEMA, timeline.update)


def state_totals(reports: DataFrame, ignored: DataFrame, output: str) -> TableStream:
    """Build the ``state_totals`` stream: current reports summed per state and date, with a count of late reports.

    A revision must replace the count it supersedes, so the current reports are stored in
    ``state_totals_reports``. Each micro-batch is upserted there, and the affected months are re-aggregated.
    """
    is_late = (publication_delay() > 1).alias("is_late")
    df = filter_region_rows(reports, ignored).select(
        *REPORT_KEY, "report_id", state_length(), *TARGETS, is_late
    )

    def process_batch(totals_table: Table, batch_df: DataFrame, _batch_id: int) -> None:
        reports_table = Table(
            batch_df.sparkSession, f"{totals_table.path}_reports"
        ).create_if_missing(batch_df.schema)
        months = get_affected_partitions(batch_df, month_partition("date"))
        upsert(
            reports_table,
            batch_df,
            REPORT_KEY,
            month_partition("date"),
            version="report_id",
        )
        # Filter again because patches can include rows from other months.
        affected_df = reports_table.read(months).filter(
            month_partition("date").isin([int(month) for month in months])
        )
        totals_table.replace_parts(
            _aggregate_state_totals(affected_df), month_partition("date")
        )

    return TableStream(df, f"{output}/state_totals", STATE_TOTALS_SCHEMA, process_batch)


def _aggregate_state_totals(reports: DataFrame) -> DataFrame:
    state, _county = region_names()
    sums = (zeroifnull(F.sum(target)).alias(target) for target in TARGETS)
    by_state_and_date = reports.groupBy(state, "date")
    return by_state_and_date.agg(
        expr("count(*) AS n_regions"), *sums, expr("count_if(is_late) AS n_late")
    )


def _upsert_regions(table: Table, updated: DataFrame, _batch_id: int) -> None:
    # Cache because the upsert reads its changes twice, but the stateful aggregation must run only once per batch.
    with cached(updated):
        upsert(table, updated, ["geoid"])
