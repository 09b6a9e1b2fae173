"""Time series chart data: the mean across regions, histories with their forecasts, and the heatmap."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    get,
    lit,
    when,
)

from tallycast.functions.arithmetic import per_unit
from tallycast.functions.series import running_total
from tallycast.operators.panel import to_cells
from tallycast.operators.partitioning import prepare_region_join
from tallycast.operators.ranking import with_row_number
from tallycast.reporting.weekly import WEEK

# Series label used instead of a geoid for the mean across all regions.
ALL_REGIONS = "all"


def mean_series(series: DataFrame, window: int = WEEK) -> DataFrame:
    """Compute the unweighted mean across regions and its moving average, per target and date."""
    means = (
        to_cells(series, ["target"], "values")
        .groupBy("target", "date")
        .agg(expr("count(values) AS n_regions"), expr("avg(values) AS value"))
    )
    trailing_window = (
        Window.partitionBy("target").orderBy("date").rowsBetween(1 - window, 0)
    )
    is_full_window = count("value").over(trailing_window) == window
    return means.withColumn(
        "moving_avg", when(is_full_window, avg("value").over(trailing_window))
    )


def history_and_forecast(forecasts: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Concatenate each row's history and ``forecast`` and explode them into ``date``, ``kind`` and ``value`` rows.

    Backtest forecasts use their test dates. All other forecasts use the days after the origin.
    """
    dates_after_origin = "transform(forecast, (yhat, i) -> date_add(origin, i + 1))"
    forecast_dates = (
        "test_dates" if "test_dates" in forecasts.columns else dates_after_origin
    )
    series = forecasts.selectExpr(
        *id_columns,
        "origin",
        f"dates || {forecast_dates} AS dates",
        "values || forecast AS value",
    )
    cells = to_cells(series, [*id_columns, "origin"], "value")
    return cells.selectExpr(
        *id_columns, "date", "if(date > origin, 'forecast', 'actual') AS kind", "value"
    )


def overlay(
    forecasts: DataFrame, selected_geoid: Column | str, by: Sequence[str] = ("target",)
) -> DataFrame:
    """Return ``history_and_forecast`` for the mean across all regions and for ``selected_geoid``."""
    geoid = col("geoid")
    labels = when(geoid == selected_geoid, array(lit(ALL_REGIONS), geoid)).otherwise(
        array(lit(ALL_REGIONS))
    )
    series = history_and_forecast(
        forecasts.withColumn("series", explode(labels)), ["series", *by]
    )
    return series.groupBy("series", *by, "date", "kind").agg(
        expr("avg(value) AS value")
    )


def most_populous(dimension: DataFrame) -> Column:
    """Return the geoid with the largest population as a scalar subquery."""
    return (
        dimension.orderBy(desc_nulls_last("pop"), "geoid")
        .limit(1)
        .select("geoid")
        .scalar()
    )


def heatmap(forecasts: DataFrame, sort_date: datetime.date | None = None) -> DataFrame:
    """Build heatmap cells from the history and forecast, with a logarithmic colour scale that starts at 1.

    ``row_no`` orders the regions by their value on ``sort_date``, which defaults to the last date.
    ``forecasts`` holds a single target and should be read from a materialized table.
    """
    sort_date_col = col("origin") if sort_date is None else lit(sort_date)
    sort_values = forecasts.select(
        "geoid",
        get("values", (array_position("dates", sort_date_col) - 1).cast("int")).alias(
            "level"
        ),
    )
    row_numbers = with_row_number(
        sort_values, "row_no", [desc_nulls_last("level"), "geoid"]
    )
    cells = history_and_forecast(
        prepare_region_join(forecasts).join(row_numbers, "geoid"), ["geoid", "row_no"]
    )
    intensity = "if(value < 1, 0, log10(value)) AS intensity"
    return cells.selectExpr(
        "geoid",
        "date",
        "row_no",
        "kind = 'forecast' AS is_forecast",
        "value",
        intensity,
    )


def outlook(
    forecasts: DataFrame, latest_total: str, horizons: Sequence[int]
) -> DataFrame:
    """Accumulate daily forecasts into the count ``added`` by each horizon and the resulting ``total``."""
    stack_args = ", ".join(
        f"{horizon}, added_by_step[{horizon - 1}]" for horizon in horizons
    )
    return (
        forecasts.withColumn(
            "added_by_step", running_total(col("forecast"), start=lit(0.0))
        )
        .selectExpr(
            "geoid",
            "pop",
            "origin",
            latest_total,
            f"stack({len(horizons)}, {stack_args}) AS (horizon, added)",
        )
        .selectExpr(
            "*", "date_add(origin, horizon) AS date", f"added + {latest_total} AS total"
        )
        .withColumn("total_per_1000", per_unit(col("total"), col("pop"), 1_000))
        .select("geoid", "horizon", "date", "added", "total", "total_per_1000")
    )
