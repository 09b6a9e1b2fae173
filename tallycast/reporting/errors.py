"""Backtest error reports that share a common schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallycast.forecasting.backtest import (
    get_best_and_worst_regions,
    aggregate_fold_errors,
    explode_holdout,
    unpivot_errors,
)
from tallycast.functions.errors import ErrorMeasure
from tallycast.operators.quantiles import compute_box_plot_stats
from tallycast.reporting.charts import most_populous, overlay

ERROR_REPORT_SCHEMA = (
    "target string, report string, name string, item string, n bigint, actual double, value double, "
    "q1 double, q3 double, whisker_low double, whisker_high double, geoid string"
)


def error_reports(
    backtest_df: DataFrame,
    measures: Mapping[str, ErrorMeasure],
    selected_geoid: str | None = None,
) -> dict[str, DataFrame]:
    """Return a stored backtest's reports by name. Each report is keyed by ``target``, ``name`` and ``item``.

    'folds'
        The mean error over ``n`` cells, per measure and fold.
    'boxes'
        Box plot statistics of the errors per measure and date, with the median as ``value``.
    'extremes'
        The regions with the best and worst forecasts in the last fold, per side and rank.
    'overlay'
        The history (``actual``) and forecast per fold and date, for the mean across regions and for
        ``selected_geoid`` (default: the most populous). Only included if the training values were kept.
    """
    cells = explode_holdout(backtest_df)
    last_fold = cells.filter(col("fold") == backtest_df.select(F.max("fold")).scalar())
    box_stats = compute_box_plot_stats(
        unpivot_errors(cells, measures), "error", ["target", "metric", "date"]
    )
    reports = {
        "folds": _to_report_schema(
            aggregate_fold_errors(cells, measures),
            "metric",
            "fold",
            "error",
            n="n_cells - undefined_cells",
        ),
        "boxes": _to_report_schema(box_stats, "metric", "date", "median"),
        "extremes": _to_report_schema(
            get_best_and_worst_regions(last_fold), "side", "rank", "mape"
        ),
    }
    if "values" in backtest_df.columns:
        overlay_df = overlay(
            backtest_df,
            selected_geoid or most_populous(backtest_df),
            by=["target", "fold"],
        )
        forecast, actual = (
            f"if(kind = '{kind}', value, NULL)" for kind in ("forecast", "actual")
        )
        reports["overlay"] = _to_report_schema(
            overlay_df, "series", "fold || '/' || date", forecast, actual=actual
        )
    return {name: df.withColumn("report", lit(name)) for name, df in reports.items()}


def _to_report_schema(
    df: DataFrame, name: str, item: str, value: str, **extra_columns: str
) -> DataFrame:
    columns = {"name": name, "item": f"string({item})", "value": value, **extra_columns}
    return df.withColumns({column: expr(sql) for column, sql in columns.items()})
