"""Expanding-window backtests and their error summaries.

Each fold is a row, so all folds are evaluated in a single pass over the series::

    explode_holdout(pipeline.extend(expanding_folds(series_df, folds, horizon), horizon))
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallycast.functions.errors import (
    ERROR_MEASURES,
    ErrorMeasure,
    absolute_percent_error,
)
from tallycast.operators.panel import to_cells
from tallycast.operators.ranking import top_n_per_group


def expanding_folds(series_df: DataFrame, folds: int, horizon: int) -> DataFrame:
    """Split each series into ``folds`` expanding windows, holding out the last ``horizon`` values of each.

    Dates are divided into nearly equal blocks, longer ones first, and fold i ends with block i.
    ``dates``, ``values`` and ``origin`` then describe the training set; the holdout is in
    ``test_dates`` and ``test_values``. Folds without training data are dropped. A single fold
    is equivalent to a train/test split.
    """
    if folds < 1 or horizon < 1:
        raise ValueError("folds and horizon must be at least 1")
    fold_end_sql = f"(fold + 1) * int(size(dates) DIV {folds}) + least(fold + 1, size(dates) % {folds})"
    split_exprs = {
        "dates": "slice(dates, 1, _train)",
        "values": "slice(values, 1, _train)",
        "origin": "element_at(dates, _train)",
        "test_dates": f"slice(dates, _train + 1, {horizon})",
        "test_values": f"slice(values, _train + 1, {horizon})",
    }
    return (
        series_df.selectExpr("*", f"explode(sequence(0, {folds - 1})) AS fold")
        .selectExpr("*", f"{fold_end_sql} - {horizon} AS _train")
        .filter("_train > 0")
        .withColumns({name: F.expr(expr) for name, expr in split_exprs.items()})
        .drop("_train")
    )


def explode_folds(folds_df: DataFrame) -> DataFrame:
    """Explode folds to long format, with each row's ``role`` set to 'train' or 'test'."""
    combined_df = folds_df.selectExpr(
        "target",
        "fold",
        "geoid",
        "origin",
        "dates || test_dates AS dates",
        "values || test_values AS y",
    )
    long_df = to_cells(combined_df, ["target", "fold", "geoid", "origin"], "y")
    return long_df.selectExpr(
        "target",
        "fold",
        "geoid",
        "date",
        "if(date > origin, 'test', 'train') AS role",
        "y",
    )


def explode_holdout(backtest_df: DataFrame) -> DataFrame:
    """Return one row per holdout observation, with ``y`` and ``yhat`` aligned by step even across date gaps."""
    excluded_cols = (
        "dates",
        "values",
        "origin",
        "test_dates",
        "test_values",
        "forecast",
    )
    id_cols = [name for name in backtest_df.columns if name not in excluded_cols]
    long_df = backtest_df.selectExpr(
        *id_cols,
        "posexplode(arrays_zip(test_dates, test_values, forecast)) AS (_index, _cell)",
    )
    return long_df.selectExpr(
        *id_cols,
        "_index + 1 AS step",
        "_cell.test_dates AS date",
        "_cell.test_values AS y",
        "_cell.forecast AS yhat",
    )


def with_errors(
    holdout_df: DataFrame, metrics: Mapping[str, ErrorMeasure] = ERROR_MEASURES
) -> DataFrame:
    """Add one column per error metric."""
    return holdout_df.withColumns(
        {name: metric(col("y"), col("yhat")) for name, metric in metrics.items()}
    )


def unpivot_errors(
    holdout_df: DataFrame, metrics: Mapping[str, ErrorMeasure] = ERROR_MEASURES
) -> DataFrame:
    """Return one row per observation and ``metric``, with its ``error``."""
    return with_errors(holdout_df, metrics).unpivot(
        holdout_df.columns, list(metrics), "metric", "error"
    )


def aggregate_fold_errors(
    holdout_df: DataFrame, metrics: Mapping[str, ErrorMeasure] = ERROR_MEASURES
) -> DataFrame:
    """For each fold and metric, average errors over regions and then over dates, and count null errors."""
    daily_errors_df = (
        unpivot_errors(holdout_df, metrics)
        .groupBy("target", "fold", "metric", "date")
        .agg(
            F.expr("avg(error) AS error"),
            F.expr("count(*) AS cells"),
            F.expr("count(error) AS defined"),
        )
    )
    return daily_errors_df.groupBy("target", "fold", "metric").agg(
        F.expr("avg(error) AS error"),
        F.expr("sum(cells) AS n_cells"),
        F.expr("sum(cells - defined) AS undefined_cells"),
    )


def get_best_and_worst_regions(holdout_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the regions with the lowest and highest mean absolute percentage error (MAPE) in each fold."""
    error = absolute_percent_error(col("y"), col("yhat"))
    region_errors_df = (
        holdout_df.groupBy("target", "fold", "geoid")
        .agg(avg(error).alias("mape"), count(error).cast("int").alias("n_cells"))
        .filter("n_cells > 0")
        .selectExpr("*", "explode(array('best', 'worst')) AS side")
    )
    # Round to six decimals so that floating-point summation error does not break ties.
    sort_key = F.expr("round(mape, 6) * if(side = 'best', 1, -1)")
    return top_n_per_group(
        region_errors_df, top_n, ["target", "fold", "side"], [sort_key, "geoid"]
    )
