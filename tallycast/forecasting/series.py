"""The input table for transforms and models, with one complete time series per row.

``geoid``, ``target``
    the region and the metric being counted
``dates``, ``values``
    parallel arrays in chronological order; values may be null
``origin``
    the forecast origin, i.e. the date that forecast steps are counted from

Additional columns are passed through. Series with the same target (and backtest fold) form a peer
group: they share the same dates, and cross-region steps are fitted on the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    datediff,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallycast.functions.expressions import bind_once
from tallycast.functions.series import first_above, last, tail
from tallycast.operators.scaling import Scaler, scale
from tallycast.schema import TARGETS


def to_series(
    panel: DataFrame,
    *targets: str,
    get_diff: bool = True,
    scalers: Sequence[Scaler] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract the daily (``get_diff``) or cumulative series of the given targets from a panel."""
    if not targets or set(targets) - set(TARGETS):
        raise ValueError(f"targets must be among {TARGETS}, not {targets}")

    def build_series_struct(target: str) -> Column:
        counts = col(f"new_{target}" if get_diff else target)
        values = (
            transform(counts, lambda count: scale(count, scalers))
            if scalers
            else counts
        )
        return struct(lit(target).alias("target"), values.alias("values"))

    origin = last(col("dates")).alias("origin")
    return panel.select(
        "geoid",
        *keep,
        "dates",
        origin,
        inline(array(*map(build_series_struct, targets))),
    )


def to_observed_series(histories: DataFrame, target: str, origin: Column) -> DataFrame:
    """Compute each region's differences between reports on consecutive calendar days, without imputation."""

    def compute_daily_diffs(reports: Column) -> Column:
        def diff_from_previous(report: Column, index: Column) -> Column:
            previous = get(reports, index - 1)
            return when(
                datediff(report["date"], previous["date"]) == 1,
                report["count"] - previous["count"],
            )

        return transform(reports, diff_from_previous)

    # Without bind_once, Spark rebuilds both arrays for every element.
    values = bind_once(
        arrays_zip(
            col("report_dates").alias("date"), col(f"report_{target}").alias("count")
        ),
        compute_daily_diffs,
    )
    dates = col("report_dates").alias("dates")
    series = histories.select(
        "geoid", lit(target).alias("target"), dates, values.alias("values")
    )
    return series.withColumn("origin", origin)


def keep_latest_dates(series: DataFrame, count: Column | int) -> DataFrame:
    """Keep the last ``count`` elements of each series."""
    return series.withColumns(
        {name: tail(col(name), count) for name in ("dates", "values")}
    )


def trim_leading_values(series: DataFrame, threshold: float) -> DataFrame:
    """Drop the elements before each series' first value above ``threshold``, or all if there is none."""
    remaining = zeroifnull(size("values") - first_above(col("values"), threshold))
    return keep_latest_dates(
        series.withColumn("_remaining", remaining), col("_remaining")
    ).drop("_remaining")


def get_peer_keys(series: DataFrame) -> list[str]:
    """Return the grouping keys that identify a peer group. These keys have low cardinality."""
    return ["target", "fold"] if "fold" in series.columns else ["target"]


def explode_forecasts(forecasts: DataFrame) -> DataFrame:
    """Explode the ``forecast`` array into one row per ``step``, with ``date`` and ``yhat``."""
    passthrough_cols = [
        name
        for name in forecasts.columns
        if name not in ("dates", "values", "forecast")
    ]
    # Use an outer generator so Spark doesn't recompute the forecast just to check whether it is empty.
    exploded_df = forecasts.selectExpr(
        *passthrough_cols, "posexplode_outer(forecast) AS (_index, yhat)"
    )
    return exploded_df.selectExpr(
        *passthrough_cols,
        "_index + 1 AS step",
        "date_add(origin, _index + 1) AS date",
        "yhat",
    )
