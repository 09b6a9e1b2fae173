"""Quantiles and box plot statistics for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx

from tallycast.storage.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return each group's non-null count ``n`` and named quantiles, accurate to ``rank_error * n`` ranks."""
    sketch = _compute_quantile_sketch(
        df, value_col, by, list(probabilities.values()), rank_error
    )
    return sketch.selectExpr(
        *by,
        "n",
        *(f"sketched[{index}] AS {name}" for index, name in enumerate(probabilities)),
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float = 2e-4,
) -> DataFrame:
    """Return each group's non-null count ``n`` and exact named quantiles, using linear interpolation.

    Spark's built-in ``percentile`` holds an entire group in memory. Instead, a sketch first brackets
    each quantile. A second scan only counts the values between brackets and retains those inside
    them, about ``4 * rank_error`` of the group per bracket. ``df`` should be materialized.
    """
    bounds = [
        min(max(p + sign * 2 * rank_error, 0.0), 1.0)
        for p in probabilities.values()
        for sign in (-1, 1)
    ]
    brackets = materialize(
        _compute_quantile_sketch(df, value_col, by, bounds, rank_error),
        "quantile-brackets",
    )
    lower_indices = range(0, len(bounds), 2)
    in_bracket = " OR ".join(
        f"{value_col} BETWEEN sketched[{i}] AND sketched[{i + 1}]"
        for i in lower_indices
    )
    gap_index = " + ".join(
        f"int({value_col} > sketched[{i + 1}])" for i in lower_indices
    )
    buckets = (
        df.filter(f"{value_col} IS NOT NULL")
        .join(brackets, list(by))
        .groupBy(
            *by,
            "n",
            expr(f"{gap_index} AS gap"),
            expr(f"if({in_bracket}, {value_col}, NULL) AS kept"),
        )
        .agg(
            expr("count(*) AS size"),
            expr(f"min({value_col}) AS low"),
            expr(f"max({value_col}) AS high"),
        )
        .withColumn(
            "first_rank",
            F.sum("size").over(Window.partitionBy(*by).orderBy("low")) - col("size"),
        )
    )
    return buckets.groupBy(*by, "n").agg(
        *(_interpolate_quantile(p).alias(name) for name, p in probabilities.items())
    )


def compute_box_plot_stats(
    df: DataFrame, value_col: str, by: Sequence[str], iqr_factor: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, and whiskers at the most extreme values within ``iqr_factor`` IQRs of the box."""
    quartiles = materialize(exact_quantiles(df, value_col, by, QUARTILES), "boxes")
    low_sql = f"least(q1, min({value_col}) FILTER (WHERE {value_col} >= q1 - {iqr_factor} * (q3 - q1))) AS whisker_low"
    high_sql = f"greatest(q3, max({value_col}) FILTER (WHERE {value_col} <= q3 + {iqr_factor} * (q3 - q1))) AS whisker_high"
    return (
        df.join(quartiles, list(by))
        .groupBy(*quartiles.columns)
        .agg(expr(low_sql), expr(high_sql))
    )


def _compute_quantile_sketch(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    probabilities: list[float],
    rank_error: float,
) -> DataFrame:
    # Double the requested accuracy to allow for the error introduced by merging partial sketches.
    percentiles = percentile_approx(
        value_col, probabilities, round(2 / rank_error)
    ).alias("sketched")
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*by)
        .agg(expr("count(*) AS n"), percentiles)
    )


def _interpolate_quantile(probability: float) -> Column:
    rank = f"(n - 1) * {probability}D"
    lower = _value_at_rank(f"floor({rank})")
    upper = _value_at_rank(f"ceil({rank})")
    return expr(f"{lower} + ({rank} - floor({rank})) * ({upper} - {lower})")


def _value_at_rank(rank: str) -> str:
    """Build SQL for the value at a 0-based rank. Runs of equal values resolve at any rank, gaps only at endpoints."""
    value_sql = f"""CASE WHEN {rank} = first_rank THEN low
                     WHEN {rank} = first_rank + size - 1 THEN high
                     WHEN {rank} - first_rank BETWEEN 0 AND size - 1 THEN kept END"""
    return f"coalesce(max({value_sql}), raise_error('A quantile lies outside its bracket'))"
