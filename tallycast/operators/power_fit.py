"""Maximum-likelihood estimation of Yeo-Johnson exponents, using aggregations that scale to any group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from tallycast.functions.arithmetic import finite
from tallycast.functions.scales import yeo_johnson_of_log
from tallycast.storage.scratch import materialize

EXPONENT_LIMIT = 2.0
# Each grid search iteration evaluates this many exponents on either side of the current best.
TRIALS_PER_SIDE = 8
# Broadcast up to this many groups, so that a large group's values stay distributed across tasks.
MAX_BROADCAST_GROUPS = 100_000


def fit_exponents(
    df: DataFrame, value_col: str, by: Sequence[str], tolerance: float = 5e-4
) -> DataFrame:
    """Return each group's non-null count ``n`` and maximum-likelihood ``exponent`` between -2 and 2.

    The exponent is 1 for a constant group and null for an all-null group. Values are first
    aggregated into frequencies, which shrinks count data by orders of magnitude. The log-likelihood
    is concave, so refining the grid around its best point cannot miss the maximum.
    """
    by = list(by)
    value_counts = df.groupBy(*by, col(value_col).cast("double").alias("x")).count()
    histogram = materialize(
        value_counts.repartition(df.sparkSession.sparkContext.defaultParallelism),
        "value-counts",
    )
    group_stats = histogram.groupBy(*by).agg(
        expr("coalesce(sum(count) FILTER (WHERE x IS NOT NULL), 0) AS n"),
        expr("min(x) < max(x) AS varies"),
        # Offsetting by the value closest to zero avoids catastrophic cancellation without moving the maximum.
        expr("log1p(greatest(min(x), -max(x), 0)) AS base"),
    )
    group_stats = materialize(group_stats, "value-groups")
    can_broadcast = group_stats.count() <= MAX_BROADCAST_GROUPS
    best_fit = group_stats.filter("varies").withColumn("exponent", lit(0.0))
    step_size = EXPONENT_LIMIT
    while step_size > tolerance:
        step_size /= TRIALS_PER_SIDE
        joined = histogram.filter("x IS NOT NULL").join(
            broadcast(best_fit) if can_broadcast else best_fit, by
        )
        best_fit = _select_best_exponent(joined, by, step_size)
    constant_groups = group_stats.filter("varies IS NOT TRUE").selectExpr(
        *by, "n", "if(n > 0, 1D, NULL) AS exponent"
    )
    return best_fit.select(*by, "n", "exponent").unionByName(constant_groups)


def _select_best_exponent(df: DataFrame, by: list[str], step_size: float) -> DataFrame:
    candidates = (
        df.selectExpr("*", "signum(x) AS sign", "log1p(abs(x)) - base AS log_size")
        .withColumn(
            "trial", explode(expr(f"sequence(-{TRIALS_PER_SIDE}, {TRIALS_PER_SIDE})"))
        )
        .withColumn("exponent", col("exponent") + col("trial") * step_size)
        .filter(f"abs(exponent) <= {EXPONENT_LIMIT}")
        .withColumn(
            "t", yeo_johnson_of_log(col("sign"), col("log_size"), col("exponent"))
        )
    )
    variance = "sum(count * t * t) / n - pow(sum(count * t) / n, 2)"
    log_likelihood = expr(
        f"-n / 2 * ln({variance}) + (exponent - 1) * sum(count * sign * log_size)"
    )
    scored = candidates.groupBy(*by, "n", "base", "exponent").agg(
        finite(log_likelihood).alias("likelihood")
    )
    return scored.groupBy(*by, "n", "base").agg(
        expr("coalesce(max_by(exponent, likelihood), 1) AS exponent")
    )
