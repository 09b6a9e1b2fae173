"""Deduplicate revised or redelivered rows, keeping the latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lead, max_by

from tallycast.operators.partitioning import (
    REGION_CLUSTER_KEYS,
    cluster_by_region,
    detect_skewed_regions,
)


def keep_latest(df: DataFrame, keys: Sequence[str], version: Column | str) -> DataFrame:
    """Return the entire row with the highest ``version`` for each key, including its null values.

    Rows with the same key and version must be exact duplicates. This uses an aggregate rather than
    a window, so hot keys are reduced before the shuffle. Each column has its own ``max_by``, which
    lets Spark use its fast hash aggregate as long as the non-key columns are fixed-width.
    """
    agg_exprs = [
        max_by(f"`{name}`", version).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def keep_latest_by_region(
    df: DataFrame,
    period_col: str,
    version_cols: Sequence[Column | str],
    n_partitions: int | None,
) -> DataFrame:
    """Return the latest row by ``version_cols`` per region and ``period_col``, partitioned by ``cluster_by_region``.

    When most keys have one row, ``keep_latest`` reduces nothing before its shuffle but holds a
    whole input split in memory. This sorts after the shuffle instead; deduplicate skewed regions first.
    """
    next_period = lead(period_col).over(
        Window.partitionBy(*REGION_CLUSTER_KEYS).orderBy(period_col, *version_cols)
    )
    flagged = cluster_by_region(df, n_partitions).withColumn(
        "_superseded", next_period.eqNullSafe(col(period_col))
    )
    return flagged.filter("NOT _superseded").drop("_superseded")


def deduplicate_skewed_regions(
    df: DataFrame, keys: Sequence[str], version: Column | str
) -> DataFrame:
    """Apply ``keep_latest`` to skewed regions only, so that each region's rows fit in one task."""
    return keep_latest_where(df, detect_skewed_regions(df), keys, version)


def keep_latest_where(
    df: DataFrame, condition: Column | None, keys: Sequence[str], version: Column | str
) -> DataFrame:
    """Apply ``keep_latest`` to the rows matching ``condition``, a predicate on their keys. No-op if it is None."""
    if condition is None:
        return df
    return df.filter(~condition).unionByName(
        keep_latest(df.filter(condition), keys, version)
    )
