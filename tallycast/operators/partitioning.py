"""Partitioning and skew handling for per-region processing."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, pmod, rand, when, xxhash64

from tallycast.kernels.runs import fold_runs

log = logging.getLogger(__name__)

# After ``cluster_by_region``, group or window by these columns.
REGION_CLUSTER_KEYS = ("region_hash", "geoid")

# A task needs enough rows to justify its scheduling overhead, but few enough to sort in memory.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 1_000_000
# With a single task, Spark would plan a small table differently from a large one.
MIN_TASKS = 2

# Approximate row count at which a region is considered skewed. Detection uses sampling; the
# probability of missing a region four times this size is below 1e-15.
SKEW_THRESHOLD_ROWS = 20_000
SAMPLE_FRACTION = 0.001
MAX_LISTED_REGIONS = 1_000


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that caps narrow rows per task, rounded up to full waves unless the table is small."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(n_rows / (cores * MAX_ROWS_PER_TASK))
    return max(MIN_TASKS, min(n_rows // MIN_ROWS_PER_TASK, cores * waves))


def cluster_by_region(df: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Repartition and pre-sort by region for grouping or windowing by ``REGION_CLUSTER_KEYS``.

    Both operations sort by key, and region names sort slowly because they share a state name prefix.
    Pre-sorting by a hash uses radix sort and makes the later sort very cheap.
    """
    shuffled = (
        df.repartition(n_partitions, "geoid")
        if n_partitions
        else df.repartition("geoid")
    )
    return shuffled.withColumn("region_hash", xxhash64("geoid")).sortWithinPartitions(
        "region_hash"
    )


def pack_rows_by_region(df: DataFrame) -> DataFrame:
    """Pack consecutive rows of the same region into one row of arrays, using bounded memory.

    This roughly halves the shuffle size when a region's rows are contiguous. A region may still span several rows.
    """
    value_dtypes = df.drop("geoid").dtypes
    schema = ", ".join(
        ["geoid string", *(f"{name} array<{dtype}>" for name, dtype in value_dtypes)]
    )
    return df.select("geoid", *dict(value_dtypes)).mapInArrow(fold_runs, schema)


def detect_skewed_regions(df: DataFrame) -> Column | None:
    """Return a predicate covering regions with far more rows than days of history, or None if there are none.

    Revisions and redeliveries are unbounded, so these regions must be pre-aggregated before
    their rows are shuffled to a single task.
    """
    sample_counts = (
        df.select(sampled_region()).groupBy("geoid").agg(expr("count(*) AS n_rows"))
    )
    return build_skew_predicate(
        [
            row.geoid
            for row in sample_counts.filter(is_skewed_in_sample()).take(
                MAX_LISTED_REGIONS + 1
            )
        ]
    )


def sampled_region() -> Column:
    """Return ``geoid`` for a small random sample of rows and null for the rest."""
    return when(rand(seed=0) < SAMPLE_FRACTION, col("geoid")).alias("geoid")


def is_skewed_in_sample() -> Column:
    """Check whether ``n_rows``, the row count per ``sampled_region``, indicates a skewed region."""
    return col("geoid").isNotNull() & (
        col("n_rows") >= SKEW_THRESHOLD_ROWS * SAMPLE_FRACTION
    )


def build_skew_predicate(skewed_geoids: Sequence[str]) -> Column | None:
    """Return a predicate matching the given regions, or all rows if there are too many to list; None if empty."""
    if not skewed_geoids:
        return None
    log.warning(
        "%d or more regions have an outsized number of rows, among them %r",
        len(skewed_geoids),
        skewed_geoids[0],
    )
    return (
        lit(True)
        if len(skewed_geoids) > MAX_LISTED_REGIONS
        else col("geoid").isin(*skewed_geoids)
    )


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join ``lookup_df``, which has one row per ``key`` (such as a state), salting the key to avoid skew.

    Rows are hashed on ``spread_by`` into as many salt buckets as there are shuffle partitions, and
    the lookup table is replicated for each bucket.
    """
    n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_lot", pmod(xxhash64(spread_by), lit(n_buckets)))
    replicated = lookup_df.withColumn(
        "_lot", explode(expr(f"sequence(0L, {n_buckets - 1})"))
    )
    return salted.join(replicated, [key, "_lot"]).drop("_lot")


def prepare_region_join(series_df: DataFrame) -> DataFrame:
    """Repartition a materialized table of full series for a sort-merge join on ``geoid``.

    Series compress so well that Spark underestimates their size. It would otherwise broadcast a
    table that is far too large, or run the downstream work in too few tasks.
    """
    spark = series_df.sparkSession
    n_partitions = max(len(series_df.inputFiles()), MIN_TASKS)
    if n_partitions > spark.sparkContext.defaultParallelism:
        # With fewer partitions than the other side, the join would shuffle this large table a second time.
        n_partitions = max(
            n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return series_df.repartition(n_partitions, "geoid").hint("merge")
