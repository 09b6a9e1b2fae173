"""Materialization and partitioning helpers for the text operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, xxhash64

from tallycast.llm.columns import integer_divide
from tallycast.llm.kernels import key_counts
from tallycast.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Between these sizes per core, an input is worth parallelizing but may have too few partitions.
_MIN_TASK_BYTES = 1 << 18
_REPARTITION_THRESHOLD_BYTES = 1 << 22


def materialize_and_clean_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, deleting the upstream shuffle files.

    These files are as large as the corpus and would otherwise stay on disk until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the cores. Large inputs already have enough partitions and are unchanged."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(size_bytes // _MIN_TASK_BYTES, n_cores)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and size_bytes < n_cores * _REPARTITION_THRESHOLD_BYTES
        else df
    )


def compute_partition_count(df: DataFrame, weight: Column, max_weight: int) -> int:
    """Return the number of partitions needed to hold the total ``weight`` at ``max_weight`` each, at least 1."""
    return max(math.ceil((df.agg(F.sum(weight)).first()[0] or 0) / max_weight), 1)


def route_by_shared_keys(
    df: DataFrame,
    n_shards: int,
    extract_keys: Callable[[pa.Table], Any],
    route: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Find which of each row's hashed keys also occur elsewhere, and pass the result to ``route``.

    Rows are hash-partitioned into shards on all columns. ``extract_keys(shard)`` returns an object
    with the arrays ``hashes`` and ``rows``. Key counts are pre-aggregated before the shuffle, so even
    a key present in every text is shuffled only once per shard. Each shard's output comes from
    ``route(shard, keys, commonness, leaders)``. A key's leader identifies the first few rows that
    contain it, so the keys shared by a set of texts usually have the same leader.

    The result does not depend on row order or batching, so task retries are deterministic.
    """
    cell = pmod(xxhash64(*df.columns), lit(n_shards * key_counts.CELLS_PER_SHARD))
    sharded = df.withColumns(
        {"cell": cell, "shard": integer_divide(cell, key_counts.CELLS_PER_SHARD)}
    )

    def count_keys(shard: pa.Table) -> pa.Table:
        keys = extract_keys(shard)
        return key_counts.count_shard_keys(shard, keys.hashes, keys.rows, n_shards)

    def route_shard(shard: pa.Table, key_lookup: pa.Table) -> pa.Table:
        keys = extract_keys(shard)
        return route(
            shard,
            keys,
            *key_counts.lookup_key_counts(key_lookup, keys.hashes, n_shards),
        )

    shard_counts = sharded.groupBy("shard").applyInArrow(
        count_keys, key_counts.KEY_COUNT_SCHEMA
    )
    key_lookup = shard_counts.groupBy("bucket").applyInArrow(
        key_counts.answer_bucket, key_counts.KEY_LOOKUP_SCHEMA
    )
    return (
        sharded.groupBy("shard")
        .cogroup(key_lookup.groupBy("shard"))
        .applyInArrow(route_shard, schema)
    )


def find_skewed_leaders(df: DataFrame, weight: Column, max_weight: int) -> DataFrame:
    """Return the leaders whose total weight exceeds ``max_weight``, with the number of ``parts`` to split each into."""
    part_counts = df.groupBy("leader").agg(
        ceil(F.sum(weight) / max_weight).alias("parts")
    )
    return materialize_and_clean_shuffles(
        part_counts.filter(col("parts") > 1), "crowded"
    )


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    n_bins: int,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Batch small groups into bins and apply ``kernel`` to each. A bin holds whole groups, sorted by ``group``."""
    binned = df.withColumn("group", xxhash64(*keys)).withColumn(
        "bin", pmod("group", lit(n_bins))
    )

    def sort_and_apply(table: pa.Table) -> pa.Table:
        return kernel(table.sort_by("group"))

    return binned.groupBy("bin").applyInArrow(sort_and_apply, schema)
