"""Upsert rows into a table at a cost that scales with the number of changes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, month, year

from tallycast.operators.latest import (
    keep_latest,
    keep_latest_by_region,
    deduplicate_skewed_regions,
)
from tallycast.operators.matching import split_by_bloom_filter, semi_join, anti_join
from tallycast.operators.partitioning import SKEW_THRESHOLD_ROWS, compute_task_count
from tallycast.schema import REPORT_KEY
from tallycast.storage.table import DEFAULT_PARTITION, Table


def month_partition(date: Column | str) -> Column:
    """Return the month as a yyyyMM integer. Histories are partitioned by it to avoid rewriting old months."""
    return year(date) * 100 + month(date)


def get_affected_partitions(df: DataFrame, partition: Column | str) -> list[str]:
    """Return the names of the partitions that the rows of ``df`` belong to."""
    if isinstance(partition, str):
        return [partition]
    return [str(name) for (name,) in df.select(partition).distinct().collect()]


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    partition: Column | str = DEFAULT_PARTITION,
    version: Column | str | None = None,
    **properties: Any,
) -> list[str]:
    """Insert or replace rows by key in one commit with ``properties``, and return the rewritten partitions.

    If ``version`` is given, the highest version of each key is kept, whether existing or incoming. Otherwise,
    the changes replace all existing rows with matching keys. ``partition`` must be derived from the keys.
    Small change sets are written as a patch without rewriting any partitions. The operation is idempotent.
    """
    partition_counts = dict(
        changes.groupBy(lit(partition).cast("string")).count().collect()
    )
    if not partition_counts:
        return []
    affected_partitions = sorted(
        {*partition_counts, *get_affected_partitions(table.patched_rows(), partition)}
    )
    existing_df, keys, n_changes = (
        table.read(affected_partitions),
        list(keys),
        sum(partition_counts.values()),
    )

    def merge_latest(candidates_df: DataFrame, n_candidates: int) -> DataFrame:
        if keys != REPORT_KEY:
            return keep_latest(candidates_df.unionByName(changes), keys, version)
        incoming_df = (
            changes
            if n_changes < SKEW_THRESHOLD_ROWS
            else deduplicate_skewed_regions(changes, keys, version)
        )
        n_tasks = compute_task_count(table.spark, n_changes + n_candidates)
        return keep_latest_by_region(
            candidates_df.unionByName(incoming_df), "date", [version], n_tasks
        ).drop("region_hash")

    if table.patch_suffices(n_changes, affected_partitions):
        patch_df = (
            changes
            if version is None
            else merge_latest(semi_join(existing_df, changes, keys), n_changes)
        )
        table.patch(patch_df, keys, affected_partitions, **properties)
        return []
    if version is None:
        merged_df = anti_join(existing_df, changes, keys).unionByName(changes)
    else:
        # This many changes could saturate a Bloom filter on the full key, so use only its first column and the partition.
        affected_df, unaffected_df = split_by_bloom_filter(
            existing_df, changes, [keys[0], lit(partition)]
        )
        merged_df = unaffected_df.unionByName(
            merge_latest(affected_df, existing_df.count())
        )
    table.replace_parts(merged_df.select(*existing_df.columns), partition, **properties)
    return affected_partitions


def append_new(table: Table, df: DataFrame, key: Column | str) -> Table:
    """Append the rows whose ``key`` is not already in the table."""
    if table.parts:
        keyed_df = df.select("*", key).toDF(*df.columns, "_key")
        df = keyed_df.join(
            table.read().select(key).toDF("_key"), "_key", "left_anti"
        ).drop("_key")
    return table.append(df)


def append_batch(table: Table, df: DataFrame, batch_id: int) -> Table:
    """Append a micro-batch without scanning the table, skipping it if ``batch_id`` matches the last one committed."""
    return (
        table
        if table.properties.get("batch_id") == batch_id
        else table.append(df, batch_id=batch_id)
    )
