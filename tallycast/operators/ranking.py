"""Distributed ranking that avoids shuffling an entire table or group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from tallycast.functions.expressions import array_literal
from tallycast.storage.scratch import materialize

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame, n: int, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank`` column.

    Spark applies the limit to each input partition before the shuffle, so even a very large group
    shuffles only ``n`` rows per partition.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in the given order, restarting for each non-null group of ``by``.

    Rows are range-partitioned and sorted. Each partition offsets its local row index by the sizes
    of the preceding partitions. Only those sizes are collected to the driver.
    """
    sorted_df = df.orderBy(*by, *order_by).withColumn(
        "_id", monotonically_increasing_id()
    )
    materialized = materialize(sorted_df, "sorted")
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    row_index = col("_id") % (1 << _ROW_BITS)
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    numbered = materialized.withColumn(
        output_col, array_literal(offsets, "bigint")[partition_id] + row_index
    ).drop("_id")
    if not by:
        return numbered
    group_offsets = numbered.groupBy(*by).agg(F.min(output_col).alias("_start"))
    return (
        numbered.join(group_offsets, list(by))
        .withColumn(output_col, col(output_col) - col("_start") + 1)
        .drop("_start")
    )
