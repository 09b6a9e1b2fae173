"""Incrementally maintain tables whose rows depend on the same region's previous row, handling late data.

A late or revised report changes its own row and the next one, and requires the previous row, which
may be arbitrarily old. The table is therefore partitioned by the month of each row's *successor*, with
the latest row of every region in a dedicated partition. All rows that a batch reads or updates are then
in the partitions from the batch's earliest month onward; older partitions are neither read nor written.

A batch shuffles only the rows of the regions it affects. A small batch writes the changed rows as a patch.
Partitions are rewritten when the batch and the existing patches are large relative to those partitions.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    struct,
    when,
)

from tallycast.operators.latest import keep_latest_by_region, deduplicate_skewed_regions
from tallycast.operators.matching import split_by_bloom_filter
from tallycast.operators.partitioning import (
    SKEW_THRESHOLD_ROWS,
    REGION_CLUSTER_KEYS,
    compute_task_count,
)
from tallycast.schema import REPORT_KEY
from tallycast.storage.table import Table
from tallycast.storage.upsert import month_partition

NEXT_PERIOD_COLUMN = "next_period"
LATEST_PARTITION = 999_999
MAX_BROADCAST_REGIONS = 100_000


def region_window(*order_cols: str) -> WindowSpec:
    """Return a window partitioned by region and ordered by ``order_cols``."""
    return Window.partitionBy(*REGION_CLUSTER_KEYS).orderBy(*order_cols)


@dataclass(frozen=True)
class Timeline:
    """Maintains one row per region and ``period``: the latest report by ``version``, plus ``derived`` columns.

    Derived columns are computed in order, and may reference the current and previous row in ``region_window``.
    """

    period: str
    version: Sequence[str]
    derived: Mapping[str, Column]

    def update(self, table: Table, reports: DataFrame, _batch_id: int) -> None:
        """Upsert a batch of reports into the table."""
        n_reports, min_period = reports.select(count("*"), F.min(self.period)).first()
        if not n_reports:
            return
        incoming = (
            reports
            if n_reports < SKEW_THRESHOLD_ROWS
            else deduplicate_skewed_regions(reports, REPORT_KEY, "report_id")
        )
        (min_patched_period,) = table.patched_rows().select(F.min(self.period)).first()
        since = min(min_period, min_patched_period or min_period).replace(day=1)
        partitions = _get_partitions_since(table, since)
        if table.patch_suffices(n_reports, partitions):
            region_starts = reports.groupBy("geoid").agg(
                F.min(self.period).alias("_since")
            )
            existing = table.read(_get_partitions_since(table, min_period))
            n_tasks = None
            if n_reports <= MAX_BROADCAST_REGIONS:
                region_starts = broadcast(region_starts)
            else:
                n_tasks = compute_task_count(table.spark, n_reports + existing.count())
                existing = existing.repartition(n_tasks, "geoid")
            affected = existing.join(region_starts, "geoid").filter(
                f"coalesce({NEXT_PERIOD_COLUMN} >= _since, true)"
            )
            merged = self._merged(
                affected.withColumn("_before", self._outcome()),
                incoming,
                col("_since"),
                n_tasks,
            )
            changed = merged.filter(~self._outcome().eqNullSafe(col("_before")))
            table.patch(changed.drop("_since", "_before"), ["geoid", self.period])
        else:
            existing = table.read(partitions)
            candidates, unaffected = split_by_bloom_filter(existing, reports, ["geoid"])
            # Null out derived values that will be recomputed, to avoid shuffling them.
            preserved = {
                name: when(col(self.period) < since, col(name)) for name in self.derived
            }
            n_tasks = compute_task_count(table.spark, n_reports + existing.count())
            merged = self._merged(
                candidates.withColumns(preserved).drop(NEXT_PERIOD_COLUMN),
                incoming,
                lit(since),
                n_tasks,
            )
            partition_expr = coalesce(
                month_partition(NEXT_PERIOD_COLUMN), lit(LATEST_PARTITION)
            )
            table.replace_parts(
                unaffected.unionByName(merged), partition_expr, drop=partitions
            )

    def _merged(
        self,
        existing: DataFrame,
        incoming: DataFrame,
        since: Column,
        n_tasks: int | None,
    ) -> DataFrame:
        combined = existing.unionByName(incoming, allowMissingColumns=True)
        latest = keep_latest_by_region(combined, self.period, self.version, n_tasks)
        # Rows before `since` were read only as predecessors. Their own predecessors weren't read, so keep the stored values.
        for name, expr in self.derived.items():
            latest = latest.withColumn(
                name, when(col(self.period) < since, col(name)).otherwise(expr)
            )
        return latest.withColumn(
            NEXT_PERIOD_COLUMN, lead(self.period).over(region_window(self.period))
        ).drop("region_hash")

    def _outcome(self) -> Column:
        """Return a struct of the columns that can change when an adjacent row is upserted."""
        return struct(*self.derived, NEXT_PERIOD_COLUMN)


def _get_partitions_since(table: Table, since: datetime.date) -> list[str]:
    return [
        partition
        for partition in table.parts
        if int(partition) >= since.year * 100 + since.month
    ]
