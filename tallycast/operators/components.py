"""Connected components of arbitrarily large graphs, using partitioned graph contraction."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tallycast.kernels.components import contract_edges
from tallycast.storage.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the materialized ``a``-``b`` edges with its ``component``, the smallest reachable node.

    Each task contracts a bounded partition of the edges into star graphs. Where stars from different
    tasks share a node, their roots are connected, and that smaller graph is contracted recursively.
    """
    return _find_roots(edges, links_per_task, level=0).withColumnRenamed(
        "root", "component"
    )


def _find_roots(edges: DataFrame, links_per_task: int, level: int) -> DataFrame:
    n_tasks = max(math.ceil(edges.count() / links_per_task), 1)
    # Choose roots at random. Always taking the smallest would shorten a sorted chain by only one edge per level.
    seed = level if n_tasks > 1 else None

    def contract_partition(partition: pa.Table) -> pa.Table:
        return contract_edges(partition, seed)

    partitioned_edges = edges.select(
        "a", "b", pmod(xxhash64("a", "b", lit(level)), lit(n_tasks)).alias("share")
    )
    stars = materialize(
        partitioned_edges.groupBy("share").applyInArrow(
            contract_partition, "node bigint, root bigint"
        ),
        "stars",
    )
    if n_tasks == 1:
        return stars

    min_roots = materialize(
        stars.groupBy("node").agg(F.min("root").alias("chosen")), "chosen"
    )
    root_edges = (
        stars.join(min_roots, "node")
        .filter(col("root") != col("chosen"))
        .select("root", "chosen")
        .distinct()
    )
    merged_roots = _find_roots(
        materialize(root_edges.toDF("a", "b"), "bridges"), links_per_task, level + 1
    ).toDF("chosen", "top")
    joined = min_roots.join(merged_roots, "chosen", "left").select(
        "node", coalesce("top", "chosen").alias("top")
    )
    node_labels = materialize(joined, "labelled")
    min_nodes = materialize(
        node_labels.groupBy("top").agg(F.min("node").alias("root")), "smallest"
    )
    return node_labels.join(min_nodes, "top").select("node", "root")
