"""Find near duplicates with an exact Jaccard self-join of word shingles, using R-trees over count vectors.

1. Shingles are counted over the whole corpus. Each document is routed to the leader of each of its
   rarest shared shingles (prefix filtering), so every similar pair shares at least one group.
   Documents with too many unique shingles to reach the threshold are pruned.
2. Within each group, shingles are hashed into buckets and each document's bucket counts are indexed
   as a point in an R-tree. The sum of coordinate-wise minima is an upper bound on the overlap with a
   bounding box or point. The remaining candidate pairs are verified on their shingle sets.
3. Pairs that are already connected are skipped, so n duplicates produce about n edges, not n squared.

Candidates are never capped or sampled. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    explode_outer,
    lit,
    nvl,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallycast.llm.execution import (
    apply_to_groups,
    find_skewed_leaders,
    compute_partition_count,
    route_by_shared_keys,
    materialize_and_clean_shuffles,
)
from tallycast.llm.kernels.shingles import (
    EDGE_SCHEMA,
    ROUTED_SCHEMA,
    link_groups,
    route_sets,
    build_shingle_sets,
)
from tallycast.operators.components import connected_components

# Estimated per-row overhead, excluding the text, in a shard and as an R-tree point.
_ROW_BYTES = 64
_POINT_BYTES = 4096


@dataclass(frozen=True)
class NearDuplicates:
    """The materialized result of a Jaccard self-join.

    ``sizes`` has doc_id and n_shingles for every input row. ``links`` has verified pairs a, b with
    their similarity. It omits some similar pairs but preserves the connected components.
    """

    sizes: DataFrame
    links: DataFrame

    def groups(self) -> DataFrame:
        """Return doc_id, n_shingles and component_id (the smallest id in its connected component) per input row."""
        labels = connected_components(self.links).toDF("doc_id", "component")
        component_id = coalesce("component", "doc_id").alias("component_id")
        return self.sizes.join(labels, "doc_id", "left").select(
            "doc_id", "n_shingles", component_id
        )


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than ``width``
    words has one shingle. Texts that are null or have no words have no shingles and are never linked,
    nor are rows with a null id. Rows with the same id belong to the same group. The byte limits only
    control task size and do not affect the result.
    """

    width: int = 5
    threshold: float = 0.75
    shard_bytes: int = 4 << 20
    tree_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self._threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1"
            )

    def run(self, docs: DataFrame) -> NearDuplicates:
        """Self-join ``docs`` to find near duplicates."""
        routed = materialize_and_clean_shuffles(self._route(docs), "routed")
        members = routed.dropna(subset=["doc_id", "leader"]).withColumn(
            "component", col("doc_id")
        )
        skewed_leaders = find_skewed_leaders(members, _point_weight(), self.tree_bytes)
        edges = self._link(
            _salt_skewed_leaders(members, skewed_leaders), ["leader", "part"]
        )
        if not skewed_leaders.isEmpty():
            tiles = self._open_tiles(
                members.join(skewed_leaders, "leader", "left_semi"), edges
            )
            if tiles is not None:
                edges = edges.unionByName(self._link(tiles, ["leader", "tile"]))
        return NearDuplicates(
            routed.filter(col("leader").isNull()).select("doc_id", "n_shingles"), edges
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the row with the smallest id in each group and preserving all columns.

        Ties on id are broken by the smallest text. Rows with a null id are always kept.
        """
        groups = self.run(docs).groups()
        duplicate_ids = materialize_and_clean_shuffles(
            groups.filter(col("doc_id") != col("component_id")).select("doc_id"),
            "copies",
        )
        keyed_docs = docs.select("doc_id", struct("*").alias("row")).dropna(
            subset="doc_id"
        )
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(col("row.text").asc_nulls_last())
        )
        deduplicated = (
            keyed_docs.join(duplicate_ids, "doc_id", "left_anti")
            .withColumn("place", row_number)
            .filter(col("place") == 1)
        )
        return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _route(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(col("doc_id").cast("bigint"), "text")
        width = self.width
        n_shards = compute_partition_count(
            texts, nvl(octet_length("text"), lit(0)) + _ROW_BYTES, self.shard_bytes
        )
        route = partial(route_sets, threshold=self._threshold)
        return route_by_shared_keys(
            texts,
            n_shards,
            lambda shard: build_shingle_sets(shard["text"], width),
            route,
            ROUTED_SCHEMA,
        )

    def _link(self, members: DataFrame, keys: list[str]) -> DataFrame:
        """Find similar pairs by building and searching one R-tree per group of ``keys``."""
        n_bins = compute_partition_count(members, _point_weight(), self.tree_bytes)
        kernel = partial(link_groups, width=self.width, threshold=self._threshold)
        return materialize_and_clean_shuffles(
            apply_to_groups(members, keys, n_bins, kernel, EDGE_SCHEMA), "links"
        )

    def _open_tiles(self, members: DataFrame, edges: DataFrame) -> DataFrame | None:
        """Assign members of skewed leaders to the tiles (chunk pairs) left to compare, or return None if none remain.

        Chunks act as the top-level bounding boxes of an R-tree too large for one task. Two chunks are
        compared unless they share a non-null ``camp`` or their set sizes rule out a match. A large cluster
        of duplicates has a single ``camp``, so it is only compared with documents outside the cluster.
        """
        chunked = materialize_and_clean_shuffles(
            self._in_chunks(members, edges), "chunks"
        )
        size_bounds = F.min("n_shingles").alias("smallest"), F.max("max_partner").alias(
            "max_partner"
        )
        chunk_bounds = materialize_and_clean_shuffles(
            chunked.groupBy("leader", "camp", "chunk").agg(*size_bounds), "boxes"
        )
        is_candidate = """one.chunk <= two.chunk AND (one.camp IS NULL OR NOT one.camp <=> two.camp)
            AND one.smallest <= two.max_partner AND two.smallest <= one.max_partner"""
        chunk_pairs = (
            chunk_bounds.alias("one")
            .join(chunk_bounds.alias("two"), "leader")
            .filter(is_candidate)
        )
        tiles = chunk_pairs.select(
            "leader", array_distinct(array("one.chunk", "two.chunk")).alias("tile")
        )
        tiles = materialize_and_clean_shuffles(
            tiles.withColumn("chunk", explode("tile")), "tiles"
        )
        return None if tiles.isEmpty() else chunked.join(tiles, ["leader", "chunk"])

    def _in_chunks(self, members: DataFrame, edges: DataFrame) -> DataFrame:
        """Deduplicate texts and assign each a ``chunk`` and a ``camp`` (a group that needs no internal comparisons).

        Each large component gets its own ``camp``. Sets that can only match smaller sets share another,
        and are pruned if no possible partner is small enough. All other rows have a null ``camp``.
        """
        labels = connected_components(edges).toDF("doc_id", "label")
        labelled = members.join(labels, "doc_id", "left").withColumn(
            "component", coalesce("label", "doc_id")
        )
        text_groups = labelled.groupBy(
            "leader", "component", "n_shingles", "max_partner", "text"
        )
        deduplicated = materialize_and_clean_shuffles(
            text_groups.agg(F.min("doc_id").alias("doc_id")), "distinct"
        )

        chunk_bytes = self.tree_bytes / 2
        needs_smaller_partner = col("max_partner") < col("n_shingles")
        components = deduplicated.groupBy("leader", "component").agg(
            F.sum(_point_weight()).alias("weight"),
            F.min(when(~needs_smaller_partner, col("n_shingles"))).alias("least"),
        )
        is_large = col("weight") >= chunk_bytes / 2
        large_components = materialize_and_clean_shuffles(
            components.filter(is_large).drop("least"), "large"
        )
        leader_stats = components.groupBy("leader").agg(
            F.sum(when(~is_large, col("weight"))).alias("pooled"),
            F.min("least").alias("least"),
        )
        joined = deduplicated.join(
            materialize_and_clean_shuffles(leader_stats, "pools"), "leader"
        ).join(large_components, ["leader", "component"], "left")
        exclusion_group = when(is_large, col("component").cast("string")).when(
            needs_smaller_partner, "demanding"
        )
        chunk_index = pmod(
            xxhash64("doc_id", "text"), ceil(coalesce("weight", "pooled") / chunk_bytes)
        )
        candidates = joined.filter(col("max_partner") >= col("least"))
        return candidates.select(
            *deduplicated.columns,
            exclusion_group.alias("camp"),
            concat_ws("/", exclusion_group, chunk_index).alias("chunk"),
        )


def _point_weight() -> Column:
    return octet_length("text") + _POINT_BYTES


def _salt_skewed_leaders(members: DataFrame, skewed_leaders: DataFrame) -> DataFrame:
    """Salt each skewed leader's members into parts twice, with different seeds, so edges also connect the parts."""
    salts = [
        pmod(xxhash64(lit(seed), "leader", "doc_id", "text"), "parts") * 2 + seed
        for seed in (0, 1)
    ]
    parts = when(col("parts").isNotNull(), array(*salts))
    return members.join(skewed_leaders, "leader", "left").withColumn(
        "part", explode_outer(parts)
    )
