"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size token blocks.

1. Each source's documents are concatenated in a seeded order and split into blocks.
2. A source with weight w gets the quotients w/1, w/3, w/5 ..., one for each block that it can
   supply. The highest quotients are allocated slots, which fill the shards in order. Every shard thus
   gets a whole number of blocks from each source, and any prefix of the shards is itself a fair
   apportionment.
3. A seeded permutation picks the block for each slot. A source repeats no block until all are used.

Tokens are words delimited by ASCII whitespace. Sources may have high cardinality, such as one per
host, because no single task holds them all.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    nvl,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallycast.functions.expressions import prevent_inlining
from tallycast.llm.columns import (
    NON_WHITESPACE_WORD_PATTERN,
    WHITESPACE_CHARS,
    count_matches,
    doc_key,
    uniform,
    integer_divide,
)
from tallycast.llm.execution import repartition_if_small, materialize_and_clean_shuffles
from tallycast.operators.ranking import with_row_number

# The block size shrinks until an average source gets this many blocks, which keeps rounding errors near 0.1%.
_BLOCKS_PER_SOURCE = 1000
_CANDIDATES_PER_ROW = 1024
# A prime stride visits every block exactly once, unless it divides the block count.
_STRIDE = 1_000_003


@dataclass(frozen=True)
class MixturePlan:
    """A planned data mixture. Each table's ``key`` wraps the source in a struct to make joins null-safe."""

    sources: DataFrame
    layout: DataFrame
    seats: DataFrame
    block_tokens: int

    def quotas(self) -> DataFrame:
        """Return the number of blocks per shard and source."""
        return self.seats.groupBy("shard", "key.source").agg(
            count("*").alias("n_blocks")
        )

    def usage(self) -> DataFrame:
        """Return doc_id, source, size, source_size, the source's target and tokens ``taken`` for each input row."""
        row_keys = ["key", "doc", "offset", "size"]
        tokens_used = (
            self._pieces().groupBy(*row_keys).agg(F.sum("n_tokens").alias("taken"))
        )
        doc_usage = (
            self.layout.join(self.sources, "key")
            .join(tokens_used, row_keys, "left")
            .fillna({"taken": 0})
        )
        return doc_usage.select(
            "doc.doc_id", "key.source", "size", "source_size", "target", "taken"
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Build the mixture from the planned ``docs``, with one row per document segment in an allocated block.

        Columns: shard, slot (the block's position in the mixture), slot_offset, doc_id, source, epoch,
        first_token, n_tokens and text. Ordering by slot and slot_offset gives the training order.
        """
        segment = struct(
            "shard",
            "slot",
            "slot_offset",
            "doc.doc_id",
            "key.source",
            "epoch",
            "first_token",
            "n_tokens",
        )
        doc_segments = (
            self._pieces()
            .groupBy("doc", "key", "offset")
            .agg(collect_list(segment).alias("pieces"))
        )
        keyed_docs = docs.select(doc_key().alias("doc"), "text")
        row_number = F.row_number().over(Window.partitionBy("doc").orderBy(lit(0)))
        distinct_docs = keyed_docs.withColumn("copy", row_number).filter(
            col("copy") == 1
        )
        tokens = regexp_extract_all(
            "text", lit(f"{NON_WHITESPACE_WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
        )
        tokenized = distinct_docs.join(doc_segments, "doc").select(
            "pieces", prevent_inlining(tokens).alias("tokens")
        )
        text = array_join(
            F.slice("tokens", col("first_token") + 1, col("n_tokens")), ""
        )
        return (
            tokenized.select(inline("pieces"), "tokens")
            .withColumn("text", text)
            .drop("tokens")
        )

    def _pieces(self) -> DataFrame:
        """Return one segment for each overlap between a document and an allocated block."""
        end = col("offset") + col("size")
        block_start = col("block") * self.block_tokens
        blocks = sequence(
            integer_divide("offset", self.block_tokens),
            integer_divide(end - 1, self.block_tokens),
        )
        doc_blocks = self.layout.filter(col("size") > 0).withColumn(
            "block", explode(blocks)
        )
        start = greatest("offset", block_start)
        segment_cols = {
            "first_token": start - col("offset"),
            "slot_offset": start - block_start,
            "n_tokens": least(end, block_start + self.block_tokens) - start,
        }
        return doc_blocks.join(self.seats, ["key", "block"]).withColumns(segment_cols)


@dataclass(frozen=True)
class MixturePlanner:
    """Plans a mixture of ``budget`` times the corpus token count, using each token at most ``max_epochs`` times.

    A source's shortfall is redistributed among the others by weight. Blocks hold ``block_tokens``
    tokens, or fewer in a small corpus, and a source's last block holds its remainder. Null text has
    no tokens, null is a valid source, and duplicate rows count as separate documents. Sources without
    a positive weight get no allocation. The plan is deterministic given the input rows and the seed.
    """

    budget: float = 1.5
    max_epochs: int = 2
    block_tokens: int = 2048
    blocks_per_shard: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_tokens, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "The budget must not be negative, and epochs, block and shard sizes must be positive"
            )

    def plan(self, docs: DataFrame, weights: DataFrame) -> MixturePlan:
        """Plan the mixture of ``docs`` (doc_id, source, text) according to ``weights`` (source, weight)."""
        texts = repartition_if_small(docs.select("doc_id", "source", "text"))
        size = count_matches(NON_WHITESPACE_WORD_PATTERN).alias("size")
        doc_sizes = materialize_and_clean_shuffles(
            texts.select(_source_key(), doc_key().alias("doc"), size), "sizes"
        )
        source_stats = materialize_and_clean_shuffles(
            self._supplies(doc_sizes, weights), "sources"
        )
        summary = source_stats.agg(
            F.sum("source_size"), F.sum("capacity"), count("*"), F.max("n_docs")
        )
        n_tokens, capacity, n_sources, max_docs = summary.fillna(0).first()
        target_tokens = min(self.budget * n_tokens, capacity)
        sources = source_stats.withColumn(
            "target",
            least(
                "capacity",
                col("weight") * _solve_tokens_per_weight(source_stats, target_tokens),
            ),
        )
        block_tokens = min(
            max(int(target_tokens / max(n_sources, 1) / _BLOCKS_PER_SOURCE), 1),
            self.block_tokens,
        )
        layout = materialize_and_clean_shuffles(
            self._layout(doc_sizes, lanes=math.isqrt(max_docs) + 1), "layout"
        )
        return MixturePlan(
            sources,
            layout,
            self._seats(sources, block_tokens, round(target_tokens / block_tokens)),
            block_tokens,
        )

    def _supplies(self, doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Return each source's size, document count, weight and ``capacity`` (the most tokens it can supply)."""
        totals = doc_sizes.groupBy("key").agg(
            F.sum("size").alias("source_size"), count("*").alias("n_docs")
        )
        positive_weights = (
            weights.filter(col("weight") > 0)
            .groupBy(_source_key())
            .agg(F.sum("weight").alias("weight"))
        )
        sources = totals.join(positive_weights, "key", "left").withColumn(
            "weight", nvl("weight", lit(0)).cast("double")
        )
        capacity = when(
            col("weight") > 0, col("source_size") * self.max_epochs
        ).otherwise(0)
        return sources.withColumn("capacity", capacity)

    def _layout(self, doc_sizes: DataFrame, lanes: int) -> DataFrame:
        """Compute each document's token ``offset`` within its source.

        Prefix sums run within each of ``lanes`` buckets and then across them, so no task processes a whole source.
        """
        bucketed = doc_sizes.withColumn("draw", uniform(self.seed, "doc")).withColumn(
            "lane", floor(col("draw") * lanes)
        )
        bucket_totals = bucketed.groupBy("key", "lane").agg(F.sum("size").alias("size"))
        bucket_starts = bucket_totals.select(
            "key", "lane", _exclusive_prefix_sum(["key"], ["lane"]).alias("lane_start")
        )
        offset = col("lane_start") + _exclusive_prefix_sum(
            ["key", "lane"], ["draw", "doc"]
        )
        return bucketed.join(bucket_starts, ["key", "lane"]).select(
            "key", "doc", "size", offset.alias("offset")
        )

    def _seats(self, sources: DataFrame, block_tokens: int, n_slots: int) -> DataFrame:
        """Assign a slot, shard, epoch and block to the top quotients, breaking ties by ascending source name."""
        eligible = sources.filter(col("target") > 0).withColumn(
            "n_blocks", ceil(col("source_size") / block_tokens)
        )
        last_index = col("n_blocks") * self.max_epochs - 1
        batches = eligible.withColumn(
            "first_bid", explode(sequence(lit(0), last_index, lit(_CANDIDATES_PER_ROW)))
        )
        indices = sequence(
            "first_bid", least(col("first_bid") + _CANDIDATES_PER_ROW - 1, last_index)
        )
        n_partitions = int(
            sources.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        candidates = batches.repartition(n_partitions).select(
            "key", "weight", "n_blocks", explode(indices).alias("bid")
        )
        quotients = candidates.withColumn(
            "quotient", col("weight") / (2 * col("bid") + 1)
        )
        order_cols = [col("quotient").desc(), col("key.source").asc_nulls_last()]
        allocated = with_row_number(quotients, "rank", order_cols).filter(
            col("rank") <= n_slots
        )

        slot = col("rank") - 1
        epoch = integer_divide("bid", col("n_blocks"))
        stride = when(col("n_blocks") % _STRIDE != 0, _STRIDE).otherwise(1)
        shift = pmod(xxhash64(lit(self.seed), "key", epoch), "n_blocks")
        block = (col("bid") * stride + shift) % col("n_blocks")
        shard = integer_divide(slot, self.blocks_per_shard)
        return allocated.select(
            "key",
            slot.alias("slot"),
            shard.alias("shard"),
            epoch.alias("epoch"),
            block.alias("block"),
        )


def build_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources of ``docs`` in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), "place", [col("source").asc_nulls_last()]
    )
    weight = lit([float(weight) for weight in pattern])[
        (col("place") - 1) % len(pattern)
    ]
    return sources.select("source", weight.alias("weight"))


def _solve_tokens_per_weight(source_stats: DataFrame, target_tokens: float) -> float:
    """Find the tokens per unit of weight at which the sources supply ``target_tokens`` within their capacities.

    Uses water-filling: each pass redistributes the shortfall of saturated sources among the others,
    until no further source saturates.
    """
    level = 0.0
    while True:
        is_saturated = col("capacity") <= col("weight") * level
        remaining_tokens = target_tokens - F.sum(
            when(is_saturated, col("capacity")).otherwise(0)
        )
        next_level = source_stats.agg(
            remaining_tokens / F.sum(when(~is_saturated, col("weight")))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _source_key() -> Column:
    return struct("source").alias("key")


def _exclusive_prefix_sum(partition_cols: list[str], order_cols: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")
