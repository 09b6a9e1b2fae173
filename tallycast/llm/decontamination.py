"""Find benchmark text in training documents with a positional inverted index.

The index is partitioned by document into segments of a few megabytes, so it can be written without
a shuffle and even the most frequent word has a bounded posting list. Each phrase is routed only to
the segments containing its rarest term, where its terms' posting lists are intersected by position.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tallycast.functions.expressions import prevent_inlining
from tallycast.llm.columns import DOC_KEY_TYPE, doc_key, lowercase_words
from tallycast.llm.execution import repartition_if_small, materialize_and_clean_shuffles
from tallycast.llm.kernels.postings import build_segment_index, search_segment
from tallycast.llm.kernels.text import text_slices
from tallycast.llm.spans import merge_spans

WINDOW_WORDS = 10
SEGMENT_BYTES = 8 << 20

_INDEX_SCHEMA = f"segment bigint, term string, positions array<int>, doc {DOC_KEY_TYPE}, first_position bigint, n_words bigint"
_MATCH_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, item_id string, item_start int, start bigint, end bigint"
)


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index of a corpus. Save ``rows`` as a table to reuse it for other benchmarks.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    They are compared as strings, not by hash. A null text has no words. Ids may be null or duplicated.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> PositionalIndex:
        """Index ``docs`` and materialize the postings in shared scratch storage."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_ids = itertools.count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                for row_slice in text_slices(batch["text"], segment_bytes):
                    yield from build_segment_index(
                        pa.table(batch[row_slice]), next(segment_ids)
                    ).to_batches()

        texts = repartition_if_small(docs.select(doc_key().alias("doc"), "text"))
        return cls(
            materialize_and_clean_shuffles(
                texts.mapInArrow(index_partition, _INDEX_SCHEMA), "postings"
            )
        )

    def search(
        self, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
    ) -> DataFrame:
        """Find every occurrence of ``window`` consecutive words from ``items`` (item_id, text).

        Shorter items are searched as a single phrase, and items with no words never match. Words must
        appear in order, with at most ``slop`` other words between them in total. The result has doc,
        item_id as a string, item_start, and the zero-based word range [``start``, ``end``).
        """
        if window < 1 or slop < 0:
            raise ValueError("The window must be positive and the slop not negative")
        phrases = materialize_and_clean_shuffles(
            _build_query_phrases(items, window), "phrases"
        )
        terms = materialize_and_clean_shuffles(
            phrases.select(explode("terms").alias("term")).distinct(), "terms"
        )
        postings = self.rows.join(terms, "term", "left_semi")
        posting_sizes = materialize_and_clean_shuffles(
            postings.select("term", "segment", size("positions").alias("size")),
            "list-sizes",
        )

        frequencies = posting_sizes.groupBy("term").agg(
            F.sum("size").alias("frequency")
        )
        phrase_terms = phrases.withColumn("term", explode("terms")).join(
            frequencies, "term", "left"
        )
        rarest_terms = phrase_terms.groupBy(*phrases.columns).agg(
            F.min(struct("frequency", "term"))["term"].alias("term")
        )
        probes = (
            materialize_and_clean_shuffles(rarest_terms, "rarest")
            .join(posting_sizes, "term")
            .select("segment", *phrases.columns)
        )

        def match_phrases(segment: pa.Table, queries: pa.Table) -> pa.Table:
            return search_segment(segment, queries, slop)

        segments = postings.unionByName(self._documents()).groupBy("segment")
        return materialize_and_clean_shuffles(
            segments.cogroup(probes.groupBy("segment")).applyInArrow(
                match_phrases, _MATCH_SCHEMA
            ),
            "matches",
        )

    def overlap(self, matches: DataFrame) -> DataFrame:
        """Return doc_id, n_words, n_hit (words covered by a match) and sorted, non-null item_ids per indexed row."""
        hit_counts = (
            merge_spans(matches)
            .groupBy("doc")
            .agg(F.sum(col("end") - col("start")).alias("n_hit"))
        )
        matched_items = matches.groupBy("doc").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        joined = self._documents().join(
            hit_counts.join(matched_items, "doc"), "doc", "left"
        )
        n_hit = coalesce("n_hit", lit(0))
        item_ids = coalesce("item_ids", array())
        return joined.select(
            "doc.doc_id", "n_words", n_hit.alias("n_hit"), item_ids.alias("item_ids")
        )

    def _documents(self) -> DataFrame:
        return self.rows.filter(col("term").isNull()).withColumn(
            "positions", lit(None).cast("array<int>")
        )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``PositionalIndex.search`` finds a match, preserving all columns."""
    matches = PositionalIndex.build(docs).search(items, window, slop)
    contaminated = materialize_and_clean_shuffles(
        matches.select("doc").distinct(), "contaminated"
    )
    keyed_docs = docs.select(doc_key().alias("doc"), struct("*").alias("row"))
    return keyed_docs.join(contaminated, "doc", "left_anti").select("row.*")


def _build_query_phrases(items: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct word n-grams as ``terms``, with the offset of their first occurrence."""
    tokenized = items.select(
        col("item_id").cast("string"),
        prevent_inlining(lowercase_words()).alias("words"),
    )
    starts = when(
        size("words") > 0, sequence(lit(0), greatest(size("words") - window, lit(0)))
    )
    windows = tokenized.select("item_id", "words", explode(starts).alias("start"))
    terms = F.slice("words", col("start") + 1, window).alias("terms")
    return windows.groupBy("item_id", terms).agg(F.min("start").alias("item_start"))
