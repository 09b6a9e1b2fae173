"""Find exact duplicate substrings using the LCP interval trees of a partitioned suffix array.

1. Count anchors across the corpus to prune most text, and route the remaining candidate segments
   to a leader (their grouping key). Suffixes that share their first ``min_bytes`` get the same leader.
2. Each task builds an enhanced suffix array, traverses the interval tree with a stack, and emits
   the intervals whose preceding bytes differ: the maximal repeats with all their occurrences.
3. Skewed leaders are salted and scanned in parts. The deduplicated content of each part then goes
   through the same steps again to find repeats across parts.

Hashes are only used to select candidates. Every reported repeat is verified byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    length,
    lit,
    make_valid_utf8,
    nvl2,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)

from tallycast.functions.expressions import prevent_inlining
from tallycast.llm.columns import DOC_KEY_TYPE, doc_key, text_or_empty
from tallycast.llm.execution import (
    apply_to_groups,
    find_skewed_leaders,
    compute_partition_count,
    route_by_shared_keys,
    materialize_and_clean_shuffles,
)
from tallycast.llm.kernels.anchors import find_anchors, route_stretches
from tallycast.llm.kernels.suffix_array import scan_groups
from tallycast.llm.spans import merge_spans

_PASSAGE_SCHEMA = f"doc {DOC_KEY_TYPE}, start bigint, bytes binary, leader bigint"
_SCAN_SCHEMA = f"""
    array_id bigint, doc {DOC_KEY_TYPE},
    repeats array<struct<repeat_id:bigint,n_bytes:bigint,n_occurrences:bigint,rank:bigint>>,
    suffixes array<struct<rank:bigint,start:bigint>>,
    spans array<struct<start:bigint,end:bigint>>,
    rest array<struct<start:bigint,bytes:binary>>"""
# A suffix array fits at least this many passages, so each subsequent level has far less input.
_PASSAGES_PER_ARRAY = 8


@dataclass(frozen=True)
class RepeatIndex:
    """Materialized LCP interval trees of a corpus. Offsets (zero-based) and lengths are in UTF-8 bytes.

    The trees take space linear in the text size, whereas listing every repeat's occurrences can
    be quadratic. The repeats cover exactly the duplicated bytes. A repeat is maximal within its
    suffix array: one that is very long, very frequent or assembled from several sources may be
    reported as overlapping repeats.
    """

    scans: DataFrame

    def occurrences(self, condition: Column | str = "true") -> DataFrame:
        """Return all occurrences of the maximal repeats: repeat_id, n_bytes, doc_id, start.

        ``condition`` filters repeats on n_bytes and n_occurrences before they are exploded.
        """
        repeats = self.scans.select("array_id", inline("repeats")).filter(condition)
        ranks = explode(sequence("rank", col("rank") + col("n_occurrences") - 1)).alias(
            "rank"
        )
        suffixes = self.scans.select("array_id", "doc.doc_id", inline("suffixes"))
        joined = repeats.select("repeat_id", "n_bytes", "array_id", ranks).join(
            suffixes, ["array_id", "rank"]
        )
        return joined.select("repeat_id", "n_bytes", "doc_id", "start").distinct()

    def cut_from(self, docs: DataFrame) -> DataFrame:
        """Return each ``row`` of the indexed ``docs`` with its duplicate ``spans`` and the ``kept`` fragments around them.

        Fragments are strings of raw bytes and may start or end in the middle of a UTF-8 character.
        """
        spans = merge_spans(self.scans.select("doc", inline("spans")))
        spans_by_doc = spans.groupBy("doc").agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans")
        )
        keyed_docs = docs.select(doc_key().alias("doc"), struct("*").alias("row"))
        joined = keyed_docs.join(
            materialize_and_clean_shuffles(spans_by_doc, "spans"), "doc", "left"
        )
        with_bytes = joined.select(
            "row",
            coalesce("spans", array()).alias("spans"),
            coalesce("row.text", lit("")).cast("binary").alias("bytes"),
        )
        fragments = zip_with(
            array_prepend("spans.end", 0),
            array_append("spans.start", length("bytes")),
            lambda start, end: substring("bytes", start + 1, end - start).cast(
                "string"
            ),
        )
        return with_bytes.select("row", "spans", fragments.alias("kept"))


@dataclass(frozen=True)
class RepeatFinder:
    """Finds every substring of at least ``min_bytes`` that occurs more than once, within or across documents.

    Occurrences may overlap, but never cross document boundaries. Null texts are treated as empty.
    IDs may be null or duplicated, and a duplicate row counts as a repeat of its text.
    ``shard_bytes`` and ``array_bytes`` control task size and don't affect which bytes are found.
    """

    min_bytes: int = 200
    shard_bytes: int = 8 << 20
    array_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            not 1 <= self.min_bytes <= self._passage_bytes / 2
            or self.array_bytes > 64 << 20
        ):
            raise ValueError(
                "min_bytes must be positive, and array_bytes between 16 times that and 64 MB"
            )

    def run(self, docs: DataFrame) -> RepeatIndex:
        """Build the repeat index for all texts in ``docs``."""
        scans: list[DataFrame] = []
        passages = self._passages(docs)
        anchor_bytes = (self.min_bytes + 1) // 2
        shard_bytes = self.shard_bytes
        while True:
            candidates = materialize_and_clean_shuffles(
                self._stretches(passages, anchor_bytes, shard_bytes), "stretches"
            )
            skewed_leaders = find_skewed_leaders(
                candidates, length("bytes"), self.array_bytes
            )
            scans.append(
                materialize_and_clean_shuffles(
                    self._scan(candidates, skewed_leaders, len(scans)), "intervals"
                )
            )
            if skewed_leaders.isEmpty():
                return RepeatIndex(reduce(DataFrame.unionByName, scans))
            # These passages share their short anchors, so later levels use the full window as the anchor.
            passages = scans[-1].select("doc", inline("rest"))
            anchor_bytes = self.min_bytes
            shard_bytes = self.array_bytes

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Remove every occurrence of each repeat from ``docs``, dropping documents that become empty.

        Partial UTF-8 characters left at span boundaries are removed too. Texts without repeats,
        including null and empty ones, are unchanged. The ``n_chars`` column is updated if present.
        """
        split_docs = self.run(docs).cut_from(docs)
        has_repeats = size("spans") > 0
        cleaned_text = array_join(transform("kept", _trim_partial_utf8), "")
        updated_row = col("row").withField("text", col("text"))
        if "n_chars" in docs.columns:
            updated_row = updated_row.withField(
                "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
            )
        cleaned_docs = split_docs.select(
            "row", prevent_inlining(when(has_repeats, cleaned_text)).alias("text")
        )
        remaining_docs = cleaned_docs.filter(~col("text").eqNullSafe(""))
        return remaining_docs.select(
            nvl2("text", updated_row, "row").alias("row")
        ).select("row.*")

    @property
    def _passage_bytes(self) -> int:
        return self.array_bytes // _PASSAGES_PER_ARRAY

    def _passages(self, docs: DataFrame) -> DataFrame:
        """Split texts into overlapping chunks of bounded size, so that each window lies in exactly one chunk."""
        texts = docs.select(
            doc_key().alias("doc"), text_or_empty().cast("binary").alias("bytes")
        )
        last_start = length("bytes").cast("bigint") - self.min_bytes
        starts = sequence(
            lit(0), last_start, lit(self._passage_bytes - self.min_bytes + 1)
        )
        chunks = texts.select(
            "doc", explode(when(last_start >= 0, starts)).alias("start"), "bytes"
        )
        return chunks.withColumn(
            "bytes", substring("bytes", col("start") + 1, self._passage_bytes)
        )

    def _stretches(
        self, passages: DataFrame, anchor_bytes: int, shard_bytes: int
    ) -> DataFrame:
        window_bytes = self.min_bytes
        return route_by_shared_keys(
            passages,
            compute_partition_count(passages, length("bytes"), shard_bytes),
            lambda shard: find_anchors(shard["bytes"], window_bytes, anchor_bytes),
            partial(route_stretches, window=window_bytes),
            _PASSAGE_SCHEMA,
        )

    def _scan(
        self, candidates: DataFrame, skewed_leaders: DataFrame, level: int
    ) -> DataFrame:
        salt = pmod(xxhash64("doc", "start", lit(level)), "parts")
        salted = candidates.join(skewed_leaders, "leader", "left").withColumns(
            {"part": salt, "level": lit(level)}
        )
        n_partitions = compute_partition_count(
            candidates, length("bytes"), self.array_bytes
        )
        kernel = partial(
            scan_groups, window=self.min_bytes, array_bytes=self.array_bytes
        )
        return apply_to_groups(
            salted, ["level", "leader", "part"], n_partitions, kernel, _SCAN_SCHEMA
        )


def _trim_partial_utf8(piece: Column) -> Column:
    """Strip incomplete UTF-8 sequences from both ends of ``piece``."""
    return coalesce(
        try_validate_utf8(piece), btrim(make_valid_utf8(piece), lit("\ufffd"))
    )
