"""Word shingle sets for Jaccard similarity joins: prefix-filter routing and candidate verification."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallycast.llm.kernels.arrays import find_equal_runs, expand_runs
from tallycast.llm.kernels.count_tree import CountRTree
from tallycast.llm.kernels.text import (
    NON_SPACE,
    Texts,
    ngram_hashes,
    split_words,
    text_slices,
    word_hashes,
)

ROUTED_SCHEMA = (
    "doc_id bigint, n_shingles bigint, leader bigint, max_partner bigint, text string"
)
EDGE_SCHEMA = "a bigint, b bigint, similarity double"


class Shingles(NamedTuple):
    """The distinct shingle hashes of each row, sorted by row and then by hash."""

    hashes: np.ndarray
    rows: np.ndarray


def build_shingle_sets(texts: Texts, width: int) -> Shingles:
    """Build the shingle set of each text.

    A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    hashes, rows = [], []
    for batch in text_slices(texts):
        words = split_words(texts[batch], NON_SPACE, lower=True)
        ngrams, counts = ngram_hashes(
            word_hashes(words), words.bounds, width, keep_short=True
        )
        for text_ngrams in np.split(ngrams, np.cumsum(counts)[:-1]):
            text_ngrams.sort()
        row_indices = np.repeat(
            np.arange(batch.start, batch.stop, dtype=np.int32), counts
        )
        distinct_indices, _ = find_equal_runs(row_indices, ngrams)
        hashes.append(ngrams[distinct_indices])
        rows.append(row_indices[distinct_indices])
    return Shingles(np.concatenate(hashes), np.concatenate(rows))


def route_sets(
    shard: pa.Table,
    shingles: Shingles,
    commonness: np.ndarray,
    leaders: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    """Emit one row per text with its set size, plus one row with the text per leader in the set's prefix.

    All sets use the same shingle order, rarest first. The overlap of two sets is bounded by the
    number of shingles remaining in either from their first common shingle onward. That shingle
    must therefore lie in the prefix, where at least ``threshold`` of the set remains, and the
    remaining count there bounds the size of a matching set.
    """
    sizes = np.bincount(shingles.rows, minlength=len(shard))
    shared = np.flatnonzero(commonness)
    ranks = commonness[shared].astype(np.int64) << 32 | leaders[shared]
    sorted_keys = np.sort(shingles.rows[shared].astype(np.int64) << 38 | ranks)
    n_shared = np.bincount(sorted_keys >> 38, minlength=len(shard))
    rows, positions = expand_runs(n_shared)
    n_remaining = n_shared[rows] - positions
    prefix = np.flatnonzero(
        n_remaining * threshold.denominator >= sizes[rows] * threshold.numerator
    )
    _, first_indices = np.unique(
        rows[prefix] << 32 | sorted_keys[prefix] & 0xFFFFFFFF, return_index=True
    )
    routed = prefix[first_indices]

    size_table = pa.table({"doc_id": shard["doc_id"], "n_shingles": sizes})
    max_size_sum = (
        n_remaining[routed]
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
    )
    members = (
        size_table.take(rows[routed])
        .append_column("leader", pa.array(sorted_keys[routed] & 0xFFFFFFFF))
        .append_column("max_partner", pa.array(max_size_sum - sizes[rows[routed]]))
        .append_column("text", shard["text"].take(rows[routed]))
    )
    return pa.concat_tables([size_table, members], promote_options="default")


def link_groups(members: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return spanning edges per ``group`` that connect all similar pairs whose ``component`` differs."""
    edges = []
    for start, count in zip(*find_equal_runs(members["group"].to_numpy()), strict=True):
        if count > 1:
            edges += _find_spanning_edges(
                members.slice(start, count).sort_by("doc_id"), width, threshold
            )
    edge_array = np.array(
        edges, [("a", np.int64), ("b", np.int64), ("similarity", np.float64)]
    )
    return pa.table({name: edge_array[name] for name in edge_array.dtype.names})


def _find_spanning_edges(
    group: pa.Table, width: int, threshold: Fraction
) -> Iterator[tuple[int, int, float]]:
    """Query the group's R-tree for each point and verify the candidates not yet connected to it."""
    shingles = build_shingle_sets(group["text"], width)
    sets = np.split(
        shingles.hashes, np.searchsorted(shingles.rows, np.arange(1, len(group)))
    )
    tree = CountRTree(sets, group["max_partner"].to_numpy())
    sets = [sets[index] for index in tree.order]
    doc_ids, labels = (
        group[name].to_numpy()[tree.order] for name in ("doc_id", "component")
    )
    for point in range(1, len(sets)):
        candidates = tree.candidates(point, threshold, labels)
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            overlap = len(
                np.intersect1d(sets[point], sets[candidate], assume_unique=True)
            )
            union = len(sets[point]) + len(sets[candidate]) - overlap
            if overlap * threshold.denominator >= union * threshold.numerator:
                yield min(doc_ids[point], doc_ids[candidate]), max(
                    doc_ids[point], doc_ids[candidate]
                ), overlap / union
                labels[labels == labels[point]] = labels[candidate]
                candidates = candidates[labels[candidates] != labels[point]]
