"""Build an inverted index for a segment of documents and run phrase queries against its posting lists."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from tallycast.llm.kernels.arrays import expand_runs
from tallycast.llm.kernels.text import ALPHANUMERIC, split_words, word_strings


def build_segment_index(docs: pa.Table, segment: int) -> pa.Table:
    """Build a positional index with one row per term (positions) and one per document (first position and length).

    Positions are word offsets into the concatenation of all documents in the segment.
    """
    words = split_words(docs["text"], ALPHANUMERIC, lower=True)
    encoded = word_strings(words).dictionary_encode()
    terms = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(terms << 32 | np.arange(len(terms))).astype(np.int32)
    offsets = np.concatenate([[0], np.cumsum(np.bincount(terms))]).astype(np.int32)
    postings = {
        "term": encoded.dictionary.cast(pa.string()),
        "positions": pa.ListArray.from_arrays(offsets, positions),
    }
    doc_spans = {
        "doc": docs["doc"],
        "first_position": words.bounds[:-1],
        "n_words": np.diff(words.bounds),
    }
    rows = pa.concat_tables(
        [pa.table(postings), pa.table(doc_spans)], promote_options="default"
    )
    return rows.add_column(0, "segment", pa.repeat(segment, len(rows)))


class PostingLists:
    """Posting lists from one segment, flattened into a sorted array for vectorized lookups."""

    def __init__(self, postings: pa.Table):
        self.numbers: Mapping[str, int] = {
            term: term_id for term_id, term in enumerate(postings["term"].to_pylist())
        }
        positions = postings["positions"].combine_chunks()
        self.lengths = positions.value_lengths().to_numpy()
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.positions = positions.flatten().to_numpy().astype(np.int64)
        term_ids = np.repeat(np.arange(len(postings)), self.lengths)
        self._keys = np.append(term_ids << 33 | self.positions, len(postings) << 33)

    def distance(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance from each position to the next occurrence of its term.

        The distance is 0 if the term is at that position, and very large if it does not occur again.
        """
        query_keys = terms << 33 | positions
        return self._keys[np.searchsorted(self._keys, query_keys)] - query_keys


def search_segment(rows: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    """Search a segment's index rows for phrases and return matches as (doc, item_id, item_start, start, end)."""
    hits = [np.empty((3, 0), np.int64)]
    if len(phrases):
        postings = PostingLists(rows.filter(rows["term"].is_valid()))
        by_length: dict[int, list[list[int]]] = {}
        for phrase_id, terms in enumerate(phrases["terms"].to_pylist()):
            if all(term in postings.numbers for term in terms):
                by_length.setdefault(len(terms), []).append(
                    [phrase_id, *map(postings.numbers.get, terms)]
                )
        for group in map(np.array, by_length.values()):
            phrase_idx, starts, ends = _match_phrases(postings, group[:, 1:], slop)
            hits.append(np.array([group[phrase_idx, 0], starts, ends]))
    phrase_idx, starts, ends = np.hstack(hits)

    docs = rows.filter(rows["term"].is_null()).sort_by(
        [("first_position", "ascending"), ("n_words", "ascending")]
    )
    doc_starts = docs["first_position"].to_numpy()
    doc_lengths = docs["n_words"].to_numpy()
    doc_idx = np.searchsorted(doc_starts, starts, "right") - 1
    matches = {
        "doc": docs["doc"].take(doc_idx),
        "item_id": phrases["item_id"].take(phrase_idx),
        "item_start": phrases["item_start"].take(phrase_idx),
        "start": starts - doc_starts[doc_idx],
        "end": ends - doc_starts[doc_idx],
    }
    return pa.table(matches).filter(matches["end"] <= doc_lengths[doc_idx])


def _match_phrases(
    postings: PostingLists, terms: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match phrases of equal length and return the phrase index, start and exclusive end of each match.

    Candidate starts come from the shortest posting list, shifted back by its term's offset. The other
    lists prune the candidates, rarest term first. A left-to-right scan then finds the end of each one left.
    """
    rarest_first = np.argsort(postings.lengths[terms], axis=1)
    anchors = terms[np.arange(len(terms)), rarest_first[:, 0]]
    phrase_idx, posting_idx = expand_runs(postings.lengths[anchors])
    max_starts = (
        postings.positions[postings.firsts[anchors][phrase_idx] + posting_idx]
        - rarest_first[phrase_idx, 0]
    )
    starts = (max_starts[:, None] - np.arange(slop + 1)).ravel()
    phrase_idx = np.repeat(phrase_idx, slop + 1)[starts >= 0]
    starts = starts[starts >= 0]
    for offsets in rarest_first.T[1:]:
        offset = offsets[phrase_idx]
        within_slop = postings.distance(
            terms[phrase_idx, offset], starts + offset
        ) <= slop * (offset > 0)
        phrase_idx = phrase_idx[within_slop]
        starts = starts[within_slop]

    phrase_idx, starts = np.unique([phrase_idx, starts], axis=1)
    ends = starts
    for offset in range(terms.shape[1]):
        ends = ends + postings.distance(terms[phrase_idx, offset], ends) + 1
        is_valid_span = ends - starts <= offset + 1 + slop * (offset > 0)
        phrase_idx = phrase_idx[is_valid_span]
        starts = starts[is_valid_span]
        ends = ends[is_valid_span]
    return phrase_idx, starts, ends
