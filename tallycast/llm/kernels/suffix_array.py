"""Find maximal repeats in a few megabytes of text from its suffix array's longest common prefix (LCP) intervals.

See Abouelhoda, Kurtz and Ohlebusch (2004), "Replacing suffix trees with enhanced suffix arrays".
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallycast.llm.kernels.anchors import extract_windows
from tallycast.llm.kernels.arrays import (
    find_equal_runs,
    expand_runs,
    mix64,
    slices_by_weight,
)
from tallycast.llm.kernels.text import byte_lengths, concat_text_bytes, window_hashes

# Sentinel preceding the first byte of a passage. Treated as unequal to every value, including itself.
NO_BYTE = -1


class SuffixArray(NamedTuple):
    """Suffixes in lexicographic order: start positions, LCP with the previous suffix, and preceding bytes."""

    places: np.ndarray
    common: np.ndarray
    left: np.ndarray


def scan_groups(stretches: pa.Table, window: int, array_bytes: int) -> pa.Table:
    """Build and scan suffix arrays over the passages in ``stretches``.

    Each array covers about ``array_bytes`` of text and contains only whole groups.
    """
    group_starts, counts = find_equal_runs(stretches["group"].to_numpy())
    group_bytes = np.add.reduceat(byte_lengths(stretches["bytes"]), group_starts)
    batches = slices_by_weight(group_bytes, array_bytes)
    return pa.concat_tables(
        _scan(stretches.slice(group_starts[batch.start], counts[batch].sum()), window)
        for batch in batches
    )


def find_maximal_intervals(
    suffix_array: SuffixArray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the first rank, size and prefix length of each LCP interval whose preceding bytes differ.

    An interval's suffixes share a prefix that can't be extended to the right. If it can't be
    extended to the left either, it is a maximal repeat, and the interval holds all its occurrences.
    """
    left_changes = (np.diff(suffix_array.left, prepend=0) != 0) | (
        suffix_array.left == NO_BYTE
    )
    cumulative_changes = np.cumsum(left_changes).tolist()
    lengths = np.where(
        suffix_array.common >= min_length, suffix_array.common, 0
    ).tolist()
    stack = [(0, 0)]
    for rank, length in enumerate([*lengths[1:], 0], start=1):
        first_rank = rank - 1
        while length < stack[-1][0]:
            prefix_length, first_rank = stack.pop()
            if cumulative_changes[rank - 1] > cumulative_changes[first_rank]:
                yield first_rank, rank - first_rank, prefix_length
        if length > stack[-1][0]:
            stack.append((length, first_rank))


def _scan(stretches: pa.Table, window: int) -> pa.Table:
    """Return one row per passage with its portion of the LCP interval tree.

    Each row holds the ``repeats`` whose first suffix is in the passage, its ``suffixes`` with their
    ranks, the ``spans`` covered by repeats and, in ``rest``, the windows that must still be compared
    with the other parts of its group.
    """
    data, offsets = concat_text_bytes(stretches["bytes"])
    hashes = window_hashes(data, window)
    left_bytes = np.concatenate(
        [[NO_BYTE], np.frombuffer(data, np.uint8)], dtype=np.int16
    )
    left_bytes[offsets] = NO_BYTE
    positions, distinct_positions = _bucket_suffixes(
        hashes, left_bytes, offsets, window
    )
    order, lcp = _sort_suffixes(
        data, positions, offsets[np.searchsorted(offsets, positions, "right")], window
    )
    suffix_array = SuffixArray(positions[order], lcp, left_bytes[positions[order]])

    intervals = np.array(
        list(find_maximal_intervals(suffix_array, window)), np.int64
    ).reshape(-1, 3)
    first_ranks, sizes, lengths = intervals.T
    repeat_ids = _fingerprints(
        hashes, suffix_array.places[first_ranks], lengths - window + 1
    )
    max_lengths = _longest_repeat_lengths(intervals, len(positions))
    ranks = np.argsort(order)
    positions = positions[max_lengths[ranks] > 0]
    ranks = ranks[max_lengths[ranks] > 0]
    rows = np.searchsorted(offsets, positions, "right") - 1
    starts = stretches["start"].to_numpy()[rows] + positions - offsets[rows]
    ends = starts + max_lengths[ranks]
    span_mask = (
        np.diff(np.maximum.accumulate(positions + max_lengths[ranks]), prepend=0) > 0
    )
    repeats = {
        "repeat_id": repeat_ids,
        "n_bytes": lengths,
        "n_occurrences": sizes,
        "rank": first_ranks,
    }
    return pa.table(
        {
            "array_id": pa.repeat(stretches["group"][0], len(stretches)),
            "doc": stretches["doc"],
            "repeats": _group_by_passage(
                offsets, suffix_array.places[first_ranks], **repeats
            ),
            "suffixes": _group_by_passage(offsets, positions, rank=ranks, start=starts),
            "spans": _group_by_passage(
                offsets,
                positions[span_mask],
                start=starts[span_mask],
                end=ends[span_mask],
            ),
            "rest": _deduplicate_split_group_windows(
                stretches, offsets, distinct_positions, window
            ),
        }
    )


def _group_by_passage(
    offsets: np.ndarray, places: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group records into one list per passage, using their byte positions in ``places``."""
    order = np.argsort(places, kind="stable")
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields)).take(
        order
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(places[order], offsets).astype(np.int32), records
    )


def _bucket_suffixes(
    hashes: np.ndarray, left_bytes: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket suffixes by their first window. Return the candidate positions and each bucket's first position.

    No maximal repeat starts in a bucket that has a single suffix or whose preceding bytes are all equal.
    """
    rows, local_positions = expand_runs(np.diff(offsets) - window + 1)
    positions = (offsets[rows] + local_positions).astype(np.int32)
    positions = positions[np.argsort(hashes[positions])]
    bucket_starts, sizes = find_equal_runs(hashes[positions])
    min_left, max_left = (
        ufunc.reduceat(left_bytes[positions], bucket_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    is_left_diverse = (sizes > 1) & ((min_left != max_left) | (min_left == NO_BYTE))
    return np.sort(positions[np.repeat(is_left_diverse, sizes)]), np.minimum.reduceat(
        positions, bucket_starts
    )


def _sort_suffixes(
    data: bytes, places: np.ndarray, ends: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytewise sort order and LCP array of the suffixes ``data[places[i]:ends[i]]``.

    A phrase runs from one suffix's start through the first window of the next. Suffixes were chosen
    by that window, so only a passage's last phrase can be a prefix of another, and suffixes compare
    like their sequences of phrases (Boucher et al. 2019, "Prefix-free parsing for building big BWTs").
    """
    phrase_ends = np.minimum(
        np.append(places[1:], len(data))[: len(places)] + window, ends
    )
    is_last = np.diff(ends, append=-1) != 0
    phrase_to_id: dict[bytes, int] = {}
    ranges = zip(places.tolist(), phrase_ends.tolist(), strict=True)
    phrase_ids = [
        phrase_to_id.setdefault(data[start:stop], len(phrase_to_id))
        for start, stop in ranges
    ]
    phrases = list(phrase_to_id)
    phrase_ranks = np.argsort(sorted(range(len(phrases)), key=phrases.__getitem__))
    # Give each passage's last phrase a unique symbol so that comparisons stop at the passage boundary.
    symbols = phrase_ranks[phrase_ids] << 32 | np.cumsum(is_last) * is_last
    ranks = _suffix_ranks(symbols)
    order = np.argsort(ranks)

    @cache
    def common_prefix_length(id_a: int, id_b: int) -> int:
        length = min(len(phrases[id_a]), len(phrases[id_b]))
        diff_bits = int.from_bytes(phrases[id_a][:length], "big") ^ int.from_bytes(
            phrases[id_b][:length], "big"
        )
        return length - (diff_bits.bit_length() + 7) // 8

    # Kasai's algorithm: in text order, the LCP shrinks by at most one phrase from one suffix to the next.
    lcp, n_matched = [0] * len(places), 0
    symbols = symbols.tolist()
    starts = places.tolist()
    suffix_by_rank = order.tolist()
    for suffix, rank in enumerate(ranks.tolist()):
        n_matched = max(n_matched - 1, 0) if rank else 0
        if rank:
            predecessor = suffix_by_rank[rank - 1]
            while symbols[suffix + n_matched] == symbols[predecessor + n_matched]:
                n_matched += 1
            tail_length = common_prefix_length(
                phrase_ids[suffix + n_matched], phrase_ids[predecessor + n_matched]
            )
            lcp[rank] = starts[suffix + n_matched] - starts[suffix] + tail_length
    return order, np.array(lcp, np.int64)


def _suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank the suffixes of ``symbols`` by prefix doubling."""
    distinct, ranks = np.unique(symbols, return_inverse=True)
    depth = 1
    while len(distinct) < len(symbols):
        pairs = ranks << 32
        pairs[:-depth] |= ranks[depth:] + 1
        distinct, ranks = np.unique(pairs, return_inverse=True)
        depth *= 2
    return ranks


def _longest_repeat_lengths(intervals: np.ndarray, n_suffixes: int) -> np.ndarray:
    """Return the length of the longest repeat starting at each suffix (0 if none), indexed by rank."""
    max_lengths = np.zeros(n_suffixes, np.int64)
    # Child intervals precede their parents, so a parent skips the ranks that its children have filled.
    filled_until = [0] * len(max_lengths)
    for first_rank, size, length in intervals.tolist():
        rank = first_rank
        while rank < first_rank + size:
            if not filled_until[rank]:
                max_lengths[rank] = length
            rank = filled_until[rank] or rank + 1
        filled_until[first_rank] = first_rank + size
    return max_lengths


def _deduplicate_split_group_windows(
    stretches: pa.Table,
    offsets: np.ndarray,
    distinct_positions: np.ndarray,
    window: int,
) -> pa.Array:
    """Return one copy of each distinct window in the groups that were split into parts."""
    is_split = stretches["part"].is_valid().to_numpy()
    positions = np.sort(
        distinct_positions[np.repeat(is_split, np.diff(offsets))[distinct_positions]]
    )
    rows = np.searchsorted(offsets, positions, "right") - 1
    run_starts, counts = find_equal_runs(rows, positions - np.arange(len(positions)))
    starts = positions[run_starts] - offsets[rows[run_starts]]
    segments = extract_windows(
        stretches, rows[run_starts], starts, starts + counts, window
    )
    return _group_by_passage(
        offsets,
        positions[run_starts],
        **{name: segments[name].combine_chunks() for name in ("start", "bytes")},
    )


def _fingerprints(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Hash each run of windows in constant time using prefix sums."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(hashes))])
    second_order_sums = np.cumsum(prefix_sums)
    weighted = (
        second_order_sums[starts + counts]
        - second_order_sums[starts]
        - prefix_sums[starts] * counts.astype(np.uint64)
    )
    return mix64(weighted).view(np.int64)
