"""Find candidate duplicate spans by fingerprinting, without comparing text directly.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is its substring of a
fixed, shorter length with the smallest hash (Schleimer, Wilkerson and Aiken 2003, "Winnowing").
Equal windows have equal anchors, so a window whose anchor is selected nowhere else has no duplicate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallycast.llm.kernels.arrays import find_equal_runs, mix64
from tallycast.llm.kernels.text import (
    Texts,
    concat_text_bytes,
    text_slices,
    window_hashes,
)

# The sliding minimum stores each hash's position in its low bits, so ties resolve to the leftmost hash.
_POSITION_BITS = 24


class Anchors(NamedTuple):
    """One entry per run of windows sharing an anchor: its hash, row index, and start and stop offsets in the row."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def find_anchors(passages: Texts, window: int, anchor_length: int) -> Anchors:
    """Find the anchors of all windows in ``passages``. Each passage must contain at least one window."""
    slice_anchors = [
        _find_slice_anchors(passages[row_slice], row_slice.start, window, anchor_length)
        for row_slice in text_slices(passages)
    ]
    return Anchors(*map(np.concatenate, zip(*slice_anchors, strict=True)))


def route_stretches(
    passages: pa.Table,
    anchors: Anchors,
    commonness: np.ndarray,
    leaders: np.ndarray,
    window: int,
) -> pa.Table:
    """Return the runs of windows with shared anchors and the same ``leader``. Equal windows get equal leaders."""
    first_indices, run_lengths = find_equal_runs(anchors.rows, leaders, commonness > 0)
    is_shared = commonness[first_indices] > 0
    first_indices, last_indices = (
        first_indices[is_shared],
        (first_indices + run_lengths - 1)[is_shared],
    )
    spans = extract_windows(
        passages,
        anchors.rows[first_indices],
        anchors.starts[first_indices],
        anchors.stops[last_indices],
        window,
    )
    return spans.append_column("leader", pa.array(leaders[first_indices]))


def extract_windows(
    passages: pa.Table,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    window: int,
) -> pa.Table:
    """Return new passages covering exactly the windows that start in [``starts``, ``stops``) in the given rows."""
    data, offsets = concat_text_bytes(passages["bytes"])
    byte_ranges = zip(
        (offsets[rows] + starts).tolist(),
        (offsets[rows] + stops + window - 1).tolist(),
        strict=True,
    )
    span_bytes = pa.array([data[start:end] for start, end in byte_ranges], pa.binary())
    doc_offsets = passages["start"].to_numpy()[rows] + starts
    return pa.table(
        {"doc": passages["doc"].take(rows), "start": doc_offsets, "bytes": span_bytes}
    )


def _find_slice_anchors(
    passages: Texts, first_row: int, window: int, anchor_length: int
) -> Anchors:
    data, offsets = concat_text_bytes(passages)
    hashes = window_hashes(data, anchor_length)
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    n_covered = 1
    n_candidates = window - anchor_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step

    row_stops = offsets[1:] - window + 1
    is_boundary = np.append(np.diff(minima, prepend=minima[:1]) != 0, True)
    is_boundary[offsets[:-1]] = is_boundary[row_stops] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    is_within_row = boundaries[:-1] < row_stops[rows]
    rows = rows[is_within_row]
    starts = boundaries[:-1][is_within_row]
    stops = boundaries[1:][is_within_row]
    anchor_hashes = mix64(hashes[minima[starts] & ((1 << _POSITION_BITS) - 1)])

    # Periodic text selects the same anchor repeatedly. Two runs are enough to mark it as shared.
    first_indices, run_lengths = find_equal_runs(rows, anchor_hashes)
    keep_indices = np.sort(
        np.concatenate([first_indices, first_indices[run_lengths > 1] + 1])
    )
    rows = rows[keep_indices]
    stops = stops[np.append(keep_indices[1:], len(stops)) - 1]
    locations = (
        rows + first_row,
        starts[keep_indices] - offsets[rows],
        stops - offsets[rows],
    )
    return Anchors(
        anchor_hashes[keep_indices], *(column.astype(np.int32) for column in locations)
    )
