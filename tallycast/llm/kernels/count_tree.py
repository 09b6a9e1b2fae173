"""An R-tree over the count vectors of sets, used to upper-bound a set's overlap with all sets in a bounding box.

See Zhang, Wu, Wang and Xing (2020), "A Transformation-Based Framework for KNN Set Similarity Search".
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 16
# The bound is tight when a set has about one token per group. Above this limit, extra groups cost more than they save.
MAX_GROUPS = 4096


class BoundingBoxes(NamedTuple):
    """One tree level: the upper corner, minimum set size and maximum allowed partner size of each box."""

    corners: np.ndarray
    sizes: np.ndarray
    max_partners: np.ndarray


class CountRTree:
    """A bulk-loaded R-tree. Point ``i`` corresponds to the set ``order[i]``."""

    def __init__(self, sets: list[np.ndarray], max_partners: np.ndarray):
        sizes = np.array([len(tokens) for tokens in sets])
        n_groups = min(int(sizes.mean()), MAX_GROUPS)
        points = np.empty((len(sets), n_groups), np.min_scalar_type(sizes.max()))
        for point, tokens in zip(points, sets, strict=True):
            point[:] = np.bincount(
                (tokens % n_groups).view(np.int64), minlength=n_groups
            )

        self.order = _bulk_load_order(points, sizes, np.arange(len(sets)))
        self.levels = [
            BoundingBoxes(
                points[self.order], sizes[self.order], max_partners[self.order]
            )
        ]
        while len((children := self.levels[-1]).sizes) > FANOUT:
            starts = np.arange(0, len(children.sizes), FANOUT)
            reducers = (np.maximum, np.minimum, np.maximum)
            self.levels.append(
                BoundingBoxes(
                    *(
                        op.reduceat(col, starts)
                        for op, col in zip(reducers, children, strict=True)
                    )
                )
            )

    def candidates(
        self, point: int, threshold: Fraction, labels: np.ndarray
    ) -> np.ndarray:
        """Return earlier points with a different label whose similarity to ``point`` may reach ``threshold``.

        Results are sorted by descending upper bound. In each group, two sets share at most the
        smaller of their counts, so summing the element-wise minimum of a point and a box's upper
        corner bounds the overlap with every set in the box.
        """
        counts, size, max_partner = (column[point] for column in self.levels[0])
        nodes = np.zeros(1, np.int64)
        for height, boxes in reversed(list(enumerate(self.levels))):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes * FANOUT**height < point]
            size_mask = (boxes.sizes[nodes] <= max_partner) & (
                size <= boxes.max_partners[nodes]
            )
            nodes = nodes[
                size_mask if height else size_mask & (labels[nodes] != labels[point])
            ]
            overlap = np.minimum(boxes.corners[nodes], counts).sum(
                axis=1, dtype=np.int64
            )
            union = size + np.maximum(boxes.sizes[nodes] - overlap, 0)
            meets_threshold = (
                overlap * threshold.denominator >= union * threshold.numerator
            )
            nodes = nodes[meets_threshold]
            bounds = (overlap / union)[meets_threshold]
        return nodes[np.argsort(-bounds, kind="stable")]


def _bulk_load_order(
    points: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Order ``indices`` by recursively splitting on the widest dimension (including set size) until they fit a box."""
    if len(indices) <= FANOUT:
        return indices
    coordinates = np.column_stack(
        [sizes[indices].astype(points.dtype), points[indices]]
    )
    indices = indices[
        np.argsort(coordinates[:, np.ptp(coordinates, axis=0).argmax()], kind="stable")
    ]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _bulk_load_order(points, sizes, side)
            for side in (indices[:split], indices[split:])
        ]
    )
