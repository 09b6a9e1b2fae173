"""Exact geometry on integer coordinates, for one strip of edges or one connected component of a boundary."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

ENDPOINT_COLS = ["x1", "y1", "x2", "y2"]
MAX_PAIRS_PER_BATCH = 1_000_000

Point = tuple[int, int]


def find_nodes(edges: pa.Table) -> pa.Table:
    """Emit each edge once for every vertex or intersection ``x, y`` whose grid cell it passes through.

    Rerouting the edges through these nodes removes all crossings (snap rounding; Hobby, 1999).
    """
    start, end = _get_endpoints(edges)
    direction = end - start
    bbox_min = np.minimum(start, end)
    bbox_max = np.maximum(start, end)
    nodes = np.unique(
        np.concatenate([start, end, *_find_intersections(start, end)]), axis=0
    )
    matches = []
    for edge, node in _pairs_in_range(nodes[:, 1], bbox_min[:, 1], bbox_max[:, 1]):
        offset, (dx, dy) = (
            2 * _cross_product(direction[edge], nodes[node] - start[edge]),
            direction[edge].T,
        )
        # Grid cells are half-open: they include the lower-left corner and exclude the other three.
        line_hits_cell = (np.abs(offset) < np.abs(dx) + np.abs(dy)) | (
            offset == dx - dy
        )
        edge_hits_cell = (
            line_hits_cell
            & (bbox_min[edge, 0] <= nodes[node, 0])
            & (nodes[node, 0] <= bbox_max[edge, 0])
        )
        x, y = nodes[node[edge_hits_cell]].T
        matches.append(
            edges.take(edge[edge_hits_cell])
            .append_column("x", pa.array(x))
            .append_column("y", pa.array(y))
        )
    return pa.concat_tables(matches)


def add_winding(edges: pa.Table) -> pa.Table:
    """Add the winding number to the right of each edge by summing the weights of the edges below its midpoint.

    The strip is first sheared to be vertical. An edge that then points backward has its left side below it.
    """
    start, end = (
        points @ [[1, 0], [edges["slant"][0].as_py(), 1]]
        for points in _get_endpoints(edges)
    )
    dx, dy = (end - start).T
    is_backward = np.where(dx == 0, dy, dx) < 0
    start[is_backward], end[is_backward] = end[is_backward], start[is_backward]
    doubled_midpoint = start + end
    weight = edges["weight"].to_numpy() * np.where(is_backward, -1, 1)
    winding = np.where(is_backward, weight, 0)
    for i, j in _pairs_in_range(
        doubled_midpoint[:, 0], 2 * start[:, 0], 2 * end[:, 0] - 1
    ):
        is_below = (
            _cross_product(end[i] - start[i], doubled_midpoint[j] - 2 * start[i]) > 0
        )
        np.add.at(winding, j[is_below], weight[i[is_below]])
    return edges.append_column("winding", pa.array(winding))


def trace_piece(edges: pa.Table) -> pa.Table:
    """Assemble one component's edges, which have the interior on their left, into rings. Holes have negative ``area``."""
    rings = list(
        _trace_rings(
            list(zip(*(edges[name].to_pylist() for name in ENDPOINT_COLS), strict=True))
        )
    )
    areas = [
        sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(ring)) / 2
        for ring in rings
    ]
    points = pa.array(rings, pa.list_(pa.struct({"x": pa.int64(), "y": pa.int64()})))
    return pa.table(
        {
            "unit_fips": pa.repeat(edges["unit_fips"][0], len(rings)),
            "ring": points,
            "area": areas,
        }
    )


def _find_intersections(start: np.ndarray, end: np.ndarray) -> Iterator[np.ndarray]:
    """Yield edge intersections snapped to the nearest grid point. Only edges that overlap in y are compared."""
    direction = end - start
    bbox_min = np.minimum(start, end)
    bbox_max = np.maximum(start, end)
    for i, j in _pairs_in_range(bbox_min[:, 1], bbox_min[:, 1], bbox_max[:, 1]):
        start_cross = _cross_product(direction[j], start[i] - start[j])
        end_cross = _cross_product(direction[j], end[i] - start[j])
        sign_product = np.sign(
            _cross_product(direction[i], start[j] - start[i])
        ) * np.sign(_cross_product(direction[i], end[j] - start[i]))
        intersects = (np.sign(start_cross) * np.sign(end_cross) < 0) & (
            sign_product < 0
        )
        # The intersection lies numerator / denominator along edge i. Use Python ints, as the products overflow int64.
        numerator = start_cross[intersects, None].astype(object)
        denominator = (start_cross - end_cross)[intersects, None].astype(object)
        yield start[i[intersects]] + (
            (2 * numerator * direction[i[intersects]] + denominator)
            // (2 * denominator)
        ).astype(np.int64)


def _trace_rings(edges: list[tuple[int, int, int, int]]) -> Iterator[list[Point]]:
    """Traverse the edges, taking the leftmost turn at junctions, and yield a ring whenever a point is revisited."""
    adjacency: dict[Point, list[Point]] = defaultdict(list)
    for x1, y1, x2, y2 in sorted(edges):
        adjacency[x1, y1].append((x2, y2))
    visited: set[tuple[Point, Point]] = set()
    for edge in [
        (point, target) for point, targets in adjacency.items() for target in targets
    ]:
        path, path_index = [edge[0]], {edge[0]: 0}
        while edge not in visited:
            visited.add(edge)
            previous, point = edge
            if point in path_index:
                yield [*path[path_index[point] :], point]
                while path[-1] != point:
                    del path_index[path.pop()]
            else:
                path_index[point] = len(path)
                path.append(point)
            edge = (
                point,
                max(
                    (_turn_angle(previous, point, target), target)
                    for target in adjacency[point]
                )[1],
            )


def _turn_angle(a: Point, b: Point, c: Point) -> float:
    """Return the signed turn angle of the path a-b-c. Left turns are positive."""
    ux = b[0] - a[0]
    uy = b[1] - a[1]
    vx = c[0] - b[0]
    vy = c[1] - b[1]
    return math.atan2(ux * vy - uy * vx, ux * vx + uy * vy)


def _pairs_in_range(
    keys: np.ndarray, low: np.ndarray, high: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the index pairs (i, j) that satisfy ``low[i] <= keys[j] <= high[i]`` (a range join)."""
    order = np.argsort(keys)
    starts = np.searchsorted(keys[order], low, side="left")
    counts = np.maximum(np.searchsorted(keys[order], high, side="right") - starts, 0)
    for rows in np.array_split(
        np.arange(len(low)), 1 + counts.sum() // MAX_PAIRS_PER_BATCH
    ):
        i = np.repeat(rows, counts[rows])
        offsets = np.arange(len(i)) - np.repeat(
            np.cumsum(counts[rows]) - counts[rows], counts[rows]
        )
        yield i, order[starts[i] + offsets]


def _get_endpoints(edges: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    coordinates = np.column_stack([edges[name].to_numpy() for name in ENDPOINT_COLS])
    return coordinates[:, :2], coordinates[:, 2:]


def _cross_product(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return u[:, 0] * v[:, 1] - u[:, 1] * v[:, 0]
