"""Connected components of a graph that fits in a single task."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa


def label_points(links: pa.Table) -> pa.Table:
    """Label each point in one unit's ``a``-``b`` edge list with the smallest ID in its component, using union-find."""
    parent: dict[str, str] = {}

    def find_root(point: str) -> str:
        while parent.setdefault(point, point) != point:
            parent[point] = parent[parent[point]]
            point = parent[point]
        return point

    for src, dst in zip(links["a"].to_pylist(), links["b"].to_pylist(), strict=True):
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    unit_fips = pa.repeat(links["unit_fips"][0], len(parent))
    return pa.table(
        {
            "unit_fips": unit_fips,
            "a": list(parent),
            "label": [find_root(point) for point in parent],
        }
    )


def contract_edges(links: pa.Table, seed: int | None) -> pa.Table:
    """Map each ``node`` in the ``a``-``b`` edge list to the ``root`` of its connected component.

    The root is the smallest node or, given a seed, the first in a hash order that is consistent across tasks.
    """
    nodes, endpoints = np.unique(
        np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]),
        return_inverse=True,
    )
    if seed is not None:
        order = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
        )
        nodes = nodes[order]
        endpoints = np.argsort(order)[endpoints]
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "root": nodes[parent]})
