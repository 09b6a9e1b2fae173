"""Label, score and select DOM nodes for main text extraction."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallycast.llm.kernels.node_features import DomForest, compute_node_features
from tallycast.llm.kernels.text import text_slices

_SLICE_BYTES = 1 << 20


class RegressionTree(NamedTuple):
    """A regression tree as lists indexed by node. Values above the threshold go right; leaves have no children."""

    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    value: list[float]


def extract_batch(pages: pa.Array, trees: Sequence[RegressionTree]) -> pa.Array:
    """Extract the main text of each page."""
    texts = []
    for forest, _ in _iter_forests(pages):
        selected = decode(
            forest.parent, predict_margins(trees, compute_node_features(forest))
        )
        texts += map(" ".join, _iter_text_blocks(forest, selected))
    return pa.array(texts, pa.string())


def predict_margins(
    trees: Sequence[RegressionTree], features: np.ndarray
) -> np.ndarray:
    """Sum the tree predictions for each DOM node. A positive margin means main text is more likely than not."""
    margins = np.zeros(features.shape[1])
    for tree in trees:
        stack = [(0, np.arange(len(margins)))]
        while stack:
            node, rows = stack.pop()
            if tree.left[node] < 0:
                margins[rows] += tree.value[node]
            elif len(rows):
                is_above = features[tree.feature[node]][rows] > np.float64(
                    tree.threshold[node]
                )
                stack += [
                    (tree.left[node], rows[~is_above]),
                    (tree.right[node], rows[is_above]),
                ]
    return margins


def decode(parents: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return a mask of the highest-scoring node set in which every selected node's parent is also selected.

    Nodes must follow their parents, and a root is its own parent. A bottom-up pass adds each positive
    gain to the parent. A top-down pass then selects nodes with a positive gain and a selected parent.
    """
    edges = list(enumerate(parents.tolist()))
    gains = scores.tolist()
    for node, parent in reversed(edges):
        if gains[node] > 0 and parent != node:
            gains[parent] += gains[node]
    selected = [gain > 0 for gain in gains]
    for node, parent in edges:
        selected[node] = selected[node] and selected[parent]
    return np.array(selected)


def extract_article_blocks(pages: pa.Array) -> pa.Array:
    """Extract the text blocks of each page's ``article`` element, excluding explicitly marked boilerplate.

    The result is null unless the page has exactly one ``article`` outside that boilerplate.
    """
    blocks = []
    for forest, _ in _iter_forests(pages):
        outside_boilerplate = forest.above(forest.firm_boilerplate()) == 0
        is_article = forest.is_kind("article") & outside_boilerplate
        page_blocks = _iter_text_blocks(
            forest, (forest.above(is_article) > 0) & outside_boilerplate
        )
        counts = forest.below(is_article)[forest.roots]
        blocks += [
            texts if count == 1 else None
            for texts, count in zip(page_blocks, counts, strict=True)
        ]
    return pa.array(blocks, pa.list_(pa.string()))


def labelled_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the features of every node, labelled 1 if its subtree contains one of the page's ``main_blocks``."""
    for batch in batches:
        for forest, part in _iter_forests(batch["html"]):
            is_main = np.zeros(len(forest.index), bool)
            main_blocks = batch["main_blocks"][part].to_pylist()
            for root, dom, blocks in zip(
                forest.roots, forest.doms, main_blocks, strict=True
            ):
                main_texts = set(blocks or ())
                is_main[
                    [
                        root + node
                        for node, text in dom.texts.items()
                        if text in main_texts
                    ]
                ] = True
            features = compute_node_features(forest).T
            offsets = np.arange(len(features) + 1, dtype=np.int32) * features.shape[1]
            label = (forest.below(is_main) > 0).astype(float)
            yield pa.record_batch(
                {
                    "features": pa.ListArray.from_arrays(offsets, features.ravel()),
                    "label": label,
                }
            )


def _iter_forests(pages: pa.Array) -> Iterator[tuple[DomForest, slice]]:
    return (
        (DomForest(pages[part].to_pylist()), part)
        for part in text_slices(pages, _SLICE_BYTES)
    )


def _iter_text_blocks(forest: DomForest, selected: np.ndarray) -> Iterator[list[str]]:
    """Yield the selected text runs of each page."""
    for root, dom in zip(forest.roots.tolist(), forest.doms, strict=True):
        yield [text for node, text in dom.texts.items() if selected[root + node]]
