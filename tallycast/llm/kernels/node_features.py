"""Vectorized feature extraction for the DOM nodes in a batch of pages."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

import numpy as np

from tallycast.llm.kernels.dom import CUES, KINDS, Dom, Node


class DomForest:
    """The DOM nodes of a batch of pages in document order. The subtree of node ``i`` spans ``[i, end[i])``."""

    def __init__(self, pages: Iterable[str | None]):
        self.doms = [Dom(page or "") for page in pages]
        sizes = [len(dom.nodes) for dom in self.doms]
        self.roots = np.cumsum(sizes) - sizes
        self.page = np.repeat(np.arange(len(sizes)), sizes)
        values = np.fromiter(
            chain.from_iterable(chain.from_iterable(dom.nodes for dom in self.doms)),
            np.int64,
        )
        self.own = Node(*np.ascontiguousarray(values.reshape(-1, len(Node._fields)).T))
        self.index, self.root = np.arange(len(self.page)), self.roots[self.page]
        self.parent = self.own.parent + self.root
        last_child = self.index.copy()
        np.maximum.at(last_child, self.parent, self.index)
        self.end = _resolve_pointers(last_child) + 1

    def is_kind(self, *kinds: str) -> np.ndarray:
        return np.isin(KINDS, kinds)[self.own.kind]

    def has_cue(self, *cues: str) -> np.ndarray:
        return self.own.cues & sum(1 << CUES.index(cue) for cue in cues) > 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes matching ``mask`` among each node and its ancestors."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self matching ``mask``, falling back to the root."""
        return _resolve_pointers(np.where(mask, self.index, self.parent))

    def over_siblings(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over all children of each node's parent."""
        return np.bincount(
            self.parent, values * (self.index != self.root), len(values)
        )[self.parent]

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring node in each node's page, breaking ties by document order."""
        is_best = scores == np.maximum.reduceat(scores, self.roots)[self.page]
        return np.minimum.reduceat(
            np.where(is_best, self.index, len(scores)), self.roots
        )[self.page]

    def firm_boilerplate(self) -> np.ndarray:
        """Flag elements with a boilerplate cue, except headline wrappers such as a ``has-sidebar`` container."""
        has_headline = self.below(self.is_kind("headline")) > 0
        in_content = self.above(self.has_cue("content")) > 0
        is_wrapper = has_headline & (in_content | ~self.has_cue("header", "menu"))
        return (
            self.has_cue(*CUES[1:])
            & ~is_wrapper
            & (self.below(self.is_kind("main", "page")) == 0)
        )


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return a feature matrix of shape ``(n_features, n_nodes)``."""
    features = [
        *_markup_features(forest),
        *_density_features(forest),
        *_sibling_features(forest),
        *_position_features(forest),
    ]
    return np.array(features, np.float32)


def _markup_features(forest: DomForest) -> Iterable[np.ndarray]:
    """Yield features for the kinds and cues of each node and its ancestors, and for its depth."""
    yield from (forest.is_kind(kind) for kind in KINDS)
    yield from (forest.above(forest.has_cue(cue)) for cue in CUES)
    for kind in ("article", "main", "headline", "heading", "list"):
        yield from (
            forest.above(forest.is_kind(kind)),
            forest.below(forest.is_kind(kind)),
        )
    is_boilerplate = forest.firm_boilerplate()
    outside_boilerplate = forest.above(is_boilerplate) == 0
    yield from (
        outside_boilerplate,
        forest.below(is_boilerplate),
        forest.above(np.ones(len(is_boilerplate), bool)),
    )
    for landmark in (
        forest.is_kind("article"),
        forest.is_kind("main"),
        forest.has_cue("content"),
    ):
        counts = forest.below(landmark & outside_boilerplate)
        yield np.where(
            counts + forest.above(landmark & outside_boilerplate) > 0,
            1,
            -np.sign(counts[forest.root]),
        )


def _density_features(forest: DomForest) -> Iterable[np.ndarray]:
    """Yield text length and density features for the subtrees of each node, its parent and its enclosing division."""
    chars = forest.below(forest.own.chars)
    n_runs = forest.below(forest.is_kind("text"))
    metrics = (
        _safe_ratio(chars, chars[forest.root]),
        _safe_ratio(forest.below(forest.own.link_chars), chars),
        _safe_ratio(chars, forest.end - forest.index),
        n_runs,
    )
    division = forest.nearest(
        forest.is_kind("division", "section", "article", "main", "frame")
    )
    yield from (chars, _safe_ratio(forest.below(forest.own.marks), chars))
    yield from (
        metric[node]
        for node in (forest.index, forest.parent, division)
        for metric in metrics
    )


def _sibling_features(forest: DomForest) -> Iterable[np.ndarray]:
    """Yield features comparing each node with its siblings.

    A text run that accounts for all of its parent's text uses the parent's features.
    """
    chars = forest.below(forest.own.chars)
    node = np.where(
        forest.is_kind("text") & (chars == chars[forest.parent]),
        forest.parent,
        forest.index,
    )
    count = forest.over_siblings(np.ones(len(chars)))[node]
    parent = forest.parent[node]
    yield from (
        count,
        _safe_ratio(chars[node], chars[parent]),
        _safe_ratio(chars[parent], count),
    )
    yield _safe_ratio(forest.over_siblings(forest.is_kind("paragraph"))[node], count)
    yield _safe_ratio(node - parent - 1, forest.end[parent] - parent)


def _position_features(forest: DomForest) -> Iterable[np.ndarray]:
    """Yield position features relative to the element with the most prose and to its preceding headline."""
    in_boilerplate = forest.above(forest.firm_boilerplate()) > 0
    prose = (forest.own.chars - forest.own.link_chars) * np.where(
        in_boilerplate, 1, 1000
    )
    container = forest.nearest(
        ~forest.is_kind("text", "inline", "paragraph", "headline", "heading", "quote")
    )
    scores = np.bincount(container, prose, len(prose))
    scores += (
        np.bincount(forest.parent, scores * (forest.index != forest.root), len(prose))
        / 2
    )
    densest = forest.best_of_page(scores)
    is_headline_candidate = (
        forest.is_kind("headline")
        & ~in_boilerplate
        & (forest.index < forest.end[densest])
    )
    headline = forest.best_of_page(is_headline_candidate * forest.index)
    headline = np.where(is_headline_candidate[headline], headline, densest)

    subtree_prose = forest.below(prose)
    yield from (
        _safe_ratio(subtree_prose, subtree_prose[forest.root]),
        _safe_ratio(scores[container], scores[densest]),
    )
    yield from (forest.end <= headline, forest.index >= forest.end[densest])
    contains = [
        (forest.index <= landmark) & (landmark < forest.end)
        for landmark in (densest, headline)
    ]
    for ancestors, landmark in (
        (contains[0], densest),
        (contains[1], headline),
        (contains[0] & contains[1], densest),
    ):
        common_depth = forest.above(ancestors)
        yield from (
            ancestors,
            (common_depth[landmark] - common_depth) * ~ancestors,
            forest.above(~ancestors),
        )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _resolve_pointers(pointers: np.ndarray) -> np.ndarray:
    """Resolve each pointer chain to its final index using pointer jumping."""
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return pointers
