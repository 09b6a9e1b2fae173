from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallycast.llm.jaccard import JaccardJoin
from tallycast.llm.kernels.count_tree import CountRTree
from tallycast.llm.kernels.shingles import build_shingle_sets
from tests.brute_force import label_connected_components
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def jaccard_similarity(left: set, right: set) -> float:
    return len(left & right) / max(len(left | right), 1)


def make_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate exact duplicates, chain and star clusters near the threshold, and short texts with a shared prefix."""
    rng = random.Random(seed)
    shared_prefix = generate_text(16, seed + 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(30, seed + 2)] * 40,
        generate_text(20_000, seed),
        apply_random_edits(generate_text(20_000, seed), 300, seed),
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng.randrange(5), index)}"
        for index in range(50)
    ]
    for length in (12, 40, 90):
        variants = [generate_text(length, seed + length)]
        for index in range(60):
            variants.append(
                apply_random_edits(
                    rng.choice(variants[: 1 + index // 3]),
                    rng.randint(1, 3),
                    rng.random(),
                )
            )
        texts += variants
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(shard_bytes=40_000, tree_bytes=40_000),
        JaccardJoin(2, 0.6, tree_bytes=60_000),
    ],
    ids=["default", "crowded", "bigrams"],
)
def test_groups_match_all_pairs_comparison(spark, join):
    texts = make_near_duplicate_texts(seed=join.tree_bytes)
    sets = [shingles(text, join.width) for text in texts]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if jaccard_similarity(sets[a], sets[b]) >= join.threshold
    ]
    labels = label_connected_components(range(len(sets)), pairs)

    result = join.run(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_tuples(result.groups()) == sort_rows(
        (index, len(sets[index]), label) for index, label in labels.items()
    )
    assert all(
        score == jaccard_similarity(sets[a], sets[b]) >= join.threshold
        for a, b, score in collect_sorted_tuples(result.links)
    )


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    rows = [
        (5, "a b c d e f g"),
        (3, "A B C D E F G H"),
        (7, "q b c d e f g"),
        (9, None),
        (8, None),
    ]
    rows += [(1, "twice"), (1, "twice"), (None, "no id"), (None, "no id")]
    deduplicated = JaccardJoin().keep_one_per_group(make_documents_df(spark, rows))
    assert collect_sorted_tuples(deduplicated) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in rows[1:5] + rows[6:]
    )


def test_link_count_is_linear_in_number_of_duplicates(spark):
    result = JaccardJoin(tree_bytes=400_000).run(
        make_documents_df(spark, enumerate([generate_text(30, 0)] * 1500))
    )
    assert result.links.count() < 3000
    assert collect_sorted_tuples(result.groups().select("component_id").distinct()) == [
        (0,)
    ]


def test_shingle_set_sizes_for_edge_case_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        "ab " * 50,
        "x" * 8 + " " + "x" * 9,
        "a\x00 a a\x00\x00 a a a a a",
    ]
    for width in (1, 5):
        sizes = np.bincount(
            build_shingle_sets(pa.array(texts), width).rows, minlength=len(texts)
        )
        assert sizes.tolist() == [len(shingles(text, width)) for text in texts]


def test_tree_prunes_unrelated_sets_and_keeps_similar_sets():
    rng = np.random.default_rng(0)
    sets = list(rng.integers(0, 1 << 63, (300, 100), np.uint64))
    sets += [
        np.concatenate([tokens[:86], rng.integers(0, 1 << 63, 14, np.uint64)])
        for tokens in sets[:50]
    ]
    tree = CountRTree(sets, np.full(len(sets), 1000))
    candidate_pairs = {
        tuple(sorted(tree.order[[point, candidate]]))
        for point in range(len(sets))
        for candidate in tree.candidates(point, Fraction(3, 4), np.arange(len(sets)))
    }
    assert len(tree.levels) == 3
    assert candidate_pairs == {(index, index + 300) for index in range(50)}


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0)
