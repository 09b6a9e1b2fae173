from __future__ import annotations

import re

import pytest

from tallycast.llm.decontamination import PositionalIndex, drop_contaminated
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "ends with left",
    "right comes first",
    generate_text(9000, 0, 30),
]
ROWS = [
    *enumerate(TEXTS + [generate_text(60, seed, 8) for seed in range(90)]),
    (None, "One, two-WORDS!"),
    (3, "one"),
]
BENCHMARK_ITEMS = [
    (10, "One"),
    (9, "two words"),
    (9, "two words"),
    (None, "é\u00a0x"),
    (1, None),
    (2, "?!"),
    (3, "left right"),
]
BENCHMARK_ITEMS += [
    (20 + seed, generate_text(7, 100 + seed, 8)) for seed in range(8)
] + [(4, "lo lo lo lo lo"), (5, "unseen lo")]


def split_into_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_matches(text: str | None, window: int, slop: int) -> set[tuple]:
    """Return the item ID, start and end of each match, greedily matching each word at its earliest position."""
    matches, doc_words = set(), split_into_words(text)
    for item_id, item in (
        (item_id, split_into_words(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        for phrase in {
            tuple(item[offset : offset + window])
            for offset in range(max(len(item) - window, 0) + 1)
            if item
        }:
            for start in (
                pos for pos, word in enumerate(doc_words) if word == phrase[0]
            ):
                lookahead = enumerate(
                    doc_words[start : start + len(phrase) + slop], start + 1
                )
                ends = [
                    next((end for end, word in lookahead if word == term), None)
                    for term in phrase
                ]
                if ends[-1]:
                    matches.add((item_id and str(item_id), start, ends[-1]))
    return matches


@pytest.fixture(scope="module")
def index(spark) -> PositionalIndex:
    return PositionalIndex.build(make_documents_df(spark, ROWS), segment_bytes=1500)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("slop", [0, 2])
def test_search_and_overlap_match_brute_force(index, items, slop):
    matches = index.search(items, window=4, slop=slop)
    expected = [reference_matches(text, 4, slop) for _, text in ROWS]
    expected_rows = {
        (doc_id, *match)
        for (doc_id, _), doc_matches in zip(ROWS, expected, strict=True)
        for match in doc_matches
    }
    assert len(expected_rows) > 200
    assert (
        set(
            collect_sorted_tuples(
                matches.select("doc.doc_id", "item_id", "start", "end")
            )
        )
        == expected_rows
    )

    expected_overlap = []
    for (doc_id, text), doc_matches in zip(ROWS, expected, strict=True):
        covered = {pos for _, start, end in doc_matches for pos in range(start, end)}
        expected_overlap.append(
            (
                doc_id,
                len(split_into_words(text)),
                len(covered),
                sorted({item for item, _, _ in doc_matches if item}),
            )
        )
    assert collect_sorted_tuples(index.overlap(matches)) == sort_rows(expected_overlap)


def test_indexes_each_word_occurrence_once(index):
    n_postings, n_segments = index.rows.selectExpr(
        "sum(size(positions))", "count(DISTINCT segment)"
    ).first()
    assert n_postings == sum(len(split_into_words(text)) for _, text in ROWS)
    assert n_segments > 4


def test_drops_only_contaminated_rows(spark):
    leaked_text = "one two three four five six seven eight nine ten eleven"
    clean_rows = [(1, leaked_text.replace("two", "2")), (2, None), (None, "")]
    docs = make_documents_df(
        spark,
        [*clean_rows, (1, f"so: {leaked_text[4:].upper()}."), (None, leaked_text)],
    )
    decontaminated = drop_contaminated(
        docs, spark.createDataFrame([(0, leaked_text)], "item_id int, text string")
    )
    assert collect_sorted_tuples(decontaminated) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    )
