from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallycast.llm.kernels.suffix_array import scan_groups
from tallycast.llm.queries import read_table, repeated_bytes
from tallycast.llm.repeats import RepeatFinder
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)


def repeated_byte_masks(texts: list[bytes], width: int) -> list[np.ndarray]:
    counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks, strict=True):
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                mask[start : start + width] = True
    return masks


def mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    return list(
        map(
            tuple,
            np.flatnonzero(np.diff(mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist(),
        )
    )


def maximal_repeats(texts: list[bytes], width: int) -> set[tuple[int, frozenset]]:
    """Find maximal repeats by brute force, treating each text's boundaries as unique sentinels."""
    occurrences = defaultdict(list)
    for index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + width, len(text) + 1):
                context = text[start - 1 : start] if start else index, text[
                    end : end + 1
                ] or index
                occurrences[text[start:end]].append(((index, start), *context))
    candidates = (
        (len(substring), *map(frozenset, zip(*matches, strict=True)))
        for substring, matches in occurrences.items()
    )
    return {
        (length, starts)
        for length, starts, left_contexts, right_contexts in candidates
        if len(left_contexts) > 1 and len(right_contexts) > 1
    }


@pytest.mark.parametrize("width", [1, 3, 9])
def test_interval_scan_matches_brute_force_maximal_repeats(width):
    rng = random.Random(width)
    for _ in range(150):
        fragments = [b"a", b"b", b"ab", b"aaaaaaaaa", b"\x00\xff"][: rng.randint(1, 5)]
        texts = [
            b"".join(rng.choices(fragments, k=rng.randint(width, 14)))
            for _ in range(rng.randint(1, 4))
        ]
        rows = [
            {"doc": index, "start": 0, "bytes": text, "group": 0, "part": None}
            for index, text in enumerate(texts)
        ]
        scan_results = scan_groups(pa.Table.from_pylist(rows), width, 1000).to_pylist()
        suffixes = {
            suffix["rank"]: (row["doc"], suffix["start"])
            for row in scan_results
            for suffix in row["suffixes"]
        }
        actual = {
            (
                repeat["n_bytes"],
                frozenset(
                    suffixes[repeat["rank"] + offset]
                    for offset in range(repeat["n_occurrences"])
                ),
            )
            for row in scan_results
            for repeat in row["repeats"]
        }
        assert actual == maximal_repeats(texts, width)


@pytest.mark.parametrize(
    "finder",
    [RepeatFinder(), RepeatFinder(40, shard_bytes=50_000, array_bytes=16_000)],
    ids=["default", "crowded"],
)
def test_spans_cover_exactly_the_repeated_windows(spark, finder):
    width = finder.min_bytes
    shared_passage = generate_text(50, 1)
    base_text = generate_text(150, 2)
    boundary_text = random.Random(0).randbytes(300).hex()
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * width,
        "q" * (width + 1),
        "ab" * 9000,
        generate_text(30_000, 3) + base_text,
    ]
    texts += [
        f"{generate_text(9, seed)} {shared_passage} {generate_text(9, -seed)}"
        for seed in range(10, 160)
    ]
    texts += [apply_random_edits(base_text, 3, seed) for seed in range(40)]
    texts += [
        f"<{boundary_text[:width]}>",
        f"[{boundary_text[:width]}]",
        f"<{boundary_text[-width + 1 :]}>",
        f"[{boundary_text[-width + 1 :]}]",
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(60, 4)),
        (None, base_text),
        (0, generate_text(60, 5)),
        *[(900, generate_text(60, 6))] * 2,
    ]
    masks = repeated_byte_masks([(text or "").encode() for _, text in rows], width)

    docs_df = make_documents_df(spark, rows)
    span_rows = (
        finder.run(docs_df)
        .cut_from(docs_df)
        .select("row.doc_id", "row.text", "spans")
        .collect()
    )
    actual = sort_rows(
        (doc_id, text, list(map(tuple, spans))) for doc_id, text, spans in span_rows
    )
    assert actual == sort_rows(
        (*row, mask_to_spans(mask)) for row, mask in zip(rows, masks, strict=True)
    )


def test_repeat_group_lists_all_occurrences(spark):
    passage = generate_text(80, 0)
    rows = [
        (1, f"a{passage}b"),
        (2, f"cc{passage}d"),
        (3, f"{passage}e{passage}"),
        (4, generate_text(80, 1)),
    ]
    occurrences = (
        RepeatFinder().run(make_documents_df(spark, rows)).occurrences().collect()
    )
    n_bytes = len(passage.encode())
    assert len({row.repeat_id for row in occurrences}) == 1
    assert sorted(row[1:] for row in occurrences) == [
        (n_bytes, 1, 1),
        (n_bytes, 2, 2),
        (n_bytes, 3, 0),
        (n_bytes, 3, n_bytes + 1),
    ]


def test_remove_repeats_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text(80, 0)
    unchanged_rows = [(4, None), (5, ""), (6, f"\ufffd{generate_text(80, 1)}")]
    docs_df = make_documents_df(
        spark,
        [(1, f"é{passage}é!"), (2, f"x©{passage}è?"), (3, passage), *unchanged_rows],
    )
    cleaned_df = RepeatFinder().remove_repeats(docs_df.selectExpr("*", "-1 AS n_chars"))
    expected = [
        (1, "!", *CONFLICTING_COLUMNS, 1),
        (2, "x?", *CONFLICTING_COLUMNS, 2),
        *((*row, *CONFLICTING_COLUMNS, -1) for row in unchanged_rows),
    ]
    assert collect_sorted_tuples(cleaned_df) == expected


def test_repeated_bytes_report_matches_brute_force(spark, sample_folder):
    doc_ids, texts = zip(
        *read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect(),
        strict=True,
    )
    texts, expected = [text.encode() for text in texts], []
    for doc_id, text, mask in zip(
        doc_ids, texts, repeated_byte_masks(texts, 200), strict=True
    ):
        digest = hashlib.sha256(np.frombuffer(text, np.uint8)[~mask]).hexdigest()
        expected.append(
            (doc_id, len(text), int(mask.sum()), len(mask_to_spans(mask)), digest)
        )
    assert collect_sorted_tuples(repeated_bytes(spark, sample_folder)) == sort_rows(
        expected
    )
