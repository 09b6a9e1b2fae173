from __future__ import annotations

import random
import re

import pytest

from tallycast.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from tallycast.llm.licenses import LicenseScanner
from tallycast.llm.queries import license_labels
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    generate_text,
)


def reference_report(text: str | None) -> tuple:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    phrases = {
        template.label: template.text.encode().lower().split()
        for template in BASE_PHRASES
    }
    positions = range(len(words))
    matches = [
        (pos, label)
        for label, phrase in phrases.items()
        for pos in positions
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_every_occurrence_of_base_phrases(spark, tmp_path):
    fragments = [
        "MIT",
        "mit",
        "License,",
        "license",
        "Apache",
        "general",
        "PUBLIC",
        "licenseé",
        "MİT",
        "the\n",
        "-",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "mit license " * 500,
        f"{generate_text(50_000, 0)} General_Public_License",
    ]
    texts += [
        " ".join(random.Random(seed).choices(fragments, k=80)) for seed in range(60)
    ]
    rows = [
        *enumerate(texts),
        (None, "mit license"),
        (0, "an apache license"),
        (0, "an apache license"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = license_labels(spark, str(tmp_path)).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(
        (doc_id, *reference_report(text)) for doc_id, text in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.labels)
        for row in actual
    )


def test_matches_edited_notices_but_not_fragments(spark):
    notice = next(template.text for template in NOTICES if template.label == "bsd")
    n_words = len(notice.split())
    fragments = re.findall(r"(?:\S+ ){3}", notice)
    texts = [
        f"{generate_text(20, 0)} {notice} {generate_text(20, 1)}",
        notice.replace("binary forms", "binary or other such forms").replace(
            "the above ", ""
        ),
        apply_random_edits(notice, 4, 0),
        f"{notice} {notice}",
        " ".join(reversed(fragments)),
        f" {generate_text(30, 2)} ".join(fragments),
        notice[: len(notice) // 2],
    ]
    scanned = (
        LicenseScanner()
        .scan(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    exact, reworded, edited, repeated, *fragmented = (row.matches for row in scanned)
    assert [tuple(match) for match in exact] == [
        (20, 20 + n_words, "bsd-notice", "bsd", 1.0)
    ]
    assert [(match.start, match.end, match.coverage) for match in reworded] == [
        (0, n_words + 1, 1 - 2 / n_words)
    ]
    assert [0.7 <= match.coverage < 1 for match in edited] == [True]
    assert [match.start for match in repeated] == [0, n_words]
    assert fragmented == [[], [], []]


def test_rejects_templates_without_words():
    with pytest.raises(ValueError, match="needs words"):
        LicenseScanner([LicenseTemplate("empty", "none", "?")])
