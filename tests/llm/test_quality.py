from __future__ import annotations

import base64
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallycast.llm.importance import ImportanceResampler
from tallycast.llm.quality_rules import QualityRules
from tallycast.llm.queries import read_table, toxic_documents, trusted_documents
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)


def reference_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_base_metrics_match_reference_implementation(spark, sample_folder):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \na\r\n<#>",
        "a b c d e",
        "a b c d e",
        "go " * 6,
        generate_text(60_000, 0, 20),
    ]
    texts += [
        row.text for row in read_table(spark, sample_folder, "documents").collect()
    ]
    rows = [*enumerate(texts), (None, "x"), (None, "x")]
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    actual_df = QualityRules().assess(make_documents_df(spark, rows)).select(*columns)
    assert collect_sorted_tuples(actual_df) == sort_rows(
        (doc_id, *reference_metrics(text or "")) for doc_id, text in rows
    )


def test_compression_bounds_reject_texts_that_pass_word_rules(spark):
    # Synthetic incompressible noise and repetitive filler.
    noise = base64.encodebytes(random.Random(0).randbytes(3000)).decode()
    filler = " ".join(f"item-number-{number:08d}" for number in range(300))
    valid_texts = [
        generate_text(length, length, 10**5) for length in (12, 100, 2000, 40_000)
    ]
    expected_reasons = {
        **dict.fromkeys(valid_texts),
        None: "too_short",
        generate_text(30, 1) * 3: "repeated_words",
        filler: "repetitive",
        noise: "incompressible",
        f"{generate_text(900, 2, 10**5)} {noise} {filler[:3000]}": "odd_chunks",
    }
    docs_df = make_documents_df(spark, enumerate(expected_reasons))
    assert collect_sorted_tuples(
        QualityRules().assess(docs_df).select("doc_id", "reason")
    ) == list(enumerate(expected_reasons.values()))
    assert collect_sorted_tuples(QualityRules().keep_good(docs_df)) == [
        (*row, *CONFLICTING_COLUMNS) for row in enumerate(valid_texts)
    ]


def test_resampling_agrees_with_held_out_labels(spark, sample_folder):
    folder = sample_folder.replace("sf0.001", "sf0.01")
    targets_df = trusted_documents(spark, folder).where("doc_id % 2 = 0")
    holdout_df = read_table(spark, folder, "labels").where("doc_id % 2 = 1")
    scored_df = (
        ImportanceResampler()
        .score(read_table(spark, folder, "documents"), targets_df)
        .join(holdout_df, "doc_id")
    )
    retention_rates = dict(
        scored_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] > 0.97
    assert retention_rates[0] < 0.1


def test_resampling_excludes_held_out_toxic_documents(spark, sample_folder):
    folder = sample_folder.replace("sf0.001", "sf0.1")
    training_dfs = (
        load_docs(spark, folder).where("doc_id % 4 > 0")
        for load_docs in (trusted_documents, toxic_documents)
    )
    holdout_df = read_table(spark, folder, "labels").where(
        "doc_id % 4 = 0 AND quality = 1"
    )
    scored_df = (
        ImportanceResampler()
        .score(read_table(spark, folder, "documents"), *training_dfs)
        .join(holdout_df, "doc_id")
    )
    retention_rates = dict(
        scored_df.selectExpr("toxic", "int(kept) AS kept")
        .groupBy("toxic")
        .avg("kept")
        .collect()
    )
    assert retention_rates[0] > 0.99
    assert retention_rates[1] < 0.15


def test_learns_toxic_words_from_distinct_texts_and_retains_edge_case_rows(spark):
    # 'zork' is a placeholder for a toxic word.
    clean_rows = [
        *enumerate(generate_text(100, seed) for seed in range(200)),
        (900, None),
        (901, ""),
        (None, generate_text(20_000, 902)),
    ]
    toxic_rows = [
        (seed, f"zork {generate_text(100, seed)} zork") for seed in range(200, 240)
    ]
    duplicate_rows = [(doc_id, toxic_rows[0][1]) for doc_id in range(1000, 1100)]
    docs_df = make_documents_df(spark, clean_rows + toxic_rows + duplicate_rows)
    negatives_df = docs_df.where(
        "doc_id BETWEEN 200 AND 229 OR doc_id >= 900 OR doc_id IS NULL"
    )
    sampled_df = ImportanceResampler().resample(
        docs_df, docs_df.where("doc_id < 150"), negatives_df
    )
    assert collect_sorted_tuples(sampled_df) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    )


def test_sampling_is_proportional_to_importance_weights(spark):
    docs_df = make_documents_df(spark, enumerate(["good", "bad"] * 10_000))
    targets_df = docs_df.where("doc_id % 2 = 0 OR doc_id % 6 = 1")
    scored_pdf = ImportanceResampler(k=800).score(docs_df, targets_df).toPandas()
    is_good = scored_pdf["doc_id"] % 2 == 0
    assert np.exp(
        scored_pdf["log_weight"][is_good].mean()
        - scored_pdf["log_weight"][~is_good].mean()
    ) == pytest.approx(3, rel=0.01)
    assert scored_pdf["kept"].sum() == 800
    assert is_good[scored_pdf["kept"]].mean() == pytest.approx(0.75, abs=0.05)


def test_sampling_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(50_000, 0), "### $$$ " * 99]),
        (None, "one"),
        (3, "one"),
    ]
    docs_df = make_documents_df(spark, rows)
    targets_df = make_documents_df(spark, [(9, ""), (None, "")])
    sampler = ImportanceResampler(k=6)
    sampled_df = sampler.resample(docs_df.repartition(3), targets_df)
    assert sampled_df.columns == docs_df.columns
    assert collect_sorted_tuples(sampled_df.select("doc_id")) == collect_sorted_tuples(
        sampler.score(docs_df, targets_df).where("kept").select("doc_id")
    )
    assert collect_sorted_tuples(
        ImportanceResampler().resample(docs_df, targets_df.limit(0))
    ) == collect_sorted_tuples(docs_df)
