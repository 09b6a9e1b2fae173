from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from tallycast.llm.mixing import MixturePlanner, build_cyclic_weights
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, collect_sorted_tuples

WEIGHTS = {"B": 3, "a": 1, "b": 2, "é": 3, None: 1}
N_DOCS = {"B": 4, "a": 150, "b": 40, "é": 60, None: 30}
ROWS = [
    (
        1000 * source_index + index,
        source,
        generate_text(random.Random(index).randint(1, 90), 1000 * source_index + index),
    )
    for source_index, (source, count) in enumerate(N_DOCS.items())
    for index in range(count)
]
ROWS += [(None, "b", text) for text in EDGE_CASE_TEXTS] + [
    ROWS[0],
    (7, "a", generate_text(3000, 7)),
]
SIZES = {
    source: sum(
        len((text or "").encode().split())
        for _, doc_source, text in ROWS
        if doc_source == source
    )
    for source in WEIGHTS
}
MIXER = MixturePlanner(blocks_per_shard=100)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        ROWS, "doc_id bigint, source string, text string"
    ).selectExpr("*", "1 size", "2 key")


@pytest.fixture(scope="module")
def mix(docs):
    return MIXER.plan(docs, build_cyclic_weights(docs, (3, 1, 2)))


def expected_redistributed_targets() -> dict[str | None, float]:
    capped: dict[str | None, float] = {}
    while True:
        uncapped = {
            source: weight for source, weight in WEIGHTS.items() if source not in capped
        }
        scale = (1.5 * sum(SIZES.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 2 * SIZES[source]
            for source, weight in uncapped.items()
            if weight * scale > 2 * SIZES[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_sources_meet_targets_without_oversampling_documents(mix):
    usage = mix.usage().collect()
    assert len(usage) == len(ROWS)
    for source, target in expected_redistributed_targets().items():
        rows = [row for row in usage if row.source == source]
        assert (rows[0].source_size, rows[0].target) == (
            SIZES[source],
            pytest.approx(target),
        )
        assert sum(row.taken for row in rows) == pytest.approx(target, rel=0.005)
        full_epochs = target // SIZES[source]
        assert all(
            full_epochs * row.size <= row.taken <= min(full_epochs + 1, 2) * row.size
            for row in rows
        )


@pytest.mark.parametrize("budget", [1.5, 1.99, 5])
def test_targets_are_proportional_to_weights_up_to_cap_for_many_sources(spark, budget):
    corpus = spark.range(1000).selectExpr(
        "id doc_id", "string(id) source", "repeat('word ', int(id % 97)) text"
    )
    sources = (
        MixturePlanner(budget)
        .plan(corpus, corpus.selectExpr("source", "0.1 + doc_id % 7 weight"))
        .sources.collect()
    )
    scale = max(row.target / row.weight for row in sources)
    assert all(
        row.target == pytest.approx(min(row.weight * scale, 2 * row.source_size))
        for row in sources
    )
    assert sum(row.target for row in sources) == pytest.approx(
        min(budget, 2) * sum(row.source_size for row in sources)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "a", "")]])
def test_corpus_without_words_has_zero_targets(spark, rows):
    empty_docs = spark.createDataFrame(
        rows, "doc_id bigint, source string, text string"
    )
    usage = MIXER.plan(empty_docs, build_cyclic_weights(empty_docs, (3, 1, 2))).usage()
    assert usage.select("target", "taken").collect() == [(0, 0)] * len(rows)


def test_quotas_match_sequential_sainte_lague_apportionment(mix):
    allocated, quotas = Counter(), Counter()
    for slot in range(round(1.5 * sum(SIZES.values()) / mix.block_tokens)):
        eligible = [
            source
            for source, size in SIZES.items()
            if allocated[source] < 2 * -(-size // mix.block_tokens)
        ]
        selected = max(
            eligible,
            key=lambda source: Fraction(WEIGHTS[source], 2 * allocated[source] + 1),
        )
        allocated[selected] += 1
        quotas[slot // MIXER.blocks_per_shard, selected] += 1
    assert {
        (shard, source): count for shard, source, count in mix.quotas().collect()
    } == quotas


def test_texts_match_plan_and_are_packed_into_full_blocks(mix, docs):
    chunks = mix.texts(docs).orderBy("slot", "slot_offset").collect()
    tokens_per_slot = Counter()
    words_by_doc = {
        doc_id: text.split() for doc_id, _, text in ROWS if doc_id is not None
    }
    for chunk in chunks:
        assert chunk.slot_offset == tokens_per_slot[chunk.slot]
        tokens_per_slot[chunk.slot] += chunk.n_tokens
        if chunk.doc_id is not None:
            assert (
                chunk.text.split()
                == words_by_doc[chunk.doc_id][chunk.first_token :][: chunk.n_tokens]
            )
    assert tokens_per_slot.total() == mix.usage().groupBy().sum("taken").first()[0]
    assert sum(
        size != mix.block_tokens for size in tokens_per_slot.values()
    ) <= 2 * len(WEIGHTS)


def test_plan_is_deterministic_given_rows_and_seed(spark, mix, docs):
    weights = spark.createDataFrame(list(WEIGHTS.items()), "source string, weight int")
    assert collect_sorted_tuples(
        MIXER.plan(docs.repartition(7), weights).usage()
    ) == collect_sorted_tuples(mix.usage())
    other_plan = MixturePlanner(budget=0.2, seed=1).plan(
        docs, weights.filter("source = 'a'")
    )
    assert collect_sorted_tuples(other_plan.layout) != collect_sorted_tuples(mix.layout)
    assert collect_sorted_tuples(other_plan.quotas().select("source").distinct()) == [
        ("a",)
    ]
