from __future__ import annotations

import duckdb
import pytest

import corpus_pipeline
from tallycast.llm import queries
from tallycast.llm.execution import materialize_and_clean_shuffles
from tests.llm.corpora import make_documents_df, apply_random_edits, generate_text
from tests.support import assert_same_rows

PASSAGE = generate_text(60, -1)
LEAK = generate_text(25, -2)
CLEAN_DOCS = {doc_id: generate_text(200, doc_id) for doc_id in range(10, 70)}
# Synthetic defects: two low-quality texts, exact and near duplicates, a repeated passage and benchmark contamination.
DEFECTIVE_DOCS = {
    100: " ### ".join(generate_text(200, 100).split()),
    101: "lo " * 300,
    102: CLEAN_DOCS[10],
    103: apply_random_edits(CLEAN_DOCS[11], 2, 0),
    104: f"{generate_text(150, 104)} a{PASSAGE}",
    105: f"{PASSAGE}b {generate_text(150, 105)}",
    106: f"{generate_text(150, 106)} {LEAK}",
}
EDGE_CASE_ROWS = [
    (200, None),
    (201, ""),
    (None, generate_text(200, 202)),
    (203, generate_text(30_000, 203)),
]


def write_tables(spark, folder, rows) -> str:
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "concat('s', doc_id % 3) AS source", "length(text) AS n_chars"
    )
    labels = [(doc_id, 1, None) for doc_id in list(CLEAN_DOCS)[::2]] + [
        (100, 0, 0),
        (11, None, None),
    ]
    docs_df.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, LEAK)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [])


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    folder = write_tables(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS.items(),
            *DEFECTIVE_DOCS.items(),
            *EDGE_CASE_ROWS,
            (12, CLEAN_DOCS[12]),
        ],
    )
    docs_df, expected = queries.read_table(
        spark, folder, "documents"
    ), CLEAN_DOCS | DEFECTIVE_DOCS | dict(EDGE_CASE_ROWS)
    deduplicated_texts = {
        doc_id: DEFECTIVE_DOCS[doc_id].replace(PASSAGE, "") for doc_id in (104, 105)
    }
    expected_changes = [
        ({100, 101}, {}),
        ({102, 103}, {}),
        (set(), deduplicated_texts),
        ({106}, {}),
    ]
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), (dropped_ids, updated_texts) in zip(
        filter_stages, expected_changes, strict=True
    ):
        input_df = docs_df
        docs_df = materialize_and_clean_shuffles(stage(spark, docs_df, folder), name)
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        } | updated_texts
        assert docs_df.dtypes == input_df.dtypes
        assert dict(docs_df.select("doc_id", "text").collect()) == expected, name
    mixed_pdf = mix_stage(spark, docs_df, folder).toPandas()
    n_words = sum(len(text.split()) for text in expected.values() if text)
    assert mixed_pdf["n_tokens"].sum() == pytest.approx(1.5 * n_words, rel=0.01)
    assert set(mixed_pdf["doc_id"].dropna()) <= expected.keys()


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.quality_verdicts,
        queries.document_token_counts,
        queries.license_labels,
        queries.mix_usage,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.benchmark_overlap]
)
def test_reports_match_reference_sql(spark, sample_folder, query):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{sample_folder}/{table}.parquet'"
        )
    expected = connection.sql(
        queries.get_reference_sql(query.__name__)
    ).to_arrow_table()
    assert_same_rows(query(spark, sample_folder), expected)
