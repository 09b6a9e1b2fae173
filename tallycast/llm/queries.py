"""Predefined queries that run the text operators on a folder of tables, each taking ``(spark, folder)``."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tallycast.llm.decontamination import PositionalIndex
from tallycast.llm.extraction import MainTextExtractor
from tallycast.llm.importance import ImportanceResampler
from tallycast.llm.jaccard import JaccardJoin
from tallycast.llm.license_templates import BASE_PHRASES
from tallycast.llm.licenses import LicenseScanner
from tallycast.llm.mixing import MixturePlan, MixturePlanner, build_cyclic_weights
from tallycast.llm.quality_rules import QualityRules
from tallycast.llm.repeats import RepeatFinder
from tallycast.llm.token_counts import count_tokens, resolve_tokenizer_path

TOKENIZER = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB SQL for a query, covering the columns that can be expressed in SQL."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels of documents that are rated high quality and not flagged as toxic."""
    return read_table(spark, folder, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels of documents that are flagged as toxic and not rated low quality."""
    return read_table(spark, folder, "labels").filter(
        "toxic = 1 AND quality IS DISTINCT FROM 0"
    )


def plan_default_mixture(docs: DataFrame) -> MixturePlan:
    """Plan a mixture of 1.5x the corpus size, cycling source weights 3, 1, 2 and using each text at most twice."""
    return MixturePlanner().plan(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.75."""
    return JaccardJoin().run(read_table(spark, folder, "documents")).groups()


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return MainTextExtractor.fit_without_labels(pages).extract(pages)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 200 bytes, and hash the remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    n_bytes = coalesce(octet_length("row.text"), lit(0)).cast("bigint")
    n_removed = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    split_docs = RepeatFinder().run(docs).cut_from(docs)
    return split_docs.select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        _sha256(array_join("kept", "")).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    index = PositionalIndex.build(read_table(spark, folder, "documents"))
    return index.overlap(index.search(read_table(spark, folder, "benchmark"))).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, compression metrics and whether it passes the quality rules."""
    leading_cols = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    results = QualityRules().assess(read_table(spark, folder, "documents"))
    return results.select(*leading_cols, "reason", "ratio", "n_chunks", "n_odd_chunks")


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight against the trusted set, predicted toxicity and sampling decision."""
    docs = read_table(spark, folder, "documents")
    return ImportanceResampler().score(
        docs, trusted_documents(spark, folder), toxic_documents(spark, folder)
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    return count_tokens(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(TOKENIZER)
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match positions for three common licenses, all its labels and best match coverage."""
    base_names = [template.name for template in BASE_PHRASES]
    scanned = LicenseScanner().scan(read_table(spark, folder, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(base_names))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").cast("bigint").alias("first_word"),
        array_max("base.start").cast("bigint").alias("last_word"),
        _join_distinct_labels("base.label").alias("base_labels"),
        _join_distinct_labels("matches.label").alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )


def mix_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count the default mixture takes from each document, with its source's size and target."""
    usage = plan_default_mixture(read_table(spark, folder, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def _sha256(text: Column) -> Column:
    return sha2(text.cast("binary"), 256)


def _join_distinct_labels(labels_col: str) -> Column:
    return array_join(sort_array(array_distinct(labels_col)), ",")
