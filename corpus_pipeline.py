"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the auxiliary tables
``labels`` and ``benchmark``. All but the last preserve the columns of ``docs``. Null and empty texts
pass through the filters unchanged and add nothing to the mixture. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.llm.decontamination import drop_contaminated
from tallycast.llm.execution import materialize_and_clean_shuffles
from tallycast.llm.importance import ImportanceResampler
from tallycast.llm.jaccard import JaccardJoin
from tallycast.llm.queries import (
    read_table,
    plan_default_mixture,
    toxic_documents,
    trusted_documents,
)
from tallycast.llm.repeats import RepeatFinder


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Importance-resample towards trusted documents and away from toxic ones. Keep all rows if there are no labels."""
    return ImportanceResampler().resample(
        docs, trusted_documents(spark, sf_dir), toxic_documents(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the document with the smallest id in each near-duplicate group."""
    return JaccardJoin().keep_one_per_group(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes, and drop documents that become empty as a result."""
    return RepeatFinder().remove_repeats(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the default mixture and return its text segments by shard and block."""
    return plan_default_mixture(docs).texts(docs)


STAGES = [
    ("quality_classifier", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir), name)
    return docs
