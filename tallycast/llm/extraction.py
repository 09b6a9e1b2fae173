"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes.

Each node is scored on its subtree density, attribute tokens, depth, siblings and position. Decoding
then selects the highest-scoring set of nodes that includes every selected node's parent, so dropping
a sidebar also drops its paragraphs. Pages are parsed, scored and decoded in one pass, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length, lit, octet_length, xxhash64

from tallycast.llm.execution import repartition_if_small, materialize_and_clean_shuffles
from tallycast.llm.kernels.layouts import make_layouts
from tallycast.llm.kernels.main_text import (
    RegressionTree,
    extract_article_blocks,
    extract_batch,
    labelled_nodes,
)
from tallycast.storage.scratch import scratch_path

_LAYOUTS_PER_TASK = 250
_BOOSTING_PARAMS = {
    "stepSize": 0.4,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.4",
}


@dataclass(frozen=True)
class MainTextExtractor:
    """A fitted main text extractor. Its trees are plain Python values, so it can be pickled and reused."""

    trees: tuple[RegressionTree, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        n_trees: int = 16,
        max_depth: int = 7,
        n_partitions: int = 4,
        seed: int = 0,
    ) -> MainTextExtractor:
        """Train on ``examples``: each page's ``html`` and the ``main_blocks`` that ``extract`` should concatenate."""
        nodes = examples.select("html", "main_blocks").mapInArrow(
            labelled_nodes, "features array<float>, label double"
        )
        # The trainer samples rows to choose split thresholds, so reproducibility requires a deterministic row order.
        row_hash = xxhash64("features", "label")
        sorted_nodes = materialize_and_clean_shuffles(
            nodes.repartition(n_partitions, row_hash).sortWithinPartitions(row_hash),
            "nodes",
        )
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, seed=seed, **_BOOSTING_PARAMS
        )
        model = classifier.fit(
            sorted_nodes.select(array_to_vector("features").alias("features"), "label")
        )
        return cls(_extract_trees(examples.sparkSession, model))

    @classmethod
    def fit_without_labels(
        cls, pages: DataFrame, max_pages: int = 200, n_layouts: int = 1000
    ) -> MainTextExtractor:
        """Train on synthetic layouts and up to ``max_pages`` pages weakly labelled by their ``article`` element."""
        return cls.fit(
            build_weakly_labelled_examples(pages, max_pages).unionByName(
                generate_synthetic_examples(pages.sparkSession, n_layouts)
            )
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Replace ``html`` with the main ``text`` and its ``n_chars``, overwriting any columns with those names.

        Character references are decoded, whitespace within a block is collapsed, and blocks are
        joined by a single space. Null or empty pages, and pages with no main text, give an empty string.
        Each row is processed independently and in full, regardless of size, nesting depth or malformed HTML.
        """
        trees = self.trees

        @arrow_udf("string")
        def extract_main_text(html: pa.Array) -> pa.Array:
            return extract_batch(html, trees)

        texts = (
            repartition_if_small(pages)
            .withColumn("text", extract_main_text("html"))
            .drop("html")
        )
        return texts.withColumn("n_chars", length("text").cast("bigint"))


def build_weakly_labelled_examples(
    pages: DataFrame, max_pages: int, max_page_bytes: int = 200_000
) -> DataFrame:
    """Build examples from a deterministic sample of pages whose main text is in a single ``article`` element."""

    @arrow_udf("array<string>")
    def extract_blocks(html: pa.Array) -> pa.Array:
        return extract_article_blocks(html)

    article_pages = pages.filter(
        col("html").contains("<article") & (octet_length("html") <= max_page_bytes)
    )
    hashed = article_pages.select("html", xxhash64("html").alias("draw"))
    # Rank only the hashes, since the top-k merges every task's top rows in a single partition.
    max_hash = (
        hashed.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = hashed.filter(col("draw") <= lit(max_hash)).select("html").distinct()
    return sample.withColumn("main_blocks", extract_blocks("html")).dropna()


def generate_synthetic_examples(
    spark: SparkSession, count: int, first_seed: int = 0
) -> DataFrame:
    """Generate examples in varied layouts: with semantic tags, descriptive names, neither, or misleading ones."""
    seeds = spark.range(
        first_seed, first_seed + count, numPartitions=1 + count // _LAYOUTS_PER_TASK
    )
    return seeds.mapInArrow(make_layouts, "html string, main_blocks array<string>")


def _extract_trees(
    spark: SparkSession, model: GBTClassificationModel
) -> tuple[RegressionTree, ...]:
    """Read the weighted trees from the saved model, so DOM nodes can be scored in the task that parses them."""
    path = scratch_path(spark, "trees")
    model.save(path)
    split_cols = (
        "nodeData.split.featureIndex",
        "get(nodeData.split.leftCategoriesOrThreshold, 0)",
    )
    columns = (
        "treeID",
        "nodeData.id",
        *split_cols,
        "nodeData.leftChild",
        "nodeData.rightChild",
        "nodeData.prediction",
    )
    nodes = sorted(spark.read.parquet(f"{path}/data").selectExpr(*columns).collect())
    trees = []
    for weight, (_, rows) in zip(
        model.treeWeights, groupby(nodes, lambda row: row.treeID), strict=True
    ):
        _, _, *structure, predictions = map(list, zip(*rows, strict=True))
        trees.append(
            RegressionTree(
                *structure, [weight * prediction for prediction in predictions]
            )
        )
    return tuple(trees)
