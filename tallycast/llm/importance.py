"""Select documents that resemble a trusted target set, using importance resampling.

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted: one to target text and one
to the whole raw corpus. A document's weight is the ratio of its probabilities. Adding Gumbel noise
to the log weights and taking the top k samples without replacement in proportion to the weights.
See Xie, Santurkar, Ma and Liang (2023), "Data Selection for Language Models via Importance Resampling".

A few abusive words barely affect that ratio, so an optional third model can be fitted to examples of
unwanted text. Documents that are far more likely under it than under the target model are excluded.

Texts are never shuffled: tasks emit only bucket counts and, later, one sample key per document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    exp,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    xxhash64,
)

from tallycast.llm.columns import uniform
from tallycast.llm.execution import repartition_if_small, materialize_and_clean_shuffles
from tallycast.llm.kernels.ngrams import count_features, count_words, sum_weights
from tallycast.operators.ranking import with_row_number

# A word is discriminative if it is at least _MIN_EXCESS times as frequent in unwanted texts as in target texts,
# and its log-likelihood ratio against equal rates reaches _MIN_EVIDENCE (about 1 word in 30,000 does by chance).
_MIN_EXCESS = 4
_MIN_EVIDENCE = 8


class LogRatios(NamedTuple):
    """Log probability ratios per hash bucket: target to raw for ``features``, unwanted to target for ``words``."""

    features: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class ImportanceResampler:
    """Samples ``k`` documents in proportion to their importance weights.

    By default, ``k`` is the number of documents whose target-to-raw perplexity ratio is at most
    ``max_perplexity_ratio``. The full text is scored, but its weight is normalized to at most
    ``example_features`` features so that length does not outweigh content.

    The target model is fitted to at most ``max_targets`` documents, using a seeded sample if more are
    given; the raw model always uses all documents. ``prior_count`` smooths the ratio of rare buckets
    towards 1. Null and empty texts have weight 1. Without target text, every document has weight 1, so
    by default all are selected. The noise is determined by the seed, id and text, so reruns are
    reproducible and duplicate rows are selected together, even if that exceeds ``k``.

    The unwanted text model is also fitted to at most ``max_targets`` documents. A text whose words are
    over ``max_unwanted_ratio`` times as likely under it as under the target model is never selected.
    This filter requires both target and unwanted examples, and never flags null or empty texts.
    """

    k: int | None = None
    seed: int = 0
    n_buckets: int = 1 << 16
    prior_count: float = 10.0
    max_targets: int = 200_000
    max_perplexity_ratio: float = 1.25
    example_features: int = 256
    n_word_buckets: int = 1 << 20
    max_unwanted_ratio: float = 50.0

    def fit(
        self, docs: DataFrame, targets: DataFrame, unwanted: DataFrame | None = None
    ) -> LogRatios:
        """Fit the models. ``targets`` and ``unwanted`` identify the target and unwanted ``docs`` by doc_id."""
        texts = docs.select("doc_id", "text")
        target_ids = self._sample(
            targets.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        word_log_ratios = (
            np.zeros(1)
            if unwanted is None
            else self._fit_words(texts, target_ids, unwanted)
        )
        return LogRatios(self._fit_features(texts, target_ids), word_log_ratios)

    def score(
        self, docs: DataFrame, targets: DataFrame, unwanted: DataFrame | None = None
    ) -> DataFrame:
        """Score each row of ``docs``.

        Returns doc_id, log_ratio (mean per feature), log_weight, sample_key (log_weight plus noise), unwanted and kept.
        """
        scores = self._keys(docs, self.fit(docs, targets, unwanted))
        return scores.withColumn("kept", self._is_drawn(scores))

    def resample(
        self, docs: DataFrame, targets: DataFrame, unwanted: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows that ``score`` keeps, with all columns. Rescoring texts is cheaper than joining them."""
        log_ratios = self.fit(docs, targets, unwanted)
        return (
            self._weigh(docs, log_ratios)
            .filter(self._is_drawn(self._keys(docs, log_ratios)))
            .select("row.*")
        )

    def _sample(self, candidates: DataFrame) -> DataFrame:
        ids = candidates.select("doc_id").distinct()
        return materialize_and_clean_shuffles(
            ids.orderBy(uniform(self.seed, "doc_id"), "doc_id").limit(self.max_targets),
            "examples",
        )

    def _fit_features(self, texts: DataFrame, target_ids: DataFrame) -> np.ndarray:
        target_flags = broadcast(target_ids.withColumn("is_target", lit(True)))
        labelled = (
            repartition_if_small(texts)
            .join(target_flags, "doc_id", "left")
            .fillna({"is_target": False})
        )
        count_partition = partial(count_features, n_buckets=self.n_buckets)
        partial_counts = labelled.mapInArrow(
            count_partition, "bucket bigint, raw bigint, target bigint"
        )
        totals = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("raw"), F.sum("target"))
            .toArrow()
        )
        buckets, raw_counts, target_counts = (
            column.to_numpy() for column in totals.columns
        )

        log_ratios = np.zeros(self.n_buckets)
        expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        log_ratios[buckets] = np.log(
            (target_counts + self.prior_count) / (expected + self.prior_count)
        )
        return log_ratios

    def _fit_words(
        self, texts: DataFrame, target_ids: DataFrame, unwanted: DataFrame
    ) -> np.ndarray:
        """Fit the word log ratios, deduplicating unwanted texts so that duplicates do not inflate word counts."""
        unwanted_hashes = texts.select(
            "doc_id", xxhash64("text").alias("content")
        ).join(unwanted, "doc_id", "left_semi")
        unwanted_ids = self._sample(
            unwanted_hashes.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
        )
        labels = target_ids.withColumn("side", lit(0)).union(
            unwanted_ids.withColumn("side", lit(1))
        )
        examples = repartition_if_small(texts).join(broadcast(labels), "doc_id")
        count_partition = partial(count_words, n_buckets=self.n_word_buckets)
        partial_counts = examples.mapInArrow(
            count_partition,
            "side bigint, bucket bigint, n_words bigint, n_texts bigint",
        )
        totals = (
            partial_counts.groupBy("side", "bucket")
            .agg(F.sum("n_words"), F.sum("n_texts"))
            .toArrow()
        )
        classes, buckets, *sums = (column.to_numpy() for column in totals.columns)
        counts = np.zeros((2, 2, self.n_word_buckets))
        counts[:, classes, buckets] = sums
        return _compute_unwanted_word_log_ratios(*counts)

    def _keys(self, docs: DataFrame, log_ratios: LogRatios) -> DataFrame:
        weighted = self._weigh(docs.select("doc_id", "text"), log_ratios)
        return materialize_and_clean_shuffles(
            weighted.select(
                "row.doc_id", "log_ratio", "log_weight", "sample_key", "unwanted"
            ),
            "weights",
        )

    def _weigh(self, docs: DataFrame, log_ratios: LogRatios) -> DataFrame:
        feature_log_ratios, word_log_ratios = log_ratios

        @arrow_udf("struct<total:double,n_features:bigint,word_total:double>")
        def sum_log_ratios(texts: pa.Array) -> pa.Array:
            return sum_weights(texts, feature_log_ratios, word_log_ratios)

        gumbel_noise = -log(-log(uniform(self.seed, "doc_id", "text")))
        totals = repartition_if_small(docs).select(
            struct("*").alias("row"),
            gumbel_noise.alias("noise"),
            inline(array(sum_log_ratios("text"))),
        )
        log_ratio = col("total") / greatest("n_features", lit(1))
        log_weight = log_ratio * least("n_features", lit(self.example_features))
        score_cols = {
            "log_ratio": log_ratio,
            "log_weight": log_weight,
            "sample_key": log_weight + col("noise"),
        }
        return totals.withColumns(score_cols).withColumn(
            "unwanted", col("word_total") > math.log(self.max_unwanted_ratio)
        )

    def _is_drawn(self, scores: DataFrame) -> Column:
        """Return a predicate for the top k rows by sample key, excluding unwanted rows. Uses a distributed sort."""
        scores = scores.filter(~col("unwanted"))
        k = (
            scores.filter(exp(-col("log_ratio")) <= self.max_perplexity_ratio).count()
            if self.k is None
            else self.k
        )
        ranked = with_row_number(
            scores.select("sample_key"), "rank", [col("sample_key").desc()]
        )
        cutoff = ranked.filter(col("rank") <= k).agg(F.min("sample_key")).first()[0]
        return ~col("unwanted") & (
            col("sample_key") >= (math.inf if cutoff is None else cutoff)
        )


def _compute_unwanted_word_log_ratios(
    n_words: np.ndarray, n_texts: np.ndarray
) -> np.ndarray:
    """Compute the per-bucket log ratio of the unwanted (row 1) to the target (row 0) word model.

    Only words strongly associated with unwanted texts get their own probability. The rest are
    pooled, since their combined sampling noise would overwhelm the few discriminative words.
    """
    if not n_words.any(axis=1).all():
        return np.zeros(1)
    expected = n_texts.sum(axis=0) * n_texts.sum(axis=1, keepdims=True) / n_texts.sum()
    lift = np.divide(n_texts, expected, out=np.ones_like(expected), where=n_texts > 0)
    log_likelihood_ratio = (n_texts * np.log(lift)).sum(axis=0)
    is_discriminative = (log_likelihood_ratio >= _MIN_EVIDENCE) & (
        lift[1] >= _MIN_EXCESS * lift[0]
    )
    counts = (
        np.column_stack(
            [n_words[:, is_discriminative], n_words[:, ~is_discriminative].sum(axis=1)]
        )
        + 0.5
    )
    target_log_probs, unwanted_log_probs = np.log(
        counts / counts.sum(axis=1, keepdims=True)
    )
    log_ratios = np.full(
        len(is_discriminative),
        unwanted_log_probs[-1] - target_log_probs[-1],
        np.float32,
    )
    log_ratios[is_discriminative] = (unwanted_log_probs - target_log_probs)[:-1]
    return log_ratios
