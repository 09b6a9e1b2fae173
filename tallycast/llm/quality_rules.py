"""Filter out repetitive and incompressible text by its zstandard compression ratio.

The compression ratio of prose depends mostly on its length. A much lower ratio indicates
repetition; a much higher one indicates noise, such as encoded data. Fixed-size chunks catch such
text when it is only part of a document whose overall ratio looks normal. Single pass, no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    least,
    lit,
    log,
    size,
    struct,
    when,
)

from tallycast.functions.expressions import prevent_inlining
from tallycast.llm.execution import repartition_if_small
from tallycast.llm.kernels.quality import METRICS_TYPE, compute_text_metrics


class CompressionBand(NamedTuple):
    """Accepted compression ratio range, ``low`` to ``high``, for texts of ``n_bytes``."""

    n_bytes: int
    low: float
    high: float


# Loose bounds for prose at compression level 3. Very short texts don't compress at all.
PROSE_COMPRESSION_BANDS = (
    CompressionBand(64, 0.50, 1.00),
    CompressionBand(128, 0.42, 0.98),
    CompressionBand(256, 0.38, 0.88),
    CompressionBand(1024, 0.30, 0.75),
    CompressionBand(4096, 0.25, 0.68),
    CompressionBand(65536, 0.18, 0.62),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter combining word-level base rules with compression bands interpolated by log length."""

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: Sequence[CompressionBand] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    level: int = 3

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id, quality metrics, base_failed, kept and first rejection ``reason``.

        Words are split on ASCII whitespace. n_dup_lines counts non-blank lines that duplicate an
        earlier line, and n_repeat_words counts the words in 5-grams that occur more than once. A
        null or empty text has zero counts and a null ratio, and is rejected as too short. Rows are
        evaluated independently.
        """
        metrics_df = repartition_if_small(docs.select("doc_id", "text")).select(
            "doc_id", self._measures().alias("measures")
        )
        return self._judge(metrics_df).drop("chunk_ratios")

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass ``assess``, with all their original columns."""
        metrics_df = repartition_if_small(docs).select(
            struct("*").alias("row"),
            prevent_inlining(self._measures()).alias("measures"),
        )
        return self._judge(metrics_df).filter("kept").select("row.*")

    def _measures(self) -> Column:
        chunk_bytes, level = self.chunk_bytes, self.level

        @arrow_udf(METRICS_TYPE)
        def compute_metrics(texts: pa.Array) -> pa.Array:
            return compute_text_metrics(texts, chunk_bytes, level)

        return compute_metrics("text")

    def _judge(self, metrics_df: DataFrame) -> DataFrame:
        low, high = self._limits(col("n_bytes"))
        chunk_low, chunk_high = self._limits(lit(self.chunk_bytes))
        n_outlier_chunks = size(
            F.filter(
                "chunk_ratios", lambda ratio: ~ratio.between(chunk_low, chunk_high)
            )
        )
        is_too_short = col("n_words") < self.min_words
        exceeds_repeat_limit = 100 * col(
            "n_repeat_words"
        ) > self.max_repeat_percent * col("n_words")
        reason = (
            when(is_too_short, "too_short")
            .when(exceeds_repeat_limit, "repeated_words")
            .when(col("ratio") < low, "repetitive")
            .when(col("ratio") > high, "incompressible")
            .when(
                col("n_odd_chunks") > self.max_odd_chunk_share * col("n_chunks"),
                "odd_chunks",
            )
        )
        flattened = metrics_df.select(metrics_df.columns[0], "measures.*")
        with_chunk_counts = flattened.withColumns(
            {"n_chunks": size("chunk_ratios"), "n_odd_chunks": n_outlier_chunks}
        )
        result_cols = {
            "base_failed": is_too_short | exceeds_repeat_limit,
            "kept": reason.isNull(),
            "reason": reason,
        }
        return with_chunk_counts.withColumns(result_cols)

    def _limits(self, n_bytes: Column) -> tuple[Column, Column]:
        """Interpolate the ratio bounds at ``n_bytes``, clamping to the first and last band."""
        bands = sorted(self.bands)
        low = lit(bands[0].low)
        high = lit(bands[0].high)
        for shorter, longer in pairwise(bands):
            clamped = least(
                greatest(n_bytes, lit(shorter.n_bytes)), lit(longer.n_bytes)
            )
            fraction = log(clamped / shorter.n_bytes) / math.log(
                longer.n_bytes / shorter.n_bytes
            )
            low = low + fraction * (longer.low - shorter.low)
            high = high + fraction * (longer.high - shorter.high)
        return low, high
