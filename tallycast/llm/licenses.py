"""Detect license text in documents by diagonal voting, using only native Spark expressions.

Document word n-grams are joined to template n-grams on their hash. Each hit votes for a diagonal:
its position in the document minus its position in the template. An exact match puts all its votes
on one diagonal, and each inserted or deleted word shifts to an adjacent one. Nearby diagonals are
merged into spans, which are then verified against the actual words. Only hits are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tallycast.functions.expressions import prevent_inlining
from tallycast.llm.columns import (
    ALPHANUMERIC_WORD_PATTERN,
    count_matches,
    doc_key,
    lowercase_words,
)
from tallycast.llm.execution import repartition_if_small
from tallycast.llm.license_templates import TEMPLATES, LicenseTemplate

# Broadcast the templates up to this many words. Above that, Spark chooses the join strategy.
_MAX_BROADCAST_WORDS = 500_000


@dataclass(frozen=True)
class LicenseScanner:
    """Matches license templates on n-grams of ``gram_words`` words, or on the whole template if shorter.

    Diagonals at most ``max_drift`` apart are merged. Words are runs of ASCII letters, digits and
    non-ASCII characters, with ASCII letters lowercased. Null text is treated as empty. Document IDs
    may be null or duplicated.
    """

    templates: Sequence[LicenseTemplate] = TEMPLATES
    gram_words: int = 3
    max_drift: int = 5

    def __post_init__(self) -> None:
        names = {
            template.name for template in self.templates if _tokenize_template(template)
        }
        if self.gram_words < 1 or not names or len(names) < len(self.templates):
            raise ValueError(
                "gram_words must be positive, and every template needs words and a name of its own"
            )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_words and sorted ``matches`` (start, end, template, label, coverage) per input row.

        ``start`` and ``end`` are zero-based word offsets, with ``end`` exclusive. Coverage is the
        fraction of the template's words found in the match.
        """
        texts = repartition_if_small(docs.select("doc_id", "text")).select(
            doc_key().alias("doc"), "text"
        )
        match = struct("start", "end", "template", "label", "coverage")
        doc_matches = (
            self._spans(texts)
            .groupBy("doc")
            .agg(sort_array(collect_list(match)).alias("matches"))
        )
        word_counts = texts.select(
            "doc", count_matches(ALPHANUMERIC_WORD_PATTERN).alias("n_words")
        )
        matches = coalesce("matches", array()).alias("matches")
        return word_counts.join(doc_matches, "doc", "left").select(
            "doc.doc_id", "n_words", matches
        )

    def _spans(self, texts: DataFrame) -> DataFrame:
        group_cols = ["doc", "template", "label", "length", "min_coverage", "width"]
        vote = struct(
            "place",
            "template_place",
            (col("gram") == col("template_gram")).alias("is_equal"),
        )
        by_diagonal = self._hits(texts).groupBy(
            *group_cols, (col("place") - col("template_place")).alias("diagonal")
        )
        diagonals = by_diagonal.agg(collect_set(vote).alias("votes"))

        window = Window.partitionBy("doc").orderBy("template", "diagonal")
        allowed_drift = when(col("min_coverage") < 1, self.max_drift).otherwise(0)
        same_template = lag("template").over(window).eqNullSafe(col("template"))
        same_band = same_template & (
            col("diagonal") - lag("diagonal").over(window) <= allowed_drift
        )
        banded = diagonals.withColumn("opens", ~same_band).withColumn(
            "band", count_if("opens").over(window)
        )
        bands = banded.groupBy(*group_cols, "band").agg(
            sort_array(flatten(collect_list("votes"))).alias("votes")
        )

        min_words = col("min_coverage") * col("length")
        candidates = bands.filter(size("votes") * col("width") >= min_words)
        spans = candidates.select(
            *group_cols,
            inline(_find_match_chains(col("votes"), col("width"), min_words)),
        )
        return spans.withColumn("coverage", col("covered") / col("length"))

    def _hits(self, texts: DataFrame) -> DataFrame:
        """Join document n-grams to template n-grams on their hash, keeping the words of both for verification."""
        widths = sorted(
            {
                min(len(_tokenize_template(template)), self.gram_words)
                for template in self.templates
            }
        )
        words = texts.select("doc", prevent_inlining(lowercase_words()).alias("words"))
        positions = words.select(
            "*", explode(sequence(lit(0), size("words"))).alias("place")
        )
        ngram = [get("words", col("place") + offset) for offset in range(widths[-1])]
        stack_args = [
            column
            for width in widths
            for column in (lit(width), xxhash64(lit(width), *ngram[:width]))
        ]
        hashes = positions.select(
            "*", stack(lit(len(widths)), *stack_args).alias("width", "hash")
        )
        hits = hashes.join(self._template_grams(texts.sparkSession), "hash")
        return hits.withColumn(
            "gram", F.slice("words", col("place") + 1, col("width"))
        ).drop("words")

    def _template_grams(self, spark: SparkSession) -> DataFrame:
        rows = []
        for template in self.templates:
            words = _tokenize_template(template)
            metadata = (
                template.name,
                template.label,
                len(words),
                float(template.min_coverage),
            )
            starts = range(max(len(words) - self.gram_words, 0) + 1)
            rows += [
                (*metadata, start, words[start : start + self.gram_words])
                for start in starts
            ]
        schema = (
            "template string, label string, length int, min_coverage double, "
            "template_place int, template_gram array<string>"
        )
        ngrams = spark.createDataFrame(rows, schema)
        hashed = ngrams.withColumn(
            "hash", xxhash64(size("template_gram"), "template_gram")
        )
        return broadcast(hashed) if len(rows) <= _MAX_BROADCAST_WORDS else hashed


def _tokenize_template(template: LicenseTemplate) -> list[str]:
    return re.findall(
        ALPHANUMERIC_WORD_PATTERN, template.text.encode().lower().decode()
    )


def _find_match_chains(votes: Column, width: Column, min_words: Column) -> Column:
    """Return the chains of verified n-gram matches that cover at least ``min_words`` words.

    A chain advances through both the document and the template. An n-gram that moves backward in
    the template starts a new chain, since it belongs to another occurrence of the template.
    """

    def merge_vote(chains: Column, vote: Column) -> Column:
        last_chain = try_element_at(chains, lit(-1))
        end = vote["place"] + width
        template_end = vote["template_place"] + width
        added_words = least(
            width, end - last_chain["end"], template_end - last_chain["template_end"]
        )
        extended_chain = build_chain(
            last_chain["start"], end, template_end, last_chain["covered"] + added_words
        )
        is_continuation = template_end >= last_chain["template_end"]
        prior_chains = when(
            is_continuation, F.slice(chains, 1, size(chains) - 1)
        ).otherwise(filter_by_coverage(chains))
        new_chain = build_chain(vote["place"], end, template_end, width)
        return array_append(
            prior_chains, when(is_continuation, extended_chain).otherwise(new_chain)
        )

    def build_chain(*values: Column) -> Column:
        return struct(*values).cast(chain_type)

    def filter_by_coverage(chains: Column) -> Column:
        return F.filter(chains, lambda chain: chain["covered"] >= min_words)

    chain_type = "struct<start:int,end:int,template_end:int,covered:int>"
    verified_votes = F.filter(votes, lambda vote: vote["is_equal"])
    return aggregate(
        verified_votes,
        array().cast(f"array<{chain_type}>"),
        merge_vote,
        filter_by_coverage,
    )
