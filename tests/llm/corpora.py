"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "É é\u00a0x \x00 😀",
    "two words",
    "two\nwords ",
    "y" * 700,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row doc leader shard group part size key kept spans bytes place measures noise words a.b".split()


def generate_text(n_words: int, seed: int, vocab_size: int = 5000) -> str:
    """Generate random text with Zipf-like word frequencies, as in natural language."""
    rng = random.Random(seed)
    return " ".join(make_word(int(vocab_size ** rng.random())) for _ in range(n_words))


def make_word(word_id: int) -> str:
    syllables = "ka lo mi tur sé ne por va di ush".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            make_word(rng.randrange(10**6))
        ] * rng.randint(len(words) < 2, 1)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of IDs and texts, with extra columns that collide with the operators' internal names."""
    docs = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
