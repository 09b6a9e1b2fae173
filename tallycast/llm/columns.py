"""Column expressions shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
NON_WHITESPACE_WORD_PATTERN = rf"[^{WHITESPACE_CHARS}]+"
# Matches runs of ASCII letters, ASCII digits and any non-ASCII characters.
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

DOC_KEY_TYPE = "struct<doc_id:bigint,text_hash:bigint>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def doc_key() -> Column:
    """Return a non-null join key that distinguishes different texts even if their ids are null or duplicated."""
    return struct("doc_id", xxhash64("text")).cast(DOC_KEY_TYPE)


def count_matches(pattern: str) -> Column:
    """Count the matches of ``pattern`` in ``text``, returning 0 for null."""
    return regexp_count(text_or_empty(), lit(pattern)).cast("bigint")


def lowercase_words() -> Column:
    """Tokenize ``text`` into alphanumeric words, lowercasing ASCII letters only. Null gives an empty array."""
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(ALPHANUMERIC_WORD_PATTERN), 0)


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom number in the open interval (0, 1), determined only by ``seed`` and ``key_cols``."""
    return (shiftrightunsigned(xxhash64(lit(seed), *key_cols), 12) + 0.5) / float(
        1 << 52
    )


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient without converting to floating point."""
    return call_function("div", dividend, lit(divisor))
