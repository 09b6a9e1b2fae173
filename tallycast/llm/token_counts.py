"""Count tokens with a pretrained tokenizer, without transferring token IDs."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from tallycast.llm.columns import text_or_empty
from tallycast.llm.execution import repartition_if_small
from tallycast.llm.kernels.tokens import (
    count_batch_tokens,
    load_sentencepiece,
    load_tokenizer_json,
)

_LOADERS = {".model": load_sentencepiece, ".json": load_tokenizer_json}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def token_count(
    text: Column | str,
    tokenizer_path: Path | str,
    batch_bytes: int = 1 << 19,
    piece_chars: int = 1 << 12,
) -> Column:
    """Count the tokens in ``text`` using the tokenizer's library, without adding special tokens; 0 for null.

    ``tokenizer_path`` is a sentencepiece ``.model`` or a tokenizers ``.json`` file. It is read on
    the driver and shipped with the tasks. Texts are encoded in batches of about ``batch_bytes``.
    Texts longer than ``piece_chars`` are split at word boundaries, provided no token can span one.
    Neither size affects the counts.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _LOADERS:
        raise ValueError(
            f"Expected a file ending in one of {sorted(_LOADERS)}, not {path.name}"
        )
    loader = _LOADERS[path.suffix]
    model_bytes = path.read_bytes()

    @arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = loader(model_bytes)
        for texts in batches:
            yield count_batch_tokens(texts, encoder, batch_bytes, piece_chars)

    return n_tokens(text)


def count_tokens(
    docs: DataFrame, tokenizer_path: Path | str, limit: int = 4096
) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and ``over_limit`` for each row, including duplicates. Null text counts as empty."""
    n_bytes = octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    texts = repartition_if_small(docs.select("doc_id", n_bytes, "text"))
    counts = texts.select(
        "doc_id", "n_bytes", token_count("text", tokenizer_path).alias("n_tokens")
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)
