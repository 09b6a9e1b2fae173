"""Count tokens in evenly sized batches without retaining the token IDs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from tallycast.llm.kernels.arrays import slices_by_weight
from tallycast.llm.kernels.text import text_slices

# A letter or digit before a space or line feed. This is a token boundary for tokenizers that split on whitespace.
_BOUNDARY_RE = re.compile(r"[^\W_](?=[ \n])")
_CROSS_BOUNDARY_PIECE_RE = re.compile(r"[^\W_][ \n▁]")
# Prepended to every chunk after the first, so that the tokenizer doesn't treat the chunk as the start of a text.
_PLACEHOLDER_CHAR = "a"


class Encoder(NamedTuple):
    """``lengths`` counts the tokens of each text. Texts may only be chunked if ``splits_at_spaces`` is true."""

    lengths: Callable[[list[str]], list[int]]
    splits_at_spaces: bool


def load_sentencepiece(model: bytes) -> Encoder:
    """Load an encoder from the contents of a SentencePiece ``.model`` file."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(len(processor))))
    return Encoder(
        lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)],
        not any(map(_CROSS_BOUNDARY_PIECE_RE.search, pieces)),
    )


def load_tokenizer_json(model: bytes) -> Encoder:
    """Load an encoder from the contents of a tokenizer ``.json`` file, with truncation and padding disabled."""
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    return Encoder(
        lambda texts: [
            len(ids)
            for ids in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        pre_tokenizer is not None
        and all(
            len(pre_tokenizer.pre_tokenize_str(text)) > 1 for text in ("a b", "a\nb")
        ),
    )


def count_batch_tokens(
    texts: pa.Array, encoder: Encoder, batch_bytes: int, chunk_chars: int
) -> pa.Array:
    """Return the token count of each text, or 0 for null."""
    counts = np.zeros(len(texts), np.int64)
    (n_placeholder_tokens,) = encoder.lengths([_PLACEHOLDER_CHAR])
    for text_slice in text_slices(texts, batch_bytes):
        rows, chunks = [], []
        for row, text in enumerate(
            texts[text_slice].fill_null("").to_pylist(), text_slice.start
        ):
            text_chunks = (
                list(_pieces(text, chunk_chars)) if encoder.splits_at_spaces else [text]
            )
            counts[row] = -n_placeholder_tokens * (len(text_chunks) - 1)
            rows += [row] * len(text_chunks)
            chunks += text_chunks
        for batch in slices_by_weight(
            np.array([len(chunk.encode()) for chunk in chunks]), batch_bytes
        ):
            np.add.at(counts, rows[batch], encoder.lengths(chunks[batch]))
    return pa.array(counts)


def _pieces(text: str, chunk_chars: int) -> Iterator[str]:
    """Split ``text`` into chunks at the first token boundary after every ``chunk_chars`` characters."""
    start, prefix = 0, ""
    while boundary := _BOUNDARY_RE.search(text, start + chunk_chars):
        yield prefix + text[start : boundary.end()]
        start, prefix = boundary.end(), _PLACEHOLDER_CHAR
    yield prefix + text[start:]
