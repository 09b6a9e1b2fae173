"""Compute word, symbol and repetition counts and compression ratios for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from tallycast.llm.kernels.arrays import find_equal_runs, expand_runs
from tallycast.llm.kernels.text import (
    NON_SPACE,
    Texts,
    ngram_hashes,
    split_words,
    text_slices,
    word_hashes,
)

METRICS_TYPE = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "n_bytes:bigint,ratio:double,chunk_ratios:array<double>>"
)
REPEAT_WINDOW_WORDS = 5

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Size of the zstandard frame header plus the first block header. This overhead is independent of the text.
_HEADER_BYTES = 9


def compute_text_metrics(texts: pa.Array, chunk_bytes: int, level: int) -> pa.Array:
    """Compute a ``METRICS_TYPE`` struct per text. The last chunk overlaps the previous one to keep sizes equal."""
    compress = zstandard.ZstdCompressor(level=level, write_content_size=False).compress

    def compute_ratio(data: bytes) -> float | None:
        return (len(compress(data)) - _HEADER_BYTES) / len(data) if data else None

    def compute_chunk_ratios(data: bytes) -> list[float]:
        last = len(data) - chunk_bytes
        return [
            compute_ratio(data[i : i + chunk_bytes])
            for i in [*range(0, last, chunk_bytes), last]
            if last > 0
        ]

    word_counts = [
        np.empty((2, 0), np.int64),
        *(_count_words(texts[part]) for part in text_slices(texts)),
    ]
    n_words, n_repeat_words = np.hstack(word_counts)
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    fields = {
        "n_words": pa.array(n_words),
        "word_chars": pa.array(
            [len(data.translate(None, _SPACE_AND_CONTINUATION_BYTES)) for data in raw],
            pa.int64(),
        ),
        "n_symbols": pa.array(
            [len(data) - len(data.translate(None, _SYMBOLS)) for data in raw],
            pa.int64(),
        ),
        "n_dup_lines": pa.array(map(_count_duplicate_lines, raw), pa.int64()),
        "n_repeat_words": pa.array(n_repeat_words),
        "n_bytes": pa.array(map(len, raw), pa.int64()),
        "ratio": pa.array(map(compute_ratio, raw), pa.float64()),
        "chunk_ratios": pa.array(
            map(compute_chunk_ratios, raw), pa.list_(pa.float64())
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _count_duplicate_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_words(texts: Texts) -> np.ndarray:
    """Count each text's total words and the words covered by an n-gram that repeats within that text."""
    words = split_words(texts, NON_SPACE)
    hashes, counts = ngram_hashes(word_hashes(words), words.bounds, REPEAT_WINDOW_WORDS)
    rows, positions = expand_runs(counts)
    keys = hashes + rows.view(np.uint64)
    order = np.argsort(keys)
    _, run_lengths = find_equal_runs(keys[order])
    repeated = order[np.repeat(run_lengths > 1, run_lengths)]
    covered = np.zeros(len(words.starts) + 1, np.int64)
    for offset in range(1, REPEAT_WINDOW_WORDS + 1):
        covered[words.bounds[rows[repeated]] + positions[repeated] + offset] = 1
    return np.diff([words.bounds, np.cumsum(covered)[words.bounds]])
