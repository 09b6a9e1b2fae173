"""Vectorized word splitting and hashing that operates directly on Arrow buffers."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallycast.llm.kernels.arrays import expand_runs, mix64, slices_by_weight

Texts = pa.Array | pa.ChunkedArray

# Bytes of text per batch, sized so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

# Each lookup table maps a byte to a class. A word is a run of bytes of the same nonzero class.
_WHITESPACE_BYTES = string.whitespace.encode()
_ALPHANUMERIC_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(128, 256)
)
NON_SPACE = bytes(byte not in _WHITESPACE_BYTES for byte in range(256))
ALPHANUMERIC = bytes(byte in _ALPHANUMERIC_BYTES for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(
    NON_SPACE[byte] + ALPHANUMERIC[byte] for byte in range(256)
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` holds the words ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def byte_lengths(texts: Texts) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def text_slices(texts: Texts, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each totaling about ``target_bytes``."""
    return slices_by_weight(byte_lengths(texts) + 1, target_bytes)


def concat_text_bytes(texts: Texts) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def split_words(texts: Texts, class_table: bytes, lower: bool = False) -> WordSpans:
    """Split texts into words using a byte class table, lowercasing ASCII letters if ``lower`` is set."""
    data, offsets = concat_text_bytes(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    return WordSpans(
        data.lower() if lower else data,
        starts,
        boundaries[word_runs + 1],
        np.searchsorted(starts, offsets),
    )


def word_strings(words: WordSpans) -> pa.Array:
    """Return the words as an Arrow string array."""
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    words_and_gaps = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(words.data)
    )
    return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def word_hashes(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word by combining all of its 8-byte chunks."""
    windows = _uint64_windows(words.data)
    lengths = words.ends - words.starts
    hashes = mix64(
        windows[words.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    run_indices, chunk_indices = expand_runs((lengths[long_words] - 1) // 8)
    word_indices = long_words[run_indices]
    offsets = 8 * (chunk_indices + 1)
    chunks = (
        windows[words.starts[word_indices] + offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    np.add.at(hashes, word_indices, mix64(mix64(chunks) + offsets.view(np.uint64)))
    return hashes


def ngram_hashes(
    hashes: np.ndarray, bounds: np.ndarray, width: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams of ``width`` words, in order, and the n-gram count per text.

    With ``keep_short``, a text with at least one but fewer than ``width`` words gets one hash of all its words.
    """
    n_words = np.diff(bounds)
    padded = np.insert(hashes, np.repeat(bounds[1:], width - 1), 0)
    n_starts = len(padded) - width + 1
    rolling_hashes = np.zeros(max(n_starts, 0), np.uint64)
    for shift in range(width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift + n_starts]
    counts = np.maximum(n_words - width + 1, (n_words > 0) & keep_short)
    text_starts = bounds[:-1] + (width - 1) * np.arange(len(counts))
    rows, positions = expand_runs(counts)
    return mix64(rolling_hashes[text_starts[rows] + positions]), counts


def window_hashes(data: bytes, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` bytes by repeatedly doubling the width."""
    current_width = min(width, 8)
    hashes = mix64(_uint64_windows(data) & _PREFIX_BYTE_MASKS[current_width])
    while current_width < width:
        step = min(current_width, width - current_width)
        widened = hashes[:-step] * np.uint64(
            pow(int(_HASH_MULTIPLIER), current_width, 1 << 64)
        )
        widened += hashes[step:]
        hashes = widened
        current_width = current_width + step
    return hashes[: max(len(data) - width + 1, 0)]


def _uint64_windows(data: bytes) -> np.ndarray:
    """Read the eight bytes at every offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray((len(data) + 1,), "<u8", data + bytes(8), strides=(1,))
