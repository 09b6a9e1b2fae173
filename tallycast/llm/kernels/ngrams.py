"""Count hashed unigram and bigram features and score texts by summing feature weights."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallycast.llm.kernels.text import (
    WORDS_AND_PUNCTUATION,
    Texts,
    ngram_hashes,
    split_words,
    text_slices,
    word_hashes,
)

# Replaces any token equal to the previous one. Otherwise each repeated word would form its own rare bigram.
_REPEAT_MARKER = np.uint64(1)


def count_features(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count features per hash bucket, both over all texts in the partition and over those marked ``is_target``."""
    raw_counts, target_counts = np.zeros((2, n_buckets), np.int64)
    for batch in batches:
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        for part in text_slices(batch["text"]):
            for hashes, rows in _hash_ngrams(batch["text"][part], (1, 2)):
                buckets = _hashes_to_buckets(hashes, n_buckets)
                np.add.at(raw_counts, buckets, 1)
                np.add.at(target_counts, buckets[is_target[part][rows]], 1)
    nonzero = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "raw": raw_counts[nonzero],
            "target": target_counts[nonzero],
        }
    )


def count_words(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count the partition's unigrams by ``side`` (0 or 1) and hash bucket.

    ``n_words`` is the total term frequency and ``n_texts`` is the document frequency.
    """
    n_words, n_texts = np.zeros((2, 2 * n_buckets), np.int64)
    for batch in batches:
        sides = batch["side"].to_numpy().astype(np.int64)
        for part in text_slices(batch["text"]):
            ((hashes, rows),) = _hash_ngrams(batch["text"][part], (1,))
            keys = sides[part][rows] * n_buckets + _hashes_to_buckets(hashes, n_buckets)
            row_key_pairs, counts = np.unique(
                rows * len(n_words) + keys, return_counts=True
            )
            np.add.at(n_words, row_key_pairs % len(n_words), counts)
            np.add.at(n_texts, row_key_pairs % len(n_words), 1)
    nonzero = np.flatnonzero(n_words)
    side, bucket = np.divmod(nonzero, n_buckets)
    yield pa.record_batch(
        {
            "side": side,
            "bucket": bucket,
            "n_words": n_words[nonzero],
            "n_texts": n_texts[nonzero],
        }
    )


def sum_weights(
    texts: pa.Array, weights: np.ndarray, word_weights: np.ndarray
) -> pa.Array:
    """Return each text's feature weight sum (``total``), ``n_features`` and word weight sum (``word_total``)."""
    totals, word_totals = np.zeros((2, len(texts)))
    counts = np.zeros(len(texts), np.int64)
    for part in text_slices(texts):
        ngrams = _hash_ngrams(texts[part], (1, 2))
        n_texts = part.stop - part.start
        for hashes, rows in ngrams:
            totals[part] += np.bincount(
                rows, weights[_hashes_to_buckets(hashes, len(weights))], n_texts
            )
            counts[part] += np.bincount(rows, minlength=n_texts)
        hashes, rows = ngrams[0]
        word_totals[part] = np.bincount(
            rows, word_weights[_hashes_to_buckets(hashes, len(word_weights))], n_texts
        )
    return pa.StructArray.from_arrays(
        [totals, counts, word_totals], ["total", "n_features", "word_total"]
    )


def _hash_ngrams(
    texts: Texts, ngram_sizes: tuple[int, ...]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the n-gram hashes and their source row indices for each n-gram size."""
    words = split_words(texts, WORDS_AND_PUNCTUATION)
    tokens = word_hashes(words)
    is_repeat = np.zeros(len(tokens) + 1, bool)
    is_repeat[1:-1] = tokens[1:] == tokens[:-1]
    is_repeat[words.bounds] = False
    tokens[is_repeat[:-1]] = _REPEAT_MARKER
    ngrams = (ngram_hashes(tokens, words.bounds, n) for n in ngram_sizes)
    return [
        (hashes, np.repeat(np.arange(len(texts)), counts)) for hashes, counts in ngrams
    ]


def _hashes_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
