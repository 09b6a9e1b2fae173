from __future__ import annotations

import random

import pytest
import sentencepiece
import tokenizers

from tallycast.llm.token_counts import count_tokens, token_count, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

TEXT_FRAGMENTS = [
    *"  \n\t▁aé。😀",
    "  ",
    "\n\n",
    "the",
    "'s",
    "中文",
    "42",
    "<s>",
    "<|endoftext|>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(8000, 0),
    *(
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=60))
        for seed in range(200)
    ),
]


def reference_token_counts(name: str) -> list[int]:
    path = str(resolve_tokenizer_path(name))
    texts = [text or "" for text in TEXTS]
    if name.endswith(".model"):
        return list(
            map(
                len, sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
            )
        )
    return [
        len(encoding)
        for encoding in tokenizers.Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_splitting_at_every_boundary_preserves_token_counts(spark, name):
    n_tokens = token_count(
        "text", resolve_tokenizer_path(name), batch_bytes=500, piece_chars=1
    )
    actual_df = make_documents_df(spark, enumerate(TEXTS)).select("doc_id", n_tokens)
    assert collect_sorted_tuples(actual_df) == sort_rows(
        enumerate(reference_token_counts(name))
    )


def test_count_tokens_reports_bytes_tokens_and_over_limit_flag(spark):
    counts = reference_token_counts("piece_bpe_32k.model")
    docs_df = make_documents_df(spark, ((None, text) for text in TEXTS))
    expected = (
        (None, len((text or "").encode()), n, n > counts[-1])
        for text, n in zip(TEXTS, counts, strict=True)
    )
    assert collect_sorted_tuples(
        count_tokens(
            docs_df, resolve_tokenizer_path("piece_bpe_32k.model"), limit=counts[-1]
        )
    ) == sort_rows(expected)


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="ranks.txt"):
        token_count("text", "ranks.txt")
