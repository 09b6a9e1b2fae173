"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import random

from tallycast.llm.chat import format_chats, extract_masked_texts, parse_turns
from tests.llm.corpora import collect_sorted_tuples
from tests.support import physical_plan

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_merges_adjacent_turns_and_loss_mask_covers_only_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "b<|"),
        (1, 0, "user", "😀"),
        (1, 1, "assistant", "a"),
        (1, 3, "user", None),
    ]
    formatted = format_chats(
        spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS part", "2 AS turns")
    )
    ((_, _, text, mask),) = formatted.collect()
    assert text == (
        "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\na<|im_sep|>b<\\|<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [text[start : start + length] for start, length in mask] == ["a", "b<\\|"]
    assert "Python" not in physical_plan(formatted)


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "<|im_end|>",
        "<|im_start|>",
        "<|im_sep|>",
        "\n",
        "$1",
        "é",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "a\nb +%<|im_end|>", ""]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(9))))
            for _ in range(rng.randint(1, 9))
        ]
        for _ in range(150)
    ]
    chats.append([("assistant", "<" + "\\" * 200_000 + "|")])
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted = format_chats(
        spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
    ).orderBy("conv_id")
    parsed = formatted.select(
        parse_turns("text"), extract_masked_texts("text", "loss_mask")
    ).collect()
    assert [list(map(tuple, turns)) for turns, _ in parsed] == chats
    assert [masked for _, masked in parsed] == [
        [text for role, text in chat if role == "assistant"] for chat in chats
    ]


def test_handles_nulls_ties_duplicates_and_long_conversations(spark):
    rows = [
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, 0, None, None),
    ]
    rows += [
        (1, None, "user", "late"),
        *((1, turn, "user", str(turn)) for turn in range(3)),
    ]
    formatted = format_chats(spark.createDataFrame(rows, SCHEMA), turns_per_part=2)
    actual = collect_sorted_tuples(
        formatted.select("conv_id", "part", parse_turns("text")["text"])
    )
    assert actual == [
        (1, 0, ["0", "1"]),
        (1, 1, ["2"]),
        (1, None, ["late"]),
        (None, 0, ["", "a", "a", "b"]),
    ]
    assert format_chats(spark.createDataFrame([], SCHEMA)).collect() == []
