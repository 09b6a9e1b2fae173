"""Format conversations for training and build their loss masks, using only native Spark expressions.

A message consists of ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Consecutive turns with the same role are merged into one message, separated by ``<|im_sep|>``. To
prevent special token injection, each ``<|`` in a text is escaped by inserting a backslash, even if
there are already backslashes between the two characters. ``parse_turns`` restores the turns exactly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from tallycast.functions.expressions import bind_once, prevent_inlining

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TURNS_PER_PART = 256


def format_chats(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as conv_id, part, text and loss_mask.

    Each range of ``turns_per_part`` turn numbers becomes one output row (a part), which bounds the
    row size for very long conversations. The mask lists the zero-based start and the length, in code
    points, of each text whose role is in ``loss_roles``. Null texts and roles are treated as empty,
    and a null conv_id is a valid group. Turns with a null number come last, in the null part. Ties
    on turn number are broken by role and text. Duplicate rows are preserved.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    parts = turns.groupBy("conv_id", turn_part_index(turns_per_part).alias("part"))
    collected = parts.agg(
        sort_array(collect_list(struct("turn", role, text))).alias("turns")
    )
    merged = collected.select(
        "conv_id",
        "part",
        prevent_inlining(_merge_turns(col("turns"))).alias("messages"),
    )
    rendered = transform("messages", _render_message)
    mask = _build_loss_mask(col("messages"), loss_roles)
    return merged.select(
        "conv_id",
        "part",
        array_join(rendered, "").alias("text"),
        mask.alias("loss_mask"),
    )


def turn_part_index(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the index of the conversation part that a turn belongs to."""
    return floor(col("turn") / turns_per_part)


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the role and original text of each turn."""

    def parse_message(message: Column) -> Column:
        role = url_decode(substring(message[0], len(START) + 1, length(message[0])))
        texts = split(message[1], re.escape(SEPARATOR))
        return transform(
            texts,
            lambda text: struct(role.alias("role"), _unescape(text).alias("text")),
        )

    messages = array_remove(split(formatted, re.escape(END)), "")
    return flatten(
        transform(
            messages, lambda message: bind_once(split(message, "\n", 2), parse_message)
        )
    )


def extract_masked_texts(formatted: Column | str, loss_mask: Column | str) -> Column:
    """Return the original text covered by each span of the loss mask."""
    return transform(
        loss_mask,
        lambda span: _unescape(substring(formatted, span["start"] + 1, span["length"])),
    )


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _render_header(message: Column) -> Column:
    return concat(lit(START), url_encode(message["role"]), lit("\n"))


def _render_message(message: Column) -> Column:
    return concat(
        _render_header(message), array_join(message["texts"], SEPARATOR), lit(END)
    )


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages, each with a role and escaped texts."""

    def append_boundary(starts: Column, index: Column) -> Column:
        is_same_role = get(turns, index - 1)["role"].eqNullSafe(
            get(turns, index)["role"]
        )
        return when(is_same_role, starts).otherwise(array_append(starts, index))

    def build_message(start: Column, stop: Column) -> Column:
        texts = transform(
            F.slice(turns, start + 1, stop - start), lambda turn: _escape(turn["text"])
        )
        return struct(turns[start]["role"].alias("role"), texts.alias("texts"))

    def build_messages(boundaries: Column) -> Column:
        n_runs = size(boundaries) - 1
        return zip_with(
            F.slice(boundaries, 1, n_runs),
            F.slice(boundaries, 2, n_runs),
            build_message,
        )

    return aggregate(
        sequence(lit(1), size(turns)), array(lit(0)), append_boundary, build_messages
    )


def _build_loss_mask(messages: Column, loss_roles: Sequence[str]) -> Column:
    """Build the loss mask spans by folding over the messages and their texts with a running character offset."""

    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def add_message(state: Column, message: Column) -> Column:
        def add_text(acc: Column, text: Column) -> Column:
            span = struct(acc["position"].alias("start"), length(text).alias("length"))
            spans = when(
                message["role"].isin(*loss_roles), array_append(acc["spans"], span)
            )
            return make_state(
                acc["position"] + length(text) + len(SEPARATOR),
                spans.otherwise(acc["spans"]),
            )

        def finish_message(acc: Column) -> Column:
            return make_state(acc["position"] - len(SEPARATOR) + len(END), acc["spans"])

        after_header = make_state(
            state["position"] + length(_render_header(message)), state["spans"]
        )
        return aggregate(message["texts"], after_header, add_text, finish_message)

    initial_state = make_state(
        lit(0), array().cast("array<struct<start:int,length:int>>")
    )
    return aggregate(messages, initial_state, add_message)["spans"]
