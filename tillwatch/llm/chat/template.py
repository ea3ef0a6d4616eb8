r"""Render turns as ChatML text with a loss mask, and parse both back.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. Within the text, every ``<`` followed by zero or
more backslashes and a ``|`` is escaped with an extra backslash. This prevents special token
injection, and removing the backslash restores the original text. Roles are percent-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from tillwatch.llm.chat.layouts import LAYOUTS, Layout, normalize_turns

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"
_TURN_SUFFIX = f"{TURN_END}\n"


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _marked(turn: Column) -> Column:
    return struct(
        concat(lit(TURN_START), url_encode(turn["role"]), lit("\n")).alias("head"),
        escape(turn["text"]).alias("body"),
        (turn["role"] == TRAINED_ROLE).alias("is_trained"),
    )


def _loss_spans(formatted_turns: Column, trained_suffix_length: int) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        span = struct(start.alias("start"), (end + trained_suffix_length).alias("end"))
        spans = when(turn["is_trained"], array_append(acc["spans"], span))
        return struct(
            (end + len(_TURN_SUFFIX)).alias("length"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    initial_state = struct(lit(0), array()).cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    return aggregate(formatted_turns, initial_state, accumulate_spans)["spans"]


def format_conversations(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    positions_per_part: int = 128,
    *,
    train_on_turn_end: bool = False,
) -> DataFrame:
    """Group JSON ``record`` rows by ``conv_id`` and render their turns in ``position`` order.

    Returns ``conv_id``, ``part``, ``text``, ``loss_spans`` (end-exclusive code point ranges, one
    per assistant turn) and ``n_unread``, the number of records skipped because no layout matched.

    Conversations are split into parts of ``positions_per_part`` positions to spread very long ones
    across tasks. Concatenating the parts in order, nulls last, gives the full text. Null positions
    sort last, ties are ordered by their turns, duplicate records are kept, and a null ``conv_id``
    is treated as a regular conversation.
    """
    sorted_turns = sort_array(collect_list(struct("position", "turns")))["turns"]
    formatted_turns = col("marked")
    rendered = transform(
        formatted_turns,
        lambda turn: concat(turn["head"], turn["body"], lit(_TURN_SUFFIX)),
    )
    return (
        normalize_turns(records, layouts)
        .groupBy("conv_id", floor(col("position") / positions_per_part).alias("part"))
        .agg(
            transform(flatten(array_compact(sorted_turns)), _marked).alias("marked"),
            count_if(isnull("layout")).alias("n_unread"),
        )
        .select(
            "conv_id",
            "part",
            array_join(rendered, "").alias("text"),
            _loss_spans(
                formatted_turns, len(TURN_END) if train_on_turn_end else 0
            ).alias("loss_spans"),
            "n_unread",
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse rendered text back into an array of (role, text) turns."""

    def parse_turn(lines: Column) -> Column:
        role = url_decode(substr(lines[0], lit(len(TURN_START) + 1)))
        return struct(role.alias("role"), unescape(lines[1]).alias("text"))

    segments = array_remove(split(text, re.escape(TURN_END) + r"\n"), "")
    return transform(
        transform(segments, lambda segment: split(segment, r"\n", 2)), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(substring(text, span["start"] + 1, span["end"] - span["start"]))

    return array_join(transform(loss_spans, extract_span), "")
