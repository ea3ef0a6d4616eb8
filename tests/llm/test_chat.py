"""Tests for schema-based chat layout detection and lossless template round trips.

All chat turns are synthetic test data.
"""

from __future__ import annotations

import json
import random

from pyspark.sql.functions import asc_nulls_last, col, lit

from tests.llm.support import get_query_plan
from tillwatch.llm.chat.layouts import (
    LAYOUTS,
    Field,
    Layout,
    normalize_turns,
    layout_report,
)
from tillwatch.llm.chat.template import (
    format_conversations,
    extract_loss_text,
    parse_turns,
)

EXPECTED_TURNS = [("user", "Hi"), ("assistant", "Yes")]
SAMPLES = [
    ({"prompt": "Hi", "completion": "Yes"}, "completion", EXPECTED_TURNS),
    (
        {"response": "Yes", "prompt": "Hi", "id": 7, "metadata": {"a": [1]}},
        "response",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Yes", "system": ""},
        "instruction",
        EXPECTED_TURNS,
    ),
    (
        {"system": "Be brief", "question": "Sum?", "context": "1 2", "answer": 3},
        "question",
        [("system", "Be brief"), ("user", "Sum?\n\n1 2"), ("assistant", "3")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yes"},
            ]
        },
        "conversations",
        EXPECTED_TURNS,
    ),
    (
        {"dialog": {"turns": [{"speaker": "bot", "text": "Yes"}]}},
        "dialog",
        EXPECTED_TURNS[1:],
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"type": "text", "text": "H"}, {"text": "i"}],
                }
            ]
        },
        "messages",
        EXPECTED_TURNS[:1],
    ),
    (
        {"messages": [{"role": None, "content": "[1]"}, {}]},
        "messages",
        [("", "[1]"), ("", "")],
    ),
    ({"messages": []}, "messages", []),
    ({"messages": [{"role": "user", "tool_calls": []}]}, None, None),
    ({"prompt": {"text": "Hi"}, "completion": "Yes"}, None, None),
    ({"ask": "Hi", "reply": "Yes"}, None, None),
]


def _create_records_df(spark, rows):
    records_df = spark.createDataFrame(
        rows, "conv_id long, position long, record string"
    )
    return records_df.withColumns(
        dict.fromkeys(["turns", "layout", "parsed", "part", "text"], lit(0))
    )


def _to_messages_json(turns) -> str:
    return json.dumps(
        {"messages": [{"role": role, "content": text} for role, text in turns]}
    )


def test_detects_layout_from_schema_and_reports_unknown_layouts(spark):
    texts = [json.dumps(record) for record, _, _ in SAMPLES] + [
        None,
        "",
        "{",
        "[]",
        "7",
    ]
    records_df = _create_records_df(
        spark, [(i, 0, text) for i, text in enumerate(texts)]
    )
    actual = (
        normalize_turns(records_df)
        .orderBy("conv_id")
        .select("layout", "turns")
        .collect()
    )
    assert actual == [sample[1:] for sample in SAMPLES] + [(None, None)] * 5
    unknown = (
        layout_report(records_df)
        .filter("layout IS NULL")
        .select("paths", "count")
        .collect()
    )
    assert sorted(unknown) == [
        ([], 5),
        (["ask", "reply"], 1),
        (["completion", "prompt", "prompt.text"], 1),
        (["messages[]", "messages[].role", "messages[].tool_calls[]"], 1),
    ]


def test_custom_layout_renders_with_loss_mask_on_assistant_turn(spark):
    layouts = [
        *LAYOUTS,
        Layout("mine", [Field("user", "ask"), Field("assistant", "reply.text")]),
    ]
    records_df = _create_records_df(
        spark, [(1, 0, '{"ask": "😀 <|x", "reply": {"text": "Yes"}}'), (1, 1, "{")]
    )
    text = (
        "<|im_start|>user\n😀 <\\|x<|im_end|>\n<|im_start|>assistant\nYes<|im_end|>\n"
    )
    start = text.index("Yes")
    formatted_df = format_conversations(records_df, layouts)
    assert formatted_df.collect() == [(1, 0, text, [(start, start + 3)], 1)]
    turn_end_df = format_conversations(records_df, layouts, train_on_turn_end=True)
    assert get_query_plan(turn_end_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_query_plan(turn_end_df)
    assert turn_end_df.first().loss_spans == [(start, len(text) - 1)]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [*"<|\\>\n%+ é😀", "<|im_end|>\n", "<|im_start|>", "<\\|", "assistant"]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns_by_id = {
        i: [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(i % 7)
        ]
        for i in range(300)
    }
    turns_by_id[-1] = [
        ("assistant", "<" + "\\" * 300_000 + "|"),
        ("assistant", "<\\"),
        ("assistant", "|"),
    ]
    formatted_df = format_conversations(
        _create_records_df(
            spark,
            [
                (conv_id, 0, _to_messages_json(turns))
                for conv_id, turns in turns_by_id.items()
            ],
        )
    )
    text_col = col("text")
    parsed_df = formatted_df.select(
        "conv_id",
        text_col,
        parse_turns(text_col),
        extract_loss_text(text_col, col("loss_spans")),
    )
    for conv_id, rendered, turns, loss_text in parsed_df.collect():
        assert turns == turns_by_id.pop(conv_id) and rendered.count("<|") == 2 * len(
            turns
        )
        assert loss_text == "".join(text for role, text in turns if role == "assistant")
    assert not turns_by_id


def test_long_conversation_splits_into_ordered_parts_with_ties_duplicates_and_nulls(
    spark,
):
    messages = [(i, f"{i}") for i in range(-3, 200)] + [
        (200, "a"),
        (200, "a"),
        (200, "b"),
    ]
    messages.append((None, "last"))
    rows = [
        (None, pos, _to_messages_json([("user", text)]))
        for pos, text in reversed(messages)
    ]
    parts_df = format_conversations(
        _create_records_df(spark, rows), positions_per_part=16
    )
    sorted_parts = (
        parts_df.orderBy(asc_nulls_last("part"))
        .select(parse_turns(col("text")))
        .collect()
    )
    assert max(len(turns) for (turns,) in sorted_parts) == 16
    assert [turn.text for (turns,) in sorted_parts for turn in turns] == [
        text for _, text in messages
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(_create_records_df(spark, [])).isEmpty()
