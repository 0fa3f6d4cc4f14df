"""Tests for chat layout parsing and chat template round trips. All conversations are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import col, lit, parse_json

from starloom.llm.chat import ChatTemplate, format_chats
from starloom.llm.chat_layouts import (
    LAYOUTS,
    Fields,
    ChatLayout,
    normalize_turns,
    field_paths,
)
from tests.llm.corpus import assert_native_plan, make_documents_df

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]


def make_records_df(spark, records):
    texts = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    conflicting_columns = {
        name: lit(0) for name in ("parsed", "turns", "formatted", "layout")
    }
    return (
        make_documents_df(spark, enumerate(texts))
        .withColumnRenamed("text", "record")
        .withColumns(conflicting_columns)
    )


def read(spark, records, layouts=LAYOUTS):
    rows = (
        normalize_turns(make_records_df(spark, records), layouts)
        .orderBy("doc_id")
        .collect()
    )
    return [
        (row.layout, row.turns and [tuple(turn) for turn in row.turns]) for row in rows
    ]


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_all_layouts_normalize_to_same_turns_ignoring_metadata(spark):
    records = [
        {"completion": "Hello", "id": 7, "prompt": "Hi"},
        {"instruction": "Hi", "input": "", "output": "Hello", "system": None},
        {**messages(EXCHANGE), "meta": {"prompt": "not this one"}},
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello", "weight": 1},
            ]
        },
        {
            "thread": {
                "posts": [
                    {"author": {"role": role}, "body": {"text": text}}
                    for role, text in EXCHANGE
                ]
            }
        },
    ]
    assert read(spark, records) == [(layout.name, EXCHANGE) for layout in LAYOUTS]


def test_handles_optional_and_null_fields(spark):
    records = [
        {"system": "Be brief", "instruction": "Add", "input": "1, 2", "output": 3},
        messages([(None, None)]),
    ]
    assert read(spark, records) == [
        (
            "instruction",
            [("system", "Be brief"), ("user", "Add\n\n1, 2"), ("assistant", "3")],
        ),
        ("messages", [("", "")]),
    ]


def test_unrecognized_records_are_retained_and_parse_with_custom_layout(spark):
    records = [
        {"qa": {"q": "Hi", "a": "Hello"}},
        None,
        "",
        "{broken",
        "[1]",
        {"prompt": "alone"},
        {"messages": []},
    ]
    formatted_df = format_chats(make_records_df(spark, records)).select(
        "layout", "turns", "formatted", "loss_mask", "parsed"
    )
    assert [tuple(row) for row in formatted_df.collect()] == [
        (None, None, None, None, 0)
    ] * len(records)
    quiz_layout = ChatLayout(
        "quiz", (Fields("user", ("qa.q",)), Fields("assistant", ("qa.a",)))
    )
    assert read(spark, records[:1], [*LAYOUTS, quiz_layout]) == [("quiz", EXCHANGE)]
    with pytest.raises(ValueError, match="same field paths"):
        read(spark, records, [quiz_layout, quiz_layout])


def test_field_paths_traverses_nested_arrays_and_objects(spark):
    variant = parse_json(
        lit('{"a": [{"b": 1}, {"b": null, "c": {"d": {"e": 2}}}], "f": "[1]"}')
    )
    assert spark.range(1).select(field_paths(variant, 4)).first()[0] == [
        "a[].b",
        "a[].c.d",
        "f",
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")],
)
def test_injected_delimiters_are_escaped_and_round_trip(spark, template):
    rng = random.Random(0)
    delimiters = [template.opening, template.separator, template.closing]
    fragments = [
        *delimiters,
        *(delimiter[1:] for delimiter in delimiters),
        *'<<\\\\\n$é😀"',
        "### Assistant:",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turn_counts = [*[4] * 200, 3_000]
    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(num_turns)
        ]
        for num_turns in turn_counts
    ]
    chats += [[("assistant", "long " * 100_000)], EXCHANGE, EXCHANGE]
    formatted = col("formatted")
    loss_mask = col("loss_mask")
    formatted_df = format_chats(make_records_df(spark, map(messages, chats)), template)
    assert_native_plan(formatted_df)
    round_trip_df = formatted_df.orderBy("doc_id").select(
        formatted,
        template.parse(formatted),
        template.masked_texts(formatted, loss_mask),
    )
    for turns, (formatted_text, parsed_turns, target_texts) in zip(
        chats, round_trip_df.collect(), strict=True
    ):
        assert [formatted_text.count(delimiter) for delimiter in delimiters] == [
            len(turns)
        ] * 3
        assert [tuple(turn) for turn in parsed_turns] == turns
        assert target_texts == [
            content for role, content in turns if role == "assistant"
        ]


def test_escapes_only_delimiters(spark):
    row = format_chats(
        make_records_df(spark, [{"prompt": r"a < b\n", "completion": "</turn>"}])
    ).first()
    assert (
        row.formatted
        == "<turn>user<text>a < b\\n</turn>\n<turn>assistant<text><\\/turn></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_mask] == ["<\\/turn>"]


def test_handles_empty_input(spark):
    assert format_chats(make_records_df(spark, [])).isEmpty()
