"""Tests for formatting conversations with tool calls. All turns, calls and tools are synthetic."""

import json
import random
import re

import pyarrow as pa
import pytest

from claimstrata.llm.tool_calls import format_conversations
from claimstrata.llm.tool_schemas import ToolRules
from tests.llm.corpus import get_executed_plan, with_clashing_columns
from tests.measuring import LARGE_SCALE_CONF, measure_shuffle_rows_per_task

TOOL_SCHEMAS = {
    "any": {},
    "book": {
        "type": "object",
        "properties": {
            "city": {"type": "string", "minLength": 2, "maxLength": 5},
            "nights": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
            "room": {
                "type": "object",
                "properties": {"bed.size": {"enum": ["é", 2.0, True]}},
            },
            "guests": {
                "type": "array",
                "items": {"type": "object", "required": ["name"]},
            },
        },
        "required": ["city"],
        "additionalProperties": False,
    },
}
MESSAGE_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "turn": pa.int64()}
    | dict.fromkeys(("role", "text", "tool_calls", "tool_call_id"), pa.string())
)


def make_tool_call(call_id, *dependencies, name="any", **extra_fields):
    return {"id": call_id, "name": name, "depends_on": dependencies} | extra_fields


def make_tool_call_message(*calls):
    return {"role": "assistant", "tool_calls": json.dumps(calls)}


def result(call_id, text="done"):
    return {"role": "tool", "tool_call_id": call_id, "text": text}


def make_messages_df(spark, *conversations):
    rows = [
        {"conv_id": conv_id, "turn": turn} | message
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, MESSAGE_SCHEMA))


def format_and_collect(messages_df, **options):
    return (
        format_conversations(messages_df, TOOL_SCHEMAS, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def summarize_entries(*parts):
    entries = (entry for part in parts for entry in json.loads(part.messages))
    return [
        entry["tool_call"]["id"] if "tool_call" in entry else entry["content"]
        for entry in entries
    ]


def test_emits_calls_and_results_in_dependency_order_as_canonical_json(spark):
    booking_call = make_tool_call(
        "b",
        "a",
        name="book",
        arguments='{"room": {"z": 1.50, "a": [1 , null]},\n "city": "B\\u00e9rn"}',
    )
    messages = [
        {"role": "user", "text": 'Say "hi"\n'},
        make_tool_call_message(booking_call, make_tool_call("a")),
        result("b", "B"),
        result("a", "A"),
    ]
    formatted_df = format_conversations(make_messages_df(spark, messages), TOOL_SCHEMAS)
    arguments = {"city": "Bérn", "room": {"a": [1, None], "z": 1.5}}
    expected = [
        {"role": "user", "content": 'Say "hi"\n'},
        {"role": "assistant", "tool_call": make_tool_call("a", arguments={})},
        {"role": "tool", "tool_call_id": "a", "content": "A"},
        {"role": "assistant", "tool_call": booking_call | {"arguments": arguments}},
        {"role": "tool", "tool_call_id": "b", "content": "B"},
    ]
    (row,) = formatted_df.collect()
    assert row.messages == json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert (row.n_entries, row.n_calls, row.n_results, row.valid) == (5, 2, 2, True)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(formatted_df))


def test_reports_each_schema_violation(spark):
    cases = [
        (
            {
                "city": "Bern",
                "nights": 2.0,
                "room": {"bed.size": 2},
                "guests": [{"name": None}],
            },
            [],
        ),
        ({"city": "損損", "nights": None, "room": {"bed.size": "é"}}, []),
        (
            {"nights": 10, "pets": 1},
            ["additionalProperties $", "maximum $.nights", "required $"],
        ),
        (
            {"city": 7, "nights": 0.5},
            ["minimum $.nights", "type $.city", "type $.nights"],
        ),
        (
            {"city": "B", "room": {"bed.size": "2"}},
            ["enum $.room.bed.size", "minLength $.city"],
        ),
        (
            {"city": "Zurich", "guests": [{}, 3]},
            ["maxLength $.city", "required $.guests[]", "type $.guests[]"],
        ),
        (
            {"city": None, "nights": "3", "guests": {}},
            ["type $.city", "type $.guests", "type $.nights"],
        ),
        ([1], ["type $"]),
    ]
    conversations = (
        [
            make_tool_call_message(
                make_tool_call("a", name="book", arguments=arguments)
            ),
            result("a"),
        ]
        for arguments, _ in cases
    )
    rows = format_and_collect(make_messages_df(spark, *conversations))
    assert [row.faults for row in rows] == [
        [f"book: {rule}" for rule in violations] for _, violations in cases
    ]


def test_validates_nested_arrays_refs_patterns_and_optional_values(spark):
    schema = {
        "$defs": {"code": {"type": "string", "pattern": "^[A-Z]{3}$"}},
        "properties": {
            "via": {
                "anyOf": [{"$ref": "#/$defs/code"}, {"type": "null"}],
                "description": "A stop on the way.",
            },
            "legs": {
                "minItems": 1,
                "items": {
                    "maxItems": 2,
                    "uniqueItems": True,
                    "items": {"$ref": "#/$defs/code"},
                },
            },
            "share": {"allOf": [{"exclusiveMinimum": 0}, {"exclusiveMaximum": 1}]},
            "version": {"const": 2},
            "retired": False,
        },
        "minProperties": 1,
        "maxProperties": 4,
    }
    cases = [
        ({"via": None, "legs": [["AAA", "BBB"], []], "share": 0.5, "version": 2.0}, []),
        ({"via": "AAA", "legs": "no array"}, []),
        ({}, ["minProperties $"]),
        (dict.fromkeys("abcde"), ["maxProperties $"]),
        (
            {"via": "aaa", "legs": [], "share": 0},
            ["exclusiveMinimum $.share", "minItems $.legs", "pattern $.via"],
        ),
        (
            {"via": 1, "share": 1, "version": "2"},
            ["const $.version", "exclusiveMaximum $.share", "type $.via"],
        ),
        (
            {"legs": [["AAA", "B", "AAA"]]},
            ["maxItems $.legs[]", "pattern $.legs[][]", "uniqueItems $.legs[]"],
        ),
        (
            {"legs": [["AAA"], [None]], "retired": 1},
            ["type $.legs[][]", "type $.retired"],
        ),
    ]
    messages_df = make_messages_df(
        spark,
        *(
            [
                make_tool_call_message(
                    make_tool_call("a", name="fly", arguments=arguments)
                ),
                result("a"),
            ]
            for arguments, _ in cases
        ),
    )
    rows = (
        format_conversations(messages_df, {"fly": schema}).orderBy("conv_id").collect()
    )
    assert [row.faults for row in rows] == [
        [f"fly: {rule}" for rule in violations] for _, violations in cases
    ]


@pytest.mark.parametrize(
    "member",
    [
        {"not": {"type": "null"}},
        {"anyOf": [{"minimum": 1}, {"maximum": -1}]},
        {"additionalProperties": {"type": "string"}},
        {"items": [{"type": "string"}]},
        {"minimum": 0, "exclusiveMinimum": True},
        {"$ref": "#/properties/value"},
        {"$ref": "#/$defs/absent"},
        {"$ref": "other.json"},
    ],
)
def test_rejects_unsupported_schemas(member):
    with pytest.raises(ValueError, match="cannot check"):
        ToolRules({"tool": {"properties": {"value": member}}})


def test_invalid_entries_are_flagged_and_retained(spark):
    cases = [
        ([make_tool_call_message(make_tool_call("a"))], ["missing_result"], ["a"]),
        ([result("a"), result(None)], ["orphan_result"], ["done", "done"]),
        (
            [
                make_tool_call_message(make_tool_call("a")),
                result("a", "1"),
                result("a", "2"),
            ],
            ["repeated_result"],
            ["a", "1", "2"],
        ),
        (
            [
                make_tool_call_message(make_tool_call("a"), make_tool_call("a")),
                result("a"),
            ],
            ["repeated_call_id"],
            ["a", "a", "done"],
        ),
        (
            [make_tool_call_message(make_tool_call(None), None)],
            ["call_without_id", "missing_result", "unknown_tool"],
            [None, None],
        ),
        (
            [make_tool_call_message(make_tool_call("a", "z", None)), result("a")],
            ["unknown_dependency"],
            ["a", "done"],
        ),
        (
            [
                make_tool_call_message(make_tool_call("a", arguments="{cut")),
                result("a"),
            ],
            ["unreadable_arguments"],
            ["a", "done"],
        ),
        (
            [result("a"), make_tool_call_message(make_tool_call("a", "a"))],
            ["circular_dependency"],
            ["a", "done"],
        ),
        (
            [
                make_tool_call_message(
                    make_tool_call("c", "a"),
                    make_tool_call("a", "b"),
                    make_tool_call("b", "a"),
                )
            ],
            ["circular_dependency", "missing_result"],
            [*"cab"],
        ),
        (
            [{"role": None, "tool_calls": "[cut"}],
            ["unknown_role", "unreadable_calls"],
            [""],
        ),
    ]
    rows = format_and_collect(
        make_messages_df(spark, *(messages for messages, _, _ in cases))
    )
    assert [(row.faults, summarize_entries(row), row.valid) for row in rows] == [
        (*case[1:], False) for case in cases
    ]


def test_calls_are_topologically_sorted_across_parts(spark):
    rng, conversations = random.Random(0), []
    for _ in range(20):
        calls = [
            make_tool_call(
                str(i), *map(str, rng.sample(range(i), min(i, rng.randrange(3))))
            )
            for i in range(9)
        ]
        conversations.append(rng.sample(calls, len(calls)))
    rows = format_and_collect(
        make_messages_df(
            spark,
            *(
                [make_tool_call_message(call) for call in calls]
                for calls in conversations
            ),
        ),
        part_size=4,
    )
    for conv_id, calls in enumerate(conversations):
        parts = rows[3 * conv_id : 3 * conv_id + 3]
        call_order = summarize_entries(*parts)
        assert [(part.part, part.n_entries) for part in parts] == [
            (0, 4),
            (1, 4),
            (2, 1),
        ]
        assert all(
            call_order.index(dependency) < call_order.index(call["id"])
            for call in calls
            for dependency in call["depends_on"]
        )


def test_handles_nulls_ties_duplicates_long_texts_and_missing_or_colliding_columns(
    spark,
):
    turns = [
        (None, "last"),
        (1, "x" * 2_000_000),
        (0, None),
        (2, "tied"),
        (2, "tied"),
        (2, "tied too"),
    ]
    messages = [
        {"conv_id": None, "turn": turn, "role": "user", "text": text}
        for turn, text in turns
    ]
    no_tools_df = with_clashing_columns(
        make_messages_df(spark, messages).drop("tool_calls", "tool_call_id")
    )
    (row,) = format_and_collect(no_tools_df)
    assert row.valid and sorted(map(len, summarize_entries(row)[2:4])) == [4, 8]
    assert [summarize_entries(row)[index] for index in (0, 1, 4)] == [
        "",
        "x" * 2_000_000,
        "last",
    ]
    assert format_and_collect(make_messages_df(spark, messages[::-1])) == [row]
    assert format_and_collect(no_tools_df.limit(0)) == []


@pytest.mark.parametrize("turn", ["id", "0"])
def test_large_conversation_is_split_across_tasks(spark, configure, turn):
    configure(LARGE_SCALE_CONF)
    messages_df = spark.range(8000).selectExpr(
        "1 as conv_id", f"{turn} as turn", "'user' as role", "string(id) as text"
    )
    parts = []
    stages = measure_shuffle_rows_per_task(
        spark, lambda: parts.extend(format_and_collect(messages_df, part_size=100))
    )
    assert (
        max(map(max, stages)) < 2500
        and [part.n_entries for part in parts] == [100] * 80
    )
