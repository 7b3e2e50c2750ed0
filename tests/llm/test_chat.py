"""Test tool call linking, ordering and validation. All chat turns are synthetic."""

import json

import pytest

from kerbwatch.llm import chat, json_values
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    }
}


def make_tool_call(call_id: str, x: object = 1, name: str = "add") -> str:
    payload = json.dumps({"name": name, "id": call_id, "arguments": {"x": x}})
    return f"<tool_call>{payload}</tool_call>"


def make_assistant_turn(*calls: str) -> tuple[str, str]:
    return "assistant", " ".join(calls)


def make_tool_turn(call_id: str) -> tuple[str, str]:
    return "tool", json.dumps({"tool_call_id": call_id, "content": 2.0})


def collect_transcripts(spark, *conversations: list[tuple], **options) -> list:
    rows = [
        (c, t, *turn)
        for c, turns in enumerate(conversations)
        for t, turn in enumerate(turns)
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows * 2, TURNS_SCHEMA), "json", "place", "errors"
    )
    return sorted(
        chat.build_transcripts(chat.link_messages(turns_df, TOOLS), **options).collect()
    )


def test_calls_follow_dependencies_and_results_follow_calls(spark):
    assistant_turn = make_assistant_turn(
        "Sure.", make_tool_call("b", {"$ref": "a"}), make_tool_call("a", 1.0)
    )
    (row,) = collect_transcripts(
        spark,
        [
            ("user", 'Größe "1"?'),
            assistant_turn,
            make_tool_turn("b"),
            make_tool_turn("a"),
        ],
    )
    assert (row.n_messages, row.n_calls, row.errors) == (6, 2, [])
    assert row.json == (
        '{"messages":[{"content":"Größe \\"1\\"?","role":"user"},'
        '{"content":"Sure.","role":"assistant"},'
        '{"role":"assistant","tool_call":{"arguments":{"x":1},"id":"a","name":"add"}},'
        '{"content":2,"role":"tool","tool_call_id":"a"},'
        '{"role":"assistant","tool_call":{"arguments":{"x":{"$ref":"a"}},"id":"b","name":"add"}},'
        '{"content":2,"role":"tool","tool_call_id":"b"}]}'
    )
    assert json_values.to_canonical_json(json_values.parse(row.json)) == row.json


def test_reports_each_error_without_dropping_messages(spark):
    result_a = make_tool_turn("a")
    result_b = make_tool_turn("b")
    dependent_call = make_tool_call("a", {"$ref": "b"})
    cases = [
        (
            [
                make_assistant_turn(make_tool_call("b")),
                result_b,
                make_assistant_turn(dependent_call),
                result_a,
            ],
            4,
            [],
        ),
        ([make_assistant_turn(make_tool_call("a", "one")), result_a], 2, ["type:$.x"]),
        (
            [make_assistant_turn(make_tool_call("a", name="sub")), result_a],
            2,
            ["unknown_tool"],
        ),
        ([make_assistant_turn(make_tool_call("a"))], 1, ["unanswered_call"]),
        ([result_a], 1, ["orphan_result"]),
        ([result_a, make_assistant_turn(make_tool_call("a"))], 2, ["early_result"]),
        (
            [make_assistant_turn(make_tool_call("a")), result_a, result_a],
            3,
            ["duplicate_result"],
        ),
        (
            [make_assistant_turn(make_tool_call("a"), make_tool_call("a")), result_a],
            3,
            ["duplicate_call"],
        ),
        ([make_assistant_turn(dependent_call), result_a], 2, ["unresolved_reference"]),
        (
            [
                make_assistant_turn(dependent_call),
                result_a,
                make_assistant_turn(make_tool_call("b")),
                result_b,
            ],
            4,
            ["unresolved_reference"],
        ),
        (
            [
                make_assistant_turn(dependent_call, make_tool_call("b", {"$ref": "a"})),
                result_a,
                result_b,
            ],
            4,
            ["cyclic_reference"],
        ),
        ([make_assistant_turn("<tool_call>" + "[" * 100_000)], 1, ["malformed_call"]),
        ([("tool", None), (None, None)], 2, ["malformed_result", "unknown_role"]),
    ]
    rows = collect_transcripts(spark, *(turns for turns, _, _ in cases))
    assert [(row.n_messages, row.errors) for row in rows] == [
        case[1:] for case in cases
    ]


def test_splits_long_conversation_into_ordered_parts(any_spark):
    turns = [
        turn
        for n in range(100)
        for turn in (
            make_assistant_turn(make_tool_call(f"c{n}")),
            make_tool_turn(f"c{n}"),
        )
    ]
    parts = collect_transcripts(
        any_spark, [*turns, ("user", "long " * 200_000)], part_bytes=2000
    )
    messages = [
        message for part in parts for message in json.loads(part.json)["messages"]
    ]
    assert len(parts) > 5 and len(messages[-1]["content"]) == 1_000_000
    assert [message["tool_call_id"] for message in messages[1::2]] == [
        f"c{n}" for n in range(100)
    ]


def test_null_keys_tied_turns_and_empty_input(spark):
    rows = [
        (None, None, *make_assistant_turn(make_tool_call("a"))),
        (None, 1, *make_tool_turn("a")),
        (None, 1, "user", "hi"),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    messages = (
        chat.link_messages(turns_df, TOOLS).orderBy(*chat.MESSAGE_SORT_KEYS).collect()
    )
    assert [(m.kind, m.errors) for m in messages] == [
        ("call", []),
        ("result", []),
        ("text", []),
    ]
    assert chat.build_transcripts(
        chat.link_messages(turns_df.limit(0), TOOLS)
    ).isEmpty()


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        (True, {"type": ["integer", "null"]}, ["type:$"]),
        (True, {"enum": [1]}, ["enum:$"]),
        (
            3,
            {"type": "number", "minimum": 3, "exclusiveMaximum": 3},
            ["exclusiveMaximum:$"],
        ),
        (
            "ab",
            {"pattern": "^b", "maxLength": 1, "minimum": 9},
            ["pattern:$", "maxLength:$"],
        ),
        (
            [1, "a"],
            {"items": {"const": 1}, "minItems": 3},
            ["minItems:$", "const:$[1]"],
        ),
        ({"a": 1}, {"required": ["b"]}, ["required:$.b"]),
        ({"a": 1}, {"additionalProperties": False}, ["unexpected:$.a"]),
        (1.5, {"anyOf": [{"type": "integer"}, {"maximum": 1}]}, ["anyOf:$"]),
        ({"$ref": "a"}, {"type": "string"}, []),
    ],
)
def test_schema_violations(value, schema, expected):
    json_values.require_supported(schema)
    assert list(json_values.iter_violations(value, schema)) == expected


@pytest.mark.parametrize("text", ["NaN", "1e999", '{"a":1,"a":2}', '"\\ud800"', ""])
def test_rejects_json_without_a_unique_canonical_form(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="allOf"):
        json_values.require_supported({"properties": {"x": {"allOf": []}}})
