"""Tests for linking, ordering, validating and serialising tool calls. All chat turns are synthetic."""

import json
import re

import pytest
from pyspark.sql.functions import col, lit, parse_json, sort_array

from tests.helpers import get_executed_plan
from wattmill.llm.json_schema import find_schema_violations
from wattmill.llm.tool_calls import link_tool_calls, build_transcripts
from wattmill.operators.frames import create_literal_frame

COLUMNS = {"conv_id": "long", "turn": "long"} | dict.fromkeys(
    ("role", "text", "tool_calls", "tool_call_id"), "string"
)
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "integer", "maximum": 9}},
        "required": ["a"],
    }
}


def call(call_id, *dependencies, name="add", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": {"a": 1} if arguments is None else arguments,
        "depends_on": dependencies,
    }


def make_tool_call_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, json.dumps(calls), None


def answers(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


INVALID_CONVERSATIONS = {
    10: ([make_tool_call_turn(10, 0, call("x"))], ["missing_result"]),
    11: ([answers(11, 0, "x")], ["orphan_result"]),
    12: (
        [
            make_tool_call_turn(12, 0, call("x")),
            answers(12, 1, "x"),
            answers(12, 2, "x"),
        ],
        ["orphan_result"],
    ),
    13: (
        [make_tool_call_turn(13, 0, call("x"), call("x")), answers(13, 1, "x")],
        ["duplicate_id"],
    ),
    14: (
        [
            make_tool_call_turn(14, 0, call("x")),
            answers(14, 1, "x"),
            make_tool_call_turn(14, 2, call("x")),
        ],
        ["duplicate_id"],
    ),
    15: (
        [
            make_tool_call_turn(15, 0, call("x", "y"), call("y", "x")),
            answers(15, 1, "x"),
            answers(15, 2, "y"),
        ],
        ["cyclic_dependency"],
    ),
    16: (
        [
            make_tool_call_turn(16, 0, call("x", "y")),
            answers(16, 1, "x"),
            make_tool_call_turn(16, 2, call("y")),
            answers(16, 3, "y"),
        ],
        ["unmet_dependency"],
    ),
    17: (
        [make_tool_call_turn(17, 0, call(None, name=None))],
        ["missing_id", "unknown_tool"],
    ),
    18: (
        [
            make_tool_call_turn(18, 0, call("x", arguments="{broken")),
            answers(18, 1, "x"),
        ],
        ["malformed_arguments"],
    ),
    19: (
        [
            make_tool_call_turn(19, 0, call("x", arguments={"a": 10})),
            answers(19, 1, "x"),
        ],
        ["invalid_arguments $.a: maximum"],
    ),
    20: ([(20, 0, "assistant", "", "not JSON", None)], ["unreadable_calls"]),
    21: (
        [make_tool_call_turn(21, 0, call("x", None)), answers(21, 1, "x")],
        ["unmet_dependency"],
    ),
    22: (
        [make_tool_call_turn(22, 0, call("x", "y")), answers(22, 1, "y")],
        ["missing_result", "orphan_result", "unmet_dependency"],
    ),
}


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [
        (1, 0, "user", 'Add "these"\nnumbers: ü', None, None),
        answers(1, 1, "first", "early"),
        make_tool_call_turn(
            1,
            2,
            call("third", "second", "first"),
            call("second", "first"),
            call("first", arguments='{"z": [{"y":1, "x":2}], "a": 2}'),
        ),
        answers(1, 5, "second"),
        answers(1, 5, "second"),
        answers(1, 3, "third"),
        (1, 4, "assistant", "Finished.", None, None),
        (None, None, None, None, None, None),
        make_tool_call_turn(4, 0, call("slow")),
        make_tool_call_turn(4, 30, call("next", "slow")),
        answers(4, 31, "next", "soon"),
        answers(4, 70, "slow", "late"),
        *[(5, 0, "user", "again", None, None)] * 100,
        *(row for rows, _ in INVALID_CONVERSATIONS.values() for row in rows),
        *((2, turn, "user", str(turn), None, None) for turn in range(50)),
        *((3, n % 2, "user", f"{n % 2} {n}", None, None) for n in range(300)),
    ]
    messages = create_literal_frame(spark, COLUMNS, rows).withColumns(
        dict.fromkeys(("place", "id", "calls"), lit("extra"))
    )
    parts_by_conversation = {}
    for row in (
        build_transcripts(messages, TOOLS, part_turns=20)
        .orderBy("part", "slice")
        .collect()
    ):
        parts_by_conversation.setdefault(row.conv_id, []).append(row)
    return parts_by_conversation


def contents(parts):
    return [
        message["content"]
        for part in parts
        for message in json.loads(part.json)["messages"]
    ]


def test_results_follow_calls_in_dependency_order(formatted):
    (transcript,) = formatted[1]
    messages = json.loads(transcript.json)["messages"]
    assert [tool_call["id"] for tool_call in messages[1]["tool_calls"]] == [
        "first",
        "second",
        "third",
    ]
    assert [message.get("tool_call_id") for message in messages] == [
        None,
        None,
        "first",
        "second",
        "third",
        None,
    ]
    assert messages[1]["tool_calls"][0]["arguments"] == {
        "a": 2,
        "z": [{"x": 2, "y": 1}],
    }
    assert messages[2] == {
        "content": "early",
        "name": "add",
        "role": "tool",
        "tool_call_id": "first",
    }
    assert (
        transcript.valid,
        transcript.n_messages,
        transcript.n_calls,
        transcript.n_results,
    ) == (True, 6, 3, 3)


def test_all_json_is_canonical(formatted):
    for part in (part for parts in formatted.values() for part in parts):
        assert part.json == json.dumps(
            json.loads(part.json),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )


@pytest.mark.parametrize("conv_id", INVALID_CONVERSATIONS)
def test_invalid_conversation_reports_validation_errors(formatted, conv_id):
    assert [(part.valid, part.faults) for part in formatted[conv_id]] == [
        (False, INVALID_CONVERSATIONS[conv_id][1])
    ]


def test_all_null_row_becomes_default_message(formatted):
    assert [part.json for part in formatted[None]] == [
        '{"messages":[{"content":"","role":"unknown"}]}'
    ]


def test_splitting_long_and_skewed_conversations_preserves_all_messages_in_order(
    formatted,
):
    assert [part.n_messages for part in formatted[2]] == [20, 20, 10]
    assert contents(formatted[2]) == [str(turn) for turn in range(50)]
    assert [text[0] for text in contents(formatted[3])] == ["0"] * 150 + ["1"] * 150
    assert max(part.n_messages for part in formatted[3]) <= 30


def test_result_is_assigned_to_same_part_as_its_call(formatted):
    assert [(part.valid, contents([part])) for part in formatted[4]] == [
        (True, ["", "late"]),
        (True, ["", "soon"]),
    ]


def test_deduplicates_identical_rows(formatted):
    assert contents(formatted[5]) == ["again"]


def test_linking_shuffles_text_once(spark, capsys):
    linked = link_tool_calls(
        create_literal_frame(
            spark, COLUMNS, [make_tool_call_turn(1, 0, call("x")), answers(1, 1, "x")]
        ),
        TOOLS,
    )
    assert [(row.turn, row.is_result) for row in linked.orderBy("place").collect()] == [
        (0, False),
        (1, True),
    ]
    linked.explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"ReadSchema: .*text:", plan)) == 1
    # Text is shuffled once, inside the deduplication aggregation buffers, so no Exchange lists it as a column.
    assert not re.search(r"\) Exchange\n.*(text|contents)#", plan)


def test_input_without_tool_columns_skips_python_udfs(spark):
    messages = create_literal_frame(spark, COLUMNS).drop("tool_calls", "tool_call_id")
    linked = link_tool_calls(messages, {})
    assert "Python" not in get_executed_plan(linked)
    assert linked.collect() == []


def test_validates_values_against_json_schema(spark):
    schema = {
        "type": "object",
        "required": ["unit"],
        "additionalProperties": False,
        "properties": {
            "unit": {"enum": ["kW", 1, None]},
            "name": {"type": ["string", "null"], "minLength": 2, "pattern": "^[a-z]+$"},
            "points": {
                "type": "array",
                "maxItems": 2,
                "items": {"additionalProperties": {"type": "integer", "minimum": 0}},
            },
        },
    }
    cases = {
        '{"unit": null, "name": null, "points": [{"x": 2.0}, 7]}': [],
        '{"unit": "1", "name": "A"}': [
            "$.name: minLength",
            "$.name: pattern",
            "$.unit: enum",
        ],
        '{"name": 5, "other": 1}': [
            "$.name: type",
            "$.unit: required",
            "$: additionalProperties",
        ],
        '{"unit": 1, "points": [{"x": -1}, {"y": 0.5}, {"y": "3"}]}': [
            "$.points: maxItems",
            "$.points[].*: minimum",
            "$.points[].*: type",
        ],
        "[1]": ["$: type"],
    }
    values = create_literal_frame(
        spark, {"value": "string"}, [(value,) for value in cases]
    )
    assert (
        dict(
            values.select(
                "value", sort_array(find_schema_violations(parse_json("value"), schema))
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(col("value"), {"items": {"oneOf": []}})
