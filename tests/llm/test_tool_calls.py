"""Tests for linking tool calls to their results. All conversations, tools and arguments are synthetic."""

import json
from collections import defaultdict

import pytest

from gridloom.llm.tool_calls import link_tool_calls, build_transcripts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_jvm_df,
    uses_python_udf,
    with_conflicting_columns,
)

BASE_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
WEATHER_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "properties": {"city": {"type": "string"}},
}
TOOLS = [("weather", json.dumps(WEATHER_SCHEMA))] * 2 + [
    ("any", None),
    ("broken", "{"),
    (None, None),
]


def make_text_turn(turn, role, text):
    return turn, role, text, None, None


def make_tool_call_turn(turn, *calls, text=None):
    return turn, "assistant", text, list(calls), None


def call(call_id, *depends_on, name="any", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def result(turn, call_id, text="done"):
    return turn, "tool", text, None, call_id


CONVERSATIONS = {
    1: [
        make_text_turn(0, "user", "Plan a trip"),
        result(0, "b"),
        make_tool_call_turn(
            1,
            call("c", "b", "a"),
            call("b", "a"),
            call("a"),
            call("d"),
            text="One moment",
        ),
        make_text_turn(2, "assistant", "Here it is"),
        *(result(9, call_id) for call_id in "acdd"),
    ],
    2: [
        make_tool_call_turn(1, call("a", "b")),
        result(2, "a"),
        make_text_turn(3, "user", "Well?"),
        make_tool_call_turn(4, call("b")),
        result(5, "b"),
    ],
    3: [
        make_tool_call_turn(
            1,
            call("a", "b"),
            call("b", "a"),
            call("c", "b"),
            call("d", "d"),
            call("e", "nowhere", None),
        )
    ],
    4: [
        make_tool_call_turn(1, call("a"), call(None), None),
        make_tool_call_turn(2, call("a")),
        *(
            result(3, "a", "first"),
            result(4, "a", "second"),
            result(5, "stray"),
            result(6, None),
        ),
    ],
    5: [
        make_tool_call_turn(
            1,
            call(
                "a",
                name="weather",
                arguments=' {"z": [1.50, {"b": null, "a": "\\u00e9"}],\n "city": "Oslo"}',
            ),
            call("b", name="weather", arguments='{"city": 5}'),
            call("c", name="weather", arguments='{"city": '),
            call("d", name="absent"),
            call("e", name="broken"),
        ),
        *(result(2, call_id) for call_id in "abcde"),
    ],
    6: [
        message
        for n in range(400)
        for message in (
            make_tool_call_turn(n, call(str(n), *[str(n - 1)][:n])),
            result(n, str(n)),
        )
    ],
    None: [
        *(make_text_turn(0, "user", text) for text in "ba"),
        make_text_turn(None, None, None),
        make_tool_call_turn(None, call("a")),
        result(7, "a"),
    ],
}


@pytest.fixture(scope="module")
def tools(spark):
    return make_jvm_df(spark, TOOLS, "name string, parameters string")


@pytest.fixture(scope="module")
def linked(spark, tools):
    rows = [
        (conv_id, *message)
        for conv_id, messages in CONVERSATIONS.items()
        for message in messages
    ]
    turns_df = make_jvm_df(
        spark,
        rows[::-1],
        f"{BASE_TURN_SCHEMA}, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string",
    )
    turns_df = with_conflicting_columns(
        turns_df, ["key", "name", "message", "position", "kind"]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("gridloom.llm.tool_calls.MESSAGES_PER_TASK", 100)
        return link_tool_calls(turns_df, tools).cache()


@pytest.fixture(scope="module")
def messages(linked):
    rows_by_conv_id = defaultdict(list)
    for row in linked.orderBy("position").collect():
        assert row.position == len(rows_by_conv_id[row.conv_id])
        rows_by_conv_id[row.conv_id].append(row)
    return rows_by_conv_id


def format_event_sequence(rows):
    return " ".join(
        {"text": "text", "call": f"{row.call_id}?", "result": f"{row.call_id}!"}[
            row.kind
        ]
        for row in rows
    )


def test_calls_are_ordered_after_dependency_results(messages):
    assert (
        format_event_sequence(messages[1]) == "text text a? d? a! d! b? b! c? c! text"
    )
    assert format_event_sequence(messages[2]) == "text b? b! a? a!"
    assert format_event_sequence(messages[6]) == " ".join(
        f"{n}? {n}!" for n in range(400)
    )
    assert not any(row.problems for conv_id in (1, 2, 6) for row in messages[conv_id])


def test_flags_cycles_and_unknown_dependencies(messages):
    cyclic = [(call_id, ["missing_result", "dependency_cycle"]) for call_id in "abcd"]
    unknown = "e", ["missing_result", "unknown_dependency"]
    assert [(row.call_id, row.problems) for row in messages[3]] == [*cyclic, unknown]


def test_skewed_dependencies_without_broadcast_joins(spark, tools, no_broadcasts):
    dependent_turns = [
        make_tool_call_turn(1, call(str(n), "hub", *["nowhere"][: n % 2]))
        for n in range(90)
    ]
    rows = [
        (1, *message)
        for message in (
            *dependent_turns,
            make_tool_call_turn(2, call("hub")),
            result(3, "hub"),
        )
    ]
    turns_df = make_jvm_df(
        spark,
        rows,
        f"{BASE_TURN_SCHEMA}, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string",
    )
    hub_call, hub_result, *dependent_calls = (
        link_tool_calls(turns_df, tools).orderBy("position").collect()
    )
    assert [(row.kind, row.call_id) for row in (hub_call, hub_result)] == [
        ("call", "hub"),
        ("result", "hub"),
    ]
    unknown_flags = sorted(
        (int(row.call_id), "unknown_dependency" in row.problems)
        for row in dependent_calls
    )
    assert unknown_flags == [(n, n % 2 == 1) for n in range(90)]


def test_links_each_id_once_and_flags_duplicate_or_missing_ids(messages):
    assert format_event_sequence(messages[4]) == "a? None? None? a! a? a! stray! None!"
    assert [row.problems for row in messages[4]] == [
        *(
            [],
            ["missing_id"],
            ["missing_id", "unknown_tool", "malformed_arguments"],
            [],
        ),
        *(["duplicate_id"], ["duplicate_result"], ["orphan_result"], ["orphan_result"]),
    ]
    assert (
        messages[4][3].message
        == '{"content":"first","name":"any","role":"tool","tool_call_id":"a"}'
    )


def test_arguments_are_validated_and_canonicalised(messages):
    calls = messages[5][:5]
    expected = [
        [],
        ["$.city: type"],
        ["malformed_arguments"],
        ["unknown_tool"],
        ["malformed_schema"],
    ]
    assert [row.problems for row in calls] == expected
    assert (
        '"arguments":{"city":"Oslo","z":[1.5,{"a":"é","b":null}]}' in calls[0].message
    )
    assert json.loads(calls[2].message)["tool_call"]["arguments"] == '{"city": '
    for row in (row for rows in messages.values() for row in rows):
        assert row.message == json.dumps(
            json.loads(row.message), sort_keys=True, separators=",:", ensure_ascii=False
        )


def test_ordering_with_nulls_and_tied_turns(messages):
    assert format_event_sequence(messages[None]) == "text a? a! text text"
    assert [json.loads(row.message).get("content") for row in messages[None]] == [
        None,
        None,
        "done",
        "a",
        "b",
    ]


def test_long_conversation_is_split_into_parts(linked, messages):
    transcripts_df = build_transcripts(linked, messages_per_part=300)
    parts = transcripts_df.where("conv_id = 6").orderBy("part").collect()
    assert [(row.n_messages, row.n_calls) for row in parts] == [
        (300, 150),
        (300, 150),
        (200, 100),
    ]
    concatenated = [
        message for row in parts for message in json.loads(row.transcript)["messages"]
    ]
    assert concatenated == [
        json.loads(row.message) for row in messages[6]
    ] and not uses_python_udf(transcripts_df)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd texts", "no rows"])
def test_chat_without_tool_call_columns(spark, tools, texts):
    turns_df = make_jvm_df(
        spark,
        [(1, turn, "user", text) for turn, text in enumerate(texts)],
        BASE_TURN_SCHEMA,
    )
    linked_rows = (
        link_tool_calls(turns_df, tools.limit(0)).orderBy("position").collect()
    )
    assert [json.loads(row.message)["content"] for row in linked_rows] == texts
