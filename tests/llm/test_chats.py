"""Tests for chat formatting and validation. All chat turns and tools are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import stored_rows, table, with_conflicting_columns
from wickline.llm import chats, queries
from wickline.llm.json_schema import matches_schema, parse_strict_json

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {chats.CALLS_TYPE}, tool_call_id string"
TOOLS = {"look": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def make_tool_call_message(turn, *calls):
    return turn, "assistant", None, list(calls), None


def make_tool_call(call_id, *dependencies, name="look", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(dependencies) or None,
    }


def result(turn, call_id, text="done"):
    return turn, "tool", text, None, call_id


def make_text_message(turn, text, role="user"):
    return turn, role, text, None, None


def format_conversations(spark, conversations, **options):
    rows = [
        (conv_id, *message)
        for conv_id, messages in conversations.items()
        for message in messages
    ]
    return chats.format_chats(
        with_conflicting_columns(table(spark, MESSAGE_SCHEMA, rows[::-1])),
        TOOLS,
        **options,
    )


def test_serializes_calls_and_results_as_canonical_json_in_topological_order(spark):
    non_canonical_json = ' { "z" : [1.0, {"b": null, "a": "\\u00e9"}], "n": 2 } '
    call_message = make_tool_call_message(
        1,
        make_tool_call("d", "c", "b"),
        make_tool_call("b", "a"),
        make_tool_call("a", arguments=non_canonical_json),
        make_tool_call("c", "a"),
    )
    messages = [
        make_text_message(0, 'a "quote"\n'),
        call_message,
        *map(result, range(2, 6), "dcba"),
        make_text_message(6, "bye", "assistant"),
    ]
    records_df = format_conversations(spark, {1: messages * 2})
    (record,) = records_df.collect()
    parsed = json.loads(record.json)["messages"]
    assert record[:6] == (1, 0, 7, 4, True, [])
    assert [call["id"] for call in parsed[1]["tool_calls"]] == list("abcd")
    assert [message["tool_call_id"] for message in parsed[2:6]] == list("abcd")
    assert '"arguments":{"n":2,"z":[1,{"a":"é","b":null}]}' in record.json
    assert record.json == json.dumps(
        {"messages": parsed}, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    plan = records_df._jdf.queryExecution().executedPlan().toString()
    assert "HashJoin" in plan and not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow")
    )


def test_reports_all_validation_errors_without_dropping_messages(spark):
    cases = [
        (
            [
                make_text_message(0, None),
                make_text_message(1, ""),
                make_text_message(2, "x" * 1_000_000),
            ],
            [],
        ),
        (
            [make_text_message(None, "x"), make_text_message(0, "y", None)],
            ["no_turn", "unknown_role"],
        ),
        ([make_text_message(0, "x"), make_text_message(0, "y")], ["repeated_turn"]),
        (
            [
                make_tool_call_message(0, make_tool_call("a", name="other")),
                result(1, "a"),
            ],
            ["unknown_tool"],
        ),
        (
            [
                make_tool_call_message(0, make_tool_call("a", arguments='{"n": 1.5}')),
                result(1, "a"),
            ],
            ["invalid_arguments"],
        ),
        (
            [
                make_tool_call_message(
                    0, make_tool_call("a", arguments='{"n": 1} junk')
                ),
                result(1, "a"),
            ],
            ["malformed_arguments"],
        ),
        ([make_tool_call_message(0, make_tool_call("a"))], ["missing_result"]),
        (
            [
                make_tool_call_message(0, make_tool_call("a")),
                result(1, "a"),
                result(2, "a"),
            ],
            ["repeated_result"],
        ),
        (
            [
                make_tool_call_message(0, make_tool_call("a")),
                make_tool_call_message(1, make_tool_call("a")),
                result(2, "a"),
            ],
            ["repeated_call_id"],
        ),
        ([result(0, "a"), result(1, None)], ["orphan_result"]),
        (
            [result(0, "a"), make_tool_call_message(1, make_tool_call("a"))],
            ["early_result"],
        ),
        (
            [
                make_tool_call_message(0, make_tool_call("a", "b")),
                result(1, "a"),
                make_tool_call_message(2, make_tool_call("b")),
                result(3, "b"),
            ],
            ["unknown_dependency"],
        ),
        (
            [
                make_tool_call_message(0, make_tool_call("a")),
                result(1, "a"),
                make_tool_call_message(2, make_tool_call("b", "a")),
                result(3, "b"),
            ],
            [],
        ),
        (
            [
                make_tool_call_message(
                    0, make_tool_call("a", "b"), make_tool_call("b", "a")
                ),
                result(1, "a"),
                result(2, "b"),
            ],
            ["dependency_cycle"],
        ),
        (
            [
                make_tool_call_message(
                    0, None, make_tool_call(None, name=None, arguments=None)
                )
            ],
            ["malformed_arguments", "missing_result"],
        ),
    ]
    conversations = {
        conv_id: messages for conv_id, (messages, _) in enumerate(cases)
    } | {None: [make_text_message(0, "x")]}
    records_by_id = {
        row.conv_id: row for row in format_conversations(spark, conversations).collect()
    }
    assert records_by_id.pop(None).faults == ["no_conversation"]
    for conv_id, (messages, expected_errors) in enumerate(cases):
        assert (records_by_id[conv_id].faults, records_by_id[conv_id].valid) == (
            expected_errors,
            not expected_errors,
        )
        assert len(json.loads(records_by_id[conv_id].json)["messages"]) == len(messages)


def test_splits_long_conversation_into_parts(spark):
    long_conversation = [
        make_text_message(turn // 2, f"{turn:03d}") for turn in range(250)
    ]
    records = sorted(
        format_conversations(
            spark,
            {1: long_conversation + long_conversation[:9], 2: long_conversation[:100]},
            max_messages=100,
        ).collect()
    )
    assert [row[:3] for row in records] == [
        (1, 0, 100),
        (1, 1, 100),
        (1, 2, 50),
        (2, 0, 100),
    ]
    contents = [
        message["content"]
        for row in records[:3]
        for message in json.loads(row.json)["messages"]
    ]
    assert contents == [text for _, _, text, _, _ in long_conversation]


def test_round_trips_conversations_without_tool_columns(spark, sample_dir):
    records = chats.format_chats(
        queries.read_table(spark, sample_dir, "conversations"), {}
    ).collect()
    parsed = [
        (row.conv_id, message)
        for row in sorted(records)
        for message in json.loads(row.json)["messages"]
    ]
    actual = [
        (conv_id, message["role"], message["content"]) for conv_id, message in parsed
    ]
    input_rows = sorted(
        stored_rows(sample_dir, "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    )
    assert actual == [(row["conv_id"], row["role"], row["text"]) for row in input_rows]


def test_empty_input_returns_no_records(spark):
    assert format_conversations(spark, {}).isEmpty()


def test_validates_nested_json_schemas(spark):
    tags_schema = {
        "type": "array",
        "items": {"type": "string", "pattern": "^a", "maxLength": 3},
        "minItems": 1,
    }
    number_schema = {"type": ["number", "null"], "minimum": 0, "maximum": 9}
    properties = {
        "tags": tags_schema,
        "n": number_schema,
        "mode": {"enum": ["on", 1]},
        "inner": {"required": ["x"]},
    }
    schema = {"type": "object", "properties": properties, "required": ["tags"]}
    schema["additionalProperties"] = {"type": "boolean"}
    valid_cases = [
        '"tags":["ab"]',
        '"tags":["a"],"n":null,"mode":1.0,"inner":{"x":null},"b":true',
        '"tags":["a"],"inner":5',
    ]
    invalid_cases = [
        "",
        '"tags":[]',
        '"tags":["b"]',
        '"tags":["abcd"]',
        '"tags":[1]',
        '"tags":[null]',
        '"tags":"a"',
    ]
    invalid_fields = [
        '"n":"1"',
        '"n":9.5',
        '"mode":"1"',
        '"mode":null',
        '"inner":{}',
        '"x":0',
    ]
    invalid_cases += [f'"tags":["a"],{field}' for field in invalid_fields]
    texts = [f"{{{properties}}}" for properties in valid_cases + invalid_cases] + [
        "null",
        "[]",
    ]
    parsed_df = table(spark, "text string", zip(texts)).select(
        parse_strict_json(F.col("text")).alias("value")
    )
    actual = [
        row[0]
        for row in parsed_df.select(matches_schema(F.col("value"), schema)).collect()
    ]
    assert actual == [True] * len(valid_cases) + [False] * (len(invalid_cases) + 2)
    with pytest.raises(ValueError, match="oneOf"):
        matches_schema(F.col("value"), {"oneOf": []})


def test_strict_parser_requires_exactly_one_valid_json_value(spark):
    texts_df = table(
        spark,
        "text string",
        zip([None, "", "1,2", '1,"x"] junk', '{"a":1,"a":2}', "{'a':1}", "{}"]),
    )
    assert [
        row[0]
        for row in texts_df.select(
            parse_strict_json(F.col("text")).isNotNull()
        ).collect()
    ] == [False] * 6 + [True]
