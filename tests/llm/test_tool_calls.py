"""Tests for linking, ordering, validating and serialising tool calls. All chats are synthetic."""

import json
import random
from graphlib import TopologicalSorter

import pytest
from pyspark.sql import functions as F

from meterlens.llm.json_values import parse_json_strict, find_schema_violations
from meterlens.llm.tool_calls import (
    TOOL_CALLS_SCHEMA,
    build_chat_records,
    link_tool_calls,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_table_rows,
    table,
    with_conflicting_columns,
)
from tests.support import rows

CHAT_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
MESSAGE_SCHEMA = f"{CHAT_SCHEMA}, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id STRING"
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", None]},
        "at": {
            "type": "array",
            "items": {"type": ["object", "null"], "required": ["x"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"weather": WEATHER_TOOL_SCHEMA, "any": {}}


def call(call_id, *depends_on, name="any", arguments="{}") -> tuple:
    return (call_id, name, arguments, list(depends_on))


def make_tool_call_message(conv_id, turn, *calls) -> tuple:
    return (conv_id, turn, "assistant", None, list(calls))


def make_tool_result_message(conv_id, turn, call_id, text="done") -> tuple:
    return (conv_id, turn, "tool", text, None, call_id)


def to_canonical_json(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_validates_each_json_schema_keyword(spark):
    cases = {
        '{"city": "A", "days": 7, "unit": null, "at": [null, {"x": null}]}': [],
        '{"city": "A", "days": 1.0}': [],
        '{"city": "a", "days": 0}': ["$.city: pattern", "$.days: minimum"],
        '{"city": null, "days": 7.5}': [
            "$.city: type",
            "$.days: type",
            "$.days: maximum",
        ],
        '{"days": "9", "unit": "c"}': [
            "$.city: required",
            "$.days: type",
            "$.unit: enum",
        ],
        '{"city": "A", "at": [1, {}, 2]}': ["$.at[]: type", "$.at[].x: required"],
        '{"city": "A", "City": 1}': ["$: additionalProperties"],
        "[]": ["$: type"],
    }
    malformed = [
        None,
        "",
        "{",
        '{"a": 1} x',
        "1, 2",
        "1] [2",
        '{"a": 1, "a": 2}',
        "{'a': 1}",
    ]
    texts_df = table(spark, list(enumerate([*cases, *malformed])))
    parsed = parse_json_strict(F.col("text"))
    actual = rows(
        texts_df,
        "doc_id",
        F.when(parsed.isNotNull(), find_schema_violations(parsed, WEATHER_TOOL_SCHEMA)),
    )
    assert [violations for _, violations in actual] == [
        *cases.values(),
        *[None] * len(malformed),
    ]


def test_rejects_unsupported_json_schema_keyword(spark):
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(F.col("value"), {"properties": {"a": {"oneOf": []}}})


def test_serialises_conversation_to_canonical_json_in_dependency_order(spark):
    arguments = ' { "days" : 2.0, "city": "\\u004cima", "at": [{"y": "é", "x": 1}] } '
    messages = [
        make_tool_result_message(1, 0, "b", "logged early"),
        (1, 1, "user", 'Say "hi"\n'),
        make_tool_call_message(
            1, 2, call("b", "a"), call("a", name="weather", arguments=arguments)
        ),
        (1, 3, "assistant", "Sunny"),
        make_tool_result_message(1, 9, "a", "logged late"),
    ]
    parsed = {"city": "Lima", "days": 2, "at": [{"x": 1, "y": "é"}]}
    expected_events = [
        {"type": "message", "role": "user", "content": 'Say "hi"\n'},
        {"type": "message", "role": "assistant", "content": None},
        {
            "type": "tool_call",
            "id": "a",
            "name": "weather",
            "arguments": parsed,
            "depends_on": [],
        },
        {"type": "tool_result", "call_id": "a", "content": "logged late"},
        {
            "type": "tool_call",
            "id": "b",
            "name": "any",
            "arguments": {},
            "depends_on": ["a"],
        },
        {"type": "tool_result", "call_id": "b", "content": "logged early"},
        {"type": "message", "role": "assistant", "content": "Sunny"},
    ]
    messages_df = with_conflicting_columns(table(spark, messages * 2, MESSAGE_SCHEMA))
    assert rows(build_chat_records(messages_df, TOOL_SCHEMAS)) == [
        (1, 0, 0, 7, 2, [], True, to_canonical_json({"events": expected_events}))
    ]


def test_reports_all_validation_errors_without_dropping_events(spark):
    def make_calls_with_results(conv_id, *calls):
        return [
            make_tool_call_message(conv_id, 0, *calls),
            *(
                make_tool_result_message(conv_id, 1, tool_call[0])
                for tool_call in calls
            ),
        ]

    messages = [
        make_tool_call_message(1, 0, call("a")),
        make_tool_result_message(2, 0, "a"),
        *make_calls_with_results(3, call("a")),
        *(make_tool_call_message(3, turn, call("a")) for turn in range(2, 402)),
        *(make_tool_result_message(3, turn, "a") for turn in range(2, 402)),
        *make_calls_with_results(4, call("a", name="other"), call("b", arguments="{")),
        *make_calls_with_results(5, call("a", name="weather")),
        *make_calls_with_results(
            6, call("a", "b"), call("b", "a"), call("c", "a"), call("d", "d"), call("e")
        ),
        *make_calls_with_results(
            7, call("a", "later"), call("b", "nowhere"), call("c", None)
        ),
        make_tool_call_message(7, 2, call("later", "a")),
        make_tool_result_message(7, 3, "later"),
        make_tool_call_message(8, None, None),
        *make_calls_with_results(None, call("a")),
    ]
    events_df = link_tool_calls(
        table(spark, messages, MESSAGE_SCHEMA), TOOL_SCHEMAS
    ).cache()
    assert events_df.count() == len(messages) + sum(
        len(message[4] or []) for message in messages
    )
    problems_df = events_df.select("conv_id", F.explode("problems").alias("problem"))
    assert rows(problems_df.groupBy("conv_id", "problem").count()) == [
        (1, "unanswered", 1),
        (2, "orphan_result", 1),
        (3, "duplicate_call", 400),
        (3, "duplicate_result", 400),
        (4, "malformed_arguments", 1),
        (4, "unknown_tool", 1),
        (5, "invalid_argument $.city: required", 1),
        (6, "dependency_cycle", 4),
        (7, "unknown_dependency", 3),
        *(
            (8, problem, 1)
            for problem in ("malformed_arguments", "unanswered", "unknown_tool")
        ),
    ]


def test_sorts_random_dependencies_by_topological_level(spark):
    rng, messages, expected = random.Random(0), [], []
    for conv_id in range(30):
        graph = {
            f"c{n}": [f"c{m}" for m in range(n) if rng.random() < 0.2]
            for n in range(12)
        }
        shuffled_ids = rng.sample(list(graph), len(graph))
        messages.append(
            make_tool_call_message(
                conv_id,
                0,
                *(call(call_id, *graph[call_id]) for call_id in shuffled_ids),
            )
        )
        sorter = TopologicalSorter(graph)
        sorter.prepare()
        while ready := sorter.get_ready():
            expected += sorted(ready, key=shuffled_ids.index)
            sorter.done(*ready)
    events_df = link_tool_calls(
        table(spark, messages, MESSAGE_SCHEMA), TOOL_SCHEMAS
    ).filter("kind = 'tool_call'")
    actual = rows(events_df, "conv_id", "place", "json")
    assert [json.loads(text)["id"] for *_, text in actual] == expected


def test_splits_large_conversation_into_records_preserving_order(spark):
    messages = [
        (1, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS, -3)
    ]
    messages += [(1, turn, None, str(n)) for turn in (None, 9) for n in range(300)]
    messages_df = table(spark, messages, CHAT_SCHEMA)
    events_df = link_tool_calls(messages_df, {})
    records = (
        build_chat_records(messages_df, {}, 4, 50)
        .orderBy("first_turn", "part")
        .collect()
    )
    assert max(record.n_events for record in records) < 100
    assert [record.first_turn for record in records] == [None] * 6 + [-4, 0, 4] + [
        9
    ] * 6
    all_events = [
        event for record in records for event in json.loads(record.json)["events"]
    ]
    assert all_events == [
        json.loads(row.json) for row in events_df.orderBy("place").collect()
    ]
    assert [event["content"] for event in all_events[300:308]] == EDGE_CASE_TEXTS


def test_conversations_without_tool_calls_round_trip(spark, sample_data):
    messages_df = spark.read.parquet(f"{sample_data}/conversations.parquet")
    deserialised = [
        (conv_id, event["role"], event["content"])
        for conv_id, text in rows(
            build_chat_records(messages_df, TOOL_SCHEMAS), "conv_id", "json"
        )
        for event in json.loads(text)["events"]
    ]
    turns = set(
        read_table_rows(sample_data, "conversations", "conv_id", "turn", "role", "text")
    )
    assert deserialised == [
        (conv_id, role, text) for conv_id, _, role, text in sorted(turns)
    ]


def test_empty_input_returns_no_records(spark):
    assert build_chat_records(table(spark, [], MESSAGE_SCHEMA), TOOL_SCHEMAS).isEmpty()
