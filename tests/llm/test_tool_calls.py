"""Tests for linking, ordering and validating tool calls. All conversations are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import parse_json

from kerbline.llm.json_schema import violations
from kerbline.llm.tool_calls import format_conversations
from kerbline.sources.inputs import create_local_dataframe
from tests.llm.samples import get_executed_plan, with_conflicting_columns

FORECAST_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", None]},
        "spots": {
            "type": ["array", "null"],
            "items": {"type": "object", "required": ["lat"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"forecast": FORECAST_SCHEMA, "ping": {}}


def call(call_id, *depends_on, name="ping", **arguments) -> str:
    payload = {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments,
    }
    return f"<tool_call>{json.dumps(payload, indent=1)}</tool_call>"


def result(call_id, content="ok") -> tuple[str, str]:
    return "tool", json.dumps({"id": call_id, "content": content})


def formatted(spark, rows, **options):
    schema = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
    turns = with_conflicting_columns(
        create_local_dataframe(spark, rows, schema)
    ).repartition(3)
    return format_conversations(turns, TOOLS, **options)


def make_turn_rows(*chats) -> list[tuple]:
    return [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]


def outline(row) -> list[tuple]:
    messages = json.loads(row.json)["messages"]
    return [
        (message["role"], message.get("id") or message.get("content"))
        for message in messages
    ]


def test_formats_chat_as_canonical_json_in_dependency_order(spark):
    calls = call("b", "a", name="forecast", days=2, city="Zürich") + call("a")
    chat = [("user", 'Say "hi"\n'), ("assistant", f"Looking. {calls}")]
    chat += [result("b", {"z": [{"y": 1.50, "x": None}], "a": True})]
    chat += [("assistant", "Sun."), result("a")]
    conversations = formatted(spark, make_turn_rows(chat))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(conversations)
    )
    assert "HashJoin" in get_executed_plan(conversations)
    (row,) = conversations.collect()
    forecast = {"id": "b", "name": "forecast"}
    arguments = {"days": 2, "city": "Zürich"}
    messages = [
        {"role": "user", "content": 'Say "hi"\n'},
        {"role": "assistant", "content": "Looking."},
        {
            "role": "tool_call",
            "id": "a",
            "name": "ping",
            "arguments": {},
            "depends_on": [],
        },
        {"role": "tool", "id": "a", "name": "ping", "content": "ok"},
        {"role": "tool_call", **forecast, "arguments": arguments, "depends_on": ["a"]},
        {
            "role": "tool",
            **forecast,
            "content": {"z": [{"y": 1.5, "x": None}], "a": True},
        },
        {"role": "assistant", "content": "Sun."},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert tuple(row) == (
        0,
        0,
        None,
        json.dumps({"messages": messages}, **json_options),
        7,
        2,
        [],
    )


def test_random_dependency_graphs_are_topologically_sorted(spark):
    rng, chats, graphs = random.Random(0), [], []
    for num_calls in range(1, 30):
        ids = [f"c{n}" for n in range(num_calls)]
        dependency_lists = [
            rng.sample(ids[:n], min(n, rng.randrange(3))) for n in range(num_calls)
        ]
        graphs.append(dict(zip(ids, dependency_lists)))
        text = "".join(call(c, *graphs[-1][c]) for c in rng.sample(ids, num_calls))
        chats.append([("assistant", text), *map(result, rng.sample(ids, num_calls))])
    for row in formatted(spark, make_turn_rows(*chats)).collect():
        order = outline(row)
        assert row.problems == [] and len(order) == 2 * len(graphs[row.conv_id])
        for call_id, dependencies in graphs[row.conv_id].items():
            call_index = order.index(("tool_call", call_id))
            assert call_index < order.index(("tool", call_id))
            assert all(
                order.index(("tool", dep_id)) < call_index for dep_id in dependencies
            )


def test_reports_every_problem_without_dropping_messages(spark):
    string_args_call = '<tool_call>{"id":7,"name":"forecast","arguments":"{\\"city\\":\\"A\\"}"}</tool_call>'
    cycle = call("a", "b") + call("b", "a")
    cases = [
        ([string_args_call, result(7)], []),
        ([call("a"), result("a"), call("b", "a"), result("b")], []),
        ([call("a")], ["missing_result"]),
        ([result("a")], ["orphan_result"]),
        ([("tool", "no JSON"), ("tool", None)], ["malformed_result"] * 2),
        (
            ['<tool_call>{"id": "a"', "<tool_call>[]</tool_call>"],
            ["malformed_call"] * 2,
        ),
        ([call("a", name="other"), result("a")], ["unknown_tool"]),
        ([call("a", name="forecast"), result("a")], ["missing:$.city"]),
        (
            [call("a"), result("a"), call("a"), result("a")],
            ["duplicate_call", "duplicate_result"],
        ),
        ([cycle + call("c"), *map(result, "abc")], ["dependency_cycle"] * 2),
        ([call("a", "a"), result("a")], ["dependency_cycle"]),
        (
            [call("a", "b", "x"), result("a"), call("b"), result("b")],
            ["unknown_dependency"],
        ),
    ]
    chats = [
        [("assistant", t) if isinstance(t, str) else t for t in chat]
        for chat, _ in cases
    ]
    actual = formatted(spark, make_turn_rows(*chats)).orderBy("conv_id").collect()
    assert [[problem.problem for problem in row.problems] for row in actual] == [
        p for _, p in cases
    ]
    expected_counts = [
        sum(max(str(text).count("<tool_call>"), 1) for _, text in chat)
        for chat in chats
    ]
    assert [row.n_messages for row in actual] == expected_counts
    assert actual[2].problems == [(0, "a", "missing_result")]


def test_handles_nulls_duplicates_ties_and_long_texts(spark):
    long_text = "long " * 100_000
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 1, "user", call("x"))]
    rows += [
        (None, 0, "assistant", call("a")),
        (None, 1, *result("a")),
        (2, 0, "user", long_text),
    ]
    rows += [(3, 0, "user", "tied"), (3, 0, "user", "also tied")]
    actual = {row.conv_id: row for row in formatted(spark, rows * 2).collect()}
    assert outline(actual[1]) == [("user", "first"), (None, ""), ("user", call("x"))]
    assert outline(actual[None]) == [("tool_call", "a"), ("tool", "a")]
    assert outline(actual[2]) == [("user", long_text)]
    assert sorted(outline(actual[3])) == [("user", "also tied"), ("user", "tied")]
    assert not any(row.problems for row in actual.values())
    assert formatted(spark, []).collect() == []


def test_splits_long_conversation_keeping_calls_with_results(spark):
    chat = [
        ("assistant", call("a")),
        *[("user", str(n)) for n in range(1, 24)],
        result("a"),
    ]
    parts = (
        formatted(spark, make_turn_rows(chat), turns_per_part=10)
        .orderBy("part")
        .collect()
    )
    assert [row.n_messages for row in parts] == [11, 10, 4]
    assert sum(map(outline, parts), []) == [
        ("tool_call", "a"),
        ("tool", "a"),
        *chat[1:-1],
    ]


@pytest.mark.parametrize("conv_id", [1, None])
def test_splits_skewed_turns_into_ordered_slices(spark, conv_id):
    rows = [
        (conv_id, turn, "user", str(n)) for turn in (None, -1, 3) for n in range(300)
    ]
    rows += [(conv_id, 1, "assistant", call(f"c{n}")) for n in range(100)]
    rows += [(conv_id, 2, *result(f"c{n}")) for n in range(100)]
    duplicates = [(2, 0, "user", "again")] * 500
    (unsliced,) = formatted(spark, rows).collect()
    actual = (
        formatted(spark, rows + duplicates, turns_per_part=50)
        .orderBy("part", "slice")
        .collect()
    )
    deduplicated, *slices = actual
    assert (deduplicated.slice, outline(deduplicated)) == (None, [("user", "again")])
    assert max(row.n_messages for row in slices) <= 50
    assert sum(map(outline, slices), []) == outline(unsliced)
    assert all(row.n_messages == 2 * row.n_calls for row in slices if row.n_calls)


def test_validates_arguments_against_nested_schema(spark):
    cases = {
        '{"city": "A", "days": 7, "unit": null, "spots": [{"lat": 1}]}': [],
        '{"city": "A", "unit": "C", "spots": null}': [],
        '{"city": null}': ["wrong_type:$.city"],
        '{"city": 1, "days": "2"}': ["wrong_type:$.city", "wrong_type:$.days"],
        '{"city": "A", "days": 0.5}': ["wrong_type:$.days", "below_minimum:$.days"],
        '{"days": 8}': ["missing:$.city", "above_maximum:$.days"],
        '{"city": "A", "unit": "K"}': ["not_in_enum:$.unit"],
        '{"city": "A", "spots": [{}, 3, {}]}': [
            "missing:$.spots[].lat",
            "wrong_type:$.spots[]",
        ],
        '{"city": "A", "City": "B"}': ["unexpected:$.City"],
        "[]": ["wrong_type:$"],
    }
    df = create_local_dataframe(spark, zip(cases), {"text": "string"})
    assert (
        dict(
            df.select("text", violations(parse_json("text"), FORECAST_SCHEMA)).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        violations(parse_json("text"), {"oneOf": []})
