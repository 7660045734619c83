"""Tests for tool call linking, validation and transcript formatting. All chat messages are synthetic."""

import json
import random
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfpulse.llm import tool_calls
from shelfpulse.llm.json_schema import check_schema, iter_violations
from shelfpulse.llm.json_values import canonical, parse
from shelfpulse.llm.tool_calls import (
    MAX_TASK_BYTES,
    TOOL_CALLS_SCHEMA,
    format_conversations,
    link_tool_calls,
    to_transcripts,
)
from tests.compare import group_limit
from tests.llm import corpora
from tests.llm.corpora import make_df, generate_text

MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"

ADD_TOOL_SCHEMA = {
    "type": "object",
    "required": ["terms"],
    "properties": {
        "terms": {
            "type": "array",
            "minItems": 1,
            "items": {"type": ["number", "object"], "minimum": 0},
        },
        "unit": {"enum": ["m", 1]},
        "note": {"type": "string", "maxLength": 3, "pattern": "^[a-z]*$"},
    },
    "additionalProperties": False,
}
TOOLS = {"add": ADD_TOOL_SCHEMA}

both_layouts = pytest.mark.parametrize(
    "max_task_bytes", [MAX_TASK_BYTES, 0], ids=["in_tasks", "across_tasks"]
)


def make_tool_call(call_id, *dependencies):
    return (
        call_id,
        "add",
        json.dumps({"terms": [1, *({"$ref": dep} for dep in dependencies)]}),
    )


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def get_linked_events(spark, messages, max_task_bytes=MAX_TASK_BYTES):
    messages_df = corpora.add_colliding_columns(
        make_df(spark, messages, MESSAGES_SCHEMA),
        "position",
        "json",
        "kind",
        "key",
        "content",
    )
    return link_tool_calls(messages_df, TOOLS, max_task_bytes).orderBy(
        "conv_id", "position"
    )


@both_layouts
def test_transcript_is_ordered_and_canonical(spark, max_task_bytes):
    calls = [
        make_tool_call("b", "a"),
        ("a", "add", ' {"unit": "\\u006d", "terms": [2.0, 0.5]}'),
    ]
    messages = [
        result(1, 4, "a", "2.5"),
        result(1, 2, "b"),
        (1, 3, "user", 'é\n"'),
        (1, 1, "assistant", None, calls),
    ]
    (transcript,) = to_transcripts(
        get_linked_events(spark, messages * 2, max_task_bytes)
    ).collect()
    assert transcript[:5] == (1, 0, 6, 2, [])
    assert transcript.json == (
        '[{"content":null,"role":"assistant","type":"message"},'
        '{"arguments":{"terms":[2,0.5],"unit":"m"},"id":"a","name":"add","type":"call"},'
        '{"content":"2.5","id":"a","type":"result"},'
        '{"arguments":{"terms":[1,{"$ref":"a"}]},"id":"b","name":"add","type":"call"},'
        '{"content":"done","id":"b","type":"result"},'
        '{"content":"é\\n\\"","role":"user","type":"message"}]'
    )


@both_layouts
def test_reports_all_faults_without_dropping_events(spark, max_task_bytes):
    invalid_calls = [
        ("m", "add", "{"),
        ("u", "other", "{}"),
        ("v", "add", "{}"),
        (None, None, None),
        None,
    ]
    messages = [
        (
            1,
            1,
            "assistant",
            "",
            [
                make_tool_call("x", "y"),
                make_tool_call("y", "x"),
                make_tool_call("z", "y"),
                make_tool_call("f", "later"),
            ],
        ),
        (1, 2, "assistant", "", [make_tool_call("later", "z"), make_tool_call("f")]),
        *(result(1, 3, call_id) for call_id in ("x", "y", "z", "f", "nobody")),
        result(1, 0, "later"),
        result(1, 4, "f"),
        (2, 1, "assistant", generate_text(1, 200_000), invalid_calls),
        result(2, 2, "x"),
        result(2, 3, None),
        (None, None),
    ]
    events = get_linked_events(spark, messages, max_task_bytes).collect()
    assert [
        (event.conv_id, event.kind, event.call_id, event.faults) for event in events
    ] == [
        (None, "message", None, []),
        (1, "message", None, []),
        (1, "call", "f", ["missing_dependency"]),
        (1, "result", "f", []),
        (1, "result", "f", ["duplicate_result"]),
        *(
            (1, kind, i, ["cyclic_dependency"] if kind == "call" else [])
            for i in "xyz"
            for kind in ("call", "result")
        ),
        (1, "message", None, []),
        (1, "call", "later", []),
        (1, "result", "later", ["early_result"]),
        (1, "call", "f", ["duplicate_call"]),
        (1, "result", "nobody", ["orphan_result"]),
        (2, "message", None, []),
        (2, "call", "m", ["malformed_arguments", "unanswered"]),
        (2, "call", "u", ["unknown_tool", "unanswered"]),
        (2, "call", "v", ["$:required", "unanswered"]),
        (2, "call", None, ["malformed_arguments", "unknown_tool", "unanswered"]),
        (2, "result", "x", ["orphan_result"]),
        (2, "result", None, ["orphan_result"]),
    ]
    assert all(canonical(parse(event.json)) == event.json for event in events)
    assert parse(events[-7].json)["content"] == generate_text(1, 200_000)


def test_splitting_oversized_conversation_preserves_order(spark):
    messages = [
        (
            1,
            turn,
            "assistant",
            "",
            [make_tool_call(f"c{turn}", f"c{turn - 1}"), make_tool_call("same")],
        )
        for turn in range(100)
    ]
    messages += [result(1, 500, f"c{turn}") for turn in range(100)]
    messages += [(i % 3, 7, "user", f"tie {i}") for i in range(30)]
    expected = get_linked_events(spark, messages).collect()
    with group_limit(spark, 40):
        multi_task_df = get_linked_events(
            spark,
            random.Random(0).sample(messages, len(messages)),
            max_task_bytes=10_000,
        )
        assert multi_task_df.collect() == expected
        parts = (
            to_transcripts(multi_task_df, max_events=64)
            .where("conv_id = 1")
            .orderBy("part")
            .collect()
        )
    assert {part.n_events for part in parts[:-1]} <= {63, 64, 65}
    assert all(parse(part.json)[0]["type"] != "result" for part in parts)
    assert [event for part in parts for event in parse(part.json)] == [
        parse(e.json) for e in expected if e.conv_id == 1
    ]


def test_inconsistent_logs_produce_same_transcripts_in_both_layouts(spark):
    rng = random.Random(3)
    ids = [None, *"abcde"]
    messages = []
    for _ in range(1500):
        conv_id = rng.choice([None, *range(150)])
        turn = rng.choice([None, *range(5)])
        calls = [
            make_tool_call(*rng.choices(ids, k=rng.randint(1, 3)))
            for _ in range(rng.randint(0, 3))
        ]
        messages.append(
            rng.choice(
                [
                    (conv_id, turn, "assistant", "", calls),
                    result(conv_id, turn, rng.choice(ids)),
                ]
            )
        )
    messages_df = make_df(spark, messages, MESSAGES_SCHEMA)
    single_task_df, multi_task_df = (
        format_conversations(messages_df, TOOLS, 8, limit).orderBy("conv_id", "part")
        for limit in (10**6, 0)
    )
    assert single_task_df.collect() == multi_task_df.collect()


def test_small_conversations_are_shuffled_once(spark, capsys):
    messages_df = make_df(
        spark,
        [(1, 1, "assistant", "", [make_tool_call("a")]), result(1, 2, "a")],
        MESSAGES_SCHEMA,
    )
    format_conversations(messages_df, TOOLS).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == plan.count("ArrowEvalPython") == 1


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The invalid UTF-8 byte is injected deliberately.
    messages_df = make_df(spark, [(1, 1, "user")], MESSAGES_SCHEMA).withColumn(
        "text", lit(b"a\xffb").cast("string")
    )
    assert (
        parse(link_tool_calls(messages_df, TOOLS).first().json)["content"] == "a\ufffdb"
    )


@given(st.lists(st.sets(st.integers(0, 7), max_size=2), max_size=7))
def test_calls_are_topologically_sorted(dependencies):
    expected = []
    local_deps = [deps & set(range(len(dependencies))) for deps in dependencies]
    while ready := [
        i
        for i, deps in enumerate(local_deps)
        if i not in expected and deps <= set(expected)
    ]:
        expected.append(ready[0])
    assert (
        tool_calls._topological_sort(
            [{"id": i, "needs": deps} for i, deps in enumerate(dependencies)]
        )
        == expected
    )


@pytest.mark.parametrize(
    "arguments, expected",
    [
        ('{"terms": [0, 1.5, {}], "unit": 1.0, "note": "abc"}', []),
        ("null", ["$:type"]),
        ('{"terms": [], "extra": 1}', ["$.extra:unexpected", "$.terms:minItems"]),
        (
            '{"terms": [-1, true, "2"]}',
            ["$.terms[0]:minimum", "$.terms[1]:type", "$.terms[2]:type"],
        ),
        (
            '{"unit": true, "note": "ABCD"}',
            ["$:required", "$.note:maxLength", "$.note:pattern", "$.unit:enum"],
        ),
    ],
)
def test_schema_violations(arguments, expected):
    assert list(iter_violations(parse(arguments), ADD_TOOL_SCHEMA)) == expected


@pytest.mark.parametrize(
    "text",
    ["", "NaN", "-Infinity", '{"a": 1, "a": 2}', '"\\ud800"', "[" * 99 + "]" * 98],
)
def test_parse_rejects_values_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse(text)


@both_layouts
def test_deeply_nested_arguments_are_validated_ordered_and_canonical(
    spark, max_task_bytes
):
    def make_nested_arguments(depth):
        return (
            '{"unit": 2, "terms": ['
            + '{"z": 1.0, "k": [ ' * depth
            + '{"$ref": "a"}'
            + " ]}" * depth
            + "]}"
        )

    depths = [40, 600, 20_000]
    messages = [
        (
            depth,
            1,
            "assistant",
            "",
            [("b", "add", make_nested_arguments(depth)), make_tool_call("a")],
        )
        for depth in depths
    ]
    calls = (
        get_linked_events(spark, messages, max_task_bytes)
        .where("kind = 'call'")
        .collect()
    )
    expected = [("a", ["unanswered"]), ("b", ["$.unit:enum", "unanswered"])]
    assert [(event.call_id, event.faults) for event in calls] == expected * len(depths)
    for depth, event in zip(depths, calls[1::2]):
        terms = '{"k":[' * depth + '{"$ref":"a"}' + '],"z":1}' * depth
        assert (
            event.json
            == '{"arguments":{"terms":['
            + terms
            + '],"unit":2},"id":"b","name":"add","type":"call"}'
        )


@pytest.mark.parametrize("depth", [99, 20_000])
def test_parsing_is_independent_of_nesting_depth(depth):
    def wrap_in_arrays(text):
        return "[" * depth + text + "]" * depth

    assert canonical(parse(wrap_in_arrays(""))) == wrap_in_arrays("")
    assert canonical(
        parse(wrap_in_arrays(' {"b" : [ ], "a": { }},\n2.0, "]", null'))
    ) == wrap_in_arrays('{"a":{},"b":[]},2,"]",null')
    invalid_fragments = [
        "1,",
        ",1",
        "1 2",
        "[}",
        "]",
        "[",
        '{"a"}',
        '{"a":}',
        '{"a":1,}',
        "{1:2}",
        '{"a":1,"a":2}',
        "NaN",
    ]
    for text in (*invalid_fragments, '"\\ud800"'):
        with pytest.raises(ValueError):
            parse(wrap_in_arrays(text))


def test_deeply_nested_schema_is_enforced_at_innermost_level():
    schema = parse('{"items":' * 2000 + '{"minimum":0}' + "}" * 2000)
    check_schema(schema)
    assert list(iter_violations(parse("[" * 2000 + "-1" + "]" * 2000), schema)) == [
        "$" + "[0]" * 2000 + ":minimum"
    ]


def test_rejects_unclosed_nesting_unsupported_keywords_and_invalid_refs():
    with pytest.raises(ValueError):
        parse("[" * 1_000_000)
    with pytest.raises(ValueError, match="unevaluatedItems"):
        check_schema(
            {"properties": {"a": {"items": {"oneOf": [{"unevaluatedItems": False}]}}}}
        )
    for schema in (
        {"$ref": "other.json"},
        {"$ref": "#/$defs/none"},
        {"anyOf": [{"not": {"$ref": "#"}}]},
    ):
        with pytest.raises(ValueError, match="ref"):
            check_schema(schema)


@pytest.mark.parametrize(
    "spellings",
    [
        ["1e+23", "1e23", "1" + "0" * 23, "10.0E22"],
        ["9007199254740993", "9007199254740993.0"],
        ["1e-400", "0.10e-399"],
        ["0", "-0.0", "0e999"],
        ["-0.1000000000000000000000000000000001"],
        ["7" * 10_000],
        ["1.5e+999999999999", "15e999999999998"],
    ],
    ids=lambda spellings: spellings[0][:20],
)
def test_numbers_are_canonicalized_without_precision_loss(spellings):
    assert {canonical(parse(f"[{text}]")) for text in spellings} == {
        f"[{spellings[0]}]"
    }


@given(st.integers(), st.integers(-60, 60))
def test_numbers_round_trip_exactly(significand, exponent):
    serialized = canonical(parse(f"{significand}e{exponent}"))
    assert (
        Decimal(serialized) == Decimal(f"{significand}e{exponent}")
        and canonical(parse(serialized)) == serialized
    )


@pytest.mark.parametrize(
    "arguments, expected",
    [
        (
            '{"size": 0.3, "next": {"next": null, "size": 1e999999999}, "tag": 1e30, "pair": [1, "a"]}',
            [],
        ),
        (
            '{"size": 0, "next": {"size": 0.15}}',
            ["$.next:anyOf", "$.size:exclusiveMinimum"],
        ),
        (
            '{"size": 0.30000000000000000001, "tag": 3}',
            ["$.size:multipleOf", "$.tag:oneOf"],
        ),
        (
            '{"tag": 7.5, "pair": [5, 5]}',
            ["$.pair:uniqueItems", "$.pair[0]:not", "$.pair[1]:type", "$.tag:oneOf"],
        ),
        (
            '{"x1": 1, "x2": null, "other": 1}',
            ["$:required", "$.other:unexpected", "$.x1:type"],
        ),
    ],
)
def test_generated_schemas_with_composition_and_refs(arguments, expected):
    node = {
        "properties": {
            "size": {"allOf": [{"exclusiveMinimum": 0}, {"multipleOf": 0.1}]},
            "next": {
                "anyOf": [
                    {"$ref": "#/$defs/a~1node", "type": "object"},
                    {"type": "null"},
                ]
            },
            "tag": {"oneOf": [{"type": "integer"}, {"exclusiveMaximum": 5}]},
            "pair": {
                "prefixItems": [{"not": {"const": 5}}],
                "items": {"type": "string"},
                "uniqueItems": True,
            },
        },
        "patternProperties": {"^x": {"type": "string", "nullable": True}},
        "additionalProperties": False,
        "if": {"required": ["x1"]},
        "then": {"required": ["size"]},
    }
    schema = parse(json.dumps({"$defs": {"a/node": node}, "$ref": "#/$defs/a~1node"}))
    check_schema(schema)
    assert list(iter_violations(parse(arguments), schema)) == expected


def test_recursive_any_of_is_validated_in_linear_time_at_any_depth():
    branch = {"type": "array", "items": {"$ref": "#"}}
    schema = {"anyOf": [branch, branch | {"minItems": 1}, {"const": 1}]}
    violations = [
        list(iter_violations(parse("[" * 20_000 + leaf + "]" * 20_000), schema))
        for leaf in "12"
    ]
    assert violations == [[], ["$:anyOf"]]


def brute_force_link_events(messages):
    """Yield (kind, call_id, faults) per event using nested loops. Expects one conversation with distinct turns."""
    events = []
    for _, turn, role, _, calls, tool_call_id in sorted(messages):
        events.append(
            (turn, "result", tool_call_id, [], [])
            if role == "tool"
            else (turn, "message", None, [], [])
        )
        turn_calls = [
            (call_id, [term["$ref"] for term in json.loads(text)["terms"][1:]])
            for call_id, _, text in calls or []
        ]
        ids, topo_order = [call_id for call_id, _ in turn_calls], []
        local_deps = [
            {ids.index(dep) for dep in deps if dep in ids} for _, deps in turn_calls
        ]
        while ready := [
            i
            for i in range(len(turn_calls))
            if i not in topo_order and local_deps[i] <= set(topo_order)
        ]:
            topo_order.append(ready[0])
        for i in topo_order + [
            i for i in range(len(turn_calls)) if i not in topo_order
        ]:
            external_deps = [dep for dep in turn_calls[i][1] if dep not in ids]
            events.append(
                (
                    turn,
                    "call",
                    ids[i],
                    external_deps,
                    [] if i in topo_order else ["cyclic_dependency"],
                )
            )

    def find_positions(kind, call_id):
        return [
            position
            for position, event in enumerate(events)
            if call_id and event[1:3] == (kind, call_id)
        ]

    for position, (turn, kind, call_id, external_deps, faults) in enumerate(events):
        if kind == "message" or (
            kind == "result" and not find_positions("call", call_id)
        ):
            is_duplicate = (
                kind == "result"
                and min(find_positions("result", call_id), default=position) < position
            )
            yield kind, call_id, ["orphan_result"] * (kind == "result") + [
                "duplicate_result"
            ] * is_duplicate
        elif kind == "call":
            has_missing_dep = any(
                all(
                    dep_position > position
                    for dep_position in find_positions("call", dep)
                )
                for dep in external_deps
            )
            is_duplicate = (
                min(find_positions("call", call_id), default=position) < position
            )
            result_positions = find_positions("result", call_id)
            faults += (
                ["missing_dependency"] * has_missing_dep
                + ["duplicate_call"] * is_duplicate
                + ["unanswered"] * (not result_positions)
            )
            yield kind, call_id, faults
            for result_position in [] if is_duplicate else result_positions:
                early_faults = ["early_result"] * (events[result_position][0] < turn)
                yield "result", call_id, early_faults + ["duplicate_result"] * (
                    result_position > result_positions[0]
                )


@both_layouts
def test_random_logs_match_brute_force_and_keep_calls_and_results_in_same_part(
    spark, max_task_bytes
):
    rng = random.Random(4)
    ids = [None, *"abcdefghijkl"]

    def generate_message(conv_id, turn):
        calls = [
            make_tool_call(rng.choice(ids), *rng.choices(ids[1:], k=rng.randrange(3)))
            for _ in range(rng.randrange(4))
        ]
        return rng.choice(
            [
                (conv_id, turn, "assistant", "", calls, None),
                result(conv_id, turn, rng.choice(ids)),
            ]
        )

    logs = [
        [
            generate_message(conv_id, turn)
            for turn in rng.sample(range(99), 1 + conv_id % 20)
        ]
        for conv_id in range(100)
    ]
    messages_df = make_df(spark, [row for log in logs for row in log], MESSAGES_SCHEMA)
    transcripts = (
        format_conversations(messages_df, TOOLS, 7, max_task_bytes)
        .orderBy("part")
        .collect()
    )
    for conv_id, log in enumerate(logs):
        parts, expected = [row for row in transcripts if row.conv_id == conv_id], list(
            brute_force_link_events(log)
        )
        assert [(row.part, row.continued) for row in parts] == [
            (i, i < len(parts) - 1) for i in range(len(parts))
        ]
        for row in parts:
            expected_part, expected = expected[: row.n_events], expected[row.n_events :]
            assert [(event["type"], event.get("id")) for event in parse(row.json)] == [
                event[:2] for event in expected_part
            ]
            assert row.faults == sorted(
                {fault for *_, faults in expected_part for fault in faults}
            )
            assert (
                expected_part[0][0] != "result"
                or "orphan_result" in expected_part[0][2]
            )
        assert not expected


def test_empty_input_produces_no_transcripts(spark):
    assert to_transcripts(get_linked_events(spark, [])).collect() == []
