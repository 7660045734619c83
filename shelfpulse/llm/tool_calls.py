"""Convert chat logs with tool calls into ordered, validated transcripts in canonical JSON.

A log has one row per message: `conv_id`, `turn`, `role` and `text`, the `tool_calls` that the message makes
as an array of `(id, name, arguments)`, and the `tool_call_id` that it answers if its role is `tool`.
`arguments` is a JSON string. A `{"$ref": id}` value in it references the result of another call in the
conversation and creates a dependency on that call.

A call can depend only on calls in the same or an earlier message. Each message's calls are therefore
sorted topologically, and cross-message references are validated by a hash join on the call id.

Conversation sizes are estimated first. Conversations that fit in one task are shuffled once and joined in
memory. Events of oversized conversations are distributed across the cluster and linked by shuffle joins,
with the same result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode, inline_outer
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfpulse.defaults import limit_arrow_batch_size
from shelfpulse.functions.columns import aliased_exprs, with_columns
from shelfpulse.llm.json_schema import check_schema, iter_violations
from shelfpulse.llm.json_values import canonical, parse, walk
from shelfpulse.llm.rows import join_lookup
from shelfpulse.operators.groups import group_by_size
from shelfpulse.operators.skew import salted_join
from shelfpulse.session import checkpoint, temporary_checkpoints

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"

# Maximum estimated size of a conversation that is linked within one task.
MAX_TASK_BYTES = 4 * 1024 * 1024
# Per-event overhead in addition to its strings, which bounds the number of empty events in a task.
_EVENT_BYTES = 128

_EVENT_FIELDS = "kind: string, call_id: string, faults: array<string>, json: string"


def link_tool_calls(
    messages: DataFrame, tools: Mapping[str, dict], max_task_bytes: int = MAX_TASK_BYTES
) -> DataFrame:
    """Return one row per event: `conv_id`, `position`, `call_position`, `turn`, `kind`, `call_id`, `faults` and `json`.

    An event is a `message`, a `call` or a `result`. Positions start at 0 in each conversation. Messages are
    ordered by turn, each followed by its calls in dependency order, and each call is followed by its result
    regardless of log order. Only matched results have a `call_position`, the position of their call. `tools` maps
    each tool name to the JSON Schema of its arguments. Invalid events are kept, and `faults` lists their errors:

    - for a call: `malformed_arguments`, `unknown_tool`, each schema violation as `path:keyword`,
      `cyclic_dependency` (it is in or downstream of a cycle, and sorts last in its message), `missing_dependency`,
      `duplicate_call` (an earlier call has the same id and is linked to the results) and `unanswered`;
    - for a result: `orphan_result` (it stays at its own turn), `early_result` and `duplicate_result`.

    Identical messages are deduplicated, and other messages with the same turn are ordered by content hash.
    Null turns sort first, and rows with a null `conv_id` form one conversation. Null roles and texts stay
    null in the JSON, a null call id never matches, and null arguments are malformed. Texts are never
    truncated, and invalid UTF-8 bytes are read as U+FFFD. Other columns are ignored, and empty input gives
    empty output.
    """
    small, large = _link_by_size(messages, tools, max_task_bytes)
    events = small.select("conv_id", inline_outer("events"))
    return events if large is None else events.unionByName(large)


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, dict],
    max_events: int = 1000,
    max_task_bytes: int = MAX_TASK_BYTES,
) -> DataFrame:
    """Combine `link_tool_calls` and `to_transcripts`. Small conversations are shuffled once, even if others are oversized."""
    part_expr = _part_index(max_events, "event.")
    small, large = _link_by_size(messages, tools, max_task_bytes)
    with_last_part = with_columns(
        small, last=f"array_max(transform(events, event -> {part_expr}))"
    )
    split_expr = f"transform(sequence(0L, last), part -> filter(events, event -> {part_expr} = part))"
    parts = with_last_part.selectExpr(
        "conv_id", "last", f"posexplode_outer({split_expr}) AS (part, events)"
    )
    transcripts = _serialise_parts(with_columns(parts, continued="part < last"))
    return (
        transcripts
        if large is None
        else transcripts.unionByName(to_transcripts(large, max_events))
    )


def to_transcripts(events: DataFrame, max_events: int = 1000) -> DataFrame:
    """Aggregate linked events into canonical `json` arrays, with `n_events`, `n_calls` and their distinct `faults`.

    Returns one row per conversation. A conversation longer than `max_events` has one row per zero-based `part` of
    about that size, and all but the last are marked `continued`. A part is extended to include all results of its
    last call. Only a call with `max_events` or more results can have duplicate results overflow into later parts.
    """
    with_part = with_columns(
        events, conversation="struct(conv_id)", part=_part_index(max_events)
    )
    agg_exprs = aliased_exprs(
        events="sort_array(collect_list(struct(position, kind, faults, json)))"
    )
    continued_parts = with_part.selectExpr(
        "conversation", "part - 1 AS part", "true AS continued"
    ).distinct()
    parts = (
        with_part.groupBy("conversation", "part")
        .agg(*agg_exprs)
        .join(continued_parts, ["conversation", "part"], "left")
    )
    return _serialise_parts(
        with_columns(
            parts, conv_id="conversation.conv_id", continued="continued IS TRUE"
        )
    )


def _part_index(max_events: int, prefix: str = "") -> str:
    if max_events < 2:
        raise ValueError("a part must have room for a call and its result")
    position = f"{prefix}position"
    call_position = f"{prefix}call_position"
    return f"(IF({position} - {call_position} < {max_events}, {call_position}, {position}) div {max_events})"


def _serialise_parts(parts: DataFrame) -> DataFrame:
    columns = aliased_exprs(
        part="bigint(part)",
        n_events="bigint(size(events))",
        n_calls="bigint(size(filter(events.kind, kind -> kind = 'call')))",
        faults="sort_array(array_distinct(flatten(events.faults)))",
        json="'[' || array_join(events.json, ',') || ']'",
    )
    return parts.select("conv_id", *columns, "continued")


def _link_by_size(
    messages: DataFrame, tools: Mapping[str, dict], max_task_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return small conversations (one row each) and oversized ones (one row per event, or None if there are none)."""
    tools = parse(canonical(dict(tools)))
    for schema in tools.values():
        check_schema(schema)
    limit_arrow_batch_size(messages.sparkSession)
    log = messages.selectExpr(
        "conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"
    )
    log = with_columns(log, key="xxhash64(conv_id)")
    concat_expr = "concat_ws('', role, text, tool_call_id, tool_calls.id, tool_calls.name, tool_calls.arguments)"
    size_expr = f"sum(octet_length({concat_expr}) + {_EVENT_BYTES}L * (1 + greatest(size(tool_calls), 0)))"
    oversized = checkpoint(
        log.groupBy("key")
        .agg(*aliased_exprs(weight=size_expr))
        .where(f"weight > {max_task_bytes}")
    )
    if oversized.isEmpty():
        return _link_within_tasks(log, tools), None
    small, large = (
        join_lookup(log, oversized, "key", how) for how in ("left_anti", "left_semi")
    )
    return _link_within_tasks(small, tools), _link_across_tasks(large, tools)


def _extract_contents(log: DataFrame) -> DataFrame:
    """Select each message's `conv_id`, `turn` and `content`, plus `tie`, a content hash that breaks ties within a turn."""

    def sanitise_utf8(prefix: str, *fields: str) -> str:
        return ", ".join(
            f"make_valid_utf8({prefix}{field}) AS {field}" for field in fields
        )

    calls = f"transform(array_compact(tool_calls), call -> struct({sanitise_utf8('call.', 'id', 'name', 'arguments')}))"
    df = with_columns(
        log,
        content=f"struct({sanitise_utf8('', 'role', 'text', 'tool_call_id')}, {calls} AS tool_calls)",
    )
    return df.selectExpr(
        "conv_id", "turn", "xxhash64(to_json(content)) AS tie", "content"
    )


def _apply_event_udf(
    column: str, func: Callable[..., list[dict]], tools: dict, extra_fields: str
) -> Column:
    """Apply `func(value, tools)` to each value of `column` in an Arrow UDF, returning an `events` array."""
    data_type = DataType.fromDDL(f"array<struct<{extra_fields}, {_EVENT_FIELDS}>>")
    arrow_type = to_arrow_type(data_type)

    def list_events(values: pa.Array) -> pa.Array:
        return pa.array(
            [func(value, tools) for value in values.to_pylist()], arrow_type
        )

    return arrow_udf(list_events, data_type)(column).alias("events")


def _link_within_tasks(log: DataFrame, tools: dict) -> DataFrame:
    """Link each conversation within a single task, returning its `conv_id` and `events` array."""
    agg_exprs = aliased_exprs(
        messages="sort_array(collect_list(struct(turn, tie, content)))"
    )
    conversations = (
        _extract_contents(log.repartition("conv_id")).groupBy("conv_id").agg(*agg_exprs)
    )
    position_fields = f"position: bigint, call_position: bigint, turn: {log.schema['turn'].dataType.simpleString()}"
    return conversations.select(
        "conv_id",
        _apply_event_udf("messages", _link_conversation, tools, position_fields),
    )


def _link_conversation(messages: list[dict], tools: dict) -> list[dict]:
    """Build hash tables of the first call and the first result of each id, and probe them with every event."""
    deduped = {
        (message["turn"], message["tie"]): message["content"] for message in messages
    }
    events = [
        event | {"turn": turn}
        for (turn, _), content in deduped.items()
        for event in _split_message(content, tools)
    ]
    calls, results, sort_keys = {}, {}, []
    for index, event in enumerate(events):
        if event["call_id"] is not None:
            (calls if event["kind"] == "call" else results).setdefault(
                event["call_id"], index
            )
    for index, event in enumerate(events):
        call_id = event["call_id"]
        sort_key = (index, False, index)
        checks = {}
        first_call = calls.get(call_id, index)
        if event["kind"] == "call":
            checks = {
                "missing_dependency": any(
                    calls.get(dep_id, len(events)) > index for dep_id in event["needs"]
                ),
                "duplicate_call": index > first_call,
                "unanswered": call_id not in results,
            }
        elif event["kind"] == "result":
            sort_key = (first_call, True, index)
            turns = (event["turn"], events[first_call]["turn"])
            checks = {
                "orphan_result": call_id not in calls,
                "early_result": None not in turns and turns[0] < turns[1],
                "duplicate_result": index > results.get(call_id, index),
            }
        event["faults"] = [*event["faults"], *filter(checks.get, checks)]
        sort_keys.append(sort_key)
    positions = {
        index: position for position, (*_, index) in enumerate(sorted(sort_keys))
    }
    for parent, _, index in sort_keys:
        events[index] |= {
            "position": positions[index],
            "call_position": None if parent == index else positions[parent],
        }
    return [events[index] for index in positions]


def _link_across_tasks(log: DataFrame, tools: dict) -> DataFrame:
    """Link events by joining and sorting only their ids and positions. The JSON is checkpointed and joined back last."""
    with temporary_checkpoints() as checkpoint_result:
        events = checkpoint_result(_extract_events(log, tools))
        conversations = group_by_size(checkpoint(_link_events(events)), "conversation")
        positions = conversations.apply(
            lambda df, groups: groups.with_position(df, "position", ["rank"])
        )
        positions = checkpoint(
            with_columns(positions, head="rank.head", is_result="rank.is_result").drop(
                "rank"
            )
        )
        parents = positions.where("NOT is_result").selectExpr(
            "conversation", "head", "position AS head_position"
        )
        positions = salted_join(positions, [parents], ["conversation", "head"], "left")
        call_position = "IF(is_result, head_position, NULL) AS call_position"
        positions = checkpoint_result(
            positions.selectExpr("event_id", "position", call_position, "link_faults")
        )
    columns = (
        "place.turn",
        "kind",
        "call_id",
        "concat(faults, link_faults) AS faults",
        "json",
    )
    return events.join(positions, "event_id").selectExpr(
        "conversation.conv_id", "position", "call_position", *columns
    )


def _extract_events(log: DataFrame, tools: dict) -> DataFrame:
    """Explode messages into events, with their log sort key `place` and the faults detectable within one message."""
    events_col = _apply_event_udf(
        "content", _split_message, tools, "step: int, needs: array<string>"
    )
    with_events = _extract_contents(log).select("conv_id", "turn", "tie", events_col)
    events = with_columns(
        with_events.select("conv_id", "turn", "tie", inline_outer("events")),
        conversation="struct(conv_id)",
        place="struct(turn, tie, step)",
        event_id="monotonically_increasing_id()",
    )
    return events.drop("conv_id", "turn", "tie", "step")


def _link_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and return each one's `event_id`, `link_faults` and sort key `rank` within its `conversation`."""
    join_keys = ["conversation", "call_id"]
    event_cols = ("kind", "place", "needs")
    events = checkpoint(
        events.groupBy(*join_keys, *event_cols).agg(
            *aliased_exprs(event_id="min(event_id)")
        )
    )
    with_call_id = events.where("call_id IS NOT NULL").select(
        "event_id", *join_keys, "kind", "place"
    )
    agg_exprs = {
        f"first_{kind}": f"min(IF(kind = '{kind}', place, NULL))"
        for kind in ("call", "result")
    }
    first_seen = checkpoint(
        with_call_id.groupBy(*join_keys).agg(*aliased_exprs(**agg_exprs))
    ).hint("shuffle_hash")
    dependencies = events.select(
        "event_id", "conversation", explode("needs").alias("call_id"), "place"
    )
    missing_deps = salted_join(dependencies, [first_seen], join_keys, "left").where(
        "first_call IS NULL OR first_call > place"
    )
    without_call_id = events.where("call_id IS NULL").select(with_call_id.columns)
    joined = salted_join(with_call_id, [first_seen], join_keys).unionByName(
        without_call_id, allowMissingColumns=True
    )
    joined = joined.join(
        missing_deps.selectExpr("event_id", "true AS unmet").distinct(),
        "event_id",
        "left",
    )
    checks = {
        "missing_dependency": "unmet",
        "duplicate_call": "kind = 'call' AND place > first_call",
        "unanswered": "kind = 'call' AND first_result IS NULL",
        "orphan_result": "kind = 'result' AND first_call IS NULL",
        "early_result": "kind = 'result' AND place.turn < first_call.turn",
        "duplicate_result": "kind = 'result' AND place > first_result",
    }
    faults = ", ".join(
        f"IF({condition}, '{fault}', NULL)" for fault, condition in checks.items()
    )
    parent_expr = "IF(kind = 'result', coalesce(first_call, place), place)"
    sort_key = (
        f"struct({parent_expr} AS head, kind = 'result' AS is_result, place) AS rank"
    )
    return joined.selectExpr(
        "event_id",
        "conversation",
        sort_key,
        f"array_compact(array({faults})) AS link_faults",
    )


def _split_message(message: dict, tools: dict) -> list[dict]:
    if message["role"] == "tool":
        return [
            _make_event(
                0, "result", {"content": message["text"]}, message["tool_call_id"]
            )
        ]
    calls = [_validate_call(call, tools) for call in message["tool_calls"] or []]
    local_ids = {call["id"] for call in calls}
    ordered = _topological_sort(calls)
    for index in sorted(set(range(len(calls))) - set(ordered)):
        calls[index]["faults"].append("cyclic_dependency")
        ordered.append(index)
    events = [
        _make_event(0, "message", {"role": message["role"], "content": message["text"]})
    ]
    for step, call in enumerate((calls[index] for index in ordered), 1):
        body = {"name": call["name"], "arguments": call["arguments"]}
        events.append(
            _make_event(
                step,
                "call",
                body,
                call["id"],
                sorted(call["needs"] - local_ids),
                call["faults"],
            )
        )
    return events


def _make_event(
    step: int,
    kind: str,
    body: dict,
    call_id: str | None = None,
    dependencies=(),
    faults=(),
) -> dict:
    json = canonical(
        body | {"type": kind} | ({} if kind == "message" else {"id": call_id})
    )
    return {
        "step": step,
        "kind": kind,
        "call_id": call_id,
        "needs": dependencies,
        "faults": faults,
        "json": json,
    }


def _validate_call(call: dict, tools: dict) -> dict:
    """Return the call with its `arguments` parsed if possible, its dependency ids in `needs`, and its `faults`."""
    faults = [] if call["name"] in tools else ["unknown_tool"]
    try:
        arguments = parse(call["arguments"] or "")
    except ValueError:
        return call | {"needs": set(), "faults": ["malformed_arguments", *faults]}
    references = (
        value.get("$ref") for value in walk(arguments) if isinstance(value, dict)
    )
    dependencies = {reference for reference in references if isinstance(reference, str)}
    faults += iter_violations(arguments, tools.get(call["name"], True))
    return call | {"arguments": arguments, "needs": dependencies, "faults": faults}


def _topological_sort(calls: list[dict]) -> list[int]:
    """Sort call indices with Kahn's algorithm, earliest ready call first. Omits calls in or downstream of a cycle."""
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    pending_deps = [
        {index_by_id[dep_id] for dep_id in call["needs"] if dep_id in index_by_id}
        for call in calls
    ]
    dependents = [[] for _ in calls]
    for index, deps in enumerate(pending_deps):
        for dep_index in deps:
            dependents[dep_index].append(index)
    ready = [index for index, deps in enumerate(pending_deps) if not deps]
    ordered = []
    while ready:
        ordered.append(current := heapq.heappop(ready))
        for index in dependents[current]:
            pending_deps[index].remove(current)
            if not pending_deps[index]:
                heapq.heappush(ready, index)
    return ordered
