"""Convert conversation logs to canonical JSON, with tool calls linked to their results.

A turn has ``conv_id``, ``turn``, ``role`` and ``text``. Assistant text may contain
``<tool_call>{"id": ..., "name": ..., "arguments": {...}}</tool_call>`` blocks, where an argument
``{"$ref": id}`` references another call's result. The text of a ``tool`` turn is
``{"tool_call_id": ..., "content": ...}``.

Calls and results are joined on conversation and call id, so no step collects a whole conversation.
"""

import heapq
from collections import defaultdict
from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm import json_values
from kerbwatch.llm.frames import apply_text_udf, sanitize_text
from kerbwatch.llm.json_values import Schema, to_canonical_json
from kerbwatch.scale.joins import join_null_safe
from kerbwatch.scale.scratch import stage
from kerbwatch.scale.sequences import in_order

MESSAGE_SORT_KEYS = ("turn", "variant", "position")

_OPEN, _CLOSE = "<tool_call>", "</tool_call>"
_ROLES = ("system", "user", "assistant", "tool")
_CALL_KEYS = ["conv_id", "call_id"]
_EVENTS_SCHEMA = """array<struct<position: int, kind: string, call_id: string, json: string,
                         needs: array<string>, errors: array<string>>>"""
_EVENTS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"position": pa.int32()}
        | dict.fromkeys(["kind", "call_id", "json"], pa.string())
        | dict.fromkeys(["needs", "errors"], pa.list_(pa.string()))
    )
)


def link_messages(turns: DataFrame, tool_schemas: Mapping[str, Schema]) -> DataFrame:
    """Parse turns into one row per text, call and result, validating arguments with JSON Schema.

    When sorted by :data:`MESSAGE_SORT_KEYS`, a turn's calls follow its text in dependency order,
    and each result directly follows its call. Only duplicate rows are dropped: invalid messages
    keep their position and are flagged in ``errors``. Null text is treated as empty, a null
    ``turn`` sorts first, and null ``conv_id`` values form one conversation. Distinct rows for the
    same turn are ordered by ``variant``, a content hash.

    Returns:
        ``conv_id``, :data:`MESSAGE_SORT_KEYS`, ``kind`` (text, call or result), ``call_id``,
        ``json`` and ``errors``. Each error is a schema violation or one of ``unknown_role``,
        ``malformed_call``, ``malformed_result``, ``unknown_tool``, ``cyclic_reference``,
        ``unresolved_reference``, ``duplicate_call``, ``duplicate_result``, ``unanswered_call``,
        ``orphan_result`` and ``early_result``.
    """
    for schema in tool_schemas.values():
        json_values.require_supported(schema)

    def parse_turns(roles: pa.Array, texts: pa.Array) -> pa.Array:
        pairs = zip(roles.to_pylist(), texts.to_pylist())
        return pa.array(
            [_parse_turn(role, text, tool_schemas) for role, text in pairs],
            _EVENTS_ARROW_TYPE,
        )

    sanitized_cols = sanitize_text("role").alias("role"), sanitize_text().alias("text")
    events = stage(
        turns.select("conv_id", "turn", *sanitized_cols)
        .distinct()
        .select(
            "conv_id",
            "turn",
            F.xxhash64("role", "text").alias("variant"),
            F.inline(
                apply_text_udf(
                    parse_turns, _EVENTS_SCHEMA, F.col("role"), F.col("text")
                )
            ),
        )
        .withColumn("place", F.struct(*MESSAGE_SORT_KEYS))
    )
    tool_events = events.filter("call_id IS NOT NULL")
    output_cols = "conv_id", "place.*", "kind", "call_id", "json", "errors"
    return (
        events.filter("call_id IS NULL")
        .select(*output_cols)
        .union(_link_calls_and_results(tool_events).select(*output_cols))
    )


def build_transcripts(messages: DataFrame, part_bytes: int = 4 << 20) -> DataFrame:
    """Aggregate :func:`link_messages` output into one canonical JSON document per conversation.

    Conversations larger than ``part_bytes`` are split into parts at message boundaries.

    Returns:
        ``conv_id``, ``part``, ``n_messages``, ``n_calls``, the distinct ``errors``, and ``json``.
    """
    message_bytes = F.octet_length("json")
    ordered = (
        in_order(stage(messages), ["conv_id"], MESSAGE_SORT_KEYS)
        .running_sum("through", message_bytes)
        .rows
    )
    messages_json = F.array_join(
        F.sort_array(F.collect_list(F.struct(*MESSAGE_SORT_KEYS, "json")))["json"], ","
    )
    part = F.floor((F.col("through") - message_bytes) / part_bytes).alias("part")
    return ordered.groupBy("conv_id", part).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("kind") == "call").alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("errors")))).alias(
            "errors"
        ),
        F.concat(F.lit('{"messages":['), messages_json, F.lit("]}")).alias("json"),
    )


def _link_calls_and_results(tool_events: DataFrame) -> DataFrame:
    """Match calls to results, flag linking errors, and position each result after its call."""

    def get_first_occurrences(kind: str) -> DataFrame:
        matching_events = tool_events.filter(F.col("kind") == kind)
        return matching_events.groupBy(*_CALL_KEYS).agg(F.min("place").alias(kind))

    # Both sides have one row per join key, so heavily duplicated ids cannot skew the hash tables.
    links = stage(
        join_null_safe(
            get_first_occurrences("call"),
            get_first_occurrences("result").hint("shuffle_hash"),
            _CALL_KEYS,
            "left",
        )
    )
    references = tool_events.select(
        "conv_id", "place", F.explode("needs").alias("call_id")
    )
    unresolved = (
        join_null_safe(references, links, _CALL_KEYS, "left")
        .filter("result IS NULL OR call > place")
        .select("conv_id", "place", F.lit("unresolved_reference").alias("unresolved"))
        .distinct()
    )
    link_error = F.expr("""
        CASE WHEN kind = 'call' AND place != call THEN 'duplicate_call'
             WHEN kind = 'call' THEN if(result IS NULL, 'unanswered_call', NULL)
             WHEN call IS NULL THEN 'orphan_result'
             WHEN place != result THEN 'duplicate_result'
             WHEN place < call THEN 'early_result' END
    """)
    result_sort_key = F.col("call").withField("position", F.col("call.position") + 1)
    linked = join_null_safe(tool_events, links, _CALL_KEYS, "left")
    return join_null_safe(linked, unresolved, ["conv_id", "place"], "left").withColumns(
        {
            "errors": F.concat(
                "errors", F.array_compact(F.array(link_error, "unresolved"))
            ),
            "place": F.when(F.expr("place = result"), result_sort_key).otherwise(
                F.col("place")
            ),
        }
    )


def _parse_turn(role: str, text: str, tool_schemas: Mapping[str, Schema]) -> list[dict]:
    """Parse one turn into message events. Odd positions are reserved for tool results."""
    if role == "tool":
        events = [_parse_tool_result(text)]
    elif role == "assistant" and _OPEN in text:
        prefix, *segments = text.split(_OPEN)
        blocks = [segment.partition(_CLOSE) for segment in segments]
        content = "".join([prefix, *(suffix for _, _, suffix in blocks)]).strip()
        events = (
            [_make_event("text", {"role": role, "content": content})] if content else []
        )
        events += _topological_sort(
            [_parse_tool_call(block, tool_schemas) for block, _, _ in blocks]
        )
    else:
        errors = [] if role in _ROLES else ["unknown_role"]
        events = [_make_event("text", {"role": role, "content": text}, *errors)]
    return [event | {"position": 2 * idx} for idx, event in enumerate(events)]


def _make_event(
    kind: str, message: dict, *errors: str, call_id: str | None = None
) -> dict:
    event = {"kind": kind, "call_id": call_id, "json": to_canonical_json(message)}
    return event | {"needs": [], "errors": sorted(errors)}


def _parse_json_object(raw_value: Any) -> dict | None:
    try:
        value = (
            json_values.parse(raw_value) if isinstance(raw_value, str) else raw_value
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _parse_tool_result(text: str) -> dict:
    fields = _parse_json_object(text) or {}
    call_id = fields.get("tool_call_id")
    if not isinstance(call_id, str):
        return _make_event(
            "result", {"role": "tool", "content": text}, "malformed_result"
        )
    message = {
        "role": "tool",
        "tool_call_id": call_id,
        "content": fields.get("content"),
    }
    return _make_event("result", message, call_id=call_id)


def _parse_tool_call(block: str, tool_schemas: Mapping[str, Schema]) -> dict:
    fields = _parse_json_object(block) or {}
    call_id = fields.get("id")
    name = fields.get("name")
    # Some logs store the arguments as a JSON-encoded string.
    arguments = _parse_json_object(fields.get("arguments", {}))
    if not (isinstance(call_id, str) and isinstance(name, str)) or arguments is None:
        return _make_event(
            "call", {"role": "assistant", "content": block}, "malformed_call"
        )
    errors = (
        json_values.iter_violations(arguments, tool_schemas[name])
        if name in tool_schemas
        else ["unknown_tool"]
    )
    call = {"id": call_id, "name": name, "arguments": arguments}
    event = _make_event(
        "call", {"role": "assistant", "tool_call": call}, *errors, call_id=call_id
    )
    return event | {"needs": sorted(json_values.collect_reference_ids(arguments))}


def _topological_sort(calls: list[dict]) -> list[dict]:
    """Sort with Kahn's algorithm, breaking ties by input order. Calls blocked by a cycle go last."""
    id_to_idx = {call["call_id"]: idx for idx, call in reversed(list(enumerate(calls)))}
    pending_deps = [
        {id_to_idx[ref_id] for ref_id in call["needs"] if ref_id in id_to_idx}
        for call in calls
    ]
    dependants = defaultdict(list)
    for idx, deps in enumerate(pending_deps):
        calls[idx]["needs"] = [
            ref_id for ref_id in calls[idx]["needs"] if ref_id not in id_to_idx
        ]
        for dep_idx in deps:
            dependants[dep_idx].append(idx)
    ready = [idx for idx, deps in enumerate(pending_deps) if not deps]
    ordered = []
    while ready:
        current_idx = heapq.heappop(ready)
        ordered.append(calls[current_idx])
        for idx in dependants[current_idx]:
            pending_deps[idx].remove(current_idx)
            if not pending_deps[idx]:
                heapq.heappush(ready, idx)
    blocked = (call for call, deps in zip(calls, pending_deps) if deps)
    return ordered + [
        call | {"errors": [*call["errors"], "cyclic_reference"]} for call in blocked
    ]
