"""Linking the tool calls of conversations to their results.

Calls and results meet in a hash join on the call's identifier.  A call may
name the call whose result it builds on; how many calls lead up to it is found
by doubling the distance looked back in each step, so a long conversation takes
few steps and is never gathered.  Arguments are checked against the tool's
JSON schema, and each linked call is written as canonical JSON.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import text_slices, type_of
from ridelake.plans.storage import remove_created
from ridelake.session import materialize

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None)}


def schema_errors(value, schema: dict, path: str = "$") -> list[str]:
    """What is wrong with a value, by the keywords type, enum, required, properties, additionalProperties, items, minimum, maximum and minLength."""
    kind = schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return [f"{path}: not of type {kind}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{path}: not one of the allowed values")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{k}: missing" for k in schema.get("required", []) if k not in value]
        if schema.get("additionalProperties") is False:
            errors += [f"{path}.{k}: unknown" for k in sorted(value) if k not in known]
        errors += [e for k in sorted(value) if k in known for e in schema_errors(value[k], known[k], f"{path}.{k}")]
    elif isinstance(value, list) and "items" in schema:
        errors += [e for i, x in enumerate(value) for e in schema_errors(x, schema["items"], f"{path}[{i}]")]
    elif isinstance(value, str) and len(value) < schema.get("minLength", 0):
        errors.append(f"{path}: too short")
    elif isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        errors.append(f"{path}: out of range")
    return errors


def _once(pairs: list[tuple]) -> dict:
    if len(found := dict(pairs)) < len(pairs):
        raise ValueError("a key occurs twice")
    return found


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _plain(value):
    """Whole floats as integers, so that 1.0 and 1 are written alike."""
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    return [_plain(v) for v in value] if isinstance(value, list) else value


def canonical_json(value) -> str:
    """Sorted keys, no white space, and one spelling for equal numbers."""
    return json.dumps(_plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def check_call(name: str | None, arguments: str | None, schemas: dict[str, dict]) -> tuple[list[str], object]:
    """Errors of a call, and its arguments (the text itself if it is not JSON)."""
    try:
        value = json.loads(arguments or "", object_pairs_hook=_once, parse_constant=_refuse)
        canonical_json(value)
    except (ValueError, RecursionError) as error:
        return [f"$: {str(error).split(':')[0]}"], arguments
    if name not in schemas:
        return ["$: unknown tool"], value
    return schema_errors(value, schemas[name]), value


def _written(batches: Iterable[pa.RecordBatch], schemas: dict[str, dict]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "result"):
        errors, records = [], []
        for row in part.select(["call_id", "name", "arguments", "result"]).to_pylist():
            wrong, value = check_call(row["name"], row["arguments"], schemas)
            errors.append(wrong)
            records.append(canonical_json({"id": row["call_id"], "name": row["name"], "arguments": value, "result": row["result"]}))
        kept = [part.column(c) for c in ("conversation", "call_id", "level", "answered")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(errors, pa.list_(pa.string())), pa.array(records, pa.string())], ["conversation", "call_id", "level", "answered", "errors", "record"])


def call_levels(calls: DataFrame) -> DataFrame:
    """``call_id, level`` for ``calls(call_id, parent_id)`` with distinct ids: the number of calls that lead up to each.

    A parent that is not among the calls counts as none.  Calls on a cycle, or
    behind one, get no level.
    """
    spark, created = calls.sparkSession, []
    ids = calls.select(F.col("call_id").alias("known"))
    state = calls.join(ids, F.col("parent_id") == F.col("known"), "left").select("call_id", F.col("known").alias("up"), F.col("known").isNotNull().cast("long").alias("level"))
    state = materialize(state, "call-levels", created)
    for _ in range(state.count().bit_length() + 1):
        going = state.where("up is not null")
        if going.isEmpty():
            break
        above = state.select(F.col("call_id").alias("above"), F.col("up").alias("next"), F.col("level").alias("more"))
        further = going.join(above, F.col("up") == F.col("above")).select("call_id", F.col("next").alias("up"), (F.col("level") + F.col("more")).alias("level"))
        state = materialize(state.where("up is null").unionByName(further), "call-levels", created)
        remove_created(spark, created[:-1])
        del created[:-1]
    return state.select("call_id", F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: ``conversation, call_id, level, answered, errors, record``.

    ``calls`` has ``conversation, call_id, parent_id, name, arguments`` (JSON
    text), ``results`` has ``call_id, result``.  Ordered by ``level``, every
    call comes after the one it builds on.  ``record`` is the canonical JSON of
    the call and its result.

    An id names one call: of repeated or conflicting rows the smallest stays,
    likewise for results.  Calls without an id can't be linked; they are kept
    with level 0 and no result.  Results of unknown calls are left out.  Null
    or malformed arguments and unknown tools are reported in ``errors``.
    """
    fields = ("conversation", "parent_id", "name", "arguments")
    plain = calls.select("call_id", *fields)
    one = plain.where("call_id is not null").groupBy("call_id").agg(F.min(F.struct(*fields)).alias("call")).select("call_id", "call.*")
    one = materialize(one, "tool-calls")
    answers = results.where("call_id is not null").groupBy("call_id").agg(F.min(F.struct("result")).alias("answer"))
    linked = one.join(call_levels(one.select("call_id", "parent_id")), "call_id").join(answers.hint("shuffle_hash"), "call_id", "left")
    linked = linked.select("conversation", "call_id", "name", "arguments", "level", F.col("answer").isNotNull().alias("answered"), F.col("answer.result").cast("string").alias("result"))
    loose = plain.where("call_id is null").select("conversation", "call_id", "name", "arguments", F.lit(0).cast("long").alias("level"), F.lit(False).alias("answered"), F.lit(None).cast("string").alias("result"))
    columns = f"conversation {type_of(calls, 'conversation')}, call_id {type_of(calls, 'call_id')}, level long, answered boolean, errors array<string>, record string"
    return linked.unionByName(loose).mapInArrow(lambda batches: _written(batches, schemas), columns)
