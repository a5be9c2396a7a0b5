"""Tool calls in chat data: link calls to results, order them, validate arguments and write canonical JSON.

Calls and results meet in a hash join on conversation, call id and how often the id was used before. A call whose arguments refer to another call's
result, as ``"$ID"``, comes after it: each round of a topological sort places the calls whose references are all
placed. Arguments are checked against the tool's schema, and each call becomes one line of canonical JSON.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmforge.session import store

REFERENCE = re.compile(r"\$([\w.:-]+)")
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def canonical_json(value: object) -> str:
    """JSON with sorted keys and no optional white space; equal values have equal texts.

    Infinite numbers and halves of surrogate pairs raise a ValueError, as they have no such text.
    """
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode()
    return text


def schema_errors(value: object, schema: Mapping, at: str = "$") -> list[str]:
    """Where a value breaks a JSON schema: type (one or a list), enum, minimum, maximum, required, properties,
    additionalProperties (if false) and items."""
    kinds, errors = schema.get("type") or [], []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return [f"{at}: not {' or '.join(kinds)}"]
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{at}: not in enum")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", -math.inf) or value > schema.get("maximum", math.inf):
            errors.append(f"{at}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties", True) is False:
                errors.append(f"{at}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{at}[{i}]")
    return errors


def references(value: object) -> set[str]:
    """Ids of the calls whose results a value refers to."""
    if isinstance(value, str):
        named = REFERENCE.fullmatch(value)
        return {named[1]} if named else set()
    children = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return set().union(*map(references, children))


def _strict(text: str) -> object:
    def refuse(name: str):
        raise ValueError(name)

    return json.loads(text, parse_constant=refuse)


def _check(name: str | None, arguments: str | None, schemas: Mapping[str, Mapping]) -> tuple[str | None, list[str], list[str], list[str]]:
    """Canonical arguments, the call ids they refer to, and what is wrong with them: if the calls exist, and if not.

    A reference to a call stands for a value of any type, so it is not checked against the schema. One to no call is
    an ordinary text.
    """
    try:
        value = _strict(arguments or "{}")
        text, needs = canonical_json(value), sorted(references(value))
        if name not in schemas:
            return text, needs, ["unknown tool"], ["unknown tool"]
        schema = dict(schemas[name])
        plain = schema_errors(value, schema)
        if isinstance(value, dict):
            used = {k for k, v in value.items() if isinstance(v, str) and references(v)}
            schema["properties"] = {k: {} if k in used else v for k, v in schema.get("properties", {}).items()}
        return text, needs, schema_errors(value, schema), plain
    except (ValueError, RecursionError):  # no JSON, without a canonical text, or nested too deep to read
        return None, [], ["$: not JSON"], ["$: not JSON"]


def checked_calls(calls: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Calls with canonical ``arguments`` (null if not JSON), ``needs``, ``errors`` and ``plain_errors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts = batch.column("name").to_pylist(), batch.column("arguments").to_pylist()
            found = [_check(name, text, schemas) for name, text in zip(names, texts)]
            lists = pa.list_(pa.string())
            checked = [pa.array(column, kind) for column, kind in zip(zip(*found), (pa.string(), lists, lists, lists))] if found else []
            if checked:
                kept = ["conv_id", "call_id", "nth", "turn", "name"]
                yield pa.record_batch([*map(batch.column, kept), *checked], [*kept, "arguments", "needs", "errors", "plain_errors"])

    columns = calls.select(
        F.col("conv_id").cast("long"), F.col("call_id").cast("string"), "nth", F.col("turn").cast("long"), F.col("name").cast("string"), F.col("arguments").cast("string")
    )
    checked = "arguments string, needs array<string>, errors array<string>, plain_errors array<string>"
    return columns.mapInArrow(run, f"conv_id long, call_id string, nth int, turn long, name string, {checked}")


def known_needs(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, nth, needed``: the other calls that each call needs. An id that is used again means its first call."""
    needs = calls.select("conv_id", "call_id", "nth", F.explode("needs").alias("needed")).distinct()
    return needs.join(calls.where("nth = 1").select("conv_id", F.col("call_id").alias("needed")).distinct(), ["conv_id", "needed"])


def call_levels(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """``conv_id, call_id, nth, level``: 0 for calls that need no other, else one more than the highest they need.

    Calls that wait for each other in a circle are left out. There is one round, with one stored table, per level.
    """
    keys = ["conv_id", "call_id", "nth"]
    waiting = needs
    placed = store(calls.select(*keys).distinct().join(waiting, keys, "left_anti").withColumn("level", F.lit(0)), "level")
    levels, level = placed, 0
    while not placed.isEmpty() and not waiting.isEmpty():
        level += 1
        ready = placed.where("nth = 1").select("conv_id", F.col("call_id").alias("needed"))
        left = store(waiting.join(ready, ["conv_id", "needed"], "left_anti"), "waiting")
        free = waiting.select(*keys).distinct().join(left, keys, "left_anti")
        placed, waiting = store(free.withColumn("level", F.lit(level)), "level"), left
        levels = levels.union(placed)
    return levels


def link_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per tool call and per result without a call.

    ``calls`` has ``conv_id, call_id, turn, name, arguments`` (JSON text; null means none), ``results`` has
    ``conv_id, call_id, turn, content``. Returns ``conv_id, call_id, nth, level, turn, name, errors, status, json``;
    within a conversation, ``level, turn, call_id`` is the order in which calls can run.

    ``status`` is the first that fits of ``orphan`` (a result without call), ``invalid`` (``errors`` says where),
    ``circular`` (no level), ``dangling`` (an argument has the form of a reference, but there is no such call),
    ``unanswered``, and ``linked``. ``json`` is the call with its result as canonical JSON. When an id is used again in
    a conversation, its second call by turn belongs to its second result, and so on; ``nth`` counts them. Exact repeats
    count once. Null ids link to nothing: such calls are unanswered and such results orphans. Other columns are ignored.
    """
    ids = ["conv_id", "call_id"]
    keys = [*ids, "nth"]
    usable = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()

    def counted(rows: DataFrame, *ties: str) -> DataFrame:
        rows = rows.distinct()
        named = rows.where(usable).withColumn("nth", F.row_number().over(Window.partitionBy(*ids).orderBy("turn", *ties)))
        return named.unionByName(rows.where(~usable).withColumn("nth", F.lit(1)))

    asked = store(checked_calls(counted(calls.select(*ids, "turn", "name", "arguments"), "name", "arguments"), schemas), "calls")
    answers = counted(
        results.select(F.col("conv_id").cast("long"), F.col("call_id").cast("string"), F.col("turn").cast("long"), F.col("content").cast("string")), "content"
    )
    answers = answers.select(*keys, F.col("turn").alias("result_turn"), "content", F.lit(True).alias("answered"))
    both = asked.withColumn("called", F.lit(True)).join(answers.hint("shuffle_hash"), keys, "full_outer")
    needs = store(known_needs(asked.where(usable)), "waiting")
    met = needs.groupBy(*keys).agg(F.count(F.lit(1)).alias("met"))
    both = both.join(call_levels(asked.where(usable), needs), keys, "left").join(met, keys, "left")
    dangling = F.size("needs") > F.coalesce("met", F.lit(0))
    both = both.withColumn("errors", F.when(dangling, F.col("plain_errors")).otherwise(F.col("errors")))
    status = (
        F.when(F.col("called").isNull(), "orphan")
        .when(F.size("errors") > 0, "invalid")
        .when(usable & F.col("level").isNull(), "circular")
        .when(dangling, "dangling")
        .when(F.col("answered").isNull(), "unanswered")
        .otherwise("linked")
    )
    rows = both.select(
        *keys, "level", F.coalesce("turn", "result_turn").alias("turn"), "name", "errors", status.alias("status"), "arguments", "content"
    )

    @F.arrow_udf("string")
    def to_json(call_id: pa.Array, name: pa.Array, arguments: pa.Array, content: pa.Array) -> pa.Array:
        fields = zip(*(c.to_pylist() for c in (call_id, name, arguments, content)))
        # The arguments are canonical already.
        written = [f'{{"arguments":{a or "null"},{canonical_json({"id": i, "name": n, "result": r})[1:]}' for i, n, a, r in fields]
        return pa.array(written, pa.string())

    return rows.withColumn("json", to_json("call_id", "name", "arguments", "content")).drop("arguments", "content")
