"""Tool calls of conversations with their results, in an order in which they can run, as canonical JSON.

Calls and results meet by identifier in a hash join. A call can need the results of others; its level is one
more than the highest level among those.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchmarq.llm.tables import by_key, staged

ORDERED = 1 << 17  # calls and needs of a conversation that a task orders at once
TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}


def fits(value: object, kind: str) -> bool:
    """Whether a JSON value has a type of JSON Schema."""
    if kind in ("integer", "number"):
        return isinstance(value, int | float) and not isinstance(value, bool) and (kind == "number" or value == int(value))
    return isinstance(value, TYPES.get(kind, object))


def problem(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which a value departs from a schema of type, enum, required, properties,
    additionalProperties and items, else None."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(fits(value, k) for k in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name}: unknown"
            if name in known and (found := problem(value[name], known[name], f"{at}.{name}")):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((found for i, x in enumerate(value) if (found := problem(x, schema["items"], f"{at}[{i}]"))), None)
    return None


def parsed(text: str) -> object:
    """The value of a JSON text; ValueError for numbers beyond the range of doubles, which JSON cannot write back."""

    def finite(number: str) -> float:
        if not math.isfinite(float(number)):
            raise ValueError(f"no finite number: {number}")
        return float(number)

    return json.loads(text, parse_float=finite, parse_constant=finite)


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces, and characters as they are."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def order_calls(ids: list[str], needs: list[list[str]]) -> list[int | None]:
    """The level of each call of a conversation; None for those in a circle, or that need an unknown call."""
    found: list[int | None] = [None if n else 0 for n in needs]
    missing, users = [len(n) for n in needs], defaultdict(list)
    for i, wanted in enumerate(needs):
        for need in wanted:
            users[need].append(i)
    ready = [i for i, n in enumerate(needs) if not n]
    for i in ready:  # grows on the way, by rising level
        for user in users[ids[i]]:
            missing[user] -= 1
            if not missing[user]:
                found[user] = found[i] + 1
                ready.append(user)
    return found


def levels(calls: DataFrame, most: int = ORDERED) -> DataFrame:
    """conv_id, call_id and level of every call that can run; those in a circle, or that need an unknown
    call, have no row. calls: conv_id, call_id, needs (array of call_id).

    A task orders whole conversations. Those with more than most calls and needs are ordered by joins, level by level."""
    each = staged(calls.select("conv_id", "call_id", F.array_distinct(F.coalesce("needs", F.array().cast("array<string>"))).alias("needs")))
    sizes = staged(each.groupBy("conv_id").agg((F.sum(F.size("needs") + 1) > most).alias("large")))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_key(batches, "conv_id"):
            found = pa.array(order_calls(group.column("call_id").to_pylist(), group.column("needs").to_pylist()), pa.int32())
            yield from group.select(["conv_id", "call_id"]).append_column("level", found).filter(found.is_valid()).to_batches()

    kinds = ", ".join(f"{k} {each.schema[k].dataType.simpleString()}" for k in ("conv_id", "call_id"))
    whole = each.join(sizes.where("not large").select("conv_id"), "conv_id").repartition("conv_id").sortWithinPartitions("conv_id")
    known, large = whole.mapInArrow(order, f"{kinds}, level int"), sizes.where("large").select("conv_id")
    return known if large.isEmpty() else known.unionByName(_levels_by_joins(each.join(large, "conv_id")))


def _levels_by_joins(each: DataFrame) -> DataFrame:
    """As levels, with one round of joins for each level."""
    edges = each.select("conv_id", "call_id", F.size("needs").alias("all"), F.explode("needs").alias("need"))
    new = each.where(F.size("needs") == 0).select("conv_id", "call_id", F.lit(0).alias("level"))
    known, level = new, 0
    while True:
        ready = known.select("conv_id", F.col("call_id").alias("need"))
        met = edges.join(ready, ["conv_id", "need"]).groupBy("conv_id", "call_id").agg(F.count("*").alias("met"), F.first("all").alias("all")).where("met = all")
        level += 1
        new = staged(met.join(known, ["conv_id", "call_id"], "left_anti").select("conv_id", "call_id", F.lit(level).alias("level")))
        if new.isEmpty():
            return known
        known = known.unionByName(new)


def link_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Each call with its result, place and verdict.

    calls: conv_id, call_id, turn, name, arguments (JSON), needs (array of call_id). results: conv_id, call_id, turn,
    content. schemas: name, schema (JSON). Returns conv_id, call_id, level, turn, problem and record,
    canonical JSON of the call and its result. Within a conversation, (level, turn, call_id) is an order in which
    every call follows those it needs. problem is null for a call that can be used, else what is wrong: its arguments,
    its tool, its result, or its order (level is null then). Of rows with equal conv_id and call_id the one with the
    first turn counts. Calls without conv_id or call_id are left out, as are results that no call asked for.
    """
    once = lambda rows, *columns: rows.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id").agg(F.min(F.struct(F.coalesce("turn", F.lit(2**31 - 1)).alias("turn"), *columns)).alias("x")).select("conv_id", "call_id", "x.*")
    asked, answered = staged(once(calls, "name", "arguments", "needs")), once(results, "content").drop("turn").withColumn("answered", F.lit(True))
    known = schemas.where("name is not null").groupBy("name").agg(F.min("schema").alias("schema"))
    held = asked.join(answered, ["conv_id", "call_id"], "left").join(known, "name", "left").join(levels(asked), ["conv_id", "call_id"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problems, records = [], []
            for row in batch.to_pylist():
                record = {"id": row["call_id"], "name": row["name"], "result": row["content"]}
                try:
                    record["arguments"] = parsed(row["arguments"] or "null")
                    wrong = "tool: unknown" if row["schema"] is None else problem(record["arguments"], json.loads(row["schema"]))
                    written = canonical(record)
                except (ValueError, RecursionError) as error:
                    deep = isinstance(error, RecursionError)
                    record["arguments"], wrong = row["arguments"], "arguments: nested too deeply" if deep else "arguments: not JSON"
                    written = canonical(record)
                wrong = wrong or (None if row["answered"] else "result: missing")
                problems.append(wrong or (None if row["level"] is not None else "order: needs a call that never ends"))
                records.append(written)
            yield pa.record_batch([*(batch.column(k) for k in ("conv_id", "call_id", "level", "turn")), pa.array(problems, pa.string()), pa.array(records, pa.string())], names=["conv_id", "call_id", "level", "turn", "problem", "record"])

    kinds = {k: asked.schema[k].dataType.simpleString() for k in ("conv_id", "call_id", "turn")}
    return held.mapInArrow(write, f"conv_id {kinds['conv_id']}, call_id {kinds['call_id']}, level int, turn {kinds['turn']}, problem string, record string")
