"""Event properties: which fields the JSON texts hold, of what type, and the events with
these as typed columns."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.sources.files import stage_table, write_parquet

FIELDS = pa.list_(pa.struct({"field": pa.string(), "kind": pa.string(), "value": pa.string()}))
NUMBERS = ("bigint", "double")


def _kind(value) -> str:
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int) and -2**63 <= value < 2**63:
        return "bigint"
    if isinstance(value, int | float):
        return "double"
    return "array" if isinstance(value, list) else "string"


def _not_json(constant: str):
    raise ValueError(constant)


def fields_of(text: str | None) -> list[dict] | None:
    """Path, kind and text of each value in a JSON object, NULLs left out; None for
    anything that is no object, and for objects nested too deeply to parse."""
    try:
        # Python refuses to read whole numbers of very many digits exactly.
        whole = lambda digits: int(digits) if len(digits) < 4000 else float(digits)
        top = json.loads(text or "", parse_int=whole, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return None
    if not isinstance(top, dict):
        return None
    found: dict[str, tuple[str, str]] = {}
    pending = [("", top)]
    while pending:
        prefix, node = pending.pop()
        for name, value in node.items():
            path = prefix + name
            if isinstance(value, dict):
                pending.append((path + ".", value))
            elif value is not None:
                kind, shown = _kind(value), value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
                # {"a.b": 1, "a": {"b": 2}} names one field twice.
                earlier = found.get(path, (kind,))[0]
                if earlier != kind:
                    kind = "double" if {earlier, kind} == set(NUMBERS) else "string"
                found[path] = kind, shown
    # Half of a surrogate pair is valid in JSON, but not in a column.
    valid = lambda s: s.encode("utf-8", "replace").decode()
    return [{"field": valid(path), "kind": kind, "value": valid(shown)} for path, (kind, shown) in found.items()]


def json_fields(text: Column) -> Column:
    """``fields_of`` as a column."""
    @F.arrow_udf("array<struct<field string, kind string, value string>>")
    def fields_in(texts: pa.Array) -> pa.Array:
        return pa.array([fields_of(t) for t in texts.to_pylist()], FIELDS)
    return fields_in(text)


def _typed(value: Column, kind: str) -> Column:
    return F.from_json(value, "array<string>") if kind == "array" else value.cast(kind)


def store_typed_events(events: DataFrame, folder: str) -> DataFrame:
    """``field``, ``type``, ``filled`` and ``first_seen`` of each field found in ``props``.

    Fields of nested objects are named by their path, joined with '.'. The type is the first
    of boolean, bigint, double, array and string that fits all values; ``filled`` counts the
    events with a value and ``first_seen`` is the earliest ``ts`` among them. Equal rows
    count once.

    Under ``folder``, ``events`` gets the events with a column per field, and ``rejected``
    those whose ``props`` is neither NULL nor a JSON object. A column is named like its field;
    if that name is taken, in any letter case, a number follows. Arrays become
    ``array<string>``. The list of fields is the schema, so it passes through the driver.
    """
    rows = stage_table(events.distinct().withColumn("json fields", json_fields(F.col("props"))), "event-fields")
    kinds = F.collect_set("kind")
    only_numbers = F.size(F.array_except(kinds, F.array(*map(F.lit, NUMBERS)))) == 0
    kind = F.when(F.size(kinds) == 1, F.get(kinds, F.lit(0))).when(only_numbers, "double").otherwise("string")
    found = stage_table(rows.select("ts", F.inline("json fields")).groupBy("field").agg(
        kind.alias("type"), F.count(F.lit(1)).alias("filled"), F.min("ts").alias("first_seen")), "fields")

    values = F.map_from_entries(F.transform("json fields", lambda x: F.struct(x["field"], x["value"])))
    taken = {name.lower() for name in events.columns}
    columns = []
    for field, type_ in found.select("field", "type").orderBy("field").collect():
        name, n = field or "_", 1
        while name.lower() in taken:
            n += 1
            name = f"{field}_{n}"
        taken.add(name.lower())
        columns.append(_typed(F.col("json values")[field], type_).alias(name))
    rejected = F.col("json fields").isNull() & F.col("props").isNotNull()
    kept = rows.where(~rejected).withColumn("json values", values)
    write_parquet(kept.select(*events.columns, *columns), f"{folder}/events")
    write_parquet(rows.where(rejected).select(*events.columns), f"{folder}/rejected")
    return found
