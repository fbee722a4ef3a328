import datetime as dt
import os
import tempfile

import pytest

from orderstar import queries
from orderstar.operators import event_fields


def test_fields_types_and_stored_columns(spark):
    """Events made up for the test; the expected fields are worked out by hand."""
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [
        (1, day(3), '{"n": 1, "flag": true, "deep": {"er": {"x": "a"}}, "tags": ["u", 2]}'),
        (1, day(3), '{"n": 1, "flag": true, "deep": {"er": {"x": "a"}}, "tags": ["u", 2]}'),
        (2, day(2), '{"n": 2.5, "flag": false, "deep": {"er": {"x": null}}, "N": "7"}'),
        (3, None, '{"n": 3, "n": 4, "mixed": 1, "id": 9223372036854775807}'),
        (4, day(1), '{"mixed": [1], "id": 9223372036854775808, "empty": {}, "ts": 5}'),
        (5, day(1), "[1, 2]"), (6, day(1), '{"n": NaN}'), (7, day(1), "not json"), (8, day(1), None), (9, day(1), "{}"),
    ]
    events = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, props string")
    folder = tempfile.mkdtemp(prefix="typed-events-")
    found = event_fields.store_typed_events(events, folder)
    assert {r.field: (r.type, r.filled, r.first_seen) for r in found.collect()} == {
        "n": ("double", 3, day(2)), "flag": ("boolean", 2, day(2)), "deep.er.x": ("string", 1, day(3)),
        "tags": ("array", 1, day(3)), "N": ("string", 1, day(2)), "mixed": ("string", 2, day(1)),
        "id": ("double", 2, day(1)), "ts": ("bigint", 1, day(1))}

    stored = spark.read.parquet(f"{folder}/events")
    assert dict(stored.dtypes) == {
        "event_id": "bigint", "ts": "timestamp_ntz", "props": "string", "N": "string", "deep.er.x": "string", "flag": "boolean",
        "id": "double", "mixed": "string", "n_2": "double", "tags": "array<string>", "ts_2": "bigint"}
    by_id = {r.event_id: r.asDict() for r in stored.collect()}
    assert sorted(by_id) == [1, 2, 3, 4, 8, 9] and stored.count() == 6
    assert by_id[1]["tags"] == ["u", "2"] and by_id[1]["n_2"] == 1.0 and by_id[1]["deep.er.x"] == "a"
    assert by_id[3]["n_2"] == 4.0 and by_id[3]["mixed"] == "1" and by_id[4]["mixed"] == "[1]" and by_id[4]["ts_2"] == 5
    assert sorted(r.event_id for r in spark.read.parquet(f"{folder}/rejected").collect()) == [5, 6, 7]


@pytest.mark.parametrize(("text", "expected"), [
    ('{"a.b": 1, "a": {"b": 2.5}}', [("a.b", "double", "2.5")]),
    ('{"": "\\ud800"}', [("", "string", "?")]),
    ('{"a": ' + "9" * 5000 + "}", [("a", "double", "Infinity")]),
    ('{"a": 1e2}', [("a", "double", "100.0")]),
    ('{"a": 1} x', None), ("", None), ("null", None), ('{"a":' * 200_000, None),
])
def test_unusual_json(text, expected):
    found = event_fields.fields_of(text)
    assert (found and [tuple(x.values()) for x in found]) == expected


def test_without_any_field(spark):
    events = spark.createDataFrame([], "event_id long, ts timestamp_ntz, props string")
    assert event_fields.store_typed_events(events, tempfile.mkdtemp(prefix="typed-events-")).count() == 0


def test_given_events(spark, odd_dir):
    events = spark.read.parquet(os.path.join(odd_dir, "events.parquet")).distinct()
    row, = queries.event_properties(spark, odd_dir).collect()
    filled = events.where("props is not null")
    assert tuple(row) == ("k", "bigint", filled.count(), filled.selectExpr("min(ts)").first()[0])
