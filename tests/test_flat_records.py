"""Tests for schemaless JSON flattening and unflattening. All hand-written messages are synthetic."""

import json
import random

from pyspark.sql import functions as F

from logfold.functions.nesting import unflatten_json
from logfold.jobs.exports import restore_flat_events
from logfold.sources import formats
from logfold.sources.archive import LOG_EXPORTS
from logfold.sources.files import read_logs
from logfold.sources.flat_records import (
    build_field_catalog,
    flatten_messages,
    restore_messages,
)
from tests.building import at, aware_timestamp, iso_timestamp, table, text
from tests.comparing import rows, get_sample_archive_path


def exports(spark, *messages):
    records = (
        ("audit", str(i), aware_timestamp(i), message)
        for i, message in enumerate(messages)
    )
    return table(spark, LOG_EXPORTS.schema, *records)


def without_empties(value):
    """Recursively remove the nulls and empty containers that flattening drops."""
    if isinstance(value, dict):
        members = {key: without_empties(member) for key, member in value.items()}
        return {
            key: member for key, member in members.items() if member is not None
        } or None
    if isinstance(value, list):
        elements = list(map(without_empties, value))
        while elements and elements[-1] is None:
            elements.pop()
        return elements or None
    return value


def random_value(rng, depth):
    kind = rng.randrange(4) if depth else 3
    if kind == 0:
        return [random_value(rng, depth - 1) for _ in range(rng.choice([0, 2, 12]))]
    if kind == 1:
        return {key: random_value(rng, depth - 1) for key in rng.sample('aAb"é[ ', 3)}
    return rng.choice([None, True, 0, -7, 2.5, "", "1", 'a "b"\n', "{}"])


def test_flatten_restore_round_trip_preserves_values(spark):
    rng = random.Random(0)
    events = [
        {"a": random_value(rng, 4), "b": random_value(rng, 3)} for _ in range(150)
    ]
    restored_df = restore_messages(
        flatten_messages(exports(spark, *map(json.dumps, events)))
    )
    actual = [
        json.loads(message)
        for _, message in rows(restored_df.select("ingestiontime", "message"))
    ]
    assert actual == [without_empties(event) or {} for event in events]


def test_flatten_restore_round_trip_preserves_sample_events(spark):
    messages_df = LOG_EXPORTS.read(spark, get_sample_archive_path("sf0.01")).withColumn(
        "was", F.col("message")
    )
    flat_df = flatten_messages(messages_df, "cloudtrail")
    pairs = rows(restore_messages(flat_df).select("was", "message"))
    assert len(pairs) > 100
    assert all(
        json.loads(restored) == without_empties(json.loads(original))
        for original, restored in pairs
    )


def test_numeric_segments_become_object_keys_when_long_or_mixed_with_names(spark):
    flat_json = '{"p.m.0":1,"p.m.x":2,"p.ids.123456789012":3,"p.n":1.2345678901234567890123,"q":4}'
    assert rows(
        text(spark, flat_json, '{"q":4}').select(unflatten_json(F.col("value"), "p."))
    ) == [
        (None,),
        ('{"ids":{"123456789012":3},"m":{"0":1,"x":2},"n":1.2345678901234567890123}',),
    ]


def test_restore_flat_events_writes_standard_cloudtrail_files(spark, tmp_path):
    flat_event = {
        "eventID": "e",
        "eventTime": iso_timestamp(5),
        "resources.1.ARN": "r",
        "requestParameters.a.0": 1,
    }
    summary_df = restore_flat_events(
        exports(spark, json.dumps(flat_event), "{}", "cut {"), str(tmp_path)
    )
    assert rows(summary_df) == [
        (at(0), "e", at(5), None, 4, (None, ("r", None, None)), '{"a":[1]}', None),
        (at(1), None, None, None, 0, None, None, None),
    ]
    restored_df = read_logs(
        spark, formats.CLOUDTRAIL_FULL, str(tmp_path / "restore_flat_events/files")
    )
    assert rows(restored_df.select("eventID")) == [(None,), ("e",)]


def test_field_catalog_counts_nested_and_dotted_keys_once_per_message(spark):
    valid_messages = [
        '{"a":{"b":1},"a.b":2e999,"c":[[],{},null]}',
        '{"a.b":"1"}',
        '{"a":{"b":3}}',
        "{}",
    ]
    catalog_df = build_field_catalog(
        exports(spark, *valid_messages, '{"a":NaN}', "[{}]", '{"a":1} x', None)
    )
    assert rows(catalog_df.drop("loggroup")) == [
        ("a.b", "number", 2, 0.5, at(0), at(2)),
        ("a.b", "string", 1, 0.25, at(1), at(1)),
        ("c.0", "array", 1, 0.25, at(0), at(0)),
        ("c.1", "object", 1, 0.25, at(0), at(0)),
        ("c.2", "null", 1, 0.25, at(0), at(0)),
    ]
