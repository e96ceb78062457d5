"""Tests for numeric precision in JSON payloads. All CloudTrail events are synthetic."""

import json
from decimal import Decimal

from logfold.sources import formats
from logfold.sources.catalog import declare_log_table
from logfold.sources.log_groups import parse_log_group_records

VALUES = [
    "1e400",
    "-2.5E-400",
    "2e23",
    "0.12345678901234567890123",
    "1" * 50,
    "1.5",
    '[1e400, true, "1e400", {"deep": 3.00000000000000000001}]',
    r'["a \" quote, 1e400, \\", 1e400]',
    r'["\ufdd07", 1e3]',
    json.dumps(["x" * 200_000, *range(20_000), 1e300]),
]


def exact(text: str):
    return json.loads(text, parse_float=Decimal)


def extract_payload_values(df) -> list:
    payload_rows = df.select("eventID", "requestParameters").collect()
    return [exact(payload)["n"] for _, payload in sorted(payload_rows)]


def make_nested_events() -> list[str]:
    return [
        f'{{"eventID": "{i}", "requestParameters": {{"n": {value}}}}}'
        for i, value in enumerate(VALUES)
    ]


def test_log_table_preserves_numeric_precision_in_payloads(spark, tmp_path):
    events = make_nested_events()
    (tmp_path / "array.json").write_text("[" + ",\n".join(events[:8]) + "]")
    for i, event in enumerate(events[8:]):
        (tmp_path / f"single-{i}.json").write_text(event)
    table = declare_log_table(
        spark, "exact_numbers", formats.CLOUDTRAIL_FULL, str(tmp_path)
    )
    assert extract_payload_values(table.records()) == list(map(exact, VALUES))


def test_nested_and_flat_messages_preserve_numeric_precision(spark):
    flat_events = [
        f'{{"eventID": "{i}", "requestParameters.n": {v}}}'
        for i, v in enumerate(VALUES)
    ]
    for messages in (make_nested_events(), flat_events):
        exports_df = spark.createDataFrame(
            [(message,) for message in messages], "message string"
        )
        paths = ["eventID", "requestParameters"]
        records = parse_log_group_records(exports_df, formats.CLOUDTRAIL_FULL, paths)
        assert extract_payload_values(records) == list(map(exact, VALUES))
