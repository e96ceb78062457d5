"""Tests for parsing nested and flat records from log group envelopes. All messages are synthetic."""

import json

import pytest

from logfold.plans import cloudtrail, vpc, waf
from logfold.sinks.documents import write_unwrapped_records
from logfold.sources import formats
from logfold.sources.files import read_logs
from logfold.sources.log_groups import parse_log_group_records, unwrap_log_export
from tests.building import at, flow_line, iso_timestamp, request_line, table
from tests.comparing import rows


def build_view_from_messages(spark, view, log_format, *messages):
    exports_df = table(spark, "message string", *((message,) for message in messages))
    return view.build(
        parse_log_group_records(exports_df, log_format, view.source_paths)
    )


@pytest.mark.parametrize(
    ("schema", "envelope"),
    [
        ("message string", ('{"action": "BLOCK"}',)),
        ("`@message` string", ('{"action": "BLOCK"}',)),
        ("message struct<action:string>", (("BLOCK",),)),
        ("message string, `@message` struct<action:string>", (None, ("BLOCK",))),
    ],
)
def test_unwraps_string_or_struct_from_either_message_column(spark, schema, envelope):
    records = unwrap_log_export(table(spark, schema, envelope), formats.WAF_LINES)
    assert rows(records.select("action")) == [("BLOCK",)]


def test_rejects_export_without_message_column(spark):
    with pytest.raises(ValueError, match="no message"):
        unwrap_log_export(table(spark, "body string"), formats.WAF_LINES)


def test_unwrapped_files_are_readable_as_standard_logs(spark, tmp_path):
    exports_df = table(
        spark,
        "loggroup string, logstream string, message string",
        ("waf", "s1", json.dumps({"action": "BLOCK", "labels": []}, indent=2)),
        ("waf", "s1", '{"action": "cut'),
        ("waf", "s2", ""),
        ("app", "s3", request_line()),
    )
    output_dir = str(tmp_path / "clean")
    for _ in range(2):
        assert write_unwrapped_records(
            exports_df, formats.WAF_LINES, output_dir, "waf", ["logstream"]
        ) == (2, 3)
    assert rows(
        read_logs(spark, formats.WAF_LINES, output_dir).select("action", "labels")
    ) == [("BLOCK", ())]


def test_keeps_all_flow_messages_and_drops_json_array_messages(spark):
    assert (
        build_view_from_messages(
            spark, vpc.DETAIL, formats.VPC_TEXT, flow_line(), "", "noise"
        ).count()
        == 3
    )
    messages = json.dumps([{"eventTime": iso_timestamp(0)}]), json.dumps(
        {"eventTime": iso_timestamp(0)}
    )
    assert (
        build_view_from_messages(
            spark, cloudtrail.DETAIL, formats.CLOUDTRAIL_FULL, *messages
        ).count()
        == 1
    )


def test_nested_and_flat_requests_aggregate_into_same_group(spark):
    rules = [f"rule-{i}" for i in range(12)]
    nested = {
        "httpRequest": {"uri": "/a"},
        "ruleGroupList": [{"ruleId": rule} for rule in rules],
    }
    parallel = {"httpRequest.uri": "/a", "ruleGroupList.ruleId": rules}
    positional = {f"ruleGroupList.{i}.ruleId": rules[i] for i in reversed(range(12))}
    messages = [
        request_line(**nested),
        request_line(**parallel),
        request_line(**positional, **{"httpRequest.uri": "/a"}),
    ]
    view = build_view_from_messages(spark, waf.ROLLUP, formats.WAF_LINES, *messages)
    assert rows(view.select("start_time", "uri", "rule_group_ids", "event_count")) == [
        (at(0), "/a", f"[{', '.join(rules)}]", 3)
    ]


def test_nested_and_flat_cloudtrail_events_produce_same_detail_row(spark):
    nested_event = {
        "eventTime": iso_timestamp(0),
        "userIdentity": {"type": "Root", "arn": "arn:demo"},
        "resources": [{"ARN": "first"}, {"ARN": "second", "type": "bucket"}],
    }
    flat_event = {
        "eventTime": iso_timestamp(0),
        "userIdentity.type": "Root",
        "userIdentity.arn": "arn:demo",
        "resources.0.ARN": "first",
        "resources.1.ARN": "second",
        "resources.1.type": "bucket",
    }
    messages = json.dumps(nested_event), json.dumps(flat_event)
    view = build_view_from_messages(
        spark, cloudtrail.DETAIL, formats.CLOUDTRAIL_FULL, *messages
    )
    first_row, second_row = rows(view)
    assert first_row == second_row
    assert rows(view.select("identity_type", "resources").distinct()) == [
        ("Root", (("first", None, None), ("second", None, "bucket")))
    ]


def test_flat_cloudtrail_events_preserve_payloads(spark):
    payloads = {
        "requestParameters": {
            "roleArn": "r",
            "seconds": 900,
            "tags": [{"key": "k"}, {"on": True}],
        },
        "responseElements": {"credentials": {"expiration": "900"}},
    }
    flat_event = {
        "requestParameters.tags.1.on": True,
        "responseElements.credentials.expiration": "900",
        "requestParameters.seconds": 900,
        "requestParameters.roleArn": "r",
        "requestParameters.tags.0.key": "k",
    }
    messages = json.dumps(payloads), json.dumps(flat_event)
    view = build_view_from_messages(
        spark, cloudtrail.DETAIL, formats.CLOUDTRAIL_FULL, *messages
    )
    actual = rows(view.select("requestparameter", "responseelements"))
    assert [list(map(json.loads, row)) for row in actual] == [
        list(payloads.values())
    ] * 2
