"""Tests for the schemas and contents of detail and rollup views."""

import json
from dataclasses import replace

import pytest

from logfold.operators.fields import Field, MissingFieldError
from logfold.operators.flatten import flatten_fields
from logfold.plans import cloudtrail, firewall, vpc, waf
from logfold.plans.families import FAMILIES
from logfold.plans.views import Measure, RollupView
from logfold.sources import archive, formats
from tests.building import (
    at,
    flow,
    flows,
    iso_timestamp,
    make_waf_request,
    make_waf_df,
    table,
    text,
)
from tests.comparing import rows, get_sample_archive_path

ALL_VIEWS = [(family, name) for family in FAMILIES.values() for name in family.views]

LATENCY_VIEW_SPEC = {
    "namespace": "app",
    "time": {"source": "at", "type": "iso_time"},
    "width": "1 hour",
    "keys": [
        {"name": "route", "source": "http.route"},
        {"name": "zone", "default": "none"},
    ],
    "measures": [
        {"name": "calls", "aggregate": "count"},
        {"name": "mean_ms", "source": "http.ms", "aggregate": "avg"},
        {"name": "worst_ms", "source": "http.ms", "aggregate": "max"},
    ],
}


@pytest.mark.parametrize(
    ("family", "name"), ALL_VIEWS, ids=lambda v: getattr(v, "name", v)
)
def test_view_matches_declared_schema(spark, family, name):
    view = family.view(name)
    view_df = view.build(family.log_format.only(view.source_paths).parse(text(spark)))
    assert view_df.dtypes == list(zip(view.names, view.types, strict=True))


def test_stored_names_use_dot_notation():
    assert vpc.ROLLUP.stored_names == [
        "start_time",
        *(f"aws.vpc.{name}" for name in ("action", "srcaddr", "dstaddr", "protocol")),
        *(f"aws.vpc.total_{name}" for name in ("count", "bytes", "packets")),
    ]
    assert {
        "@timestamp",
        "aws.vpc.src-interface_uid",
        "aws.vpc.connection.protocol_num",
    } <= set(vpc.DETAIL_PROTOCOL.stored_names)
    assert waf.ROLLUP.stored_names[-3:] == [
        "aws.waf.RuleType",
        "aws.waf.ruleGroupList.ruleId",
        "aws.waf.event_count",
    ]
    issuer_arn = "aws.cloudtrail.userIdentity.sessionContext.sessionIssuer.arn"
    assert issuer_arn in cloudtrail.ROLLUP.stored_names
    assert firewall.ROLLUP.stored_names[0] == "aws.networkfirewall.event.timestamp"
    assert firewall.ROLLUP.stored_names[-3] == "aws.networkfirewall.event.netflow.bytes"


def test_window_includes_start_and_excludes_end(spark):
    rollup_df = vpc.ROLLUP.build(flows(spark, flow(0), flow(299), flow(299), flow(300)))
    assert rows(rollup_df.select("start_time", "total_count", "total_bytes")) == [
        (at(0), 3, 300),
        (at(300), 1, 100),
    ]


def test_null_event_times_are_kept_in_detail_and_dropped_from_rollup(spark):
    flows_df = flows(spark, flow(None), flow(start_epoch=2**62))
    assert rows(vpc.DETAIL.build(flows_df).select("event_time")) == [(None,), (None,)]
    assert rows(vpc.ROLLUP.build(flows_df)) == []


def test_no_data_flows_sum_to_zero_with_defaults_and_to_null_without(spark):
    no_data = flow(
        srcaddr="-", dstaddr="-", action="-", protocol=None, bytes=None, packets=None
    )
    flows_df = flows(spark, no_data, no_data)
    assert rows(vpc.ROLLUP.build(flows_df)) == [
        (at(0), "-", "-", "-", "UNKNOWN_PROTOCOL", 2, 0, 0)
    ]
    assert rows(vpc.ROLLUP_MIB.build(flows_df)) == [
        (at(0), "-", "-", "-", None, 2, None, None)
    ]


def test_firewall_rollup_fills_nulls_with_defaults_and_preserves_other_values(spark):
    populated_event = {
        "timestamp": iso_timestamp(5),
        "app_proto": "unknown",
        "netflow": {"pkts": 1, "bytes": 44},
    }
    sparse_event = {
        "timestamp": iso_timestamp(6),
        "src_port": None,
        "tcp": {"syn": None},
    }
    document = json.dumps(
        [{"event": populated_event}, {"event": sparse_event}, {"event": None}], indent=1
    )
    rollup_df = firewall.ROLLUP.build(
        formats.FIREWALL_DOCUMENTS.parse(text(spark, document))
    )
    assert rows(
        rollup_df.select("app_proto", "src_ip", "src_port", "tcp_syn", "netflow_bytes")
    ) == [
        ("UNKNOWN_APP", "-", -1, False, 0),
        ("unknown", "-", -1, False, 44),
    ]


def test_defaulted_null_key_is_grouped_with_matching_value(spark):
    flows_df = flows(spark, flow(srcaddr=None), flow(srcaddr="0.0.0.0"))
    assert vpc.ROLLUP.build(flows_df).count() == 1
    assert vpc.ROLLUP_NULLABLE.build(flows_df).count() == 2


def test_array_grouping_key_preserves_order_and_distinguishes_empty_from_null(spark):
    rule_lists = [[("a", None), ("b", None)], [("b", None), (None, None)], [], None]
    requests_df = make_waf_df(
        spark, *(make_waf_request(rulegrouplist=rules) for rules in rule_lists)
    )
    array_keys_df = waf.ROLLUP_NULLABLE.build(requests_df).select("rule_group_ids")
    assert rows(array_keys_df) == [(None,), ((),), (("a", "b"),), (("b", None),)]
    string_keys_df = waf.ROLLUP.build(requests_df).select("rule_group_ids")
    assert rows(string_keys_df) == [
        ("UNKNOWN_GROUP",),
        ("[]",),
        ("[a, b]",),
        ("[b, null]",),
    ]


def test_distinct_rollup_deduplicates_requests_in_same_second(spark):
    requests_df = make_waf_df(
        spark, make_waf_request(0.1), make_waf_request(0.9), make_waf_request(1)
    )
    assert rows(waf.ROLLUP_NULLABLE.build(requests_df).select("event_count")) == [(3,)]
    assert rows(waf.ROLLUP_DISTINCT.build(requests_df).select("event_count")) == [(2,)]


def test_only_requests_with_non_null_id_are_deduplicated(spark):
    request_ids = ["a", "a", "a", "b", None, None]
    requests_df = make_waf_df(
        spark, *(make_waf_request(0, {"requestid": id_}) for id_ in request_ids)
    )
    assert rows(waf.ROLLUP_DEDUPED.build(requests_df).select("event_count")) == [(4,)]


def test_grouping_keys_missing_from_source_use_defaults(spark):
    events_df = formats.CLOUDTRAIL_COMPACT.parse(
        text(spark, f'{{"eventTime": "{iso_timestamp(0)}"}}')
    )
    rollup_df = cloudtrail.ROLLUP.build(events_df)
    assert rows(rollup_df.select("identity_accountid", "issuer_arn")) == [
        ("UNKNOWN_ID", "UNKNOWN_ARN")
    ]


@pytest.mark.parametrize(
    ("view", "source"),
    [
        (cloudtrail.ROLLUP, archive.CLOUDTRAIL_EVENTS),
        (waf.ROLLUP_NULLABLE, archive.WAF_REQUESTS),
        (firewall.ROLLUP, archive.FIREWALL_EVENTS),
    ],
    ids=["cloudtrail", "waf", "firewall"],
)
def test_nested_and_flattened_records_produce_same_view(spark, view, source):
    nested_df = source.read(spark, get_sample_archive_path("sf0.001"))
    assert rows(view.build(flatten_fields(nested_df))) == rows(view.build(nested_df))


def test_builds_custom_rollup_from_dict_spec(spark):
    source_df = table(
        spark,
        "at string, `http.route` string, `http.ms` int",
        (iso_timestamp(10), "/a", 10),
        (iso_timestamp(3599), "/a", 20),
        (iso_timestamp(20), "/a", None),
        (iso_timestamp(3600), None, None),
    )
    view = RollupView.declared(LATENCY_VIEW_SPEC)
    assert view.stored_names[1:4] == ["app.http.route", "app.zone", "app.calls"]
    assert rows(view.build(source_df)) == [
        (at(0), "/a", "none", 3, 15.0, 20),
        (at(3600), None, "none", 1, None, None),
    ]


def test_sum_of_int_column_does_not_overflow(spark):
    view = replace(vpc.ROLLUP, measures=(Measure("ports", "dstport", "int"),))
    flows_df = flows(spark, *[flow(dstport=2**31 - 1)] * 2)
    assert rows(view.build(flows_df).select("ports")) == [(2**32 - 2,)]


def test_rejects_source_missing_time_field(spark):
    with pytest.raises(MissingFieldError, match="no field at"):
        RollupView.declared(LATENCY_VIEW_SPEC).build(table(spark, "time string"))


def test_rejects_invalid_view_definitions():
    with pytest.raises(ValueError, match="median"):
        Measure("typical", aggregate="median")
    with pytest.raises(ValueError, match="share a name"):
        replace(vpc.ROLLUP, keys=(Field("action"), Field("verdict", "action")))
    with pytest.raises(ValueError, match="share a name"):
        replace(vpc.ROLLUP, keys=(Field("event_time", "end"),))
    with pytest.raises(ValueError, match="time field"):
        replace(vpc.ROLLUP, time=Field("start", type="bigint"))
    with pytest.raises(ValueError, match="positive width"):
        replace(vpc.ROLLUP, width="0 minutes")
    with pytest.raises(ValueError, match="declaration"):
        RollupView.declared({**LATENCY_VIEW_SPEC, "widht": "1 hour"})
