"""Data quality tests for sources and views. All malformed lines and documents are synthetic."""

from dataclasses import replace

import pytest

from logfold.operators.dedupe import dedupe_events
from logfold.operators.fields import Field, MissingFieldError
from logfold.plans import cloudtrail, vpc, waf
from logfold.quality import profiles
from logfold.quality.delays import evaluate_watermark_delays
from logfold.quality.intake import Intake, UnusableInputError
from logfold.quality.quarantine import quarantine
from logfold.quality.reconcile import reconcile_view
from logfold.quality.sizing import measure_rollup_reduction
from logfold.sinks.views import StoredView
from logfold.sources import formats
from tests.building import (
    at,
    flow,
    flow_line,
    flows,
    iso_timestamp,
    request_line,
    table,
    text,
)
from tests.comparing import rows


def test_source_health_counts_malformed_lines_and_missing_timestamps(spark):
    lines = text(
        spark, flow_line(), "", "2 a e s d", flow_line().replace(" 443 ", " 12x ")
    )
    assert rows(
        profiles.summarize_source_health(lines, formats.VPC_TEXT, vpc.TIME)
    ) == [(3, 2, 3, 1)]


def test_source_health_distinguishes_empty_from_truncated_documents(spark):
    documents = text(
        spark,
        "[]",
        '[{"eventTime"',
        f'[{{"eventTime": "{iso_timestamp(0)}"}}, {{}}, {{}}]',
    )
    health = profiles.summarize_source_health(
        documents, formats.CLOUDTRAIL_FULL, cloudtrail.TIME
    )
    assert rows(health) == [(3, 1, 3, 2)]


def test_require_time_field_raises_when_missing_from_all_records(spark):
    def validate(*lines):
        raw_df = text(spark, *lines)
        profiles.require_time_field(
            raw_df, formats.WAF_LINES.parse(raw_df), waf.TIME, "logs"
        )

    validate()
    validate('{"time": 1}', request_line())
    with pytest.raises(
        MissingFieldError, match="no record in logs has the time field timestamp"
    ):
        validate('{"time": 1}')


def test_profile_source_ignores_field_defaults(spark):
    records = table(spark, "port string", ("80",), ("http",), (None,), (None,))
    fields = [Field("port", type="int", default=0), Field("zone", default="none")]
    assert rows(profiles.profile_source(records, fields)) == [
        ("port", 0, 2, 1, 1),
        ("zone", 4, 0, 0, 0),
    ]


def test_profile_flow_lines_assigns_first_matching_category(spark):
    ports = ["", "-", "12x", "2147483648", "80"]
    lines = text(spark, " ", "2 a", *(f"2 a e s d {port} 1" for port in ports))
    profile = profiles.profile_flow_lines(lines)
    assert profile.count() == 14
    assert rows(profile.where("field = 'srcport'")) == [("srcport", 6, 1, 1, 1, 2, 1)]


def test_profile_json_lines_assigns_first_matching_category(spark):
    lines = text(
        spark,
        " ",
        '{"timestamp": 1',
        '{"Timestamp": 1, "httpRequest": "none"}',
        '{"timestamp": null, "httpRequest": {"uri": null}, "ruleGroupList": null}',
        '{"timestamp": "n/a", "httpRequest": null, "ruleGroupList": "[]", "requestBodySize": "7"}',
        '{"timestamp": 1.5, "ruleGroupList": {}, "requestBodySize": 2147483648}',
        '{"timestamp": "17", "httpRequest": {"uri": 5}, "ruleGroupList": [], "requestBodySize": 7}',
        '{"timestamp": 17, "ruleGroupList": [1], "requestBodySize": 7.0}',
    )
    fields = [waf.TIME, *waf.leaves("uri", "rulegrouplist", "requestbodysize")]
    assert rows(profiles.profile_json_lines(lines, fields)) == [
        ("httpRequest.uri", 1, 4, 1, 0, 1),
        ("requestBodySize", 1, 2, 0, 3, 1),
        ("ruleGroupList", 1, 1, 1, 2, 2),
        ("timestamp", 1, 1, 1, 2, 2),
    ]


def test_compare_schema_keys_is_case_sensitive(spark):
    documents = text(
        spark, '[{"eventID": "1", "name": null}, {"name": "null", "x": {}}]', "{cut"
    )
    assert rows(profiles.compare_schema_keys(documents, ["eventId", "name"])) == [
        ("eventID", "case_mismatch", 1, 0),
        ("eventId", "never_seen", 0, 0),
        ("name", "matched", 2, 1),
        ("x", "undeclared", 1, 0),
    ]


def test_reconcile_view_reports_each_mismatch_type(spark):
    source_df = flows(spark, *map(flow, [0, 300, 600, 600, 900, None]))
    view_df = vpc.ROLLUP.build(flows(spark, *map(flow, [0, 300, 300, 600, 1200])))
    assert rows(reconcile_view(source_df, view_df, vpc.ROLLUP)) == [
        (at(0), 1, 1, 0, "ok"),
        (at(300), 1, 2, 1, "excess"),
        (at(600), 2, 1, -1, "short"),
        (at(900), 1, 0, -1, "missing"),
        (at(1200), 0, 1, 1, "excess"),
    ]


def test_rollup_reduction_counts_null_as_distinct_value(spark):
    records = flows(
        spark, flow(0), flow(60), flow(61, srcaddr=None), flow(62), flow(None)
    )
    coarse = vpc.ROLLUP_NULLABLE.with_keys("action")
    fine = replace(vpc.ROLLUP_NULLABLE.with_keys("action", "srcaddr"), width="1 minute")
    assert rows(
        measure_rollup_reduction(records, {"coarse": coarse, "fine": fine})
    ) == [
        ("coarse", 4, 1, 4.0, 1, None),
        ("fine", 4, 3, 4 / 3, 1, 2),
    ]


def test_delay_evaluation_derives_watermark_from_prior_refreshes_only(spark):
    records = flows(
        spark,
        flow(600, delivered=0),
        flow(10, delivered=899),
        flow(10, delivered=900),
        flow(20, delivered=5000, bytes=None),
        flow(300, delivered=5000),
        flow(None, delivered=5000),
    )
    assert rows(
        evaluate_watermark_delays(records, vpc.ROLLUP, vpc.BYTES, [0, 5, 6])
    ) == [
        (0, 5, 3, 2, 200, 0.6),
        (5, 5, 2, 1, 100, 0.4),
        (6, 5, 0, 0, 0, 0.0),
    ]


def test_dedupe_keeps_preferred_row_and_all_null_id_rows(spark):
    events = table(
        spark,
        "id string, delivered int, name string, payload string",
        ("a", 2, "first by name", "late"),
        ("a", 1, None, "nameless"),
        ("a", 1, "z", "kept"),
        ("A", 5, None, "other id"),
        (None, 1, "z", "twin"),
        (None, 1, "z", "twin"),
    )
    assert rows(dedupe_events(events, ["id"], prefer=["delivered", "name"])) == [
        (None, 1, "z", "twin", 1),
        (None, 1, "z", "twin", 1),
        ("A", 5, None, "other id", 1),
        ("a", 1, "z", "kept", 3),
    ]


def test_quarantine_reports_position_and_reason_for_rejected_records(spark):
    mixed_document = (
        '[{"eventTime": "2024-01-01T00:00:00Z"}, {"eventTime": "soon", "n": 1}, {}]'
    )
    raw_df = text(spark, "  ", "[]", mixed_document, "[{}, 7]", '{"cut": ')
    time_field = Field("event_time", "eventTime", "iso_time")
    assert rows(quarantine(raw_df, formats.CLOUDTRAIL_FULL, time_field)) == [
        (0, "broken", "[{}, 7]"),
        (0, "broken", '{"cut": '),
        (2, "no_time", '{"eventTime":"soon","n":1}'),
        (3, "no_time", "{}"),
    ]


def test_refresh_rejects_only_nonempty_input_with_no_timestamped_records(
    spark, tmp_path
):
    stored = StoredView(spark, waf.ROLLUP, str(tmp_path))

    def refresh(*lines):
        monitor = Intake("logs", max_lost=1)
        records = monitor.timed(
            monitor.parse(formats.WAF_LINES, text(spark, *lines)), waf.TIME
        )
        stored.refresh(records, check=monitor.check)
        return stored.read().count()

    assert refresh(request_line(), "{}", "cut {") == 1
    for line, expected_error in (
        ("cut {", "1 of 1 lines are unreadable"),
        ("{}", "no event time"),
    ):
        with pytest.raises(UnusableInputError, match=expected_error):
            refresh(line, " ")
        assert stored.read().count() == 1
    assert refresh(" ") == 0
