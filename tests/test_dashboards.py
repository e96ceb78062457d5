"""Tests for dashboard panels with logic beyond simple totals or rankings."""

from logfold.dashboards import vpc as flow_panels
from logfold.dashboards import waf as request_panels
from logfold.dashboards import waf_requests
from logfold.plans import vpc, waf
from tests.building import at, flow, flows, make_waf_request, make_waf_df
from tests.comparing import rows


def test_no_blocked_requests_returns_empty_panel_and_zero_total(spark):
    rollup_df = waf.ROLLUP_NULLABLE.build(
        make_waf_df(spark, make_waf_request(), make_waf_request(action="block"))
    )
    assert rows(request_panels.blocked_requests(rollup_df)) == []
    assert rows(request_panels.action_totals(rollup_df)) == [(2, 1, 0)]


def test_host_uses_first_case_insensitive_header_match(spark):
    requests_df = make_waf_df(
        spark,
        make_waf_request(
            0,
            {
                "headers": [
                    ("X-Forwarded-Host", "proxy"),
                    ("HOST", "A:80"),
                    ("host", "b"),
                ]
            },
        ),
        make_waf_request(
            0, {"headers": [None, (None, "x"), ("Host", None), ("Host", "second")]}
        ),
        make_waf_request(0, {"headers": []}),
        make_waf_request(0),
        make_waf_request(None, {"headers": [("Host", "untimed")]}),
    )
    assert rows(waf_requests.top_hosts(requests_df)) == [(1, "A:80", 1)]
    assert rows(waf_requests.host_uri_actions(requests_df)) == [
        (None, None, 3, 3, 0),
        ("A:80", None, 1, 1, 0),
    ]


def test_request_is_counted_once_per_match_type_and_rule(spark):
    requests_df = make_waf_df(
        spark,
        make_waf_request(
            terminatingruleid="r",
            rulegrouplist=[("r", "COUNT"), ("r", None), (None, None)],
            ratebasedrulelist=None,
            nonterminatingmatchingrules=[("watch",)],
        ),
        make_waf_request(terminatingruleid=None, rulegrouplist=[("r", None)]),
    )
    assert rows(waf_requests.matching_rules(requests_df)) == [
        ("group", "r", 2),
        ("non_terminating", "watch", 1),
        ("terminating", "r", 1),
    ]


def test_calendar_averages_per_flow_not_per_window(spark):
    bytes_by_second = {0: 10, 1: 10, 2: None, 300: 80}
    flows_df = flows(
        spark, *(flow(second, bytes=size) for second, size in bytes_by_second.items())
    )
    calendar_df = flow_panels.calendar(vpc.ROLLUP.build(flows_df))
    averages_df = calendar_df.select("bucket_start", "total_count", "avg_bytes")
    assert rows(averages_df) == [(at(0), 4, 25.0)] * 5


def test_drilldown_assigns_distinct_ranks_to_duplicate_flows(spark):
    flows_df = flows(
        spark,
        *[flow(5, srcaddr="big", bytes=70)] * 2,
        flow(1, srcaddr="big", bytes=10),
        flow(None, srcaddr="big", bytes=999),
        flow(1, srcaddr="small", bytes=100),
    )
    rollup_df = vpc.ROLLUP.build(flows_df)
    detail_df = vpc.DETAIL.build(flows_df)
    result_df = flow_panels.talker_drilldown(rollup_df, detail_df, sources=1, flows=2)
    assert rows(result_df.select("flow_rank", "srcaddr", "source_bytes", "bytes")) == [
        (1, "big", 150, 70),
        (2, "big", 150, 70),
    ]
