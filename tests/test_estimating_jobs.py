"""Tests for approximate and measurement jobs, using small archives with known exact results."""

from datetime import date

from logfold.jobs.catalog import JOBS
from logfold.sources import archive
from tests.building import (
    DAY,
    deliver,
    flow,
    flows,
    iso_timestamp,
    make_waf_request,
    make_waf_df,
    table,
)
from tests.comparing import rows


def run_job(df, archive_table, job_name, data_dir):
    deliver(df, data_dir / f"{archive_table.name}.parquet")
    return JOBS[job_name](df.sparkSession, str(data_dir))


def test_unique_clients_are_deduplicated_across_days_and_acls(spark, tmp_path):
    records = make_waf_df(
        spark,
        *[make_waf_request(0, {"clientip": "a"}, webaclid="shop")] * 2,
        make_waf_request(DAY, {"clientip": "a"}),
        make_waf_request(DAY, {"clientip": ""}),
        make_waf_request(None, {"clientip": "untimed"}),
        make_waf_request(0, webaclid="no client"),
    )
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    assert rows(
        run_job(records, archive.WAF_REQUESTS, "waf_unique_clients_approx", tmp_path)
    ) == [
        ("acl", None, None, 2, 2),
        ("acl", "shop", None, 2, 1),
        ("acl_day", None, day2, 2, 2),
        ("acl_day", "shop", day1, 2, 1),
        ("all", None, None, 4, 2),
        ("day", None, day1, 2, 1),
        ("day", None, day2, 2, 2),
    ]


def test_firewall_key_cardinality_excludes_defaults_and_invalid_timestamps(
    spark, tmp_path
):
    events = [
        {
            "timestamp": iso_timestamp(0),
            "src_ip": "-",
            "tcp": {"syn": False},
            "alert": {"signature": ""},
        },
        {"timestamp": iso_timestamp(0), "src_ip": "-", "tcp": {"syn": True}},
        {"timestamp": iso_timestamp(0)},
        {"timestamp": "unknown", "src_ip": "untimed"},
        None,
    ]
    records = table(
        spark, archive.FIREWALL_EVENTS.schema, *({"event": event} for event in events)
    )
    cardinality_df = run_job(
        records, archive.FIREWALL_EVENTS, "firewall_key_cardinality_approx", tmp_path
    )
    counts = {field: metrics for field, *metrics in rows(cardinality_df)}
    nonzero_counts = {"src_ip": [2, 1], "tcp.syn": [2, 2], "alert.signature": [1, 1]}
    assert len(counts) == 18
    assert counts == {**dict.fromkeys(counts, [0, 0]), **nonzero_counts}


def test_heavy_talkers_include_pairs_at_threshold_and_exclude_rare_pairs(
    spark, tmp_path
):
    records = flows(
        spark,
        *[flow(srcaddr="-", dstaddr="-")] * 1000,
        *[flow(srcaddr="a", dstaddr="b")] * 3,
        flow(srcaddr="b", dstaddr="a"),
        *(flow(srcaddr=f"rare-{i}") for i in range(1996)),
        *[flow(None), flow(srcaddr=None), flow(dstaddr=None)] * 10,
    )
    assert rows(
        run_job(records, archive.VPC_FLOWS, "vpc_heavy_talkers_approx", tmp_path)
    ) == [
        ("-", "-", 1000, 3000),
        ("a", "b", 3, 3000),
    ]


def test_storage_comparison_reports_row_count_per_view(spark, tmp_path):
    records = flows(
        spark, flow(0), flow(0), flow(300), flow(None), flow(0, srcaddr=None)
    )
    comparison_df = run_job(
        records, archive.VPC_FLOWS, "view_storage_comparison", tmp_path
    )
    assert rows(comparison_df.select("view", "view_rows")) == [
        ("detail", 5),
        ("rollup", 3),
    ]
