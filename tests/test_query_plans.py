"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from logfold.dashboards.waf import ACLS
from logfold.jobs.catalog import JOBS
from logfold.maintenance import get_stored_view
from logfold.operators import dedupe
from logfold.operators.filters import Filters, filter_ingest_range
from logfold.operators.panels import query_panel
from logfold.plans import cloudtrail, families, vpc, waf
from logfold.sources import archive, formats
from logfold.storage import write_table
from tests.building import at, flow, flows
from tests.comparing import rows, get_sample_archive_path


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_archive_path("sf0.001")


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and returns its final plan and node details."""

    def execute_and_explain(df):
        df.collect()
        df.explain("formatted")
        tree, details = capsys.readouterr().out.split("\n\n", 1)
        return tree.split("== Initial Plan ==")[0], details

    return execute_and_explain


def test_rollup_partially_aggregates_before_single_shuffle(spark, data_dir, plan_of):
    tree, details = plan_of(vpc.ROLLUP.build(archive.VPC_FLOWS.read(spark, data_dir)))
    assert re.findall(r"HashAggregate|\bExchange", tree) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert "partial_sum" in details


def test_rollup_prunes_unused_nested_fields(spark, data_dir, plan_of):
    _, details = plan_of(
        cloudtrail.ROLLUP.build(archive.CLOUDTRAIL_EVENTS.read(spark, data_dir))
    )
    read_schema = re.search(r"ReadSchema: (.*)", details)[1]
    assert "sessionissuer" in read_schema
    assert not re.search(
        "principalid|accesskeyid|requestparameters|resources", read_schema
    )


def test_json_and_timestamp_are_parsed_once(spark, data_dir):
    records = formats.WAF_LINES.parse(archive.WAF_LINES.text(spark, data_dir))
    view_df = waf.ROLLUP.build(records).where(F.col("action") == "BLOCK")
    optimized_plan = view_df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized_plan.count("from_json(") == 1
    assert optimized_plan.count("RLIKE(") == 1


def test_ingest_range_filter_is_pushed_down(spark, data_dir, plan_of):
    flows_df = archive.VPC_FLOWS.read(spark, data_dir)
    _, details = plan_of(
        filter_ingest_range(flows_df, vpc.TIME, "2025-03-31", "2025-04-01")
    )
    assert "GreaterThanOrEqual(start_epoch,1743379200)" in details


def test_dashboard_filters_are_pushed_down(spark, data_dir, plan_of):
    _, details = plan_of(JOBS["vpc_dashboard_filtered"](spark, data_dir))
    pushed = re.search(r"PushedFilters: (.*)", details)[1]
    assert "EqualTo(action,REJECT)" in pushed
    assert "In(protocol" in pushed
    assert (
        "GreaterThanOrEqual(start_epoch" in pushed
        and "LessThanOrEqual(start_epoch" in pushed
    )


def test_search_filters_are_pushed_down(spark, data_dir, plan_of):
    _, details = plan_of(JOBS["vpc_raw_search"](spark, data_dir))
    pushed = re.search(r"PushedFilters: (.*)", details)[1]
    assert "EqualTo(action,REJECT)" in pushed and "In(dstport" in pushed


def test_prefiltering_source_preserves_view_rows(spark):
    edge_cases = (
        flow(10, action=None),
        flow(299, protocol=None),
        flow(300),
        flow(599),
        flow(600),
        flow(-1),
    )
    records = flows(spark, *edge_cases)
    for filters in (
        Filters(at(0), at(300)),
        Filters(end=at(1)),
        Filters(selections={"action": ["UNKNOWN_ACTION"], "protocol": "6"}),
        Filters(selections={"protocol": "UNKNOWN_PROTOCOL", "total_count": 1}),
    ):
        expected = rows(filters.apply(vpc.ROLLUP.build(records)))
        prefiltered_df = vpc.ROLLUP.narrow(records, filters)
        assert rows(filters.apply(vpc.ROLLUP.build(prefiltered_df))) == expected != []


def test_archive_panel_prunes_unused_grouping_keys(spark, data_dir, plan_of):
    filters = Filters(selections={"country": "XA"})
    result_df = JOBS["waf_top_acls"](spark, data_dir, filters)
    assert not re.search("clientip|httpmethod|terminatingrule", plan_of(result_df)[1])
    rollup_df = filters.apply(
        waf.ROLLUP_NULLABLE.build(archive.WAF_REQUESTS.read(spark, data_dir))
    )
    assert rows(result_df) == rows(query_panel(rollup_df, ACLS)) != []


def test_panel_job_reads_stored_view_with_partition_pruning(
    spark, data_dir, plan_of, tmp_path
):
    events = archive.CLOUDTRAIL_EVENTS.read(spark, data_dir)
    get_stored_view(spark, str(tmp_path), families.CLOUDTRAIL).refresh(events)
    result_df = JOBS["cloudtrail_dashboard_filtered"](spark, str(tmp_path))
    _, details = plan_of(result_df)
    assert "cloudtrail_events" not in details
    assert ">= 2025-03-31" in re.search(r"PartitionFilters: (.*)", details)[1]
    assert rows(result_df) == rows(
        JOBS["cloudtrail_dashboard_filtered"](spark, data_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "vpc_dashboard",
        "vpc_filter_options",
        "vpc_talker_matrix",
        "vpc_rollup_calendar",
        "vpc_rollup_reduction",
        "vpc_heavy_talkers_approx",
        "cloudtrail_top_users",
        "waf_shares_with_other",
        "waf_unique_clients_approx",
        "firewall_dashboard",
    ],
)
def test_job_scans_once_without_python_udfs_or_cross_joins(
    spark, data_dir, plan_of, name
):
    tree, _ = plan_of(JOBS[name](spark, data_dir))
    assert tree.count("Scan parquet") == 1
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", tree)


@pytest.mark.parametrize(
    "name",
    [
        "vpc_lateness_sweep",
        "cloudtrail_events_over_time",
        "waf_action_series",
        "waf_actions_per_bucket",
    ],
)
def test_second_pass_reuses_materialized_aggregates(spark, data_dir, plan_of, name):
    tree, _ = plan_of(JOBS[name](spark, data_dir))
    assert "Scan ExistingRDD" in tree
    assert not re.search("Scan parquet|Python|Pandas|CartesianProduct|NestedLoop", tree)


@pytest.mark.parametrize("name", ["waf_dashboard_filtered", "vpc_talker_drilldown"])
def test_top_k_limit_is_applied_before_shuffle(spark, data_dir, plan_of, name):
    _, details = plan_of(JOBS[name](spark, data_dir))
    assert "row_number(), 10, Partial" in details


def test_dedupe_partially_aggregates_before_shuffle(spark, data_dir, plan_of):
    events = archive.CLOUDTRAIL_EVENTS.read(spark, data_dir)
    tree, details = plan_of(dedupe.dedupe_events(events, ["eventid"], ["delivered_at"]))
    assert "partial_min_by" in details
    assert "Window" not in tree


def test_file_dedupe_partially_aggregates_without_shuffling_full_rows(
    spark, data_dir, plan_of, monkeypatch
):
    captured_plans = []

    def explain_and_write(df, path):
        captured_plans.append(plan_of(df))
        return write_table(df, path)

    monkeypatch.setattr(dedupe, "write_table", explain_and_write)
    events = archive.CLOUDTRAIL_EVENTS.read(spark, data_dir)
    tree, _ = plan_of(dedupe.dedupe_event_files(events, ["eventid"], ["delivered_at"]))
    [(staging_tree, staging_details)] = captured_plans
    assert "partial_min_by" in staging_details and "useridentity" not in staging_details
    assert tree.count("Scan parquet") == 2 and not re.search("Sort|Aggregate", tree)
    assert "Window" not in tree + staging_tree
