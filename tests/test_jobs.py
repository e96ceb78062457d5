"""Tests that run every job on a sample archive and compare it with reference DuckDB SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from logfold.jobs import (
    investigations_sql,
    quality_sql,
    replays,
    upkeep_sql,
    waf_panels_sql,
)
from logfold.jobs.catalog import JOBS
from logfold.plans import vpc
from logfold.quality.reconcile import reconcile_view
from logfold.sources.archive import VPC_FLOWS
from logfold.streaming.lateness import LatenessReport
from logfold.streaming.refresh import refresh_now
from tests.comparing import assert_matches_sql, rows, run_sql, get_sample_archive_path

# Approximate and measurement jobs, which are checked against bounds below.
INEXACT_JOBS = {
    "firewall_key_cardinality_approx",
    "view_storage_comparison",
    "vpc_heavy_talkers_approx",
    "vpc_view_upkeep",
    "waf_unique_clients_approx",
}


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_archive_path("sf0.01")


def get_expected_sql(job_name):
    return getattr(
        importlib.import_module(f"{JOBS[job_name].__module__}_sql"), job_name.upper()
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected jobs' comparisons concurrently, since one is too small to use all cores."""

    def check_job(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir), get_expected_sql(name), data_dir
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in INEXACT_JOBS])
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "vpc_rollup",
        "vpc_rollup_stream",
        "vpc_detail_stream",
        "vpc_late_data_rollup",
        "firewall_late_drop_report",
        "waf_live_top_clients",
        "waf_json_table",
        "waf_export_documents",
        "cloudtrail_dedupe_events",
    ],
)
def test_rerun_in_same_work_dir_is_idempotent(spark, data_dir, tmp_path, name):
    JOBS[name](spark, data_dir, work_dir=str(tmp_path))
    rerun_df = JOBS[name](spark, data_dir, work_dir=str(tmp_path))
    assert_matches_sql(rerun_df, get_expected_sql(name), data_dir)


def test_resume_preserves_run_attribution_after_interrupted_second_run(
    spark, data_dir, tmp_path, monkeypatch
):
    def interrupt_second_run(stored_view, records, checkpoint):
        if stored_view.has_streamed_batches():
            raise InterruptedError
        refresh_now(stored_view, records, checkpoint)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(replays, "refresh_now", interrupt_second_run)
        replays.cloudtrail_rollup_resume(spark, data_dir, str(tmp_path))
    resumed_df = replays.cloudtrail_rollup_resume(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        resumed_df, get_expected_sql("cloudtrail_rollup_resume"), data_dir
    )


@pytest.mark.parametrize(
    "name", ["vpc_log_group_detail", "cloudtrail_log_group_detail", "waf_detail_stream"]
)
def test_manual_refresh_matches_automatic_refresh(spark, data_dir, name):
    assert_matches_sql(
        JOBS[name](spark, data_dir, automatic=False), get_expected_sql(name), data_dir
    )


@pytest.mark.parametrize(
    ("name", "exact_sql"),
    [
        ("waf_unique_clients_approx", waf_panels_sql.EXACT_UNIQUE_CLIENTS_BY_SCOPE),
        (
            "firewall_key_cardinality_approx",
            quality_sql.EXACT_FIREWALL_KEY_CARDINALITIES,
        ),
    ],
    ids=["clients", "firewall_keys"],
)
def test_distinct_counts_are_estimated_within_five_percent(
    spark, data_dir, name, exact_sql
):
    expected = [
        (*exact_values, pytest.approx(distinct_count, rel=0.05))
        for *exact_values, distinct_count in rows(run_sql(exact_sql, data_dir))
    ]
    assert rows(JOBS[name](spark, data_dir)) == expected


def test_late_data_view_and_dropped_rows_reconcile_with_source(
    spark, data_dir, tmp_path
):
    view = JOBS["vpc_late_data_rollup"](spark, data_dir, str(tmp_path), delay="1 hour")
    report_dir = str(tmp_path / "vpc_late_data_rollup" / "lateness")
    report_df = LatenessReport(spark, vpc.ROLLUP, vpc.BYTES, report_dir).read()
    windows_df = reconcile_view(VPC_FLOWS.read(spark, data_dir), view, vpc.ROLLUP)
    closed_windows_df = windows_df.where(
        windows_df.start_time <= view.agg(F.max("start_time")).scalar()
    )
    [(dropped_count,)] = rows(report_df.agg(F.sum("dropped_rows")))
    assert dropped_count > 0
    assert rows(closed_windows_df.agg(F.sum("difference"))) == [(-dropped_count,)]


def test_finds_all_heavy_talkers_with_counts_within_error_bound(spark):
    data_dir = get_sample_archive_path("sf0.1")
    exact_counts = {
        (src, dst): n
        for src, dst, n in rows(run_sql(investigations_sql.EXACT_PAIR_FLOWS, data_dir))
    }
    total = sum(exact_counts.values())
    actual = rows(JOBS["vpc_heavy_talkers_approx"](spark, data_dir))
    assert {pair for pair, n in exact_counts.items() if n >= total / 1000} <= {
        row[:2] for row in actual
    }
    for source, destination, estimate, total_flows in actual:
        assert total_flows == total
        assert exact_counts[source, destination] >= total / 2000
        assert abs(estimate - exact_counts[source, destination]) <= total / 2000


def test_rollup_stores_fewer_rows_and_bytes_than_detail_view(spark, data_dir):
    detail, rollup = (
        JOBS["view_storage_comparison"](spark, data_dir).orderBy("view").collect()
    )
    assert (
        detail.view_rows == spark.read.parquet(f"{data_dir}/vpc_flows.parquet").count()
    )
    assert (
        rollup.view_rows == run_sql(get_expected_sql("vpc_rollup"), data_dir).num_rows
    )
    assert rollup.size_ratio == rollup.stored_bytes / detail.stored_bytes < 1
    assert min(detail.panel_seconds, rollup.panel_seconds) > 0


def test_maintenance_compacts_retained_rows_into_one_file_per_date(spark, data_dir):
    report_df = JOBS["vpc_view_upkeep"](spark, data_dir)
    row_counts_df = report_df.drop("files_before", "files_kept")
    assert_matches_sql(row_counts_df, upkeep_sql.MAINTENANCE_ROW_COUNTS, data_dir)
    for row in report_df.collect():
        assert row.files_kept == min(row.rows_kept, 1) <= row.files_before
