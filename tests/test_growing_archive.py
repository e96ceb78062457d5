"""Tests for rerunning jobs in the same work directory after new files arrive in the archive."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from logfold.jobs.catalog import JOBS
from logfold.jobs.families_sql import RAW_RECORDS
from logfold.jobs.steps import RAW_TABLES, TYPED_TABLES
from tests.building import flow_line, write_file
from tests.comparing import assert_matches_sql, rows, run_sql, get_sample_archive_path
from tests.test_jobs import get_expected_sql

RESUMABLE_JOBS = (
    *("vpc_late_data_rollup", "detail_views_catch_up", "firewall_late_drop_report"),
    *("waf_live_top_clients", "refresh_all_families", "refresh_with_quarantine"),
    *("vpc_rollup_stream", "cloudtrail_rollup_stream", "waf_rollup_stream"),
    *("firewall_rollup_stream", "vpc_detail_stream"),
    *("vpc_dashboard", "cloudtrail_dashboard", "waf_dashboard"),
    *("vpc_text_table", "cloudtrail_full_table", "cloudtrail_flat_table"),
    *("waf_json_table", "firewall_json_table"),
)

# On the second run, streaming rollups drop late events for windows finalized by the first run.
JOBS_DROPPING_LATE_EVENTS = [
    name for name in RESUMABLE_JOBS if name.endswith("_rollup_stream")
]


def append_deliveries(archive_dir, early: bool) -> None:
    """Append sample rows delivered before April 2025 if `early`, otherwise those delivered since."""
    for table in (*RAW_TABLES.values(), *TYPED_TABLES.values()):
        source_table = pq.read_table(
            f"{get_sample_archive_path('sf0.001')}/{table.name}.parquet"
        )
        batch = source_table.filter(
            (pc.field("delivered_at") < datetime(2025, 4, 1)) == early
        )
        (archive_dir / f"{table.name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            batch, archive_dir / f"{table.name}.parquet" / f"{early}.parquet"
        )


@pytest.fixture(scope="module")
def reruns(request, spark, tmp_path_factory):
    def check_rerun(name, archive_dir, work_dir):
        append_deliveries(archive_dir, early=True)
        initial_rows = rows(JOBS[name](spark, str(archive_dir), work_dir=str(work_dir)))
        if name in JOBS_DROPPING_LATE_EVENTS:
            records_sql = RAW_RECORDS[name.removesuffix("_rollup_stream")]
            [(max_event_time,)] = rows(
                run_sql(f"SELECT max(event_time) FROM {records_sql}", str(archive_dir))
            )
            window_cutoff = max_event_time - timedelta(minutes=1 + 5)
        append_deliveries(archive_dir, early=False)
        rerun_df = JOBS[name](spark, str(archive_dir), work_dir=str(work_dir))
        assert rows(rerun_df) != initial_rows
        if name in JOBS_DROPPING_LATE_EVENTS:
            full_run_rows = rows(JOBS[name](spark, str(archive_dir)))
            assert rows(rerun_df) == initial_rows + [
                row for row in full_run_rows if row[0] > window_cutoff
            ]
        else:
            assert_matches_sql(rerun_df, get_expected_sql(name), str(archive_dir))

    selected_tests = [
        item for item in request.session.items if "reruns" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    make_temp_dir = tmp_path_factory.mktemp
    yield {
        name: pool.submit(
            check_rerun, name, make_temp_dir("archive"), make_temp_dir("work")
        )
        for name in (item.callspec.params["name"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_rerun_processes_new_rows_exactly_once(reruns, name):
    reruns[name].result()


def test_log_directory_is_read_in_place(spark, tmp_path):
    for offset in range(2):
        write_file(
            tmp_path / "archive" / "vpc_logs" / f"{offset}.log", flow_line(offset)
        )
        view = JOBS["vpc_detail_stream"](
            spark, str(tmp_path / "archive"), str(tmp_path / "work")
        )
        assert view.count() == offset + 1
    assert not list((tmp_path / "work").rglob("*.txt"))
