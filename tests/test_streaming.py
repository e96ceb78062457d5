"""Tests for streaming refresh: watermarks, late data, restarts and exactly-once output."""

import time
from datetime import date, datetime
from pathlib import Path

import pytest

from logfold.operators.dedupe import dedupe_event_stream
from logfold.plans import vpc, waf
from logfold.quality.reconcile import reconcile_view
from logfold.sinks.views import StoredView
from logfold.sources import archive, formats
from logfold.sources.files import read_logs, read_parquet
from logfold.streaming.lateness import LatenessReport
from logfold.streaming.leaderboard import Leaderboard
from logfold.streaming.refresh import ONCE, refresh_now, start_refresh, start_stream
from logfold.streaming.replay import Replay, split_into_daily_batches
from logfold.streaming.upsert import MergedView
from tests.building import (
    DAY,
    at,
    deliver,
    flow,
    flow_line,
    flows,
    aware_timestamp,
    make_waf_request,
    make_waf_df,
    table,
    write_file,
)
from tests.comparing import rows


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def read_flow_stream(spark, landing):
    return read_parquet(spark, archive.VPC_FLOWS.schema, str(landing), streaming=True)


def delete_last_commit(checkpoint):
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    commits_dir = Path(checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink()


def test_window_is_emitted_once_on_close_and_late_events_are_dropped(
    spark, landing, checkpoint, output
):
    stored = StoredView(spark, vpc.ROLLUP, output)
    batches = [
        ([10, 290, 359], []),
        ([20, 360], [(at(0), 3)]),
        ([30, 700], [(at(0), 3), (at(300), 2)]),
        ([], [(at(0), 3), (at(300), 2)]),
    ]
    for run, (seconds, expected) in enumerate(batches):
        if seconds:
            write_file(landing / str(run) / "flows.log", *map(flow_line, seconds))
        refresh_now(
            stored, read_logs(spark, formats.VPC_TEXT, str(landing), True), checkpoint
        )
        assert rows(stored.read().select("start_time", "total_count")) == expected


def test_refresh_is_idempotent_after_crash_before_commit(
    spark, landing, checkpoint, output
):
    stored = StoredView(spark, vpc.ROLLUP, output)
    deliver(flows(spark, flow(10), flow(1000)), landing)
    refresh_now(stored, read_flow_stream(spark, landing), checkpoint)
    delete_last_commit(checkpoint)
    refresh_now(stored, read_flow_stream(spark, landing), checkpoint)
    assert rows(stored.read().select("start_time", "total_count")) == [(at(0), 1)]


def test_detail_view_limits_files_per_batch_and_processes_all_input(
    spark, landing, checkpoint, output
):
    for i in range(12):
        write_file(landing / f"{i}.log", flow_line(i))
    stored = StoredView(spark, vpc.DETAIL, output)
    records = read_logs(
        spark, formats.VPC_TEXT, str(landing), streaming=True, max_files=5
    )
    query = start_refresh(stored, records, checkpoint, ONCE)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [5, 5, 2]

    write_file(landing / "late.log", flow_line(-DAY))
    refresh_now(stored, records, checkpoint)
    expected_df = vpc.DETAIL.build(read_logs(spark, formats.VPC_TEXT, str(landing)))
    assert rows(stored.read()) == rows(expected_df)


def test_scheduled_refresh_picks_up_new_files_without_restart(
    spark, landing, checkpoint, output
):
    stored = StoredView(spark, vpc.DETAIL, output)
    query = start_refresh(
        stored, read_flow_stream(spark, landing), checkpoint, every="1 second"
    )
    try:
        for expected in (1, 2):
            deliver(flows(spark, flow()), landing)
            deadline = time.monotonic() + 60
            while stored.read().count() < expected and time.monotonic() < deadline:
                time.sleep(0.2)
            assert stored.read().count() == expected
    finally:
        query.stop()


def test_single_trigger_drains_multi_batch_backlog(spark, landing, checkpoint, output):
    for i in range(25):
        write_file(landing / f"{i}.log", flow_line(i))
    stored = StoredView(spark, vpc.DETAIL, output)
    records = read_logs(
        spark, formats.VPC_TEXT, str(landing), streaming=True, max_files=10
    )
    query = start_refresh(stored, records, checkpoint, every="15 minutes")
    try:
        deadline = time.monotonic() + 60
        while stored.read().count() < 25 and time.monotonic() < deadline:
            time.sleep(0.2)
        assert stored.read().count() == 25 and query.isActive
    finally:
        query.stop()
    assert not query.isActive


def test_pre_epoch_event_is_not_dropped_as_late(spark, landing, checkpoint, output):
    stored = StoredView(spark, vpc.ROLLUP, output)
    deliver(flows(spark, flow(start_epoch=-1), flow(0)), landing)
    refresh_now(stored, read_flow_stream(spark, landing), checkpoint)
    assert rows(stored.read().select("start_time")) == [
        (datetime(1969, 12, 31, 23, 55),)
    ]


def test_batch_and_streaming_refresh_cannot_share_directory(
    spark, landing, checkpoint, tmp_path
):
    records = flows(spark, flow())
    deliver(records, landing)
    streaming_view = StoredView(spark, vpc.DETAIL, str(tmp_path / "automatic"))
    refresh_now(streaming_view, read_flow_stream(spark, landing), checkpoint)
    with pytest.raises(ValueError, match="automatically"):
        streaming_view.refresh(records)
    batch_view = StoredView(spark, vpc.DETAIL, str(tmp_path / "manual"))
    batch_view.refresh(records)
    with pytest.raises(ValueError, match="manually"):
        refresh_now(batch_view, read_flow_stream(spark, landing), checkpoint)


def test_refresh_rejects_mismatched_view_and_checkpoint(
    spark, landing, checkpoint, output, tmp_path
):
    deliver(flows(spark, flow()), landing)
    stream = read_flow_stream(spark, landing)
    stored = StoredView(spark, vpc.DETAIL, output)
    refresh_now(stored, stream, checkpoint)
    with pytest.raises(ValueError, match="another checkpoint"):
        refresh_now(stored, stream, str(tmp_path / "new_checkpoint"))
    with pytest.raises(ValueError, match="are not in"):
        refresh_now(
            StoredView(spark, vpc.DETAIL, str(tmp_path / "new_view")),
            stream,
            checkpoint,
        )


def test_starting_stream_preserves_session_config(spark, landing, checkpoint, output):
    original_conf = spark.conf.getAll
    refresh_now(
        StoredView(spark, vpc.ROLLUP, output),
        read_flow_stream(spark, landing),
        checkpoint,
    )
    assert spark.conf.getAll == original_conf


def test_deduplicates_across_restarts_while_window_is_open(
    spark, landing, checkpoint, output
):
    stored = StoredView(spark, waf.ROLLUP_DEDUPED, output)
    stream = read_parquet(
        spark, archive.WAF_REQUESTS.schema, str(landing), streaming=True
    )
    with_id = make_waf_request(10, {"requestid": "first"})
    without_id = make_waf_request(10)
    late_request = make_waf_request(20, {"requestid": "late but new"})
    for batch in [
        (with_id, without_id, make_waf_request(340)),
        (with_id, without_id, late_request, make_waf_request(360)),
    ]:
        deliver(make_waf_df(spark, *batch), landing)
        refresh_now(stored, stream, checkpoint)
    assert rows(stored.read().select("start_time", "event_count")) == [(at(0), 4)]


def test_stream_dedupe_removes_duplicates_and_keeps_null_id_events(
    spark, landing, checkpoint, output
):
    batch = table(
        spark,
        "id string, seen timestamp",
        ("a", aware_timestamp(0)),
        (None, aware_timestamp(0)),
    )
    stream = read_parquet(spark, batch.schema, str(landing), streaming=True)
    for _ in range(2):
        deliver(batch, landing)
        writer = dedupe_event_stream(stream, ["id"], "seen", "1 hour").writeStream
        start_stream(
            spark, writer.option("path", output), checkpoint, ONCE
        ).awaitTermination()
    assert rows(spark.read.parquet(output).select("id")) == [(None,), (None,), ("a",)]


def test_lateness_report_counts_records_exactly_once_per_refresh(
    spark, landing, checkpoint, output
):
    report = LatenessReport(spark, vpc.ROLLUP, vpc.BYTES, output)
    batches = [
        [flow(10), flow(360)],
        [flow(None, DAY)],
        [flow(second, 2 * DAY) for second in (20, 20, 300, None)]
        + [flow(20, 2 * DAY, bytes=None)],
    ]
    for batch in batches:
        deliver(flows(spark, *batch), landing)
        report.start(
            read_flow_stream(spark, landing), checkpoint, ONCE
        ).awaitTermination()
    delete_last_commit(checkpoint)
    report.start(read_flow_stream(spark, landing), checkpoint, ONCE).awaitTermination()
    assert rows(report.read()) == [
        (0, date(2024, 1, 1), None, 2, 0, 0, 0, 2),
        (1, date(2024, 1, 2), at(300), 1, 1, 0, 0, 0),
        (2, date(2024, 1, 3), at(300), 5, 1, 3, 200, 1),
    ]


def test_scheduled_lateness_report_matches_rows_dropped_from_view(
    spark, landing, checkpoint, tmp_path
):
    for seconds in ([10, 400], [20, 700], [30, 310, 1000], [610, 5000]):
        deliver(flows(spark, *map(flow, seconds)).coalesce(1), landing)
    stream = read_parquet(
        spark, archive.VPC_FLOWS.schema, str(landing), True, max_files=1
    )
    report = LatenessReport(spark, vpc.ROLLUP, vpc.BYTES, str(tmp_path / "report"))
    stored = StoredView(spark, vpc.ROLLUP, str(tmp_path / "view"))
    query = report.start(stream, checkpoint, "1 second", stored.path)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    reconciled_df = reconcile_view(
        spark.read.parquet(str(landing)), stored.read(), vpc.ROLLUP
    )
    *closed_windows, _ = rows(reconciled_df.select("start_time", "difference"))
    assert closed_windows == [(at(0), -2), (at(300), -1), (at(600), -1), (at(900), 0)]
    dropped_counts = rows(report.read().select("refresh_id", "dropped_rows"))
    assert dropped_counts == [(0, 0), (1, 1), (2, 2), (3, 1)]


def test_leaderboard_retains_counts_for_members_outside_top_k(
    spark, landing, checkpoint, output
):
    leaderboard = Leaderboard(
        spark, output, "dstaddr", "srcaddr", {"refused": ("action", "REJECT")}, 1
    )

    def refresh(*records):
        if records:
            deliver(flows(spark, *records), landing)
        leaderboard.start(
            read_flow_stream(spark, landing), checkpoint, ONCE
        ).awaitTermination()
        return rows(leaderboard.read())

    flow_a = flow(srcaddr="a", dstaddr="x")
    flow_b = flow(srcaddr="b", dstaddr="x")
    flow_c = flow(srcaddr="c", dstaddr="y")
    rejected_flow_b = {**flow_b, "action": "REJECT"}
    assert refresh(flow_a, flow_a, rejected_flow_b, flow_c, flow(srcaddr=None)) == [
        ("x", 1, "a", 2, 0),
        ("y", 1, "c", 1, 0),
    ]
    expected = [("x", 1, "b", 3, 1), ("y", 1, "c", 1, 0)]
    assert refresh(flow_b, flow_b) == expected
    delete_last_commit(checkpoint)
    assert refresh() == expected
    assert len(leaderboard.superseded()) == 2


def read_merged_rows(merged):
    return rows(
        merged.read().select("start_time", "total_count", "first_batch", "last_batch")
    )


def test_merge_upserts_late_flows_and_rewrites_only_affected_partitions(spark, output):
    merged = MergedView(spark, vpc.ROLLUP, output)
    assert merged.merge(flows(spark, flow(10, DAY), flow(DAY, DAY)), "first")
    assert merged.merge(flows(spark, flow(20, 2 * DAY), flow(None, 2 * DAY)), "second")
    assert merged.merge(flows(spark), "empty")
    assert read_merged_rows(merged) == [
        (at(0), 2, date(2024, 1, 2), date(2024, 1, 3)),
        (at(DAY), 1, date(2024, 1, 2), date(2024, 1, 2)),
    ]
    superseded_partition = next(Path(output).glob("*_first/event_date=2024-01-01"))
    assert merged.superseded() == [str(superseded_partition)]


def test_merge_is_idempotent_for_replayed_and_resumed_batches(spark, output):
    merged = MergedView(spark, vpc.ROLLUP, output)
    batch = flows(spark, flow(10))
    merged.merge(batch, "first")
    merged.merge(batch, "second")
    assert not merged.merge(batch, "first")

    next(Path(output).glob("*_second/_SUCCESS")).unlink()
    assert [count for _, count, *_ in read_merged_rows(merged)] == [1]
    assert merged.merge(batch, "second")
    assert [count for _, count, *_ in read_merged_rows(merged)] == [2]


def test_stream_merges_each_batch_exactly_once(spark, landing, checkpoint, output):
    merged = MergedView(spark, vpc.ROLLUP, output)
    for second in (DAY, 10):
        deliver(flows(spark, flow(second), flow(10)), landing)
        merged.start(
            read_flow_stream(spark, landing), checkpoint, ONCE
        ).awaitTermination()
    delete_last_commit(checkpoint)
    merged.start(read_flow_stream(spark, landing), checkpoint, ONCE).awaitTermination()
    assert rows(merged.read().select("start_time", "total_count")) == [
        (at(0), 3),
        (at(DAY), 1),
    ]


def test_merged_view_rejects_non_additive_measures(spark, output):
    with pytest.raises(ValueError, match="cannot be merged"):
        MergedView(spark, waf.ROLLUP_DISTINCT, output)


def test_replay_delivers_days_in_order_and_resumes_after_interruption(
    spark, landing, output
):
    records = flows(
        spark, flow(delivered=2 * DAY), flow(delivered=DAY - 1), flow(delivered=DAY)
    )
    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    deliver(records, landing)
    interrupted_replay = iter(Replay(read_flow_stream(spark, landing), output))
    assert [next(interrupted_replay), next(interrupted_replay)] == days[:2]
    assert list(Replay(read_flow_stream(spark, landing), output)) == days[1:]
    assert [
        (day, batch.count()) for day, batch in split_into_daily_batches(records)
    ] == [(d, 1) for d in days]
