"""Views and reports built by replaying the archive in delivery order.

Each delivery triggers one refresh that resumes from the checkpoint and then stops, like a
scheduled run. When rerun with the same ``work_dir``, a job resumes where it stopped and processes
any files added to the archive since.
"""

import logging
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.times import Instant, as_utc
from logfold.jobs.steps import log_data_loss
from logfold.operators.fields import Field, extract_timed_events
from logfold.operators.metrics import (
    VIEW_ROWS,
    metric_sum,
    sum_measures,
    with_row_count,
)
from logfold.operators.rollup import DEFAULT_DELAY
from logfold.plans import cloudtrail, firewall, vpc, waf
from logfold.sinks.views import StoredView
from logfold.sources import archive
from logfold.sources.archive import ArchiveTable
from logfold.sources.schemas import DELIVERED_AT
from logfold.storage import Workspace
from logfold.streaming.lateness import LatenessReport
from logfold.streaming.leaderboard import Leaderboard
from logfold.streaming.refresh import ONCE, await_all, refresh_now
from logfold.streaming.replay import Replay
from logfold.streaming.upsert import MergedView

logger = logging.getLogger(__name__)


def vpc_late_data_rollup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    delay: str = DEFAULT_DELAY,
) -> DataFrame:
    """Build the streaming five-minute traffic view with one refresh per delivery date.

    A late flow is counted if its window is still open and dropped otherwise. Drop counts are
    written to a report alongside the view, and their total is logged.
    """
    view = replace(vpc.ROLLUP, delay=delay)
    flows = _read_replay_input(spark, data_dir, archive.VPC_FLOWS, view.source_paths)
    with Workspace(spark, "vpc_late_data_rollup", work_dir) as workspace:
        stored_view = StoredView(spark, view, workspace.path("view"))
        stored_view.create()
        report = LatenessReport(spark, view, vpc.BYTES, workspace.path("lateness"))
        replay = Replay(flows, workspace.scratch("deliveries"))
        for _ in replay:
            await_all(
                report.start(
                    replay.landed(),
                    workspace.path("checkpoint"),
                    ONCE,
                    stored_view.path,
                )
            )
    dropped_count, input_count = metric_sum(
        report.read(), "dropped_rows", "input_rows"
    ).first()
    log_data_loss(report.path, dropped_count, input_count, "flows were dropped as late")
    return stored_view.read()


def firewall_late_drop_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the firewall stream's counted, dropped and untimestamped records per delivery date."""
    with Workspace(spark, "firewall_late_drop_report", work_dir) as workspace:
        report = LatenessReport(
            spark, firewall.ROLLUP, firewall.BYTES, workspace.path("lateness")
        )
        records = _read_replay_input(
            spark, data_dir, archive.FIREWALL_EVENTS, report.source_paths
        )
        replay = Replay(records, workspace.scratch("deliveries"))
        for _ in replay:
            report.start(
                replay.landed(), workspace.path("checkpoint"), ONCE
            ).awaitTermination()
    # A delivery date spans multiple refreshes if more of its data is archived later.
    count_columns = (
        "input_rows",
        "untimed_rows",
        "dropped_rows",
        "dropped_bytes",
        "counted_rows",
    )
    by_date = report.read().groupBy("delivery_date")
    return by_date.agg(
        F.max("watermark").alias("watermark"), *sum_measures(count_columns)
    )


def cloudtrail_rollup_resume(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stop_at: Instant = "2025-04-01 14:20",
) -> DataFrame:
    """Build the streaming CloudTrail view across restarts, recording which run wrote each row.

    Run 1 processes records delivered before ``stop_at``, run 2 processes the rest, and run 3 has no
    input. Open windows retain their counts across a restart, and the last run writes no rows.
    """
    view = cloudtrail.ROLLUP_NULLABLE
    events = _read_replay_input(
        spark, data_dir, archive.CLOUDTRAIL_EVENTS, view.source_paths
    )
    run_number_expr = F.when(F.col(DELIVERED_AT) < as_utc(stop_at), 1).otherwise(2)
    with Workspace(spark, "cloudtrail_rollup_resume", work_dir) as workspace:
        replay = Replay(events, workspace.scratch("deliveries"), run_number_expr)
        start_run = int(replay.last_landed() or 1)
        for run in range(start_run, 4):
            replay.deliver(str(run))
            run_field = Field(
                "written_in_run", type="int", default=run, stored="written_in_run"
            )
            stored_view = StoredView(
                spark, replace(view, stamps=(run_field,)), workspace.path("view")
            )
            refresh_now(stored_view, replay.landed(), workspace.path("checkpoint"))
    return stored_view.read()


def waf_manual_refresh(
    spark: SparkSession, data_dir: str, first_refresh_at: Instant = "2025-04-01 00:00"
) -> DataFrame:
    """Return the stored WAF view's totals after each of four manual refreshes.

    The first refresh reads records delivered before ``first_refresh_at``; the others read all
    records. Overwriting is idempotent, while the final refresh appends and doubles the totals.
    """
    view = waf.ROLLUP_NULLABLE
    workspace = Workspace(spark, "waf_manual_refresh")
    stored_view = StoredView(spark, view, workspace.path("view"))
    all_requests = archive.WAF_REQUESTS.read(spark, data_dir)
    early_requests = all_requests.where(F.col(DELIVERED_AT) < as_utc(first_refresh_at))
    refreshes = [
        (early_requests, "overwrite"),
        (all_requests, "overwrite"),
        (all_requests, "overwrite"),
        (all_requests, "append"),
    ]
    for refresh_no, (requests, mode) in enumerate(refreshes, start=1):
        stored_view.refresh(requests, mode)
        totals = metric_sum(
            with_row_count(stored_view.read()), VIEW_ROWS, view.count_column
        ).select(
            F.lit(refresh_no).alias("refresh_no"),
            F.lit(mode).alias("write_mode"),
            VIEW_ROWS,
            F.col(view.count_column).alias("total_events"),
        )
        totals.write.mode("append").parquet(workspace.path("history"))
    return spark.read.schema(totals.schema).parquet(workspace.path("history"))


def merge_flow_batches(
    spark: SparkSession,
    batches: Iterable[tuple[str, DataFrame]],
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert each named batch of flows into the stored traffic view and return the result.

    Late flows update historical windows. Merges are idempotent: a batch resubmitted in this run, or
    in a later run with the same ``work_dir``, is counted only once.
    """
    merged_view = MergedView(
        spark, vpc.ROLLUP, Workspace(spark, "vpc_merged", work_dir).path("view")
    )
    for batch_name, flows in batches:
        if not merged_view.merge(flows, batch_name):
            logger.info("batch %s is already in the view", batch_name)
    return merged_view.read()


def waf_live_top_clients(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each web ACL's top ten clients by request count, refreshed once per delivery date."""
    fields = waf.leaves("webaclid", "clientip", "action")
    paths = [path for field in (waf.TIME, *fields) for path in field.paths]
    with Workspace(spark, "waf_live_top_clients", work_dir) as workspace:
        conditional_counts = {"blocked_count": ("action", waf.BLOCK)}
        leaderboard = Leaderboard(
            spark, workspace.path("panel"), "webaclid", "clientip", conditional_counts
        )
        records = _read_replay_input(spark, data_dir, archive.WAF_REQUESTS, paths)
        replay = Replay(records, workspace.scratch("deliveries"))
        requests = extract_timed_events(replay.landed(), waf.TIME, fields)
        for _ in replay:
            leaderboard.start(
                requests, workspace.path("checkpoint"), ONCE
            ).awaitTermination()
    return leaderboard.read()


def _read_replay_input(
    spark: SparkSession, data_dir: str, table: ArchiveTable, paths: Iterable[str]
) -> DataFrame:
    """Stream a table pruned to ``paths`` and its delivery time, to limit what the replay copies."""
    return table.only([*paths, DELIVERED_AT]).read(spark, data_dir, streaming=True)
