"""Maintenance jobs for stored views: backlog catch-up, partition expiry and file compaction."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.times import Instant, as_utc, bucket_start
from logfold.jobs.steps import RAW_TABLES
from logfold.maintenance import run_concurrently
from logfold.operators.filters import EVENT_DATE
from logfold.operators.metrics import sum_measures
from logfold.plans import vpc
from logfold.plans.families import FAMILIES
from logfold.sinks.views import DEFAULT_FILE_BYTES, StoredView
from logfold.sources.archive import VPC_FLOWS
from logfold.sources.schemas import DELIVERED_AT
from logfold.storage import Workspace, write_table
from logfold.streaming.catch_up import LoggedRefresh
from logfold.streaming.refresh import ONCE, await_all, refresh_now
from logfold.streaming.replay import FileReplay, Replay

FILE_LIMITS = {"vpc": 25, "waf": 40, "cloudtrail": None}


def detail_views_catch_up(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_files: Mapping[str, int | None] = FILE_LIMITS,
) -> DataFrame:
    """Replay archived files into the detail views day by day and return per-refresh metrics.

    ``max_files`` maps each log family to process to its maximum number of files per batch.
    A family with no limit reads a day's files in one batch, so they are delivered in packs.
    """

    def catch_up(name: str) -> DataFrame:
        family = FAMILIES[name]
        table = RAW_TABLES[name]
        limit = max_files[name]
        raw_df = table.read(spark, data_dir, streaming=True)
        replay = FileReplay(
            raw_df,
            table.text_column,
            family.log_format,
            work.scratch(name),
            in_packs=limit is None,
        )
        stored = StoredView(spark, family.view("detail"), work.path(f"{name}/view"))
        refresh = LoggedRefresh(
            stored, family.log_format, replay.landing.path, work.path(name), limit
        )
        for day in replay:
            await_all(refresh.start(ONCE, day))
        log_df = refresh.log()
        day = F.col("refresh").cast("date").alias("delivery_date")
        return log_df.select(
            F.lit(name).alias("family"), day, *log_df.drop("refresh").columns
        )

    with Workspace(spark, "detail_views_catch_up", work_dir) as work:
        return reduce(DataFrame.union, run_concurrently(spark, catch_up, max_files))


def vpc_view_upkeep(
    spark: SparkSession,
    data_dir: str,
    keep_from: str = "2025-03-31",
    upkeep_at: Instant = "2025-04-01 00:00",
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Report the VPC detail view's row and file counts per date before and after maintenance.

    The view is refreshed once per 12 hours of deliveries before ``upkeep_at``. Maintenance drops
    partitions older than ``keep_from`` and compacts small files. A last refresh loads the remaining
    flows, after which the final row counts and byte totals are computed.
    """
    flows = VPC_FLOWS.only([*vpc.DETAIL.source_paths, DELIVERED_AT]).read(
        spark, data_dir, True
    )
    delivered = F.col(DELIVERED_AT)
    half_day = F.format_string(
        "early-%012d", F.unix_seconds(bucket_start(delivered, "12 hours"))
    )
    delivery_key = F.when(delivered < as_utc(upkeep_at), half_day).otherwise("rest")

    with Workspace(spark, "vpc_view_upkeep") as work:
        stored = StoredView(spark, vpc.DETAIL, work.path("view"))
        stored.create()
        replay = Replay(flows, work.scratch("deliveries"), delivery_key)

        def deliver_and_refresh(name: str) -> None:
            replay.deliver(name)
            refresh_now(stored, replay.landed(), work.path("checkpoint"))

        for name in replay.waiting():
            if name != "rest":
                deliver_and_refresh(name)
        before_df = _snapshot_partition_stats(stored, "before", work)
        stored.upkeep(date.fromisoformat(keep_from), file_bytes)
        stored.free_superseded()
        after_df = _snapshot_partition_stats(stored, "kept", work)
        deliver_and_refresh("rest")

    final_df = stored.from_stored_form(stored.read_stored()).select(
        EVENT_DATE, F.lit(1).alias("rows_final"), F.col("bytes").alias("total_bytes")
    )
    by_date = (
        before_df.unionByName(after_df, True)
        .unionByName(final_df, True)
        .groupBy(EVENT_DATE)
    )
    row_cols = ("rows_before", "rows_kept", "rows_final")
    file_cols = ("files_before", "files_kept")
    return by_date.agg(*sum_measures([*row_cols, "total_bytes", *file_cols]))


def _snapshot_partition_stats(
    stored: StoredView, phase: str, work: Workspace
) -> DataFrame:
    """Materialize row and file counts per date so later changes to the view do not affect them."""
    sizes = stored.file_sizes()
    file_counts = {
        EVENT_DATE: pa.array(sizes.keys(), pa.date32()),
        f"files_{phase}": pa.array(map(len, sizes.values()), pa.int64()),
    }
    row_counts = (
        stored.read_stored()
        .groupBy(EVENT_DATE)
        .agg(F.count("*").alias(f"rows_{phase}"))
    )
    stats_df = row_counts.unionByName(
        work.spark.createDataFrame(pa.table(file_counts)), allowMissingColumns=True
    )
    return write_table(stats_df, work.path(phase))[0]
