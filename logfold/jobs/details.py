"""Jobs that materialize detail views, with one row per event.

Jobs that accept ``automatic`` incrementally append input not yet checkpointed when it is true, and
recompute and overwrite the whole view when it is false. Both modes produce the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logfold.functions.times import Instant
from logfold.jobs.steps import (
    refresh_stored_view,
    refresh_view_from_files,
    refresh_view_from_log_group,
)
from logfold.operators.dedupe import COPIES, dedupe_event_files
from logfold.operators.filters import filter_ingest_range
from logfold.plans import cloudtrail, families, vpc, waf
from logfold.sinks.replacing import create_overwrite_writer
from logfold.sources import archive
from logfold.sources.schemas import DELIVERED_AT
from logfold.storage import Workspace
from logfold.streaming.refresh import DETAIL_FILES_PER_BATCH

_CALL_SUMMARY = (
    "eventtime",
    "eventsource",
    "eventname",
    "awsregion",
    "sourceipaddress",
)


def vpc_detail(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the 14-column flow detail view from the full flow history."""
    flows = archive.VPC_FLOWS.read(spark, data_dir)
    return refresh_stored_view(
        Workspace(spark, "vpc_detail", work_dir), vpc.DETAIL, flows
    ).read()


def vpc_detail_protocol(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the flow detail view with version and protocol from the full flow history."""
    workspace = Workspace(spark, "vpc_detail_protocol", work_dir)
    flows = archive.VPC_FLOWS.read(spark, data_dir)
    return refresh_stored_view(workspace, vpc.DETAIL_PROTOCOL, flows).read()


def vpc_detail_extended(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the 29-column flow view with network topology from the extended Parquet flow table."""
    workspace = Workspace(spark, "vpc_detail_extended", work_dir)
    flows = archive.VPC_FLOWS.read(spark, data_dir)
    return refresh_stored_view(workspace, vpc.DETAIL_EXTENDED, flows).read()


def vpc_detail_between(
    spark: SparkSession,
    data_dir: str,
    since: Instant,
    now: Instant | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Build the flow detail view for flows from ``since`` to ``now`` (default: current time)."""
    workspace = Workspace(spark, "vpc_detail_between", work_dir)
    flows = archive.VPC_FLOWS.read(spark, data_dir)
    return refresh_stored_view(
        workspace, vpc.DETAIL, filter_ingest_range(flows, vpc.TIME, since, now)
    ).read()


def vpc_detail_since(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the flow detail view across a month boundary, 2025-03-31 00:00 to 2025-04-01 18:00."""
    return vpc_detail_between(
        spark, data_dir, "2025-03-31 00:00", "2025-04-01 18:00", work_dir
    )


def vpc_detail_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_files: int = DETAIL_FILES_PER_BATCH,
) -> DataFrame:
    """Append one row per flow from new text files, up to ``max_files`` files per micro-batch."""
    workspace = Workspace(spark, "vpc_detail_stream", work_dir)
    return refresh_view_from_files(
        workspace, vpc.DETAIL, data_dir, families.VPC, True, max_files
    ).read()


def vpc_log_group_detail(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    automatic: bool = True,
) -> DataFrame:
    """Refresh the flow detail view with version and protocol from the flow log group."""
    workspace = Workspace(spark, "vpc_log_group_detail", work_dir)
    view = vpc.DETAIL_PROTOCOL
    return refresh_view_from_log_group(
        workspace, view, data_dir, families.VPC, automatic
    ).read()


def cloudtrail_detail(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the 20-column CloudTrail detail view from the full event history."""
    workspace = Workspace(spark, "cloudtrail_detail", work_dir)
    events = archive.CLOUDTRAIL_EVENTS.read(spark, data_dir)
    return refresh_stored_view(workspace, cloudtrail.DETAIL, events).read()


def cloudtrail_detail_wide(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the 41-column CloudTrail detail view, including session, error and TLS fields."""
    workspace = Workspace(spark, "cloudtrail_detail_wide", work_dir)
    events = archive.CLOUDTRAIL_EVENTS.read(spark, data_dir)
    return refresh_stored_view(workspace, cloudtrail.DETAIL_WIDE, events).read()


def cloudtrail_log_group_detail(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    automatic: bool = True,
) -> DataFrame:
    """Refresh the 20-column CloudTrail detail view from the audit log group."""
    workspace = Workspace(spark, "cloudtrail_log_group_detail", work_dir)
    view = cloudtrail.DETAIL
    return refresh_view_from_log_group(
        workspace, view, data_dir, families.CLOUDTRAIL, automatic
    ).read()


def cloudtrail_dedupe_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    id_columns: Sequence[str] = ("eventid",),
) -> DataFrame:
    """Deduplicate CloudTrail events, keeping the earliest delivery of each.

    Writes the full rows to Parquet and returns their summary columns.
    """
    output_path = Workspace(spark, "cloudtrail_dedupe_events", work_dir).path("events")
    events = archive.CLOUDTRAIL_EVENTS.read(spark, data_dir)
    deduped_events = dedupe_event_files(
        events, id_columns, prefer=[DELIVERED_AT, *_CALL_SUMMARY]
    )
    create_overwrite_writer(deduped_events, output_path).parquet(output_path)
    stored_events = spark.read.schema(deduped_events.schema).parquet(output_path)
    return stored_events.select("eventid", *_CALL_SUMMARY, DELIVERED_AT, COPIES)


def waf_detail(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the 21-column WAF detail view from the full request history."""
    requests = archive.WAF_REQUESTS.read(spark, data_dir)
    return refresh_stored_view(
        Workspace(spark, "waf_detail", work_dir), waf.DETAIL, requests
    ).read()


def waf_detail_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    automatic: bool = True,
) -> DataFrame:
    """Refresh the 21-column WAF detail view, including rule lists and labels."""
    requests = archive.WAF_REQUESTS.read(spark, data_dir, streaming=automatic)
    return refresh_stored_view(
        Workspace(spark, "waf_detail_stream", work_dir), waf.DETAIL, requests
    ).read()
