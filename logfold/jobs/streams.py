"""Streaming jobs that incrementally refresh stored rollups.

Each job processes the available input once and returns the stored view, which contains only closed
windows. When rerun with the same ``work_dir``, it reads newly archived files and writes no
duplicates. Use ``streaming.refresh.start_refresh`` to refresh the same views on a recurring
trigger.
"""

from pyspark.sql import DataFrame, SparkSession

from logfold.jobs.steps import (
    refresh_stored_view,
    refresh_view_from_files,
    refresh_view_from_log_group,
)
from logfold.plans import cloudtrail, families, firewall, vpc, waf
from logfold.sources.archive import WAF_REQUESTS
from logfold.storage import Workspace


def vpc_rollup_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the five-minute traffic view in MiB from space-delimited flow log files."""
    workspace = Workspace(spark, "vpc_rollup_stream", work_dir)
    return refresh_view_from_files(
        workspace, vpc.ROLLUP_MIB, data_dir, families.VPC
    ).read()


def cloudtrail_rollup_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the five-minute API call view from multi-line JSON files."""
    workspace = Workspace(spark, "cloudtrail_rollup_stream", work_dir)
    view = cloudtrail.ROLLUP_NULLABLE
    return refresh_view_from_files(
        workspace, view, data_dir, families.CLOUDTRAIL
    ).read()


def waf_rollup_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the five-minute WAF request view from JSON Lines files."""
    workspace = Workspace(spark, "waf_rollup_stream", work_dir)
    return refresh_view_from_files(
        workspace, waf.ROLLUP_NULLABLE, data_dir, families.WAF
    ).read()


def firewall_rollup_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the 18-key five-minute network firewall view from multi-line JSON files."""
    workspace = Workspace(spark, "firewall_rollup_stream", work_dir)
    return refresh_view_from_files(
        workspace, firewall.ROLLUP, data_dir, families.FIREWALL
    ).read()


def vpc_log_group_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the five-minute traffic view from the VPC log group, filling nulls."""
    workspace = Workspace(spark, "vpc_log_group_rollup", work_dir)
    return refresh_view_from_log_group(
        workspace, vpc.ROLLUP, data_dir, families.VPC
    ).read()


def cloudtrail_log_group_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the five-minute API call view from the CloudTrail log group, filling nulls."""
    workspace = Workspace(spark, "cloudtrail_log_group_rollup", work_dir)
    return refresh_view_from_log_group(
        workspace, cloudtrail.ROLLUP, data_dir, families.CLOUDTRAIL
    ).read()


def waf_log_group_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the five-minute request view from the WAF log group, filling nulls."""
    workspace = Workspace(spark, "waf_log_group_rollup", work_dir)
    return refresh_view_from_log_group(
        workspace, waf.ROLLUP, data_dir, families.WAF
    ).read()


def waf_dedupe_stream_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count requests per five-minute window, deduplicating redelivered requests."""
    workspace = Workspace(spark, "waf_dedupe_stream_rollup", work_dir)
    requests = WAF_REQUESTS.read(spark, data_dir, streaming=True)
    return refresh_stored_view(workspace, waf.ROLLUP_DEDUPED, requests).read()
