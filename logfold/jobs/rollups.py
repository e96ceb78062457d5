"""Batch jobs that fully refresh stored rollups on demand.

A full refresh reads the entire history and overwrites the previous output. No watermark applies,
so late records are included and every window is emitted.
"""

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from logfold.jobs.steps import refresh_stored_view
from logfold.plans import cloudtrail, firewall, vpc, waf
from logfold.plans.views import RollupView
from logfold.sources.archive import (
    CLOUDTRAIL_EVENTS,
    FIREWALL_EVENTS,
    VPC_FLOWS,
    WAF_REQUESTS,
)
from logfold.storage import Workspace

# Declarative view config for firewall traffic in 15-minute windows. Not every firewall logs a
# direction; if none does, that key takes its default value in every row.
FIREWALL_TRAFFIC = {
    "namespace": firewall.NAMESPACE,
    "time": {"source": "event.timestamp", "type": "iso_time"},
    "width": "15 minutes",
    "keys": [
        {"name": "firewall_name"},
        {"name": "proto", "source": "event.proto"},
        {"name": "app_proto", "source": "event.app_proto", "default": "UNKNOWN_APP"},
        {
            "name": "direction",
            "source": "event.direction",
            "default": "UNKNOWN_DIRECTION",
        },
    ],
    "measures": [
        {"name": "total_count", "aggregate": "count"},
        {"name": "total_bytes", "source": "event.netflow.bytes", "aggregate": "sum"},
        {"name": "avg_bytes", "source": "event.netflow.bytes", "aggregate": "avg"},
        {"name": "max_bytes", "source": "event.netflow.bytes", "aggregate": "max"},
    ],
}


def vpc_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate traffic between each pair of addresses in five-minute windows."""
    workspace = Workspace(spark, "vpc_rollup", work_dir)
    return refresh_stored_view(
        workspace, vpc.ROLLUP, VPC_FLOWS.read(spark, data_dir)
    ).read()


def vpc_rollup_mib(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the five-minute traffic view in MiB, preserving nulls."""
    workspace = Workspace(spark, "vpc_rollup_mib", work_dir)
    return refresh_stored_view(
        workspace, vpc.ROLLUP_MIB, VPC_FLOWS.read(spark, data_dir)
    ).read()


def vpc_rollup_port(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the five-minute traffic view in bytes and MiB, also grouped by destination port."""
    workspace = Workspace(spark, "vpc_rollup_port", work_dir)
    return refresh_stored_view(
        workspace, vpc.ROLLUP_PORT, VPC_FLOWS.read(spark, data_dir)
    ).read()


def vpc_rollup_minute(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    width: str = "1 minute",
) -> DataFrame:
    """Aggregate traffic by action and address pair in finer-grained windows of ``width``."""
    workspace = Workspace(spark, "vpc_rollup_minute", work_dir)
    view = replace(vpc.ROLLUP_MINUTE, width=width)
    return refresh_stored_view(workspace, view, VPC_FLOWS.read(spark, data_dir)).read()


def cloudtrail_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count API calls per five-minute window by identity, region, source and API, filling nulls."""
    workspace = Workspace(spark, "cloudtrail_rollup", work_dir)
    return refresh_stored_view(
        workspace, cloudtrail.ROLLUP, CLOUDTRAIL_EVENTS.read(spark, data_dir)
    ).read()


def cloudtrail_rollup_nullable(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the five-minute API call view for the CloudTrail dashboard, preserving nulls."""
    workspace = Workspace(spark, "cloudtrail_rollup_nullable", work_dir)
    events = CLOUDTRAIL_EVENTS.read(spark, data_dir)
    return refresh_stored_view(workspace, cloudtrail.ROLLUP_NULLABLE, events).read()


def cloudtrail_rollup_compact(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the compact five-minute API call view by identity type, service, API and category."""
    workspace = Workspace(spark, "cloudtrail_rollup_compact", work_dir)
    events = CLOUDTRAIL_EVENTS.read(spark, data_dir)
    return refresh_stored_view(workspace, cloudtrail.ROLLUP_COMPACT, events).read()


def waf_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count requests per five minutes by ACL, action, client, target and rules, filling nulls."""
    workspace = Workspace(spark, "waf_rollup", work_dir)
    return refresh_stored_view(
        workspace, waf.ROLLUP, WAF_REQUESTS.read(spark, data_dir)
    ).read()


def waf_rollup_nullable(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the five-minute view for the WAF dashboard, preserving nulls and arrays."""
    workspace = Workspace(spark, "waf_rollup_nullable", work_dir)
    return refresh_stored_view(
        workspace, waf.ROLLUP_NULLABLE, WAF_REQUESTS.read(spark, data_dir)
    ).read()


def waf_rollup_distinct(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the five-minute WAF view, deduplicating requests with the same keys and second."""
    workspace = Workspace(spark, "waf_rollup_distinct", work_dir)
    return refresh_stored_view(
        workspace, waf.ROLLUP_DISTINCT, WAF_REQUESTS.read(spark, data_dir)
    ).read()


def firewall_rollup_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the 18-key five-minute network firewall view, including late records."""
    workspace = Workspace(spark, "firewall_rollup_backfill", work_dir)
    return refresh_stored_view(
        workspace, firewall.ROLLUP, FIREWALL_EVENTS.read(spark, data_dir)
    ).read()


def firewall_custom_rollup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    declaration: Mapping[str, Any] = FIREWALL_TRAFFIC,
) -> DataFrame:
    """Build a firewall view from a user-supplied declarative config."""
    workspace = Workspace(spark, "firewall_custom_rollup", work_dir)
    view = RollupView.declared(declaration)
    return refresh_stored_view(
        workspace, view, FIREWALL_EVENTS.read(spark, data_dir)
    ).read()
