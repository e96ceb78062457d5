"""IP address investigation jobs: cross-log correlation, graph analysis and traffic baselines."""

from pyspark.sql import DataFrame, SparkSession

from logfold.functions.times import Instant
from logfold.investigations import addresses, traffic
from logfold.sources.archive import (
    CLOUDTRAIL_EVENTS,
    FIREWALL_EVENTS,
    VPC_FLOWS,
    WAF_REQUESTS,
)
from logfold.storage import Workspace, write_table


def address_activity_across_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per-family activity for each source address seen in multiple log families."""
    tables = (VPC_FLOWS, CLOUDTRAIL_EVENTS, WAF_REQUESTS, FIREWALL_EVENTS)
    return addresses.correlate_address_activity(
        *(table.read(spark, data_dir) for table in tables)
    )


def vpc_heavy_talkers_approx(
    spark: SparkSession, data_dir: str, share: float = traffic.HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy-hitter address pairs by share of total flows, without counting every pair."""
    return traffic.find_heavy_hitters(VPC_FLOWS.read(spark, data_dir), share)


def vpc_talker_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components in the graph of flows between internal addresses."""
    with Workspace(spark, "vpc_talker_groups") as workspace:
        components = addresses.find_connected_address_groups(
            VPC_FLOWS.read(spark, data_dir), workspace.temporary("graph")
        )
        return write_table(components, workspace.path("groups"))[0]


def vpc_reach_from_blocked_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal addresses reachable from WAF-blocked clients, with hop count and origin."""
    flows = VPC_FLOWS.read(spark, data_dir)
    requests = WAF_REQUESTS.read(spark, data_dir)
    with Workspace(spark, "vpc_reach_from_blocked_clients") as workspace:
        reachable_df = addresses.find_reachable_from_blocked_clients(
            flows, requests, workspace.temporary("graph")
        )
        return write_table(reachable_df, workspace.path("reached"))[0]


def vpc_traffic_baseline(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    score_from: Instant = "2025-04-01 00:00",
) -> DataFrame:
    """Store per-source hourly baselines from traffic before ``score_from`` and score the rest."""
    baseline_dir = Workspace(spark, "vpc_traffic_baseline", work_dir).path("baselines")
    flows = VPC_FLOWS.read(spark, data_dir)
    traffic.store_baselines(flows, score_from, baseline_dir)
    return traffic.score_hourly_traffic(flows, score_from, baseline_dir)
