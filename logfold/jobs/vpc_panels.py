"""Jobs for the VPC flow log dashboard and its panels.

``data_dir`` is an archive or a refresh output directory, in which case its stored view is read.
``filters`` are applied to the view before a panel is computed.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from logfold.dashboards import vpc as dashboard
from logfold.jobs.steps import refresh_view_from_files, rollup_rows, single_panel
from logfold.operators.filters import NO_FILTERS, Filters
from logfold.operators.panels import rank_panels
from logfold.plans import families, vpc
from logfold.sources.archive import VPC_FLOWS
from logfold.storage import Workspace

_TCP, _UDP = 6, 17
_SSH, _REMOTE_DESKTOP = 22, 3389

# Default saved searches for the jobs below.
REJECTED_TRAFFIC = Filters(
    start="2025-03-30 12:02",
    end="2025-04-01 14:15",
    selections={"action": "REJECT", "protocol": [_TCP, _UDP]},
)
REJECTED_REMOTE_LOGINS = {"action": "REJECT", "dstport": [_SSH, _REMOTE_DESKTOP]}
TYPED_DESTINATION = {"dstaddr": "24"}

_load_view = partial(rollup_rows, families.VPC)
_query_panel = partial(single_panel, families.VPC)


def vpc_dashboard(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    filters: Filters = NO_FILTERS,
) -> DataFrame:
    """Build the stored five-minute view from raw flow logs and return the total and top 10s."""
    work = Workspace(spark, "vpc_dashboard", work_dir)
    view = vpc.ROLLUP_NULLABLE
    stored = refresh_view_from_files(
        work, view, data_dir, families.VPC, streaming=False
    )
    return dashboard.overview(stored.read(filters))


def vpc_dashboard_filtered(
    spark: SparkSession, data_dir: str, filters: Filters = REJECTED_TRAFFIC
) -> DataFrame:
    """Return the total and the top sources, destinations and protocols for the filtered flows."""
    return dashboard.selection_summary(_load_view(spark, data_dir, filters))


def vpc_filter_options(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = NO_FILTERS,
    typed: Mapping[str, str] = TYPED_DESTINATION,
) -> DataFrame:
    """Return the options for each filter control, restricted to the prefixes in ``typed``."""
    return dashboard.filter_options(
        _load_view(spark, data_dir, filters, name="rollup_port"), typed
    )


def vpc_total_flows(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the total flow count."""
    return _query_panel(spark, data_dir, filters, dashboard.TOTAL)


def vpc_flows_by_action(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return flow counts per action in descending order."""
    return _query_panel(spark, data_dir, filters, dashboard.ACTIONS)


def vpc_top_sources(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top sources by flow count, by bytes and by packets."""
    return rank_panels(
        _load_view(spark, data_dir, filters, ["srcaddr"]), dashboard.SOURCES
    )


def vpc_top_destinations(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top destinations by flow count, by bytes and by packets."""
    return rank_panels(
        _load_view(spark, data_dir, filters, ["dstaddr"]), dashboard.DESTINATIONS
    )


def vpc_traffic_over_time(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = NO_FILTERS,
    interval: str = "30 minutes",
) -> DataFrame:
    """Return flows, MiB and packets per time bucket for the dashboard's three line charts."""
    return dashboard.traffic_over_time(
        _load_view(spark, data_dir, filters, keys=()), interval
    )


def vpc_rollup_calendar(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Roll up the five-minute view by hour, day, week, month and year."""
    return dashboard.calendar(
        _load_view(spark, data_dir, filters, ["action"], "rollup")
    )


def vpc_top_pairs(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top source-destination pairs by flow count."""
    return dashboard.top_pairs(
        _load_view(spark, data_dir, filters, ["srcaddr", "dstaddr"])
    )


def vpc_talker_matrix(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top destinations for each of the top sources."""
    return dashboard.talker_matrix(
        _load_view(spark, data_dir, filters, ["srcaddr", "dstaddr"])
    )


def vpc_top_ports(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top destination ports by flow count."""
    return dashboard.top_ports(
        _load_view(spark, data_dir, filters, ["dstport"], "rollup_port")
    )


def vpc_raw_search(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Any] = REJECTED_REMOTE_LOGINS,
    size: int = 100,
) -> DataFrame:
    """Return the latest ``size`` rows of the detail view that match ``selections``."""
    flows = vpc.DETAIL.narrow(
        VPC_FLOWS.read(spark, data_dir), Filters(selections=selections)
    )
    return dashboard.raw_search(vpc.DETAIL.build(flows), selections, size)


def vpc_talker_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest individual flows for each of the top 10 sources by bytes sent."""
    flows = VPC_FLOWS.read(spark, data_dir)
    source_rollup = replace(vpc.ROLLUP.with_keys("srcaddr"), width="1 day")
    return dashboard.talker_drilldown(
        source_rollup.build(flows), vpc.DETAIL.build(flows)
    )
