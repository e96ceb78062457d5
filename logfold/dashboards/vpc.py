"""VPC flow dashboard queries. ``view`` is a pre-filtered five-minute rollup with sizes in bytes."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.functions.units import to_mib
from logfold.operators import panels
from logfold.operators.filters import filter_controls
from logfold.operators.histograms import (
    AUTO,
    BUCKET_START,
    calendar_totals,
    time_histogram,
)
from logfold.operators.panels import Panel, rank_panels
from logfold.operators.ranking import (
    DEFAULT_SIZE,
    RANK,
    RankingLevel,
    broadcast_if_small,
    top_n_rows,
    top_terms,
    top_terms_nested,
)

FLOW_COUNT_COL = "total_count"
BYTES_COL = "total_bytes"
PACKETS_COL = "total_packets"

FILTER_CONTROLS = ("srcaddr", "dstaddr", "dstport", "protocol", "action")

TOTAL = Panel("total_flows", None, FLOW_COUNT_COL)
ACTIONS = Panel("actions_by_flows", "action", FLOW_COUNT_COL)
SOURCES = (
    Panel("sources_by_flows", "srcaddr", FLOW_COUNT_COL),
    Panel("sources_by_bytes", "srcaddr", BYTES_COL),
    Panel("sources_by_packets", "srcaddr", PACKETS_COL),
)
DESTINATIONS = (
    Panel("destinations_by_flows", "dstaddr", FLOW_COUNT_COL),
    Panel("destinations_by_bytes", "dstaddr", BYTES_COL),
    Panel("destinations_by_packets", "dstaddr", PACKETS_COL),
)

_SEARCH_COLUMNS = (
    *("srcaddr", "dstaddr", "srcport", "dstport"),
    *("packets", "bytes", "src_interface_uid", "account_id"),
)


def overview(view: DataFrame) -> DataFrame:
    """Return the flow count and the top actions, sources and destinations."""
    return rank_panels(view, [TOTAL, ACTIONS, *SOURCES, *DESTINATIONS])


def selection_summary(view: DataFrame) -> DataFrame:
    """Return total flows and the top sources, destinations and protocols by flow count."""
    rankings = {
        "sources": "srcaddr",
        "destinations": "dstaddr",
        "protocols": "protocol",
    }
    return rank_panels(
        view,
        [
            TOTAL,
            *(Panel(name, field, FLOW_COUNT_COL) for name, field in rankings.items()),
        ],
    )


def filter_options(
    view: DataFrame, typed: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the available values for each filter control, omitting the port if not in the view."""
    return panels.get_filter_options(
        view, [field for field in FILTER_CONTROLS if field in view.columns], typed=typed
    )


def traffic_over_time(view: DataFrame, interval: str = AUTO) -> DataFrame:
    """Return total flows, MiB and packets per time bucket."""
    return time_histogram(
        view, [FLOW_COUNT_COL, BYTES_COL, PACKETS_COL], interval
    ).select(
        BUCKET_START,
        F.col(FLOW_COUNT_COL).alias("total_flows"),
        to_mib(F.col(BYTES_COL)).alias("total_mib"),
        PACKETS_COL,
    )


def calendar(view: DataFrame) -> DataFrame:
    """Aggregate traffic per action by hour, day, week, month and year, with mean bytes per flow."""
    totals_df = calendar_totals(
        view, [FLOW_COUNT_COL, BYTES_COL, PACKETS_COL], by=["action"]
    )
    return totals_df.withColumn("avg_bytes", F.col(BYTES_COL) / F.col(FLOW_COUNT_COL))


def top_pairs(view: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Return the top directed (source, destination) pairs by flow count, for the flow diagram."""
    pairs_df = top_terms(view, ["srcaddr", "dstaddr"], FLOW_COUNT_COL, size)
    return pairs_df.withColumnRenamed(FLOW_COUNT_COL, "total_flows")


def talker_matrix(view: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Return the top sources by flow count and the top destinations per source, for the heat map."""
    levels = [
        RankingLevel("srcaddr", "source_rank", "source_flows", size),
        RankingLevel("dstaddr", "destination_rank", "pair_flows", size),
    ]
    return top_terms_nested(view, levels, FLOW_COUNT_COL)


def top_ports(view: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Return the top destination ports by flow count. The view must include ``dstport``."""
    return top_terms(view, ["dstport"], FLOW_COUNT_COL, size).withColumnRenamed(
        FLOW_COUNT_COL, "total_flows"
    )


def raw_search(
    detail_df: DataFrame, selections: Mapping[str, Any] | None = None, size: int = 100
) -> DataFrame:
    """Return the latest detail rows that match ``selections``, excluding null event times."""
    filtered_df = filter_controls(detail_df, selections or {}).where(
        F.col("event_time").isNotNull()
    )
    order_by = [F.col("event_time").desc(), *_SEARCH_COLUMNS]
    return top_n_rows(
        filtered_df.select("event_time", *_SEARCH_COLUMNS), order_by, size
    )


def talker_drilldown(
    view: DataFrame,
    detail_df: DataFrame,
    sources: int = DEFAULT_SIZE,
    flows: int = DEFAULT_SIZE,
) -> DataFrame:
    """Return the top sources by bytes sent, each joined to its largest flows in the detail view.

    Both views must use the same default value for missing addresses.
    """
    top_sources_df = top_terms(
        view, ["srcaddr"], BYTES_COL, sources
    ).withColumnsRenamed({RANK: "source_rank", BYTES_COL: "source_bytes"})
    source_flows_df = detail_df.where(F.col("event_time").isNotNull()).join(
        broadcast_if_small(top_sources_df, sources), "srcaddr"
    )
    order_by = [F.col("bytes").desc(), "event_time", "dstaddr", "dstport", "packets"]
    return top_n_rows(
        source_flows_df, order_by, flows, ["source_rank"], "flow_rank"
    ).select(
        *("source_rank", "flow_rank", "srcaddr", "source_bytes"),
        *("event_time", "dstaddr", "dstport", "bytes", "packets"),
    )
