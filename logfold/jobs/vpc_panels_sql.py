"""DuckDB SQL equivalents of ``jobs.vpc_panels``, computed from flow records instead of a view."""

from logfold.jobs.details_sql import VPC_DETAIL
from logfold.jobs.records_sql import (
    FLOW_LINES,
    FLOWS,
    grand_total,
    ranking,
    union_with_labels,
    timed,
    top,
    window,
)
from logfold.jobs.rollups_sql import COALESCED_FLOW_TOTALS, VPC_ROLLUP_PORT

_FLOWS = timed(FLOWS)
_METRIC_EXPRS = {
    "flows": "count(*)",
    "bytes": "coalesce(sum(bytes), 0)",
    "packets": "coalesce(sum(packets), 0)",
}


def _rank_by_each_metric(flows: str, panel: str, field: str) -> dict[str, str]:
    return {
        f"{panel}_by_{metric}": ranking(flows, field, 10, "total", expr)
        for metric, expr in _METRIC_EXPRS.items()
    }


VPC_DASHBOARD = union_with_labels(
    {
        "total_flows": grand_total(timed(FLOW_LINES), "total"),
        "actions_by_flows": ranking(timed(FLOW_LINES), "action"),
        **_rank_by_each_metric(timed(FLOW_LINES), "sources", "srcaddr"),
        **_rank_by_each_metric(timed(FLOW_LINES), "destinations", "dstaddr"),
    }
)

_REJECTED_FLOWS = timed(
    FLOWS,
    f"""action = 'REJECT' AND protocol IN (6, 17) AND {window()}
        BETWEEN TIMESTAMP '2025-03-30 12:02:00' AND TIMESTAMP '2025-04-01 14:15:00'""",
)

VPC_DASHBOARD_FILTERED = union_with_labels(
    {
        "total_flows": grand_total(_REJECTED_FLOWS, "total"),
        "sources": ranking(_REJECTED_FLOWS, "srcaddr"),
        "destinations": ranking(_REJECTED_FLOWS, "dstaddr"),
        "protocols": ranking(_REJECTED_FLOWS, "protocol"),
    }
)

_PORT_VIEW = f"({VPC_ROLLUP_PORT})"
_FILTER_CONTROLS = {
    "srcaddr": "srcaddr",
    "dstaddr": "CASE WHEN starts_with(dstaddr, '24') THEN dstaddr END",
    "dstport": "dstport",
    "protocol": "protocol",
    "action": "action",
}

VPC_FILTER_OPTIONS = union_with_labels(
    {
        name: ranking(_PORT_VIEW, expr, 5, "view_rows")
        for name, expr in _FILTER_CONTROLS.items()
    },
    label="field",
)

VPC_TOTAL_FLOWS = f"SELECT count(*) AS total_count FROM {_FLOWS}"

VPC_FLOWS_BY_ACTION = ranking(_FLOWS, "action", name="total_count")

VPC_TOP_SOURCES = union_with_labels(_rank_by_each_metric(_FLOWS, "sources", "srcaddr"))

VPC_TOP_DESTINATIONS = union_with_labels(
    _rank_by_each_metric(_FLOWS, "destinations", "dstaddr")
)

VPC_TRAFFIC_OVER_TIME = f"""
    SELECT {window(30)} AS bucket_start, count(*) AS total_flows,
           coalesce(sum(bytes), 0) / 1048576 AS total_mib,
           coalesce(sum(packets), 0)::BIGINT AS total_packets
    FROM {_FLOWS} GROUP BY ALL"""

VPC_ROLLUP_CALENDAR = union_with_labels(
    {
        grain: f"""
            SELECT date_trunc('{grain}', event_time)::TIMESTAMP AS bucket_start,
                   coalesce(action, 'UNKNOWN_ACTION') AS action, {COALESCED_FLOW_TOTALS},
                   total_bytes / total_count AS avg_bytes
            FROM {_FLOWS} GROUP BY 1, 2"""
        for grain in ("hour", "day", "week", "month", "year")
    },
    label="grain",
)

VPC_TOP_PAIRS = top(_FLOWS, "srcaddr, dstaddr", name="total_flows")

VPC_TALKER_MATRIX = f"""
    SELECT srcaddr, dstaddr, rank AS source_rank,
           row_number() OVER (PARTITION BY srcaddr ORDER BY count(*) DESC, dstaddr)::INTEGER
               AS destination_rank,
           source_flows, count(*) AS pair_flows
    FROM {_FLOWS} JOIN ({top(_FLOWS, "srcaddr", name="source_flows")}) USING (srcaddr)
    WHERE dstaddr IS NOT NULL
    GROUP BY srcaddr, dstaddr, rank, source_flows
    QUALIFY destination_rank <= 10"""

VPC_TOP_PORTS = top(_FLOWS, "dstport", name="total_flows")

VPC_RAW_SEARCH = f"""
    SELECT row_number() OVER (ORDER BY event_time DESC, srcaddr, dstaddr, srcport, dstport, packets,
                                       bytes, src_interface_uid, account_id)::INTEGER AS rank,
           event_time, srcaddr, dstaddr, srcport, dstport, packets, bytes, src_interface_uid,
           account_id
    FROM {timed(f"({VPC_DETAIL})", "action = 'REJECT' AND dstport IN (22, 3389)")}
    QUALIFY rank <= 100"""

_DETAIL = timed(f"({VPC_DETAIL})")

VPC_TALKER_DRILLDOWN = f"""
    SELECT rank AS source_rank,
           row_number() OVER (PARTITION BY srcaddr
                              ORDER BY bytes DESC, event_time, dstaddr, dstport, packets)::INTEGER
               AS flow_rank,
           srcaddr, source_bytes, event_time, dstaddr, dstport, bytes, packets
    FROM {_DETAIL} JOIN ({top(_DETAIL, "srcaddr", 10, "source_bytes", "sum(bytes)")})
        USING (srcaddr)
    QUALIFY flow_rank <= 10"""
