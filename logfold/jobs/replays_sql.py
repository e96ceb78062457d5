"""DuckDB SQL for the expected results of ``jobs.replays``."""

from logfold.jobs import rollups_sql as views
from logfold.jobs.records_sql import (
    AUDIT_EVENTS,
    FIREWALL_RECORDS,
    FLOWS,
    REQUESTS,
    closed,
    rollup,
    timed,
    window,
)


def flag_late_records(records: str, refresh_expr: str, delay_minutes: int = 1) -> str:
    """Add each record's ``refresh``, that refresh's ``watermark``, and a ``dropped`` flag."""
    return f"""(
        WITH arrivals AS (SELECT *, {refresh_expr} AS refresh FROM {records}),
        marks AS (
            SELECT refresh,
                   max(max(event_time)) OVER (
                       ORDER BY refresh ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                   ) - INTERVAL {delay_minutes} MINUTE AS watermark
            FROM arrivals GROUP BY refresh)
        SELECT *, coalesce({window()} + INTERVAL 5 MINUTE <= watermark, false) AS dropped
        FROM arrivals JOIN marks USING (refresh))"""


_DELIVERY_DATE = "delivered_at::DATE"

VPC_LATE_DATA_ROLLUP = rollup(
    closed(timed(flag_late_records(FLOWS, _DELIVERY_DATE), "NOT dropped")),
    views.COALESCED_FLOW_KEYS,
    views.COALESCED_FLOW_TOTALS,
)

FIREWALL_LATE_DROP_REPORT = f"""
    SELECT refresh AS delivery_date,
           date_trunc('millisecond', watermark) AS watermark,
           count(*) AS input_rows,
           count(*) FILTER (event_time IS NULL) AS untimed_rows,
           count(*) FILTER (dropped) AS dropped_rows,
           coalesce(sum(netflow_bytes) FILTER (dropped), 0)::BIGINT AS dropped_bytes,
           count(event_time) FILTER (NOT dropped) AS counted_rows
    FROM {flag_late_records(FIREWALL_RECORDS, _DELIVERY_DATE)} GROUP BY ALL"""

_EVENTS_BY_RUN = flag_late_records(
    AUDIT_EVENTS, "if(delivered_at < TIMESTAMP '2025-04-01 14:20:00', 1, 2)"
)

CLOUDTRAIL_ROLLUP_RESUME = f"""
    SELECT *,
           if(start_time + INTERVAL 6 MINUTE
              <= (SELECT max(event_time) FROM {_EVENTS_BY_RUN} WHERE refresh = 1), 1, 2) AS written_in_run
    FROM ({rollup(closed(timed(_EVENTS_BY_RUN, "NOT dropped")), views.AUDIT_KEYS, views.EVENT_COUNT)})"""

_EARLY_REQUESTS = timed(REQUESTS, "delivered_at < TIMESTAMP '2025-04-01'")

WAF_MANUAL_REFRESH = f"""
    WITH early AS ({rollup(_EARLY_REQUESTS, views.REQUEST_KEYS, views.EVENT_COUNT)}),
    whole AS (
        SELECT count(*) AS view_rows, coalesce(sum(event_count), 0)::BIGINT AS total_events
        FROM ({views.WAF_ROLLUP_NULLABLE}))
    SELECT 1 AS refresh_no, 'overwrite' AS write_mode, count(*) AS view_rows,
           coalesce(sum(event_count), 0)::BIGINT AS total_events
    FROM early
    UNION ALL SELECT 2, 'overwrite', view_rows, total_events FROM whole
    UNION ALL SELECT 3, 'overwrite', view_rows, total_events FROM whole
    UNION ALL SELECT 4, 'append', 2 * view_rows, 2 * total_events FROM whole"""

WAF_LIVE_TOP_CLIENTS = f"""
    SELECT webaclid,
           row_number() OVER (PARTITION BY webaclid ORDER BY count(*) DESC, clientip)::INTEGER
               AS rank,
           clientip, count(*) AS event_count, count(*) FILTER (action = 'BLOCK') AS blocked_count
    FROM {timed(REQUESTS, "webaclid IS NOT NULL AND clientip IS NOT NULL")}
    GROUP BY webaclid, clientip
    QUALIFY rank <= 10"""
