"""DuckDB SQL equivalents of the jobs in ``jobs.investigations``."""

from logfold.jobs.records_sql import (
    AUDIT_EVENTS,
    FIREWALL_RECORDS,
    FLOWS,
    REQUESTS,
    union_with_labels,
    timed,
    window,
)

_ADDRESS_EVENTS = union_with_labels(
    {
        "vpc": f"SELECT srcaddr AS address, event_time, action = 'REJECT' AS refused FROM {FLOWS}",
        "audit": f"SELECT sourceipaddress, event_time, false FROM {AUDIT_EVENTS}",
        "waf": f"SELECT clientip, event_time, action = 'BLOCK' FROM {REQUESTS}",
        "firewall": f"SELECT src_ip, event_time, alert_action = 'blocked' FROM {FIREWALL_RECORDS}",
    },
    label="family",
)

ADDRESS_ACTIVITY_ACROSS_LOGS = f"""
    SELECT address,
           count(*) FILTER (family = 'vpc') AS flows,
           count(*) FILTER (family = 'vpc' AND refused) AS rejected_flows,
           count(*) FILTER (family = 'audit') AS api_calls,
           count(*) FILTER (family = 'waf') AS web_requests,
           count(*) FILTER (family = 'waf' AND refused) AS blocked_requests,
           count(*) FILTER (family = 'firewall') AS firewall_records,
           count(*) FILTER (family = 'firewall' AND refused) AS blocked_alerts,
           min({window()}) AS first_window, max({window()}) AS last_window
    FROM ({_ADDRESS_EVENTS})
    WHERE event_time IS NOT NULL AND address NOT IN ('-', '0.0.0.0')
    GROUP BY address HAVING count(DISTINCT family) >= 2"""

# Exact flow counts for all address pairs: the ground truth for ``vpc_heavy_talkers_approx``.
EXACT_PAIR_FLOWS = f"""
    SELECT srcaddr, dstaddr, count(*) AS flows
    FROM {timed(FLOWS, "srcaddr IS NOT NULL AND dstaddr IS NOT NULL")} GROUP BY ALL"""

_ACCEPTED_INBOUND_FLOWS = timed(
    FLOWS, "action = 'ACCEPT' AND starts_with(dstaddr, '10.')"
)

VPC_TALKER_GROUPS = f"""
    WITH RECURSIVE inside AS (
        SELECT srcaddr, dstaddr FROM {_ACCEPTED_INBOUND_FLOWS}
        WHERE starts_with(srcaddr, '10.') AND srcaddr != dstaddr),
    links(address, peer) AS (
        SELECT srcaddr, dstaddr FROM inside UNION SELECT dstaddr, srcaddr FROM inside),
    reached(address, start) AS (
        SELECT address, address FROM links GROUP BY address HAVING address < min(peer)
        UNION
        SELECT peer, start FROM reached JOIN links USING (address) WHERE start < peer)
    SELECT address, group_address, count(*) OVER (PARTITION BY group_address) AS group_size, peers
    FROM (SELECT address, min(start) AS group_address FROM reached GROUP BY address)
    JOIN (SELECT address, count(*) AS peers FROM links GROUP BY address) USING (address)"""

VPC_REACH_FROM_BLOCKED_CLIENTS = f"""
    WITH RECURSIVE links AS (SELECT DISTINCT srcaddr, dstaddr FROM {_ACCEPTED_INBOUND_FLOWS}),
    reached(address, hops, nearest_origin) USING KEY (address) AS (
        SELECT DISTINCT clientip, 0, clientip
        FROM {timed(REQUESTS, "action = 'BLOCK' AND clientip IS NOT NULL")}
        UNION ALL
        SELECT dstaddr, min(hops) + 1, min(nearest_origin)
        FROM reached JOIN links ON srcaddr = address
        WHERE dstaddr NOT IN (SELECT address FROM recurring.reached)
        GROUP BY dstaddr)
    SELECT * FROM reached WHERE hops > 0"""

VPC_TRAFFIC_BASELINE = f"""
    WITH hours AS (
        SELECT srcaddr, {window(60)} AS hour_start, sum(bytes)::BIGINT AS total_bytes
        FROM {timed(FLOWS, "srcaddr IS NOT NULL AND bytes > 0")} GROUP BY ALL),
    baselines AS (
        SELECT srcaddr, count(*) AS training_hours, avg(ln(total_bytes)) AS mean_log,
               stddev_samp(ln(total_bytes)) AS stddev_log
        FROM hours WHERE hour_start < TIMESTAMP '2025-04-01'
        GROUP BY srcaddr HAVING count(*) >= 6 AND count(DISTINCT total_bytes) > 1)
    SELECT *, (ln(total_bytes) - mean_log) / stddev_log AS score, score > 3 AS is_spike
    FROM hours JOIN baselines USING (srcaddr) WHERE hour_start >= TIMESTAMP '2025-04-01'"""
