"""DuckDB SQL for the expected results of ``jobs.rollups``."""

from logfold.jobs.records_sql import (
    AUDIT_EVENTS,
    FIREWALL_RECORDS,
    FLOWS,
    REQUESTS,
    rollup,
)

EVENT_COUNT = "count(*) AS event_count"

FLOW_KEYS = "action, srcaddr, dstaddr, protocol"
COALESCED_FLOW_KEYS = """
    coalesce(action, 'UNKNOWN_ACTION') AS action, coalesce(srcaddr, '0.0.0.0') AS srcaddr,
    coalesce(dstaddr, '0.0.0.0') AS dstaddr,
    coalesce(protocol::VARCHAR, 'UNKNOWN_PROTOCOL') AS protocol"""
COALESCED_FLOW_TOTALS = """
    count(*) AS total_count, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    coalesce(sum(packets), 0)::BIGINT AS total_packets"""
FLOW_TOTALS_IN_MIB = """
    count(*) AS total_count, sum(bytes) / 1048576 AS total_bytes,
    sum(packets)::BIGINT AS total_packets"""

AUDIT_KEYS = """
    identity_type, identity_accountid, issuer_username, issuer_arn, issuer_type, awsregion,
    sourceipaddress, eventsource, eventname, eventcategory"""
COALESCED_AUDIT_KEYS = """
    coalesce(identity_type, 'UNKNOWN_TYPE') AS identity_type,
    coalesce(identity_accountid, 'UNKNOWN_ID') AS identity_accountid,
    coalesce(issuer_username, 'UNKNOWN_USERNAME') AS issuer_username,
    coalesce(issuer_arn, 'UNKNOWN_ARN') AS issuer_arn,
    coalesce(issuer_type, 'UNKNOWN_TYPE') AS issuer_type,
    coalesce(awsregion, 'UNKNOWN_REGION') AS awsregion,
    coalesce(sourceipaddress, '0.0.0.0') AS sourceipaddress,
    coalesce(eventsource, 'UNKNOWN_SOURCE') AS eventsource,
    coalesce(eventname, 'UNKNOWN_NAME') AS eventname,
    coalesce(eventcategory, 'UNKNOWN_CATEGORY') AS eventcategory"""

REQUEST_KEYS = """
    webaclid, action, clientip, country, uri, httpmethod, httpsourceid, terminatingruleid,
    terminatingruletype, [rule.ruleid FOR rule IN rulegrouplist] AS rule_group_ids"""
COALESCED_REQUEST_KEYS = """
    coalesce(webaclid, 'UNKNOWN_WEBACLID') AS webaclid,
    coalesce(action, 'UNKNOWN_ACTION') AS action,
    coalesce(clientip, '0.0.0.0') AS clientip,
    coalesce(country, 'UNKNOWN_COUNTRY') AS country,
    coalesce(uri, '/') AS uri,
    coalesce(httpmethod, 'UNKNOWN_METHOD') AS httpmethod,
    coalesce(httpsourceid, 'UNKNOWN_SOURCE') AS httpsourceid,
    coalesce(terminatingruleid, 'UNKNOWN_RULEID') AS terminatingruleid,
    coalesce(terminatingruletype, 'UNKNOWN_TYPE') AS terminatingruletype,
    if(rulegrouplist IS NULL, 'UNKNOWN_GROUP', concat(
        '[', array_to_string([coalesce(rule.ruleid, 'null') FOR rule IN rulegrouplist], ', '), ']'
    )) AS rule_group_ids"""

FIREWALL_KEYS = """
    coalesce(firewall_name, 'UNKNOWN_FIREWALL') AS firewall_name,
    coalesce(src_ip, '-') AS src_ip, coalesce(src_port, -1) AS src_port,
    coalesce(dest_ip, '-') AS dest_ip, coalesce(dest_port, -1) AS dest_port,
    coalesce(proto, 'UNKNOWN_PROTO') AS proto, coalesce(app_proto, 'UNKNOWN_APP') AS app_proto,
    coalesce(tcp_flags, 'NONE') AS tcp_flags,
    coalesce(tcp_syn, false) AS tcp_syn, coalesce(tcp_ack, false) AS tcp_ack,
    coalesce(alert_action, 'UNKNOWN_ACTION') AS alert_action,
    coalesce(alert_signature_id, 'UNKNOWN_SIGID') AS alert_signature_id,
    coalesce(alert_signature, 'UNKNOWN_SIGNATURE') AS alert_signature,
    coalesce(http_hostname, 'UNKNOWN_HOST') AS http_hostname, coalesce(http_url, '/') AS http_url,
    coalesce(http_user_agent, 'UNKNOWN_AGENT') AS http_user_agent,
    coalesce(tls_sni, 'UNKNOWN_SNI') AS tls_sni, coalesce(netflow_age, 0) AS netflow_age"""
FIREWALL_TOTALS = """
    coalesce(sum(netflow_bytes), 0)::BIGINT AS netflow_bytes,
    coalesce(sum(netflow_pkts), 0)::BIGINT AS netflow_pkts, count(*) AS total_count"""

VPC_ROLLUP = rollup(FLOWS, COALESCED_FLOW_KEYS, COALESCED_FLOW_TOTALS)

VPC_ROLLUP_MIB = rollup(FLOWS, FLOW_KEYS, FLOW_TOTALS_IN_MIB)

VPC_ROLLUP_PORT = rollup(
    FLOWS,
    f"{FLOW_KEYS}, dstport",
    """count(*) AS total_count, sum(bytes)::BIGINT AS total_bytes,
       sum(bytes) / 1048576 AS total_mib, sum(packets)::BIGINT AS total_packets""",
)

VPC_ROLLUP_MINUTE = rollup(
    FLOWS,
    "action, srcaddr, dstaddr",
    """count(*) AS total_count, sum(bytes)::BIGINT AS total_bytes,
       sum(packets)::BIGINT AS total_packets""",
    minutes=1,
)

CLOUDTRAIL_ROLLUP = rollup(AUDIT_EVENTS, COALESCED_AUDIT_KEYS, EVENT_COUNT)

CLOUDTRAIL_ROLLUP_NULLABLE = rollup(AUDIT_EVENTS, AUDIT_KEYS, EVENT_COUNT)

CLOUDTRAIL_ROLLUP_COMPACT = rollup(
    AUDIT_EVENTS, "identity_type, eventsource, eventname, eventcategory", EVENT_COUNT
)

WAF_ROLLUP = rollup(REQUESTS, COALESCED_REQUEST_KEYS, EVENT_COUNT)

WAF_ROLLUP_NULLABLE = rollup(REQUESTS, REQUEST_KEYS, EVENT_COUNT)

WAF_ROLLUP_DISTINCT = rollup(
    REQUESTS, REQUEST_KEYS, "count(DISTINCT event_time) AS event_count"
)

FIREWALL_ROLLUP_BACKFILL = rollup(FIREWALL_RECORDS, FIREWALL_KEYS, FIREWALL_TOTALS)

FIREWALL_CUSTOM_ROLLUP = rollup(
    FIREWALL_RECORDS,
    """firewall_name, proto, coalesce(app_proto, 'UNKNOWN_APP') AS app_proto,
       'UNKNOWN_DIRECTION' AS direction""",
    """count(*) AS total_count, sum(netflow_bytes)::BIGINT AS total_bytes,
       avg(netflow_bytes) AS avg_bytes, max(netflow_bytes) AS max_bytes""",
    minutes=15,
)
