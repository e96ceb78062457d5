"""DuckDB SQL equivalents of the jobs in ``jobs.quality``."""

from logfold.jobs.details_sql import CLOUDTRAIL_DETAIL_WIDE
from logfold.jobs.families_sql import RAW_RECORDS
from logfold.jobs.records_sql import (
    AUDIT_EVENTS,
    AUDIT_FILE_JSON,
    FIREWALL_RECORDS,
    FLOW_FIELDS,
    FLOWS,
    from_millis,
    json_number,
    union_with_labels,
    timed,
    try_cast_integer,
    window,
)
from logfold.jobs.replays_sql import flag_late_records

_FLOW_TOKENS = """(SELECT string_split(line, ' ') AS pieces
                   FROM vpc_lines WHERE trim(line, ' ') != '')"""
_REQUEST_JSON = """(SELECT TRY_CAST(line AS JSON) AS record
                    FROM waf_lines WHERE trim(line, ' ') != '')"""


def _status_counts_sql(*statuses: str) -> str:
    return ", ".join(
        f"count(*) FILTER (verdict = '{status}') AS {status}_count"
        for status in statuses
    )


def _token_status_sql(position: int, sql_type: str | None) -> str:
    token = f"pieces[{position}]"
    value = try_cast_integer(token, sql_type) if sql_type else token
    return f"""CASE WHEN len(pieces) < {position} THEN 'absent' WHEN {token} = '' THEN 'empty'
                    WHEN {token} = '-' THEN 'dash' WHEN ({value}) IS NULL THEN 'unreadable'
                    ELSE 'valid' END"""


def _json_field_status_sql(path: str, validity_check: str) -> str:
    return f"""CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'broken'
                    WHEN json_type(record, '$.{path}') IS NULL THEN 'absent'
                    WHEN json_type(record, '$.{path}') = 'NULL' THEN 'null'
                    WHEN {validity_check} THEN 'valid' ELSE 'unreadable' END"""


def _unreadable_documents_sql(table: str) -> str:
    return f"""
        SELECT NOT coalesce(
            json_type(whole) = 'OBJECT' OR json_type(whole) = 'ARRAY'
                AND list_has_all(['OBJECT'], json_type(whole, '$[*]')), false) AS unreadable
        FROM (SELECT TRY_CAST(content AS JSON) AS whole FROM {table})"""


_TOKEN_STATUS_EXPRS = [
    _token_status_sql(*field) for field in enumerate(FLOW_FIELDS.values(), start=1)
]
_INPUT_HEALTH_QUERIES = {
    "vpc": f"""SELECT list_has_any([{", ".join(_TOKEN_STATUS_EXPRS)}], ['absent', 'unreadable'])
                   AS unreadable FROM {_FLOW_TOKENS}""",
    "cloudtrail": _unreadable_documents_sql("cloudtrail_files"),
    "waf": f"SELECT json_type(record) IS DISTINCT FROM 'OBJECT' AS unreadable FROM {_REQUEST_JSON}",
    "firewall": _unreadable_documents_sql("firewall_files"),
}

RAW_SOURCE_HEALTH = union_with_labels(
    {
        family: f"""
            SELECT count(*) AS input_units, count(*) FILTER (unreadable) AS unreadable_units,
                   (SELECT count(*) FROM {records}) AS records,
                   (SELECT count(*) FROM {records} WHERE event_time IS NULL) AS untimed_records
            FROM ({_INPUT_HEALTH_QUERIES[family]})"""
        for family, records in RAW_RECORDS.items()
    },
    label="family",
)

VPC_PROFILE_SOURCE = union_with_labels(
    {
        name.removesuffix("_epoch"): f"""
            SELECT {index + 1} AS field_no,
                   {_status_counts_sql("absent", "empty", "dash", "unreadable", "valid")}
            FROM (SELECT {_TOKEN_STATUS_EXPRS[index]} AS verdict FROM {_FLOW_TOKENS})"""
        for index, name in enumerate(FLOW_FIELDS)
    },
    label="field",
)

_FIELD_VALIDITY_CHECKS = {
    "timestamp": from_millis("(record ->> '$.timestamp')") + " IS NOT NULL",
    "webaclId": "true",
    "action": "true",
    "httpRequest.clientIp": "true",
    "httpRequest.country": "true",
    "httpRequest.uri": "true",
    "httpRequest.httpMethod": "true",
    "httpSourceId": "true",
    "terminatingRuleId": "true",
    "terminatingRuleType": "true",
    "ruleGroupList": "json_type(record, '$.ruleGroupList') = 'ARRAY'",
    "requestBodySize": json_number("$.requestBodySize") + " IS NOT NULL",
}

WAF_PROFILE_SOURCE = union_with_labels(
    {
        path: f"""
            SELECT {_status_counts_sql("broken", "absent", "null", "unreadable", "valid")}
            FROM (SELECT {_json_field_status_sql(path, validity_check)} AS verdict FROM {_REQUEST_JSON})"""
        for path, validity_check in _FIELD_VALIDITY_CHECKS.items()
    },
    label="field",
)

# The typed table has no missing fields, and only the two timestamp fields can fail to parse.
CLOUDTRAIL_PROFILE_SOURCE = f"""
    SELECT field, 0::BIGINT AS absent_count,
           (SELECT count(*) FROM cloudtrail_events) - filled AS null_count,
           filled - valid_count AS unreadable_count, valid_count
    FROM (SELECT *, CASE field
                        WHEN 'event_time' THEN (SELECT count(eventtime) FROM {AUDIT_EVENTS})
                        WHEN 'creationdate' THEN (SELECT count(creationdate) FROM {AUDIT_EVENTS})
                        ELSE valid_count END AS filled
          FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({CLOUDTRAIL_DETAIL_WIDE}))
                ON COLUMNS(*) INTO NAME field VALUE valid_count))"""

CLOUDTRAIL_SCHEMA_MATCH = f"""
    WITH declared AS (
        SELECT unnest([
            'eventVersion', 'userIdentity', 'eventTime', 'eventSource', 'eventName', 'awsRegion',
            'sourceIPAddress', 'userAgent', 'errorCode', 'errorMessage', 'requestParameters',
            'responseElements', 'additionalEventData', 'requestId', 'eventId', 'resources',
            'eventType', 'apiVersion', 'readOnly', 'recipientAccountId', 'serviceEventDetails',
            'sharedEventId', 'vpcEndpointId', 'eventCategory', 'tlsDetails']) AS field),
    found AS (
        SELECT field, count(*) AS present,
               count(*) FILTER (json_type(record, '$."' || field || '"') = 'NULL') AS nulls
        FROM (SELECT record, unnest(list_distinct(json_keys(record))) AS field
              FROM {AUDIT_FILE_JSON})
        GROUP BY field)
    SELECT field,
           CASE WHEN present IS NULL THEN 'never_seen'
                WHEN declared.field IS NOT NULL THEN 'matched'
                WHEN lower(found.field) IN (SELECT lower(field) FROM declared) THEN 'case_mismatch'
                ELSE 'undeclared' END AS status,
           coalesce(present, 0) AS present_count, coalesce(nulls, 0) AS null_count
    FROM declared FULL JOIN found USING (field)"""


def _rollup_reduction_sql(window_minutes: int, *keys: str) -> str:
    cardinalities = ", ".join(
        (
            f"count(DISTINCT [{key}]) AS distinct_{key}"
            if key in keys
            else f"NULL::BIGINT AS distinct_{key}"
        )
        for key in ("action", "srcaddr", "dstaddr", "protocol", "dstport")
    )
    return f"""
        SELECT count(*) AS input_rows,
               count(DISTINCT ({window(window_minutes)}, {", ".join(keys)})) AS view_rows,
               input_rows / nullif(view_rows, 0) AS reduction, {cardinalities}
        FROM {timed(FLOWS)}"""


VPC_ROLLUP_REDUCTION = union_with_labels(
    {
        "minute": _rollup_reduction_sql(1, "action", "srcaddr", "dstaddr"),
        "pairs": _rollup_reduction_sql(5, "action", "srcaddr", "dstaddr"),
        "protocol": _rollup_reduction_sql(
            5, "action", "srcaddr", "dstaddr", "protocol"
        ),
        "port": _rollup_reduction_sql(
            5, "action", "srcaddr", "dstaddr", "protocol", "dstport"
        ),
    },
    label="design",
)

VPC_LATENESS_SWEEP = " UNION ALL ".join(
    f"""SELECT {delay_minutes} AS delay_minutes, count(*) AS total_flows,
               count(*) FILTER (dropped) AS dropped_flows,
               count(DISTINCT {window()}) FILTER (dropped) AS affected_windows,
               coalesce(sum(bytes) FILTER (dropped), 0)::BIGINT AS dropped_bytes,
               dropped_flows / greatest(total_flows, 1) AS dropped_share
        FROM {flag_late_records(timed(FLOWS), "time_bucket(INTERVAL 15 MINUTE, delivered_at)", delay_minutes)}"""
    for delay_minutes in (1, 5, 15, 60, 360, 1440)
)

_FIREWALL_KEYS = """
    firewall_name src_ip src_port dest_ip dest_port proto app_proto tcp.tcp_flags tcp.syn tcp.ack
    alert.action alert.signature_id alert.signature http.hostname http.url http.http_user_agent
    tls.sni netflow.age""".split()
_TIMED_FIREWALL = (
    f"(SELECT firewall_name, unnest(event) FROM {timed(FIREWALL_RECORDS)})"
)

# Exact key cardinalities: the ground truth for ``firewall_key_cardinality_approx``.
EXACT_FIREWALL_KEY_CARDINALITIES = union_with_labels(
    {
        key: f"""SELECT count({key}) AS filled_rows, count(DISTINCT {key}) AS distinct_values
                 FROM {_TIMED_FIREWALL}"""
        for key in _FIREWALL_KEYS
    },
    label="field",
)
