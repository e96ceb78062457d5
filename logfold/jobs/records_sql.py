"""DuckDB SQL building blocks for the jobs' expected results.

The constants are subqueries that return each source's records, flattened to one column per leaf
field, with an ``event_time`` timestamp. The functions build common query patterns: windows,
rollups and rankings.
"""

from collections.abc import Mapping


def from_seconds(seconds: str) -> str:
    return f"""CASE WHEN {seconds} BETWEEN -62135596800 AND 253402300799
                    THEN make_timestamp({seconds} * 1000000) END"""


def from_millis(millis: str) -> str:
    seconds = f"(TRY_CAST({millis} AS BIGINT) // 1000)"
    return f"CASE WHEN regexp_full_match({millis}, '[0-9]+') THEN {from_seconds(seconds)} END"


def from_iso(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?"
    zoned_expr = f"{expr} || if(regexp_matches({expr}, 'T.*[Z+-]'), '', 'Z')"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
                    THEN make_timestamp(epoch_us(TRY_CAST({zoned_expr} AS TIMESTAMPTZ))) END"""


def try_cast_integer(expr: str, sql_type: str) -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), TRY_CAST({expr} AS {sql_type}), NULL)"


def json_string_columns(parent_path: str, *keys: str, prefix: str = "") -> str:
    """Extract string fields from the JSON column ``record``, aliased by their lowercase keys."""
    return ", ".join(
        f"record ->> '{parent_path}.{key}' AS {prefix}{key.lower()}" for key in keys
    )


def json_number(path: str, sql_type: str = "INTEGER") -> str:
    return try_cast_integer(f"json_extract(record, '{path}')::VARCHAR", sql_type)


def json_boolean(path: str) -> str:
    return f"if(json_type(record, '{path}') = 'BOOLEAN', (record ->> '{path}') = 'true', NULL)"


def json_struct_array(path: str, *keys: str) -> str:
    struct_fields = ", ".join(f"'{key.lower()}': element ->> '$.{key}'" for key in keys)
    return f"""CASE WHEN json_type(record, '{path}') = 'ARRAY' THEN
        [CASE WHEN json_type(element) = 'OBJECT' THEN {{{struct_fields}}} END
         FOR element IN json_extract(record, '{path}[*]')] END"""


def window(minutes: int = 5) -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTE, event_time, TIMESTAMP '1970-01-01')"


def timed(records: str, predicate: str = "true") -> str:
    return f"(SELECT * FROM {records} WHERE event_time IS NOT NULL AND ({predicate}))"


def closed(records: str) -> str:
    """Select records whose five-minute window ends at least a minute before the max event time."""
    max_event_time = f"(SELECT max(event_time) FROM {records})"
    return timed(records, f"{window()} + INTERVAL 6 MINUTE <= {max_event_time}")


def rollup(records: str, keys: str, measures: str, minutes: int = 5) -> str:
    return f"""SELECT {window(minutes)} AS start_time, {keys}, {measures}
               FROM {timed(records)} GROUP BY ALL"""


def top(
    relation: str,
    keys: str,
    size: int = 10,
    name: str = "event_count",
    agg_expr: str = "count(*)",
) -> str:
    """Rank non-null combinations of ``keys`` by ``agg_expr`` and select the top ``size``."""
    not_null_filter = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(","))
    return f"""SELECT row_number() OVER (ORDER BY {name} DESC, {keys})::INTEGER AS rank, *
               FROM (SELECT {keys}, {agg_expr}::BIGINT AS {name}
                     FROM {relation} WHERE {not_null_filter} GROUP BY ALL)
               QUALIFY rank <= {size}"""


def ranking(
    relation: str,
    term: str,
    size: int = 10,
    name: str = "event_count",
    agg_expr: str = "count(*)",
) -> str:
    """Apply ``top`` to a single expression, returned as the string column ``term``."""
    return top(
        f"(SELECT *, ({term})::VARCHAR AS term FROM {relation})",
        "term",
        size,
        name,
        agg_expr,
    )


def grand_total(relation: str, name: str = "event_count") -> str:
    return (
        f"SELECT 1 AS rank, NULL::VARCHAR AS term, count(*) AS {name} FROM {relation}"
    )


def union_with_labels(queries: Mapping[str, str], label: str = "panel") -> str:
    """Union the queries, tagging each row with its query's name in the ``label`` column."""
    labelled = (
        f"SELECT '{name}' AS {label}, * FROM ({sql})" for name, sql in queries.items()
    )
    return " UNION ALL ".join(labelled)


def with_auto_buckets(records: str) -> str:
    """Add ``bucket_start`` to timestamped records, at the finest interval that fits 100 buckets."""
    return f"""(
        WITH events AS {timed(records)},
        sizes AS (
            SELECT unnest(['5 minutes', '10 minutes', '30 minutes', '1 hour', '3 hours', '12 hours',
                           '1 day', '7 days', '1 month']::INTERVAL[]) AS size),
        chosen AS (
            SELECT coalesce(min(size), INTERVAL 1 YEAR) AS size FROM sizes
            WHERE (SELECT max(event_time) FROM events)
                  < time_bucket(size, (SELECT min(event_time) FROM events)) + 100 * size)
        SELECT *, time_bucket((SELECT size FROM chosen), event_time) AS bucket_start FROM events)"""


def _parse_json_objects(relation: str, column: str) -> str:
    return f"""(SELECT * FROM (SELECT *, TRY_CAST({column} AS JSON) AS record FROM {relation})
                WHERE json_type(record) = 'OBJECT')"""


def with_records(table: str) -> str:
    """Parse each JSON document into a ``records`` list, wrapping values that are not arrays."""
    return f"""(
        SELECT *, if(json_type(whole) = 'ARRAY', json_extract(whole, '$[*]'), [whole]) AS records
        FROM (SELECT *, TRY_CAST(content AS JSON) AS whole FROM {table}))"""


IS_JSON_OBJECT_LINE = "json_type(TRY_CAST(line AS JSON)) IS NOT DISTINCT FROM 'OBJECT'"
IS_VALID_DOCUMENT = (
    "len([r FOR r IN records IF json_type(r) IS DISTINCT FROM 'OBJECT']) = 0"
)


def _explode_documents(table: str) -> str:
    return f"(SELECT unnest(records) AS record FROM {with_records(table)} WHERE {IS_VALID_DOCUMENT})"


def _select_log_group(name: str) -> str:
    return f"(SELECT * FROM log_exports WHERE loggroup = '{name}')"


# Flow log fields in line order, mapped to their numeric SQL type (None for strings).
FLOW_FIELDS = {
    "version": "INTEGER",
    "account_id": None,
    "interface_id": None,
    "srcaddr": None,
    "dstaddr": None,
    "srcport": "INTEGER",
    "dstport": "INTEGER",
    "protocol": "BIGINT",
    "packets": "BIGINT",
    "bytes": "BIGINT",
    "start_epoch": "BIGINT",
    "end_epoch": "BIGINT",
    "action": None,
    "log_status": None,
}


def _with_flow_event_time(relation: str) -> str:
    return f"(SELECT *, {from_seconds('start_epoch')} AS event_time FROM {relation})"


def _parse_flows(relation: str, column: str) -> str:
    select_exprs = []
    for position, (name, sql_type) in enumerate(FLOW_FIELDS.items(), start=1):
        token = f"nullif(pieces[{position}], '')"
        select_exprs.append(
            f"{try_cast_integer(token, sql_type) if sql_type else token} AS {name}"
        )
    tokenized = f"(SELECT string_split({column}, ' ') AS pieces FROM {relation})"
    return _with_flow_event_time(f"(SELECT {', '.join(select_exprs)} FROM {tokenized})")


FLOWS = _with_flow_event_time("vpc_flows")
FLOW_LINES = _parse_flows(
    "(SELECT * FROM vpc_lines WHERE trim(line, ' ') != '')", "line"
)
FLOW_MESSAGES = _parse_flows(_select_log_group("vpc"), "message")


def _parse_audit_events(records: str) -> str:
    identity_keys = ("type", "principalId", "arn", "accountId")
    session_path = "$.userIdentity.sessionContext"
    return f"""(SELECT
        {json_string_columns("$", "eventVersion")},
        {json_string_columns("$.userIdentity", *identity_keys, prefix="identity_")},
        {json_string_columns("$.userIdentity", "invokedBy", "accessKeyId", "userName", prefix="identity_")},
        {json_string_columns(session_path + ".attributes", "mfaAuthenticated", "creationDate")},
        {json_string_columns(session_path + ".sessionIssuer", *identity_keys, "userName", prefix="issuer_")},
        {json_string_columns(session_path, "ec2RoleDelivery")},
        {json_string_columns("$", "eventTime", "eventSource", "eventName", "awsRegion", "sourceIPAddress")},
        {json_string_columns("$", "userAgent", "errorCode", "errorMessage", "requestParameters")},
        {json_string_columns("$", "responseElements", "additionalEventData", "requestID", "eventID")},
        {json_struct_array("$.resources", "ARN", "accountId", "type")} AS resources,
        {json_string_columns("$", "eventType", "apiVersion", "readOnly", "recipientAccountId")},
        {json_string_columns("$", "serviceEventDetails", "sharedEventID", "vpcEndpointId", "eventCategory")},
        {json_string_columns("$.tlsDetails", "tlsVersion", "cipherSuite", "clientProvidedHostHeader")},
        {from_iso("eventtime")} AS event_time
        FROM {records})"""


AUDIT_FILE_JSON = _explode_documents("cloudtrail_files")
AUDIT_MESSAGE_JSON = _parse_json_objects(_select_log_group("cloudtrail"), "message")
AUDIT_FILE_EVENTS = _parse_audit_events(AUDIT_FILE_JSON)
AUDIT_MESSAGE_EVENTS = _parse_audit_events(AUDIT_MESSAGE_JSON)
AUDIT_EVENTS = f"""(SELECT
    * EXCLUDE (useridentity, tlsdetails, issuer),
    useridentity.type AS identity_type, useridentity.principalid AS identity_principalid,
    useridentity.arn AS identity_arn, useridentity.accountid AS identity_accountid,
    useridentity.invokedby AS identity_invokedby, useridentity.accesskeyid AS identity_accesskeyid,
    useridentity.username AS identity_username,
    unnest(useridentity.sessioncontext.attributes),
    issuer.type AS issuer_type, issuer.principalid AS issuer_principalid, issuer.arn AS issuer_arn,
    issuer.accountid AS issuer_accountid, issuer.username AS issuer_username,
    useridentity.sessioncontext.ec2roledelivery AS ec2roledelivery,
    unnest(tlsdetails),
    {from_iso("eventtime")} AS event_time
    FROM (SELECT *, useridentity.sessioncontext.sessionissuer AS issuer FROM cloudtrail_events))"""


def _parse_requests(records: str, envelope_columns: str = "") -> str:
    return f"""(SELECT {envelope_columns}
        record ->> '$.timestamp' AS timestamp_ms,
        {json_string_columns("$", "webaclId", "action")},
        {json_number("$.formatVersion")} AS formatversion,
        {json_string_columns("$.httpRequest", "clientIp", "country")},
        {json_struct_array("$.httpRequest.headers", "name", "value")} AS headers,
        {json_string_columns("$.httpRequest", "uri", "args", "httpVersion", "httpMethod", "requestId")},
        {json_string_columns("$", "httpSourceId", "httpSourceName")},
        {json_number("$.requestBodySize")} AS requestbodysize,
        {json_number("$.requestBodySizeInspectedByWAF")} AS requestbodysizeinspectedbywaf,
        {json_string_columns("$", "terminatingRuleId", "terminatingRuleType")},
        {json_struct_array("$.ruleGroupList", "ruleId", "ruleAction")} AS rulegrouplist,
        {json_struct_array("$.rateBasedRuleList", "ruleId")} AS ratebasedrulelist,
        {json_struct_array("$.nonTerminatingMatchingRules", "ruleId")} AS nonterminatingmatchingrules,
        {json_struct_array("$.requestHeadersInserted", "name", "value")} AS requestheadersinserted,
        {json_number("$.responseCodeSent")} AS responsecodesent,
        {json_struct_array("$.labels", "name")} AS labels,
        {json_string_columns("$", "captchaResponse", "challengeResponse", "ja3Fingerprint")},
        {from_millis("timestamp_ms")} AS event_time
        FROM {records})"""


REQUEST_LINES = _parse_requests(_parse_json_objects("waf_lines", "line"))
REQUEST_MESSAGES = _parse_requests(
    _parse_json_objects(_select_log_group("waf"), "message"),
    "logstream, ingestiontime,",
)
REQUESTS = f"""(SELECT * EXCLUDE (httprequest), unnest(httprequest),
                       {from_millis("timestamp_ms")} AS event_time
                FROM waf_requests)"""

FIREWALL_FILE_RECORDS = f"""(SELECT
    {json_string_columns("$", "firewall_name", "availability_zone", "event_timestamp")},
    {from_iso("(record ->> '$.event.timestamp')")} AS event_time,
    {json_string_columns("$.event", "event_type")},
    {json_number("$.event.flow_id", "BIGINT")} AS flow_id,
    {json_string_columns("$.event", "src_ip")}, {json_number("$.event.src_port")} AS src_port,
    {json_string_columns("$.event", "dest_ip")}, {json_number("$.event.dest_port")} AS dest_port,
    {json_string_columns("$.event", "proto", "app_proto")},
    {json_string_columns("$.event.tcp", "tcp_flags")},
    {json_boolean("$.event.tcp.syn")} AS tcp_syn, {json_boolean("$.event.tcp.ack")} AS tcp_ack,
    {json_number("$.event.netflow.pkts", "BIGINT")} AS netflow_pkts,
    {json_number("$.event.netflow.bytes", "BIGINT")} AS netflow_bytes,
    {json_string_columns("$.event.netflow", "start", "end", prefix="netflow_")},
    {json_number("$.event.netflow.age")} AS netflow_age,
    {json_number("$.event.netflow.min_ttl")} AS netflow_min_ttl,
    {json_number("$.event.netflow.max_ttl")} AS netflow_max_ttl,
    {json_string_columns("$.event.alert", "action", "signature_id", "signature", prefix="alert_")},
    {json_string_columns("$.event.http", "hostname", "url", prefix="http_")},
    {json_string_columns("$.event.http", "http_user_agent")},
    {json_string_columns("$.event.tls", "sni", prefix="tls_")}
    FROM {_explode_documents("firewall_files")})"""
FIREWALL_RECORDS = f"""(SELECT
    firewall_name, event, delivered_at, {from_iso("event.timestamp")} AS event_time,
    event.src_ip AS src_ip, event.src_port AS src_port,
    event.dest_ip AS dest_ip, event.dest_port AS dest_port,
    event.proto AS proto, event.app_proto AS app_proto,
    event.tcp.tcp_flags AS tcp_flags, event.tcp.syn AS tcp_syn, event.tcp.ack AS tcp_ack,
    event.netflow.pkts AS netflow_pkts, event.netflow.bytes AS netflow_bytes,
    event.netflow.age AS netflow_age,
    event.alert.action AS alert_action, event.alert.signature_id AS alert_signature_id,
    event.alert.signature AS alert_signature,
    event.http.hostname AS http_hostname, event.http.url AS http_url,
    event.http.http_user_agent AS http_user_agent, event.tls.sni AS tls_sni
    FROM firewall_events)"""
