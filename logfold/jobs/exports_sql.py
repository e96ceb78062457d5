"""DuckDB SQL equivalents of the jobs in ``jobs.exports``."""

from logfold.jobs import records_sql
from logfold.jobs.records_sql import json_boolean, json_number, json_string_columns
from logfold.jobs.rollups_sql import WAF_ROLLUP_NULLABLE


def _leaves(parent_path: str, *keys: str) -> str:
    prefix = parent_path.lower().replace("[", ".").replace("]", "").replace(".", "_")
    return json_string_columns(f"$.{parent_path}", *keys, prefix=f"{prefix}_")


WAF_EXPORT_UNWRAP = f"""
    SELECT * EXCLUDE (event_time, requestheadersinserted, responsecodesent, labels,
                      captcharesponse, challengeresponse, ja3fingerprint)
    FROM {records_sql.REQUEST_MESSAGES}"""

CLOUDTRAIL_LOG_GROUP_FLATTEN = f"""SELECT
    ingestiontime,
    {json_string_columns("$", "awsRegion", "eventCategory", "eventID", "eventName", "eventSource")},
    {json_string_columns("$", "eventTime", "eventType", "eventVersion")},
    {json_boolean("$.managementEvent")} AS managementevent,
    {json_boolean("$.readOnly")} AS readonly,
    {json_string_columns("$", "recipientAccountId", "requestID")},
    {json_number("$.requestParameters.durationSeconds", "BIGINT")}
        AS requestparameters_durationseconds,
    {_leaves("requestParameters", "roleArn", "roleSessionName")},
    {_leaves("resources[0]", "accountId", "ARN", "type")},
    {_leaves("resources[1]", "accountId", "ARN", "type")},
    {_leaves("responseElements.assumedRoleUser", "arn", "assumedRoleId")},
    {_leaves("responseElements.credentials", "accessKeyId", "expiration", "sessionToken")},
    {json_string_columns("$", "sharedEventID", "sourceIPAddress", "userAgent")},
    {_leaves("userIdentity", "invokedBy", "type")}
    FROM {records_sql.AUDIT_MESSAGE_JSON}"""

# Applying json_merge_patch to an empty object drops the patch's null fields.
WAF_EXPORT_DOCUMENTS = f"""
    SELECT json_merge_patch('{{}}', json_object(
               'start_time', strftime(start_time, '%Y-%m-%dT%H:%M:%S.%f+0000'),
               'aws.waf.webaclId', webaclid,
               'aws.waf.action', action,
               'aws.waf.httpRequest.clientIp', clientip,
               'aws.waf.httpRequest.country', country,
               'aws.waf.httpRequest.uri', uri,
               'aws.waf.httpRequest.httpMethod', httpmethod,
               'aws.waf.httpSourceId', httpsourceid,
               'aws.waf.terminatingRuleId', terminatingruleid,
               'aws.waf.RuleType', terminatingruletype,
               'aws.waf.ruleGroupList.ruleId', rule_group_ids,
               'aws.waf.event_count', event_count))::VARCHAR AS document,
           start_time, event_count
    FROM ({WAF_ROLLUP_NULLABLE})"""

LOG_GROUP_FIELD_CATALOG = """
    WITH RECURSIVE objects AS MATERIALIZED (
        SELECT row_number() OVER () AS id, loggroup, ingestiontime,
               TRY_CAST(message AS JSON) AS value, count(*) OVER (PARTITION BY loggroup) AS total
        FROM log_exports WHERE json_type(TRY_CAST(message AS JSON)) = 'OBJECT'),
    nodes(id, field, value) AS (
        SELECT id, NULL::VARCHAR, value FROM objects
        UNION ALL
        SELECT id, concat_ws('.', field, unnest(names)), unnest(members)
        FROM (SELECT id, field,
                     json_extract(value, '$.*') || json_extract(value, '$[*]') AS members,
                     json_keys(value) || range(json_array_length(value)::BIGINT)::VARCHAR[] AS names
              FROM nodes WHERE json_type(value) IN ('OBJECT', 'ARRAY')))
    SELECT loggroup, field,
           CASE WHEN json_type(nodes.value) = 'VARCHAR' THEN 'string'
                WHEN json_type(nodes.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(coalesce(json_type(nodes.value), 'NULL')) END AS json_type,
           count(DISTINCT id) AS message_count, count(DISTINCT id) / max(total) AS share,
           min(ingestiontime) AS first_seen, max(ingestiontime) AS last_seen
    FROM nodes JOIN objects USING (id)
    WHERE field IS NOT NULL AND NOT regexp_matches(coalesce(nodes.value::VARCHAR, ''), '^[\\[{]..')
    GROUP BY ALL"""
