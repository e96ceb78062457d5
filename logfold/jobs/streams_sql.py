"""DuckDB SQL for the expected results of ``jobs.streams``: batch rollups of closed windows."""

from logfold.jobs import records_sql as records
from logfold.jobs import rollups_sql as views
from logfold.jobs.records_sql import closed, rollup
from logfold.jobs.rollups_sql import EVENT_COUNT

VPC_ROLLUP_STREAM = rollup(
    closed(records.FLOW_LINES), views.FLOW_KEYS, views.FLOW_TOTALS_IN_MIB
)

CLOUDTRAIL_ROLLUP_STREAM = rollup(
    closed(records.AUDIT_FILE_EVENTS), views.AUDIT_KEYS, EVENT_COUNT
)

WAF_ROLLUP_STREAM = rollup(
    closed(records.REQUEST_LINES), views.REQUEST_KEYS, EVENT_COUNT
)

FIREWALL_ROLLUP_STREAM = rollup(
    closed(records.FIREWALL_FILE_RECORDS), views.FIREWALL_KEYS, views.FIREWALL_TOTALS
)

VPC_LOG_GROUP_ROLLUP = rollup(
    closed(records.FLOW_MESSAGES),
    views.COALESCED_FLOW_KEYS,
    views.COALESCED_FLOW_TOTALS,
)

CLOUDTRAIL_LOG_GROUP_ROLLUP = rollup(
    closed(records.AUDIT_MESSAGE_EVENTS), views.COALESCED_AUDIT_KEYS, EVENT_COUNT
)

WAF_LOG_GROUP_ROLLUP = rollup(
    closed(records.REQUEST_MESSAGES), views.COALESCED_REQUEST_KEYS, EVENT_COUNT
)

WAF_DEDUPE_STREAM_ROLLUP = rollup(
    closed(records.REQUESTS),
    "webaclid, action, terminatingruleid",
    """count(DISTINCT (requestid, event_time)) FILTER (requestid IS NOT NULL)
       + count(*) FILTER (requestid IS NULL) AS event_count""",
)
