"""DuckDB reference queries for ``jobs.cloudtrail_panels``, run on events instead of a view."""

from logfold.jobs.records_sql import (
    AUDIT_EVENTS,
    AUDIT_FILE_EVENTS,
    with_auto_buckets,
    grand_total,
    ranking,
    union_with_labels,
    timed,
    window,
)
from logfold.jobs.rollups_sql import CLOUDTRAIL_ROLLUP_NULLABLE

_EVENTS = timed(AUDIT_EVENTS)


def _overview_queries(events: str) -> dict[str, str]:
    return {
        "total_events": grand_total(events),
        "accounts": ranking(events, "identity_accountid"),
        "regions": ranking(events, "awsregion"),
        "apis": ranking(events, "eventname"),
        "services": ranking(events, "eventsource"),
        "source_ips": ranking(events, "sourceipaddress"),
    }


CLOUDTRAIL_DASHBOARD = union_with_labels(
    {
        **_overview_queries(timed(AUDIT_FILE_EVENTS)),
        "categories": ranking(timed(AUDIT_FILE_EVENTS), "eventcategory", 5),
    }
)

_FILTERED_EVENTS = timed(
    AUDIT_EVENTS,
    f"""awsregion IN ('north-1', 'east-1', 'west-2') AND eventcategory = 'Management' AND {window()}
        BETWEEN TIMESTAMP '2025-03-31 14:12:30' AND TIMESTAMP '2025-04-01 14:12:30'""",
)

CLOUDTRAIL_DASHBOARD_FILTERED = union_with_labels(_overview_queries(_FILTERED_EVENTS))

_VIEW = (
    f"(SELECT *, identity_accountid AS accountid FROM ({CLOUDTRAIL_ROLLUP_NULLABLE}))"
)

CLOUDTRAIL_FILTER_OPTIONS = union_with_labels(
    {
        field: ranking(_VIEW, field, 5, "view_rows")
        for field in ("accountid", "awsregion", "eventcategory", "eventsource")
    },
    label="field",
)

CLOUDTRAIL_TOTAL_EVENTS = f"SELECT count(*) AS event_count FROM {_EVENTS}"
CLOUDTRAIL_TOP_ACCOUNTS = ranking(_EVENTS, "identity_accountid")
CLOUDTRAIL_TOP_CATEGORIES = ranking(_EVENTS, "eventcategory", 5)
CLOUDTRAIL_TOP_REGIONS = ranking(_EVENTS, "awsregion")
CLOUDTRAIL_TOP_APIS = ranking(_EVENTS, "eventname")
CLOUDTRAIL_TOP_SERVICES = ranking(_EVENTS, "eventsource")
CLOUDTRAIL_TOP_SOURCE_IPS = ranking(_EVENTS, "sourceipaddress")

CLOUDTRAIL_EVENTS_OVER_TIME = f"""
    SELECT bucket_start, count(*) AS event_count FROM {with_auto_buckets(AUDIT_EVENTS)} GROUP BY ALL"""

CLOUDTRAIL_TOP_USERS = f"""
    WITH totals AS (
        SELECT issuer_username AS u, issuer_arn AS r, identity_accountid AS a, issuer_type AS t,
               sum(count(*)) OVER (PARTITION BY u) AS of_user,
               sum(count(*)) OVER (PARTITION BY u, r) AS of_arn,
               sum(count(*)) OVER (PARTITION BY u, r, a) AS of_account,
               count(*) AS event_count
        FROM {_EVENTS} GROUP BY u, r, a, t)
    SELECT u AS issuer_username, r AS issuer_arn, a AS accountid, t AS issuer_type,
           dense_rank() OVER (ORDER BY u IS NULL, of_user DESC, u)::INTEGER AS user_rank,
           dense_rank() OVER (PARTITION BY u ORDER BY r IS NULL, of_arn DESC, r)::INTEGER
               AS arn_rank,
           dense_rank() OVER (PARTITION BY u, r ORDER BY a IS NULL, of_account DESC, a)::INTEGER
               AS account_rank,
           dense_rank() OVER (PARTITION BY u, r, a ORDER BY t IS NULL, event_count DESC, t)::INTEGER
               AS type_rank,
           event_count
    FROM totals
    QUALIFY greatest(user_rank, arn_rank, account_rank, type_rank) <= 10
            AND u || r || a || t IS NOT NULL"""

CLOUDTRAIL_READ_WRITE_SERIES = f"""
    SELECT {window(60)} AS bucket_start, count(*) AS total_events,
           count(*) FILTER (readonly = 'true') AS read_events,
           count(*) FILTER (readonly = 'false') AS write_events
    FROM {_EVENTS} GROUP BY ALL"""

CLOUDTRAIL_BOOL_SEARCH = f"""
    SELECT eventid, event_time, identity_type, identity_arn, eventsource, eventname, awsregion,
           sourceipaddress, readonly, errorcode
    FROM {AUDIT_EVENTS}
    WHERE eventcategory = 'Management' AND eventtype = 'AwsApiCall'
      AND (readonly = 'false' OR errorcode = 'NotPermitted' OR identity_type = 'Root')
      AND identity_type IS DISTINCT FROM 'AWSService'
      AND mfaauthenticated IS DISTINCT FROM 'true'"""
