"""DuckDB SQL equivalents of ``jobs.waf_panels``, computed from requests instead of a view."""

from logfold.jobs.records_sql import (
    REQUEST_LINES,
    REQUESTS,
    with_auto_buckets,
    grand_total,
    ranking,
    union_with_labels,
    timed,
    top,
    window,
)
from logfold.jobs.rollups_sql import WAF_ROLLUP_NULLABLE

_REQUESTS = timed(REQUESTS)
_BLOCKED_REQUESTS = timed(REQUESTS, "action = 'BLOCK'")
_VIEW = f"({WAF_ROLLUP_NULLABLE})"
_ACTION_COUNTS = """
    count(*) AS total_requests, count(*) FILTER (action = 'ALLOW') AS allowed_requests,
    count(*) FILTER (action = 'BLOCK') AS blocked_requests"""


def _overview_queries(requests: str) -> dict[str, str]:
    return {
        "total_requests": grand_total(requests),
        "actions": ranking(requests, "action", 5),
        "acls": ranking(requests, "webaclid"),
        "rules": ranking(requests, "terminatingruleid"),
        "clients": ranking(requests, "clientip"),
        "uris": ranking(requests, "uri"),
    }


def _pie_chart_sql(requests: str, field: str) -> str:
    return f"""
        SELECT least(place, 6)::INTEGER AS rank, if(place <= 5, 'term', 'other') AS bucket_kind,
               if(place <= 5, value, 'Other') AS term, sum(requests)::BIGINT AS event_count
        FROM (SELECT {field} AS value, count(*) AS requests,
                     row_number() OVER (ORDER BY count(*) DESC, {field}) AS place
              FROM {requests} WHERE {field} IS NOT NULL GROUP BY {field})
        GROUP BY ALL"""


def _with_header(header_name: str, alias: str) -> str:
    first_value = f"[h.value FOR h IN headers IF lower(h.name) = '{header_name}'][1]"
    return f"(SELECT *, {first_value} AS {alias} FROM {_REQUESTS})"


def _explode_rule_ids(rule_list: str) -> str:
    rule_ids = f"list_distinct([rule.ruleid FOR rule IN {rule_list}])"
    return f"(SELECT unnest({rule_ids}) AS ruleid FROM {_REQUESTS})"


WAF_DASHBOARD = union_with_labels(
    {
        **_overview_queries(timed(REQUEST_LINES)),
        "sources": ranking(timed(REQUEST_LINES), "httpsourceid", 5),
        "countries": ranking(timed(REQUEST_LINES), "country"),
    }
)

_FILTERED_REQUESTS = timed(
    REQUESTS,
    f"""{window()} BETWEEN TIMESTAMP '2025-03-30 06:00:00' AND TIMESTAMP '2025-04-01 20:00:00'
        AND country IN ('XA', 'XB', 'XC') AND action IS DISTINCT FROM 'ALLOW'
        AND list_has_any([rule.ruleid FOR rule IN rulegrouplist], ['core-set', 'bot-watch'])""",
)

WAF_DASHBOARD_FILTERED = union_with_labels(_overview_queries(_FILTERED_REQUESTS))

_FILTER_FIELDS = "webaclid terminatingruletype country clientip httpsourceid terminatingruleid".split()

WAF_FILTER_OPTIONS = union_with_labels(
    {field: ranking(_VIEW, field, 5, "view_rows") for field in _FILTER_FIELDS},
    label="field",
)

WAF_TOTAL_REQUESTS = f"SELECT count(*) AS event_count FROM {_REQUESTS}"
WAF_REQUESTS_BY_ACTION = ranking(_REQUESTS, "action", 5)
WAF_TOP_ACLS = ranking(_REQUESTS, "webaclid")
WAF_TOP_RULES = ranking(_REQUESTS, "terminatingruleid")
WAF_TOP_SOURCES = ranking(_REQUESTS, "httpsourceid", 5)
WAF_TOP_COUNTRIES = ranking(_REQUESTS, "country")
WAF_TOP_CLIENTS = ranking(_REQUESTS, "clientip")
WAF_TOP_URIS = ranking(_REQUESTS, "uri")

WAF_RULE_SHARE = _pie_chart_sql(_REQUESTS, "terminatingruleid")
WAF_BLOCKED_BY_RULE = _pie_chart_sql(_BLOCKED_REQUESTS, "terminatingruleid")
WAF_METHOD_SHARE = _pie_chart_sql(_REQUESTS, "httpmethod")
WAF_SHARES_WITH_OTHER = union_with_labels(
    {
        "rules": WAF_RULE_SHARE,
        "blocked_rules": WAF_BLOCKED_BY_RULE,
        "methods": WAF_METHOD_SHARE,
    }
)

WAF_BLOCKED_REQUESTS = (
    f"SELECT action, count(*) AS event_count FROM {_BLOCKED_REQUESTS} GROUP BY action"
)

WAF_ACTION_TOTALS = f"SELECT {_ACTION_COUNTS} FROM {_REQUESTS}"

WAF_ACTION_TOTALS_OVER_TIME = f"""
    SELECT {window(10)} AS bucket_start, {_ACTION_COUNTS} FROM {_REQUESTS} GROUP BY ALL"""

WAF_ACTION_SERIES = f"""
    SELECT action, bucket_start, rank AS action_rank, count(*) AS event_count
    FROM {with_auto_buckets(REQUESTS)} JOIN ({top(_REQUESTS, "action", 5, "overall")}) USING (action)
    GROUP BY ALL"""

WAF_ACTIONS_PER_BUCKET = f"""
    SELECT bucket_start,
           row_number() OVER (PARTITION BY bucket_start ORDER BY count(*) DESC, action)::INTEGER
               AS rank,
           action, count(*) AS event_count
    FROM {with_auto_buckets(REQUESTS)} WHERE action IS NOT NULL
    GROUP BY bucket_start, action
    QUALIFY rank <= 5"""

WAF_TOP_SOURCES_BY_ROWS = f"""
    SELECT rank, httpsourceid, view_rows, count(*) AS event_count
    FROM ({top(_VIEW, "httpsourceid", 5, "view_rows")}) JOIN {_REQUESTS} USING (httpsourceid)
    GROUP BY ALL"""

WAF_UNIQUE_CLIENTS = (
    f"SELECT count(DISTINCT clientip) AS unique_clients FROM {_REQUESTS}"
)

WAF_COUNTRY_MAP = f"""
    SELECT iso2, iso3, name, rank, event_count
    FROM countries LEFT JOIN ({top(_REQUESTS, "country", 5)}) ON iso2 = country"""

WAF_COUNTRIES_WITH_MISSING = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, country NULLS LAST)::INTEGER AS rank,
           if(country IS NULL, 'missing', 'term') AS bucket_kind,
           coalesce(country, 'Missing') AS term, count(*) AS event_count
    FROM {_REQUESTS} GROUP BY country
    QUALIFY rank <= 10"""

WAF_TOP_RULE_GROUPS = top(_explode_rule_ids("rulegrouplist"), "ruleid")

_WITH_HOST = _with_header("host", "host")

WAF_TOP_HOSTS = top(_WITH_HOST, "host")

WAF_TOP_USER_AGENTS = top(_with_header("user-agent", "user_agent"), "user_agent")

WAF_HOST_URI_ACTIONS = (
    f"SELECT host, uri, {_ACTION_COUNTS} FROM {_WITH_HOST} GROUP BY ALL"
)

WAF_TOP_LABELS = top(
    f"(SELECT unnest(list_distinct([l.name FOR l IN labels])) AS label, * FROM {_WITH_HOST})",
    "label, host, uri",
)

_MATCHES = {
    "terminating": f"SELECT terminatingruleid AS ruleid FROM {_REQUESTS}",
    "group": _explode_rule_ids("rulegrouplist"),
    "rate_based": _explode_rule_ids("ratebasedrulelist"),
    "non_terminating": _explode_rule_ids("nonterminatingmatchingrules"),
}

WAF_MATCHING_RULES = f"""
    SELECT match_kind, ruleid, count(*) AS event_count
    FROM ({union_with_labels(_MATCHES, label="match_kind")}) WHERE ruleid IS NOT NULL GROUP BY ALL"""

WAF_TOP_REQUEST_TARGETS = top(_REQUESTS, "uri, args")

# The exact counts that ``waf_unique_clients_approx`` estimates.
EXACT_UNIQUE_CLIENTS_BY_SCOPE = f"""
    SELECT ['acl_day', 'acl', 'day', 'all'][grouping(webaclid, event_date) + 1] AS scope,
           webaclid, event_date, count(*) AS event_count, count(DISTINCT clientip) AS unique_clients
    FROM (SELECT *, event_time::DATE AS event_date FROM {_REQUESTS} WHERE clientip IS NOT NULL)
    GROUP BY CUBE (webaclid, event_date)"""


def _history_and_map_sql(lookback: str, bucket_interval: str, bucket_label: str) -> str:
    now = "TIMESTAMP '2025-04-01 14:12:30'"
    requests = timed(
        REQUESTS, f"{window()} BETWEEN {now} - INTERVAL {lookback} AND {now}"
    )

    def top_five_sql(field: str) -> str:
        return f"""(SELECT {field}, count(*) AS total FROM {requests} WHERE {field} IS NOT NULL
                    GROUP BY {field} ORDER BY total DESC, {field} LIMIT 5)"""

    return f"""
        SELECT 'history' AS panel, action AS term,
               time_bucket(INTERVAL {bucket_interval}, event_time) AS bucket_start,
               '{bucket_label}' AS bucket_size, count(*) AS event_count
        FROM {requests} JOIN {top_five_sql("action")} USING (action) GROUP BY ALL
        UNION ALL SELECT 'map', iso2, NULL, '{bucket_label}', total
        FROM countries LEFT JOIN {top_five_sql("country")} ON country = iso2"""


WAF_STORED_HISTORY_AND_MAP = union_with_labels(
    {
        "24h": _history_and_map_sql("24 HOUR", "30 MINUTE", "30m"),
        "7d": _history_and_map_sql("7 DAY", "3 HOUR", "3h"),
        "15y": _history_and_map_sql("15 YEAR", "1 YEAR", "year"),
    },
    label="time_range",
)
