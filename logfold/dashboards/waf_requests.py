"""WAF panels computed from raw requests, for fields missing from the five-minute view.

``requests`` holds typed records, nested or flat. Records without a valid timestamp are dropped, as
they are in the view, so that raw and view-based panels report consistent counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.dashboards.waf import REQUEST_COUNT_COL, ACTION_FILTERS
from logfold.functions.lists import distinct_values, evaluate_once, header_value
from logfold.functions.times import utc_date
from logfold.operators.fields import Field, extract_timed_events
from logfold.operators.filters import EVENT_DATE
from logfold.operators.metrics import (
    sum_measures,
    with_row_count,
    with_conditional_measures,
)
from logfold.operators.ranking import DEFAULT_SIZE, top_terms
from logfold.operators.sketches import estimate_distinct_by_scope
from logfold.plans import waf

_STRING_ARRAY_TYPE = "array<string>"

# The rule IDs a request lists for each match kind, in addition to its terminating rule.
_RULE_MATCH_FIELDS = (
    Field("group", "ruleGroupList.ruleId", _STRING_ARRAY_TYPE),
    Field("rate_based", "rateBasedRuleList.ruleId", _STRING_ARRAY_TYPE),
    Field("non_terminating", "nonTerminatingMatchingRules.ruleId", _STRING_ARRAY_TYPE),
)

_CLIENT_SCOPES = {
    "all": [],
    "acl": ["webaclid"],
    "day": [EVENT_DATE],
    "acl_day": ["webaclid", EVENT_DATE],
}


def top_hosts(requests: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Return the top Host header values by request count."""
    return top_terms(_with_header(requests, "host"), ["host"], REQUEST_COUNT_COL, size)


def top_user_agents(requests: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Return the top User-Agent header values by request count."""
    return top_terms(
        _with_header(requests, "user-agent"), ["user_agent"], REQUEST_COUNT_COL, size
    )


def host_uri_actions(requests: DataFrame) -> DataFrame:
    """Count total, allowed and blocked requests per host and URI, including null keys."""
    events = _with_header(requests, "host", *waf.leaves("uri", "action"))
    measures_df = with_conditional_measures(events, REQUEST_COUNT_COL, ACTION_FILTERS)
    totals = measures_df.groupBy("host", "uri").agg(
        *sum_measures([REQUEST_COUNT_COL, *ACTION_FILTERS])
    )
    return totals.withColumnRenamed(REQUEST_COUNT_COL, "total_requests")


def top_labels(requests: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Return the top combinations of rule label, host and URI by request count."""
    label_field = Field("label", "labels.name", _STRING_ARRAY_TYPE)
    events = _with_header(requests, "host", label_field, *waf.leaves("uri"))
    return top_terms(events, ["label", "host", "uri"], REQUEST_COUNT_COL, size)


def top_request_targets(requests: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Return the top combinations of URI and query string by request count."""
    targets = _select_with_request_count(requests, *waf.leaves("uri", "args"))
    return top_terms(targets, ["uri", "args"], REQUEST_COUNT_COL, size)


def matching_rules(requests: DataFrame) -> DataFrame:
    """Count requests per match kind and rule, including count-only rules."""
    events = extract_timed_events(
        requests, waf.TIME, [*waf.leaves("terminatingruleid"), *_RULE_MATCH_FIELDS]
    )
    rule_cols = [
        F.array("terminatingruleid").alias("terminating"),
        *(field.name for field in _RULE_MATCH_FIELDS),
    ]
    rule_matches = events.unpivot([], rule_cols, "match_kind", "rules").select(
        "match_kind", F.explode(distinct_values(F.col("rules"))).alias("ruleid")
    )
    return rule_matches.groupBy("match_kind", "ruleid").agg(
        F.count("*").alias(REQUEST_COUNT_COL)
    )


def unique_clients_by_scope(requests: DataFrame) -> DataFrame:
    """Count requests and estimate distinct clients overall and by web ACL, day, and both."""
    events = extract_timed_events(
        requests, waf.TIME, waf.leaves("webaclid", "clientip")
    )
    dated_events = events.withColumn(EVENT_DATE, utc_date(F.col(waf.TIME.name)))
    return estimate_distinct_by_scope(
        dated_events, "clientip", _CLIENT_SCOPES
    ).withColumnsRenamed(
        {"filled_rows": REQUEST_COUNT_COL, "distinct_values": "unique_clients"}
    )


def _select_with_request_count(requests: DataFrame, *fields: Field) -> DataFrame:
    return with_row_count(
        extract_timed_events(requests, waf.TIME, fields), REQUEST_COUNT_COL
    )


def _with_header(requests: DataFrame, header_name: str, *fields: Field) -> DataFrame:
    value = evaluate_once(header_value(F.col("headers"), header_name))
    events = _select_with_request_count(requests, *waf.leaves("headers"), *fields)
    return events.withColumn(header_name.replace("-", "_"), value)
