"""View definitions for web application firewall (WAF) requests.

Stored column names and default values match what WAF dashboards and saved searches expect.
"""

from dataclasses import replace

from logfold.operators.fields import EPOCH_MILLIS, Field
from logfold.plans.views import DetailView, DistinctRollupView, Measure, RollupView

NAMESPACE = "aws.waf"

ALLOW = "ALLOW"
BLOCK = "BLOCK"

_TIMESTAMP_SOURCES = ("timestamp", "timestamp_ms")
_HEADER_LIST_TYPE = "array<struct<name:string,value:string>>"
_RULE_LIST_TYPE = "array<struct<ruleid:string>>"

TIME = Field("event_time", _TIMESTAMP_SOURCES, EPOCH_MILLIS, stored="@timestamp")

# All leaf fields of a request in schema order, aliased to short names but otherwise unchanged.
LEAVES = (
    Field("timestamp_ms", _TIMESTAMP_SOURCES),
    Field("webaclid", "webaclId"),
    Field("action"),
    Field("formatversion", "formatVersion", "int"),
    Field("clientip", "httpRequest.clientIp"),
    Field("country", "httpRequest.country"),
    Field("headers", "httpRequest.headers", _HEADER_LIST_TYPE),
    Field("uri", "httpRequest.uri"),
    Field("args", "httpRequest.args"),
    Field("httpversion", "httpRequest.httpVersion"),
    Field("httpmethod", "httpRequest.httpMethod"),
    Field("requestid", "httpRequest.requestId"),
    Field("httpsourceid", "httpSourceId"),
    Field("httpsourcename", "httpSourceName"),
    Field("requestbodysize", "requestBodySize", "int"),
    Field("requestbodysizeinspectedbywaf", "requestBodySizeInspectedByWAF", "int"),
    Field("terminatingruleid", "terminatingRuleId"),
    Field("terminatingruletype", "terminatingRuleType"),
    Field(
        "rulegrouplist",
        "ruleGroupList",
        "array<struct<ruleid:string,ruleaction:string>>",
    ),
    Field("ratebasedrulelist", "rateBasedRuleList", _RULE_LIST_TYPE),
    Field(
        "nonterminatingmatchingrules", "nonTerminatingMatchingRules", _RULE_LIST_TYPE
    ),
    Field("requestheadersinserted", "requestHeadersInserted", _HEADER_LIST_TYPE),
    Field("responsecodesent", "responseCodeSent", "int"),
    Field("labels", type="array<struct<name:string>>"),
    Field("captcharesponse", "captchaResponse"),
    Field("challengeresponse", "challengeResponse"),
    Field("ja3fingerprint", "ja3Fingerprint"),
)
_LEAVES_BY_NAME = {field.name: field for field in LEAVES}


def leaves(*names: str) -> tuple[Field, ...]:
    """Return the leaf fields with the given short names."""
    return tuple(_LEAVES_BY_NAME[name] for name in names)


# The rollup's scalar grouping keys in order, each with a default for missing values.
_VERDICT_KEYS = (
    replace(_LEAVES_BY_NAME["webaclid"], default="UNKNOWN_WEBACLID"),
    replace(_LEAVES_BY_NAME["action"], default="UNKNOWN_ACTION"),
    replace(_LEAVES_BY_NAME["clientip"], default="0.0.0.0"),
    replace(_LEAVES_BY_NAME["country"], default="UNKNOWN_COUNTRY"),
    replace(_LEAVES_BY_NAME["uri"], default="/"),
    replace(_LEAVES_BY_NAME["httpmethod"], default="UNKNOWN_METHOD"),
    replace(_LEAVES_BY_NAME["httpsourceid"], default="UNKNOWN_SOURCE"),
    replace(_LEAVES_BY_NAME["terminatingruleid"], default="UNKNOWN_RULEID"),
    replace(
        _LEAVES_BY_NAME["terminatingruletype"],
        default="UNKNOWN_TYPE",
        stored=f"{NAMESPACE}.RuleType",
    ),
)
_RULE_GROUP_IDS = Field("rule_group_ids", "ruleGroupList.ruleId", "array<string>")
_REQUEST_COUNT = Measure("event_count", aggregate="count")

# Request counts in five-minute windows by ACL, action, client, target and rules. Every key is a
# string with a default; rule groups are formatted as "[a, b]".
ROLLUP = RollupView(
    namespace=NAMESPACE,
    time=TIME,
    keys=(
        *_VERDICT_KEYS,
        replace(_RULE_GROUP_IDS, type="string", default="UNKNOWN_GROUP"),
    ),
    measures=(_REQUEST_COUNT,),
)

# ROLLUP with nulls preserved and rule groups as an array. The dashboard uses this view so that
# default values do not appear in rankings.
ROLLUP_NULLABLE = replace(
    ROLLUP, keys=(*_VERDICT_KEYS, _RULE_GROUP_IDS)
).keeping_nulls()

# Request counts deduplicated by event time (to the second) and grouping keys, ignoring request IDs.
ROLLUP_DISTINCT = DistinctRollupView(
    namespace=NAMESPACE,
    time=TIME,
    keys=ROLLUP_NULLABLE.keys,
    measures=(_REQUEST_COUNT,),
)

# Verdict counts with the request ID in the deduplication key, so redelivered requests count once.
ROLLUP_DEDUPED = replace(
    ROLLUP_DISTINCT.with_keys("webaclid", "action", "terminatingruleid"),
    identity=leaves("requestid"),
)

# One row per request, with its rule lists and labels.
DETAIL = DetailView(
    namespace=NAMESPACE,
    time=TIME,
    fields=(
        TIME,
        *leaves(
            "formatversion",
            "webaclid",
            "terminatingruleid",
            "terminatingruletype",
            "action",
        ),
        *leaves("httpsourcename", "httpsourceid"),
        *leaves("rulegrouplist", "ratebasedrulelist", "nonterminatingmatchingrules"),
        *leaves("requestheadersinserted", "responsecodesent"),
        *leaves("country", "httpmethod", "uri", "clientip"),
        *leaves("labels", "captcharesponse", "challengeresponse", "ja3fingerprint"),
    ),
)
