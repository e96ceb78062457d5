"""IP address activity across log families, connected components and reachability.

As in the views, records without a valid timestamp are dropped.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.functions.times import bucket_start
from logfold.operators.fields import Field, extract_timed_events
from logfold.operators.filters import Condition, filter_phrase, matches
from logfold.operators.graph import find_connected_components, shortest_hops
from logfold.operators.rollup import DEFAULT_WIDTH, drop_null_timestamps
from logfold.plans import cloudtrail, firewall, vpc, waf

INTERNAL_PREFIX = "10."

_ADDRESS_PLACEHOLDERS = ("-", vpc.NO_ADDRESS)


def correlate_address_activity(
    flows: DataFrame,
    api_calls: DataFrame,
    web_requests: DataFrame,
    firewall_records: DataFrame,
) -> DataFrame:
    """Return one row per source address found in at least two of the four log families.

    Each row has per-family counts of total and rejected or blocked records, plus the first and last
    five-minute window. The families are unioned and aggregated once instead of being joined.
    """
    rejected = {"rejected_flows": ("action", vpc.REJECT)}
    blocked = {"blocked_requests": ("action", waf.BLOCK)}
    blocked_alerts = {"blocked_alerts": ("event.alert.action", firewall.BLOCKED)}
    families = {
        "flows": (flows, vpc.TIME, "srcaddr", rejected),
        "api_calls": (api_calls, cloudtrail.TIME, "sourceIPAddress", {}),
        "web_requests": (web_requests, waf.TIME, "httpRequest.clientIp", blocked),
        "firewall_records": (
            firewall_records,
            firewall.TIME,
            "event.src_ip",
            blocked_alerts,
        ),
    }
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (_extract_address_events(name, *family) for name, family in families.items()),
    )
    flag_cols = events.drop("address", "time").columns
    activity = (
        events.where(~F.col("address").isin(*_ADDRESS_PLACEHOLDERS))
        .groupBy("address")
        .agg(
            *(F.count_if(name).alias(name) for name in flag_cols),
            bucket_start(F.min("time"), DEFAULT_WIDTH).alias("first_window"),
            bucket_start(F.max("time"), DEFAULT_WIDTH).alias("last_window"),
        )
    )
    family_count = reduce(
        operator.add, ((F.col(name) > 0).cast("int") for name in families)
    )
    return activity.where(family_count >= 2)


def find_connected_address_groups(
    flows: DataFrame, work_dir: str, internal_prefix: str = INTERNAL_PREFIX
) -> DataFrame:
    """Find connected components of internal addresses, using accepted flows as undirected edges.

    Each component is identified by its smallest address. Intermediate tables go in ``work_dir``.
    """
    edges = _get_accepted_edges(flows, internal_prefix).where(
        F.col("source").startswith(internal_prefix)
    )
    return find_connected_components(edges, work_dir).withColumnsRenamed(
        {"node": "address", "group": "group_address"}
    )


def find_reachable_from_blocked_clients(
    flows: DataFrame,
    web_requests: DataFrame,
    work_dir: str,
    internal_prefix: str = INTERNAL_PREFIX,
) -> DataFrame:
    """Find internal addresses reachable from a blocked web client through accepted flows.

    The chronological order of flows is ignored. Intermediate tables go in ``work_dir``.
    """
    blocked_requests = filter_phrase(web_requests, "action", waf.BLOCK)
    origins = extract_timed_events(
        blocked_requests, waf.TIME, [Field("node", "httpRequest.clientIp")]
    )
    return shortest_hops(
        _get_accepted_edges(flows, internal_prefix), origins, work_dir
    ).withColumnsRenamed({"node": "address", "origin": "nearest_origin"})


def _extract_address_events(
    family_name: str,
    records: DataFrame,
    time_field: Field,
    address_path: str,
    deny_conditions: dict[str, Condition],
) -> DataFrame:
    """Select the address, time and a boolean flag per counter, dropping null timestamps."""
    time_field.require(records.schema)
    events = records.select(
        Field(address_path).value(records.schema).alias("address"),
        time_field.value(records.schema).alias("time"),
        F.lit(True).alias(family_name),
        *(
            matches(records, *condition).alias(name)
            for name, condition in deny_conditions.items()
        ),
    )
    return drop_null_timestamps(events, "time")


def _get_accepted_edges(flows: DataFrame, internal_prefix: str) -> DataFrame:
    accepted_flows = filter_phrase(flows, "action", vpc.ACCEPT)
    edge_fields = [Field("source", "srcaddr"), Field("target", "dstaddr")]
    return extract_timed_events(accepted_flows, vpc.TIME, edge_fields).where(
        F.col("target").startswith(internal_prefix)
    )
