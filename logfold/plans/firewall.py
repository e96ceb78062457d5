"""View definitions for network firewall events.

Stored column names and default values match what network firewall dashboards expect.
"""

from dataclasses import replace

from logfold.operators.fields import ISO_TIME, Field
from logfold.plans.views import DetailView, Measure, RollupView

NAMESPACE = "aws.networkfirewall"

BLOCKED = "blocked"

TIME = Field("event_time", "event.timestamp", ISO_TIME)

# All leaf fields of a firewall record in schema order, with the event time parsed as a timestamp.
LEAVES = (
    Field("firewall_name"),
    Field("availability_zone"),
    Field("event_timestamp"),
    TIME,
    Field("event_type", "event.event_type"),
    Field("flow_id", "event.flow_id", "bigint"),
    Field("src_ip", "event.src_ip"),
    Field("src_port", "event.src_port", "int"),
    Field("dest_ip", "event.dest_ip"),
    Field("dest_port", "event.dest_port", "int"),
    Field("proto", "event.proto"),
    Field("app_proto", "event.app_proto"),
    Field("tcp_flags", "event.tcp.tcp_flags"),
    Field("tcp_syn", "event.tcp.syn", "boolean"),
    Field("tcp_ack", "event.tcp.ack", "boolean"),
    Field("netflow_pkts", "event.netflow.pkts", "bigint"),
    Field("netflow_bytes", "event.netflow.bytes", "bigint"),
    Field("netflow_start", "event.netflow.start"),
    Field("netflow_end", "event.netflow.end"),
    Field("netflow_age", "event.netflow.age", "int"),
    Field("netflow_min_ttl", "event.netflow.min_ttl", "int"),
    Field("netflow_max_ttl", "event.netflow.max_ttl", "int"),
    Field("alert_action", "event.alert.action"),
    Field("alert_signature_id", "event.alert.signature_id"),
    Field("alert_signature", "event.alert.signature"),
    Field("http_hostname", "event.http.hostname"),
    Field("http_url", "event.http.url"),
    Field("http_user_agent", "event.http.http_user_agent"),
    Field("tls_sni", "event.tls.sni"),
)
_LEAVES_BY_NAME = {field.name: field for field in LEAVES}

BYTES = replace(_LEAVES_BY_NAME["netflow_bytes"], default=0)

# The rollup's grouping keys in order, mapped to their defaults for missing values.
_KEY_DEFAULTS = {
    "firewall_name": "UNKNOWN_FIREWALL",
    "src_ip": "-",
    "src_port": -1,
    "dest_ip": "-",
    "dest_port": -1,
    "proto": "UNKNOWN_PROTO",
    "app_proto": "UNKNOWN_APP",
    "tcp_flags": "NONE",
    "tcp_syn": False,
    "tcp_ack": False,
    "alert_action": "UNKNOWN_ACTION",
    "alert_signature_id": "UNKNOWN_SIGID",
    "alert_signature": "UNKNOWN_SIGNATURE",
    "http_hostname": "UNKNOWN_HOST",
    "http_url": "/",
    "http_user_agent": "UNKNOWN_AGENT",
    "tls_sni": "UNKNOWN_SNI",
    "netflow_age": 0,
}


def _total(name: str, path: str) -> Measure:
    return Measure(name, path, default=0, stored=f"{NAMESPACE}.{path}")


# Traffic and alerts in five-minute windows, grouped by connection, application and alert.
ROLLUP = RollupView(
    namespace=NAMESPACE,
    time=TIME,
    stored_time=f"{NAMESPACE}.event.timestamp",
    keys=tuple(
        replace(_LEAVES_BY_NAME[name], default=default)
        for name, default in _KEY_DEFAULTS.items()
    ),
    measures=(
        _total("netflow_bytes", "event.netflow.bytes"),
        _total("netflow_pkts", "event.netflow.pkts"),
        Measure("total_count", aggregate="count"),
    ),
)

# One row per record.
DETAIL = DetailView(namespace=NAMESPACE, time=TIME, fields=LEAVES)
