"""View definitions for VPC flow logs.

Stored column names and default values match what flow dashboards and saved searches expect.
"""

from dataclasses import replace

from logfold.operators.fields import EPOCH_SECONDS, Field
from logfold.plans.views import DetailView, Measure, RollupView

NAMESPACE = "aws.vpc"
NO_ADDRESS = "0.0.0.0"
UNKNOWN = "Unknown"

ACCEPT = "ACCEPT"
REJECT = "REJECT"

_START_SOURCES = ("start", "start_epoch")
_END_SOURCES = ("end", "end_epoch")

TIME = Field("event_time", _START_SOURCES, EPOCH_SECONDS, stored="@timestamp")
BYTES = Field("bytes", type="bigint", default=0)

_FLOW_COUNT = Measure("total_count", aggregate="count")
_TOTAL_BYTES = Measure("total_bytes", "bytes")
_TOTAL_PACKETS = Measure("total_packets", "packets")

# Traffic per address pair in five-minute windows, with defaults for missing values.
ROLLUP = RollupView(
    namespace=NAMESPACE,
    time=TIME,
    keys=(
        Field("action", default="UNKNOWN_ACTION"),
        Field("srcaddr", default=NO_ADDRESS),
        Field("dstaddr", default=NO_ADDRESS),
        Field("protocol", default="UNKNOWN_PROTOCOL"),
    ),
    measures=(
        _FLOW_COUNT,
        replace(_TOTAL_BYTES, default=0),
        replace(_TOTAL_PACKETS, default=0),
    ),
)

# ROLLUP with nulls preserved and a numeric protocol. The dashboard uses this view so that default
# values do not appear in rankings.
ROLLUP_NULLABLE = replace(
    ROLLUP.keeping_nulls(),
    keys=(
        Field("action"),
        Field("srcaddr"),
        Field("dstaddr"),
        Field("protocol", type="bigint"),
    ),
)

# ROLLUP_NULLABLE with the total_bytes column in MiB.
ROLLUP_MIB = replace(
    ROLLUP_NULLABLE,
    measures=(_FLOW_COUNT, replace(_TOTAL_BYTES, aggregate="sum_mib"), _TOTAL_PACKETS),
)

# ROLLUP_NULLABLE also grouped by destination port, with totals in both bytes and MiB.
ROLLUP_PORT = replace(
    ROLLUP_NULLABLE,
    keys=(*ROLLUP_NULLABLE.keys, Field("dstport", type="int")),
    measures=(
        _FLOW_COUNT,
        _TOTAL_BYTES,
        Measure("total_mib", "bytes", aggregate="sum_mib"),
        _TOTAL_PACKETS,
    ),
)

# ROLLUP_NULLABLE with one-minute windows and no protocol key.
ROLLUP_MINUTE = replace(
    ROLLUP_NULLABLE.with_keys("action", "srcaddr", "dstaddr"), width="1 minute"
)


def _text(
    name: str, source: str | tuple[str, ...] | None = None, stored: str = ""
) -> Field:
    return Field(name, source, default=UNKNOWN, stored=f"{NAMESPACE}.{stored or name}")


def _bigint_field(name: str) -> Field:
    return Field(name, type="bigint", default=0)


_FLOW_FIELDS = (
    _bigint_field("srcport"),
    Field("srcaddr", default=NO_ADDRESS),
    _text(
        "src_interface_uid", ("interface_id", "interfaceId"), stored="src-interface_uid"
    ),
    _bigint_field("dstport"),
    Field("dstaddr", default=NO_ADDRESS),
    _bigint_field("packets"),
    BYTES,
    TIME,
    Field("start_time", _START_SOURCES, EPOCH_SECONDS, stored="start_time"),
    Field(
        "interval_start_time",
        _START_SOURCES,
        EPOCH_SECONDS,
        stored="interval_start_time",
    ),
    Field("end_time", _END_SOURCES, EPOCH_SECONDS, stored="end_time"),
    _text("status_code", ("log_status", "logStatus")),
)
_ACCOUNT = _text("account_id", ("account_id", "accountId"), stored="account-id")

# One row per flow.
DETAIL = DetailView(
    namespace=NAMESPACE, time=TIME, fields=(*_FLOW_FIELDS, _text("action"), _ACCOUNT)
)

# DETAIL plus the record version and protocol.
DETAIL_PROTOCOL = replace(
    DETAIL,
    fields=(
        *_FLOW_FIELDS,
        _bigint_field("version"),
        _text("action"),
        _text("protocol_num", "protocol", stored="connection.protocol_num"),
        _ACCOUNT,
    ),
)

# DETAIL_PROTOCOL plus the network topology fields of extended flow records.
DETAIL_EXTENDED = replace(
    DETAIL,
    fields=(
        *DETAIL_PROTOCOL.fields,
        _text("pkt_src_aws_service", stored="pkt-src-aws-service"),
        _text("src_vpc_uid", "vpc_id", stored="src-vpc_uid"),
        _text("src_instance_uid", "instance_id", stored="src-instance_uid"),
        _text("src_subnet_uid", "subnet_id", stored="src-subnet_uid"),
        _text("pkt_dst_aws_service", stored="pkt-dst-aws-service"),
        _text("flow_direction", stored="flow-direction"),
        _text("type_name", "type"),
        _bigint_field("traffic_path"),
        _text("az_id"),
        _text("region"),
        _text("sublocation_type"),
        Field("tcp_flags", default="0", stored=f"{NAMESPACE}.connection.tcp_flags"),
        _text("sublocation_id"),
    ),
)
