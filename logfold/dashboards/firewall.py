"""Network firewall dashboard queries. ``view`` is the pre-filtered five-minute firewall rollup."""

from pyspark.sql import DataFrame

from logfold.operators.panels import Panel, rank_panels
from logfold.plans.firewall import BLOCKED

RECORD_COUNT_COL = "total_count"
BYTES_COL = "netflow_bytes"

_BLOCKED_FILTER = ("alert_action", BLOCKED)

RANKINGS = (
    Panel("sources", "src_ip", BYTES_COL),
    Panel("destinations", "dest_ip", BYTES_COL),
    Panel("applications", "app_proto", BYTES_COL),
    Panel(
        "blocked_signatures", "alert_signature", RECORD_COUNT_COL, where=_BLOCKED_FILTER
    ),
    Panel("blocked_hosts", "http_hostname", RECORD_COUNT_COL, where=_BLOCKED_FILTER),
    Panel("blocked_snis", "tls_sni", RECORD_COUNT_COL, where=_BLOCKED_FILTER),
)


def overview(view: DataFrame) -> DataFrame:
    """Return top talkers and applications by bytes, and top blocked signatures, hosts and SNIs."""
    return rank_panels(view, RANKINGS)
