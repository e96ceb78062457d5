"""DuckDB SQL equivalent of ``jobs.firewall_panels``, using source records instead of a view."""

from logfold.jobs.records_sql import FIREWALL_RECORDS, ranking, union_with_labels, timed

_BLOCKED_RECORDS = timed(FIREWALL_RECORDS, "alert_action = 'blocked'")


def _rank_by_bytes(term: str) -> str:
    return ranking(
        timed(FIREWALL_RECORDS), term, 10, "total", "coalesce(sum(netflow_bytes), 0)"
    )


FIREWALL_DASHBOARD = union_with_labels(
    {
        "sources": _rank_by_bytes("coalesce(src_ip, '-')"),
        "destinations": _rank_by_bytes("coalesce(dest_ip, '-')"),
        "applications": _rank_by_bytes("coalesce(app_proto, 'UNKNOWN_APP')"),
        "blocked_signatures": ranking(
            _BLOCKED_RECORDS, "coalesce(alert_signature, 'UNKNOWN_SIGNATURE')"
        ),
        "blocked_hosts": ranking(
            _BLOCKED_RECORDS, "coalesce(http_hostname, 'UNKNOWN_HOST')"
        ),
        "blocked_snis": ranking(_BLOCKED_RECORDS, "coalesce(tls_sni, 'UNKNOWN_SNI')"),
    }
)
