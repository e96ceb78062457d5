"""DuckDB SQL equivalents of the jobs in ``jobs.families``."""

from logfold.jobs import records_sql
from logfold.jobs.records_sql import (
    IS_JSON_OBJECT_LINE,
    IS_VALID_DOCUMENT,
    union_with_labels,
    timed,
    window,
    with_records,
)

RAW_RECORDS = {
    "vpc": records_sql.FLOW_LINES,
    "cloudtrail": records_sql.AUDIT_FILE_EVENTS,
    "waf": records_sql.REQUEST_LINES,
    "firewall": records_sql.FIREWALL_FILE_RECORDS,
}

REFRESH_ALL_FAMILIES = union_with_labels(
    {
        family: f"""
            SELECT event_time::DATE AS event_date, count(*) AS event_count,
                   count(DISTINCT {window()}) AS window_count,
                   min({window()}) AS first_window, max({window()}) AS last_window
            FROM {timed(records)} GROUP BY ALL"""
        for family, records in RAW_RECORDS.items()
    },
    label="family",
)


def _quarantined_lines_sql(table: str, validity_check: str, timestamp_expr: str) -> str:
    return f"""
        SELECT file_path, line_no, if({validity_check}, 1, 0) AS record_no,
               if({validity_check}, 'no_time', 'broken') AS reason, delivered_at, line AS raw_text
        FROM {table} WHERE trim(line, ' ') != '' AND (NOT ({validity_check}) OR {timestamp_expr} IS NULL)"""


def _quarantined_documents_sql(table: str, timestamp_path: str) -> str:
    return f"""
        SELECT file_path, 0 AS line_no, 0 AS record_no, 'broken' AS reason, delivered_at,
               content AS raw_text
        FROM {with_records(table)} WHERE trim(content, ' ') != '' AND NOT {IS_VALID_DOCUMENT}
        UNION ALL SELECT file_path, 0, record_no::INTEGER, 'no_time', delivered_at, record::VARCHAR
        FROM (SELECT file_path, delivered_at, unnest(records) AS record,
                     generate_subscripts(records, 1) AS record_no
              FROM {with_records(table)} WHERE {IS_VALID_DOCUMENT})
        WHERE {records_sql.from_iso(f"(record ->> '$.{timestamp_path}')")} IS NULL"""


_FLOW_START = records_sql.try_cast_integer("string_split(line, ' ')[11]", "BIGINT")
_REQUEST_TIME = records_sql.from_millis("(TRY_CAST(line AS JSON) ->> '$.timestamp')")

REFRESH_WITH_QUARANTINE = union_with_labels(
    {
        "vpc": _quarantined_lines_sql(
            "vpc_lines", "true", records_sql.from_seconds(_FLOW_START)
        ),
        "waf": _quarantined_lines_sql("waf_lines", IS_JSON_OBJECT_LINE, _REQUEST_TIME),
        "cloudtrail": _quarantined_documents_sql("cloudtrail_files", "eventTime"),
        "firewall": _quarantined_documents_sql("firewall_files", "event.timestamp"),
    },
    label="family",
)
