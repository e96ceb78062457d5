"""DuckDB SQL equivalents of the jobs in ``jobs.upkeep``."""

from logfold.jobs.records_sql import (
    FLOWS,
    IS_JSON_OBJECT_LINE,
    IS_VALID_DOCUMENT,
    union_with_labels,
    with_records,
)


def _catch_up_sql(source: str, row_count_expr: str, max_files: int | None) -> str:
    batch_count_expr = (
        f"(count(*) + {max_files - 1}) // {max_files}" if max_files else "1::BIGINT"
    )
    return f"""
        SELECT delivery_date, count(*) AS new_files, {batch_count_expr} AS batches,
               sum(file_rows)::BIGINT AS new_rows,
               (sum(sum(file_rows)) OVER (ORDER BY delivery_date))::BIGINT AS view_rows
        FROM (SELECT max(delivered_at)::DATE AS delivery_date, sum({row_count_expr}) AS file_rows
              FROM {source} GROUP BY file_path)
        GROUP BY delivery_date"""


DETAIL_VIEWS_CATCH_UP = union_with_labels(
    {
        "vpc": _catch_up_sql("vpc_lines", "if(trim(line, ' ') != '', 1, 0)", 25),
        "waf": _catch_up_sql("waf_lines", f"if({IS_JSON_OBJECT_LINE}, 1, 0)", 40),
        "cloudtrail": _catch_up_sql(
            with_records("cloudtrail_files"),
            f"if({IS_VALID_DOCUMENT}, len(records), 0)",
            None,
        ),
    },
    label="family",
)

# Covers every column except the file counts.
MAINTENANCE_ROW_COUNTS = f"""
    SELECT event_date, count(*) FILTER (early) AS rows_before,
           count(*) FILTER (early AND NOT expired) AS rows_kept,
           count(*) FILTER (NOT (early AND expired)) AS rows_final,
           coalesce(sum(bytes) FILTER (NOT (early AND expired)), 0)::BIGINT AS total_bytes
    FROM (SELECT bytes, event_time::DATE AS event_date,
                 delivered_at < TIMESTAMP '2025-04-01' AS early,
                 coalesce(event_time < TIMESTAMP '2025-03-31', false) AS expired
          FROM {FLOWS})
    GROUP BY event_date"""
