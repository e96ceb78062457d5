"""DuckDB SQL equivalent of the job in ``jobs.integrations``."""

CUSTOM_INTEGRATION_DASHBOARD = """
WITH timed AS (
    SELECT ts, coalesce(event_type, 'UNKNOWN_TYPE') AS kind, user_id, value
    FROM events WHERE ts IS NOT NULL)
SELECT 'total' AS panel, NULL::TIMESTAMP AS bucket_start, NULL::VARCHAR AS term,
    NULL::INTEGER AS rank, count(*)::DOUBLE AS metric
FROM timed
UNION ALL SELECT 'mean_by_type', NULL, kind, NULL, avg(value) FROM timed GROUP BY kind
UNION ALL SELECT 'purchases_over_time', date_trunc('hour', ts) AS bucket, NULL, NULL, sum(value)
FROM timed WHERE kind = 'purchase' GROUP BY bucket
UNION ALL SELECT 'daily_error_users', day, user_id::VARCHAR,
    row_number() OVER (PARTITION BY day ORDER BY errors DESC, user_id)::INTEGER AS place, errors
FROM (
    SELECT ts::DATE::TIMESTAMP AS day, user_id, count(*) AS errors
    FROM timed WHERE kind = 'error' AND user_id IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5"""
