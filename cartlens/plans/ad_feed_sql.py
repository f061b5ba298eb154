"""DuckDB reference queries for ``ad_feed``."""

from cartlens.sources.logs_sql import CLICKS

ADS_LOG_PARSE = f"WITH {CLICKS} SELECT record_id, ts_ms, area, city, user_id, ads_id, day, hour_minute FROM clicks"

ADS_LOG_REJECTS = """
SELECT record_id, log_line, CASE
    WHEN log_line IS NULL OR log_line = '' THEN 'no_line'
    WHEN len(fields) < 5 THEN 'too_few_fields'
    WHEN NOT regexp_full_match(fields[1], '[0-9]{1,13}') THEN 'bad_time'
    WHEN list_contains(fields[2:5], '') THEN 'empty_field'
END AS reason
FROM (SELECT *, string_split(log_line, ',') AS fields FROM ads_log)
WHERE reason IS NOT NULL"""

ADS_ARRIVAL_LAG = f"""
WITH {CLICKS},
lags AS (
    SELECT record_id, received_ms - ts_ms AS lag,
           row_number() OVER (PARTITION BY log_line ORDER BY received_at, record_id) > 1 AS resent
    FROM clicks
)
SELECT strftime(received_at, '%Y-%m-%d %H') AS received_hour, count(*) AS record_count,
       count(*) - count(lag) AS reject_count, count(*) FILTER (resent) AS resent_count,
       count(*) FILTER (lag < 0) AS early_count, count(*) FILTER (lag > 60000) AS late_count,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) * 95 + 99) // 100] AS p95_lag_ms, max(lag) AS max_lag_ms
FROM ads_log LEFT JOIN lags USING (record_id) GROUP BY 1"""
