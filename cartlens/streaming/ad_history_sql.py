"""DuckDB SQL equivalents of the final ``ad_history`` results."""

from cartlens.sources.logs_sql import CLICKS

STREAM_ADS_ARCHIVE = f"""
WITH {CLICKS}
SELECT record_id, ts_ms, area, city, user_id, ads_id, day FROM clicks
QUALIFY row_number() OVER (PARTITION BY log_line ORDER BY received_at, record_id) = 1"""

STREAM_ADS_MINUTE_COUNTS = f"""
WITH {CLICKS}
SELECT ads_id, minute_ms, count(*) FILTER (received_ms < minute_ms + 660000) AS on_time_count,
       count(*) - on_time_count AS late_count
FROM (SELECT *, ts_ms // 60000 * 60000 AS minute_ms FROM clicks) GROUP BY 1, 2"""

STREAM_AD_CLICK_SESSIONS = f"""
WITH {CLICKS},
paused AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS pause
    FROM clicks WHERE abs(ts_ms - received_ms) <= 600000
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY ts_ms) AS session_no FROM paused
)
SELECT user_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS click_count,
       count(DISTINCT ads_id) AS ad_count
FROM numbered GROUP BY user_id, session_no"""
