"""DuckDB reference queries for ``ad_fraud``."""

from cartlens.sources.logs_sql import CLICKS

ADS_CLICK_BURSTS = f"""
WITH {CLICKS},
bursts AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id, ads_id ORDER BY ts_ms RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING
    ) AS burst
    FROM clicks
)
SELECT user_id, ads_id, max(burst) AS peak_count, first(ts_ms ORDER BY burst DESC, ts_ms) AS peak_start_ms,
       count(*) AS click_count
FROM bursts GROUP BY ALL HAVING peak_count >= 20"""

CLICK_FRAUD_RINGS = f"""
WITH RECURSIVE {CLICKS},
slots AS (SELECT DISTINCT user_id, ads_id, area, city, ts_ms // 1000 AS second FROM clicks),
links AS MATERIALIZED (
    SELECT a.user_id, b.user_id AS partner
    FROM slots a JOIN slots b USING (ads_id, area, city, second)
    WHERE a.user_id <> b.user_id GROUP BY ALL HAVING count(*) >= 3
),
reach AS (
    SELECT user_id, user_id AS member FROM links
    UNION SELECT reach.user_id, partner FROM reach JOIN links ON links.user_id = member
)
SELECT user_id, min(member) AS ring_id, count(*) AS ring_size,
       (SELECT count(*) FROM links WHERE links.user_id = reach.user_id) AS link_count
FROM reach GROUP BY user_id"""
