"""DuckDB reference query for the final results of ``publishing``."""

from cartlens.plans.ad_totals_sql import FINAL_REFRESH
from cartlens.streaming.blacklist_sql import PASSED_CLICKS

REALTIME_DASHBOARD_PUBLISH = f"""
WITH {PASSED_CLICKS}
SELECT 'city_totals' AS report, day, area, city, ads_id, NULL::VARCHAR AS hour_minute, NULL::INT AS place,
       count(*) AS click_count
FROM passed GROUP BY day, area, city, ads_id
UNION ALL
SELECT 'area_top3', day, area, NULL, ads_id, NULL,
       row_number() OVER (PARTITION BY day, area ORDER BY count(*) DESC, ads_id)::INT AS place, count(*)
FROM passed GROUP BY day, area, ads_id QUALIFY place <= 3
UNION ALL
SELECT 'last_hour', NULL, NULL, NULL, ads_id, hour_minute, NULL, count(*)
FROM passed WHERE received_ms >= {FINAL_REFRESH} - 3600000 GROUP BY ads_id, hour_minute"""
