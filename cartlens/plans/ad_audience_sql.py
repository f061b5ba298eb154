"""DuckDB reference queries for ``ad_audience``."""

from cartlens.sources.logs_sql import CLICKS, TIMED_ACTIONS, NON_BLACKLISTED_CLICKS

AD_ORDER_ATTRIBUTION = f"""
WITH {NON_BLACKLISTED_CLICKS}, {TIMED_ACTIONS}
SELECT event_id AS order_event_id, timed.user_id, record_id, ads_id, second * 1000 - ts_ms AS delay_ms
FROM (FROM timed WHERE order_product_ids IS NOT NULL) timed
LEFT JOIN unlisted ON unlisted.user_id = timed.user_id::VARCHAR AND second * 1000 - ts_ms BETWEEN 0 AND 86400000
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts_ms DESC, record_id DESC) = 1"""

ADS_AUDIENCE_PROFILE = f"""
WITH {CLICKS}
SELECT ads_id, u.user_id IS NOT NULL AS registered, CASE WHEN age BETWEEN 1 AND 119 THEN age // 10 * 10 END AS age_band,
       gender, count(*) AS click_count, count(DISTINCT clicks.user_id) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY ads_id) AS share
FROM clicks LEFT JOIN user_info u ON clicks.user_id = u.user_id::VARCHAR GROUP BY 1, 2, 3, 4"""

EXACT_AD_REACH = f"""
WITH {CLICKS}
SELECT ads_id, coalesce(day, 'all') AS day, count(*) AS click_count, count(DISTINCT user_id) AS reach
FROM clicks GROUP BY ads_id, ROLLUP (clicks.day)"""
