"""DuckDB reference queries for ``blacklist``."""

from cartlens.sources.logs_sql import CLICKS, NON_BLACKLISTED_CLICKS

DAY_USER_ADS_COUNT = f"WITH {CLICKS} SELECT day, user_id, ads_id, count(*) AS click_count FROM clicks GROUP BY ALL"

BLACKLIST_FILTER = f"WITH {NON_BLACKLISTED_CLICKS} SELECT record_id, ts_ms, area, city, user_id, ads_id FROM unlisted"

BLACKLIST_USERS = f"""
SELECT user_id, count(*) AS offence_count, min(day) AS first_day, max(click_count) AS worst_count,
       first(day ORDER BY click_count DESC, day) AS worst_day,
       first(ads_id ORDER BY click_count DESC, day, ads_id) AS worst_ads_id
FROM ({DAY_USER_ADS_COUNT}) WHERE click_count > 100 GROUP BY user_id"""

BLACKLIST_REPLAY = f"""
WITH {CLICKS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY day, user_id, ads_id ORDER BY received_at) AS number FROM clicks
),
judged AS (
    SELECT *, received_ms // 2000 > min(received_ms // 2000) FILTER (number > 100)
                                    OVER (PARTITION BY user_id) AS blocked
    FROM numbered
)
SELECT day, ads_id, count(*) FILTER (blocked IS NOT true) AS passed_count, count(*) FILTER (blocked) AS blocked_count,
       count(DISTINCT user_id) FILTER (blocked) AS blocked_users
FROM judged GROUP BY ALL"""

BLACKLIST_THRESHOLD_SWEEP = f"""
WITH clickers AS (
    SELECT user_id, max(click_count) AS peak, sum(click_count) AS clicks,
           user_id IN (SELECT user_id::VARCHAR FROM user_visit_action WHERE pay_product_ids IS NOT NULL) AS pays
    FROM ({DAY_USER_ADS_COUNT}) GROUP BY user_id
)
SELECT click_limit, count(user_id) AS user_count, coalesce(sum(clicks), 0)::BIGINT AS click_count,
       count(*) FILTER (pays) AS paying_users
FROM unnest([3, 10, 30, 100, 1000, 100000]) limits(click_limit) LEFT JOIN clickers ON peak > click_limit
GROUP BY click_limit"""
