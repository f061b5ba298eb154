"""DuckDB SQL equivalents of the ``users`` jobs."""

from cartlens.sources.logs_sql import TIMED_ACTIONS

USER_ACTIVITY_PROFILE = f"""
WITH {TIMED_ACTIONS},
categories AS (
    SELECT user_id, click_category_id AS top_category_id FROM timed WHERE click_category_id <> -1 GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1
),
areas AS (
    SELECT user_id, area AS main_area FROM timed JOIN city_info USING (city_id) WHERE area IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, area) = 1
)
SELECT user_id, count(DISTINCT session_id) AS session_count, count(DISTINCT day) AS active_days,
       count(*) FILTER (click_category_id <> -1) AS click_count, count(order_product_ids) AS order_count,
       count(pay_product_ids) AS pay_count, max(action_time) FILTER (order_product_ids IS NOT NULL) AS last_order_time,
       top_category_id, main_area
FROM user_info LEFT JOIN timed USING (user_id) LEFT JOIN categories USING (user_id) LEFT JOIN areas USING (user_id)
GROUP BY ALL"""

USER_RETENTION_COHORTS = f"""
WITH {TIMED_ACTIONS},
cohorts AS (
    SELECT user_id, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size FROM timed GROUP BY 1
)
SELECT cohort_day, (day::DATE - cohort_day::DATE)::INT AS days_since, count(DISTINCT user_id) AS active_users,
       cohort_size, active_users / cohort_size AS retention
FROM timed JOIN cohorts USING (user_id) GROUP BY 1, 2, 4"""

ACTIVE_USERS_ROLLING = f"""
WITH {TIMED_ACTIONS},
active AS (SELECT DISTINCT area, day, user_id FROM timed LEFT JOIN city_info USING (city_id)),
days AS (SELECT area, day, count(*) AS day_users FROM active GROUP BY ALL)
SELECT days.*, count(DISTINCT user_id) AS week_users, day_users / week_users AS stickiness
FROM days
JOIN active ON active.area IS NOT DISTINCT FROM days.area AND days.day::DATE - active.day::DATE BETWEEN 0 AND 6
GROUP BY 1, 2, 3"""
