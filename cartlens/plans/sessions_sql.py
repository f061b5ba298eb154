"""DuckDB SQL equivalents of the ``sessions`` jobs."""

from cartlens.sources.logs_sql import SESSION_STEPS, TIMED_ACTIONS

SESSION_SUMMARY = f"""
WITH {SESSION_STEPS}
SELECT session_id, arg_min(user_id, step) AS user_id, min(action_time) AS start_time, max(action_time) AS end_time,
       max(second) - min(second) AS seconds, arg_min(page_id, step) AS entry_page, arg_max(page_id, step) AS exit_page,
       count(*) AS action_count, count(search_keyword) AS search_count,
       count(*) FILTER (click_product_id > -1) AS click_count, count(order_product_ids) AS order_count,
       count(pay_product_ids) AS pay_count
FROM steps GROUP BY session_id"""

SESSION_LENGTH_DISTRIBUTION = f"""
WITH sessions AS ({SESSION_SUMMARY})
SELECT measure, CASE WHEN value = 0 THEN 0 ELSE pow(2, floor(log2(value)))::BIGINT END AS bucket_from,
       count(*) AS session_count, count(*) / (SELECT count(*) FROM sessions) AS share,
       count(*) FILTER (order_count > 0) AS ordering_sessions
FROM (SELECT *, unnest(['seconds', 'actions']) AS measure, unnest([seconds, action_count]) AS value FROM sessions)
GROUP BY 1, 2"""

USER_VISITS_BY_GAP = f"""
WITH {TIMED_ACTIONS},
paused AS (SELECT *, second - lag(second) OVER (PARTITION BY user_id ORDER BY second) AS pause FROM timed),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY second) AS visit_no FROM paused
)
SELECT user_id, visit_no, min(action_time) AS start_time, max(action_time) AS end_time, count(*) AS action_count,
       count(DISTINCT session_id) AS session_count
FROM numbered GROUP BY ALL"""
