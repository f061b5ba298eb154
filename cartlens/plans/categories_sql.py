"""DuckDB SQL equivalents of the ``categories`` jobs."""

from cartlens.plans.requests_sql import TASK_ACTIONS
from cartlens.sources.logs_sql import TIMED_ACTIONS, split_ids_sql

KIND_COUNTS = """count(*) FILTER (kind = 'click') AS click_count, count(*) FILTER (kind = 'order') AS order_count,
           count(*) FILTER (kind = 'pay') AS pay_count"""

CATEGORY_RANK_ORDER = "click_count DESC, order_count DESC, pay_count DESC, category_id"


def build_mentions_cte(actions_table: str, once: bool = False) -> str:
    """Build the ``mentions`` CTE, which unnests each row of ``actions_table`` into one row per category id."""
    return f"""
mentions AS (
    SELECT *, unnest({"list_distinct(ids)" if once else "ids"}) AS category_id
    FROM (
        SELECT *, CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids IS NOT NULL THEN 'order'
                       WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind,
               CASE kind WHEN 'click' THEN [click_category_id::VARCHAR]
                         WHEN 'order' THEN {split_ids_sql("order_category_ids")}
                         WHEN 'pay' THEN {split_ids_sql("pay_category_ids")} END AS ids
        FROM {actions_table}
    )
)"""


CATEGORY_COUNTS = f"""
WITH {build_mentions_cte("user_visit_action")}
SELECT category_id, {KIND_COUNTS} FROM mentions GROUP BY ALL"""

CATEGORY_SESSION_COUNTS = f"""
WITH {build_mentions_cte("user_visit_action", once=True)}
SELECT category_id, session_id, count(*) AS action_count FROM mentions WHERE session_id IS NOT NULL GROUP BY ALL"""

TASK_CATEGORY_TOP10 = f"""
WITH {TASK_ACTIONS}, {build_mentions_cte("task_actions")}
SELECT task_id, row_number() OVER (PARTITION BY task_id ORDER BY {CATEGORY_RANK_ORDER})::INT AS place, * EXCLUDE (task_id)
FROM (SELECT task_id, category_id, {KIND_COUNTS} FROM mentions GROUP BY ALL)
QUALIFY place <= 10"""

SEGMENT_CATEGORY_TOP3 = """
WITH counts AS (
    SELECT CASE WHEN age BETWEEN 1 AND 119 THEN age // 10 * 10 END AS age_band, gender, professional,
           click_category_id AS category_id, count(*) AS click_count
    FROM user_visit_action JOIN user_info USING (user_id)
    WHERE click_category_id <> -1
    GROUP BY ALL
)
SELECT age_band, gender, professional, row_number() OVER (segment ORDER BY click_count DESC, category_id)::INT AS place,
       category_id, click_count, click_count / sum(click_count) OVER segment AS share,
       share / (sum(click_count) OVER (PARTITION BY category_id) / sum(click_count) OVER ()) AS lift
FROM counts
WINDOW segment AS (PARTITION BY age_band, gender, professional)
QUALIFY place <= 3"""

CATEGORY_RANK_MOVEMENT = f"""
WITH {TIMED_ACTIONS},
ranked AS (
    SELECT day, click_category_id AS category_id, count(*) AS click_count,
           rank() OVER (PARTITION BY day ORDER BY count(*) DESC)::INT AS place
    FROM timed WHERE click_category_id <> -1 GROUP BY 1, 2
)
SELECT today.*, coalesce(before.click_count, 0) AS previous_count, before.place AS previous_place,
       before.place - today.place AS places_gained
FROM ranked today
LEFT JOIN ranked before ON before.category_id = today.category_id AND before.day::DATE = today.day::DATE - 1"""

EXACT_CATEGORY_VISITORS_WEEK = f"""
WITH {TIMED_ACTIONS},
days AS (SELECT DISTINCT click_category_id AS category_id, day FROM timed WHERE click_category_id <> -1)
SELECT category_id, days.day, count(*) AS week_clicks, count(DISTINCT user_id) AS week_users,
       count(DISTINCT session_id) AS week_sessions
FROM days JOIN timed ON click_category_id = category_id AND days.day::DATE - timed.day::DATE BETWEEN 0 AND 6
GROUP BY ALL"""
