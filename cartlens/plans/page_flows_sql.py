"""DuckDB SQL equivalents of the ``page_flows`` jobs."""

from cartlens.plans.requests_sql import TASK_ACTIONS
from cartlens.sources.logs_sql import split_ids_sql


def next_page(*partition_keys: str) -> str:
    """Build the SQL expression for the next action's page, sorting each session by ``action_time`` as a string."""
    return f"""CASE WHEN session_id IS NOT NULL AND action_time IS NOT NULL THEN lead(page_id) OVER (
               PARTITION BY {", ".join([*partition_keys, "session_id"])}, action_time IS NULL ORDER BY action_time, event_id
           ) END AS next_page"""


PAGE_COUNTS = "SELECT page_id, count(*) AS action_count FROM user_visit_action WHERE page_id BETWEEN 1 AND 7 GROUP BY 1"

PAGE_FLOW_COUNTS = f"""
WITH moves AS (SELECT page_id, count(*) OVER (PARTITION BY page_id) AS page_count, {next_page()} FROM user_visit_action)
SELECT page_id AS from_page, next_page AS to_page, count(*) AS flow_count, page_count, count(*) / page_count AS rate
FROM moves WHERE next_page IS NOT NULL GROUP BY page_id, next_page, page_count"""

PAGE_CONVERSION_BY_TASK = f"""
WITH {TASK_ACTIONS},
flows AS (
    SELECT DISTINCT task_id, unnest(path[:-2]) AS from_page, unnest(path[2:]) AS to_page
    FROM (SELECT task_id, {split_ids_sql("target_page_flow")} AS path FROM tasks) WHERE len(path) > 1
),
moves AS (
    SELECT task_id, page_id::VARCHAR AS from_page, {next_page("task_id")}
    FROM task_actions WHERE list_contains({split_ids_sql("target_page_flow")}, page_id::VARCHAR)
)
SELECT task_id, from_page || '->' || to_page AS flow, count(*) FILTER (next_page::VARCHAR = to_page) AS numerator,
       count(*) AS denominator, numerator / denominator AS rate
FROM moves JOIN flows USING (task_id, from_page) GROUP BY 1, 2 HAVING numerator > 0"""

PAGE_CONVERSION_BY_DAY_AREA = f"""
WITH moves AS (SELECT *, {next_page()} FROM user_visit_action WHERE page_id BETWEEN 1 AND 7)
SELECT action_date, area, page_id || '->' || (page_id + 1) AS flow,
       count(*) FILTER (next_page = page_id + 1) AS numerator, count(*) AS denominator, numerator / denominator AS rate
FROM moves LEFT JOIN city_info USING (city_id) WHERE page_id < 7 GROUP BY 1, 2, 3"""
