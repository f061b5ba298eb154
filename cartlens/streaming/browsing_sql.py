"""DuckDB SQL equivalents of the final ``browsing`` results."""

from cartlens.plans.categories_sql import (
    CATEGORY_RANK_ORDER,
    KIND_COUNTS,
    build_mentions_cte,
)
from cartlens.sources.logs_sql import SESSION_STEPS

STREAM_CATEGORY_TOP10 = f"""
WITH {build_mentions_cte("(SELECT DISTINCT * FROM user_visit_action)")}
SELECT action_date, row_number() OVER (PARTITION BY action_date ORDER BY {CATEGORY_RANK_ORDER})::INT AS place,
       * EXCLUDE (action_date)
FROM (SELECT action_date, category_id, {KIND_COUNTS} FROM mentions GROUP BY ALL)
QUALIFY place <= 10"""

STREAM_PAGE_CONVERSION = f"""
WITH {SESSION_STEPS},
moves AS (
    SELECT event_id, page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY step) AS next_page
    FROM steps WHERE page_id BETWEEN 1 AND 7
)
SELECT page_id || '->' || (page_id + 1) AS flow, count(*) FILTER (next_page = page_id + 1) AS numerator,
       count(event_id) AS denominator, numerator / nullif(denominator, 0) AS rate
FROM range(1, 7) path(page_id) LEFT JOIN moves USING (page_id) GROUP BY page_id"""
