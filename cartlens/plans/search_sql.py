"""DuckDB SQL equivalents of the ``search`` jobs."""

from cartlens.sources.logs_sql import SESSION_STEPS, TIMED_ACTIONS

_KEYWORD = "nullif(lower(trim(search_keyword, ' ')), '')"

SEARCH_KEYWORD_TOP10 = f"""
WITH {TIMED_ACTIONS},
counts AS (
    SELECT day, {_KEYWORD} AS keyword, count(*) AS search_count, count(DISTINCT user_id) AS user_count
    FROM timed WHERE keyword IS NOT NULL GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY search_count DESC, keyword)::INT AS place, * EXCLUDE (day)
FROM counts QUALIFY place <= 10"""

SEARCH_CLICK_THROUGH = f"""
WITH {SESSION_STEPS},
numbered AS (
    SELECT *, {_KEYWORD} AS keyword, count(keyword) OVER (PARTITION BY session_id ORDER BY step) AS search_no FROM steps
),
owned AS (
    SELECT search.keyword, search.event_id AS search_id, later.click_product_id, later.order_product_ids
    FROM numbered search
    LEFT JOIN (FROM numbered WHERE keyword IS NULL) later USING (session_id, search_no)
    WHERE search.keyword IS NOT NULL
),
favourites AS (
    SELECT keyword, click_product_id AS top_product_id FROM owned WHERE click_product_id > -1 GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, click_product_id) = 1
)
SELECT keyword, count(DISTINCT search_id) AS search_count,
       count(DISTINCT search_id) FILTER (click_product_id > -1) AS clicked_searches,
       count(DISTINCT search_id) FILTER (order_product_ids IS NOT NULL) AS ordered_searches, top_product_id
FROM owned LEFT JOIN favourites USING (keyword) GROUP BY ALL"""
