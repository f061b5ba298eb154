"""DuckDB SQL equivalents of the ``reports`` jobs for the standard request."""

from cartlens.plans.areas_sql import AREA_PRODUCT_REMARK
from cartlens.plans.categories_sql import (
    CATEGORY_RANK_ORDER,
    KIND_COUNTS,
    build_mentions_cte,
)
from cartlens.plans.page_flows_sql import next_page
from cartlens.plans.requests import STANDARD_REQUEST
from cartlens.plans.requests_sql import SELECTED_ACTIONS
from cartlens.sources.logs_sql import percent_sql

_TASK_ID = f"'{STANDARD_REQUEST.task_id}' AS task_id"

CATEGORY_TOP10 = f"""
WITH {SELECTED_ACTIONS}, {build_mentions_cte("chosen")}
SELECT {_TASK_ID}, row_number() OVER (ORDER BY {CATEGORY_RANK_ORDER})::INT AS place, *
FROM (SELECT category_id, {KIND_COUNTS} FROM mentions GROUP BY ALL)
QUALIFY place <= 10"""

CATEGORY_SESSION_TOP10 = f"""
WITH {SELECTED_ACTIONS}, {build_mentions_cte("chosen", once=True)}
SELECT {_TASK_ID}, category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id)::INT AS place,
       session_id, count(*) AS click_count
FROM mentions
WHERE session_id IS NOT NULL AND category_id IN (SELECT category_id FROM ({CATEGORY_TOP10}))
GROUP BY category_id, session_id
QUALIFY place <= 10"""

PAGE_CONVERSION_RATE = f"""
WITH {SELECTED_ACTIONS},
moves AS (SELECT page_id, {next_page()} FROM chosen WHERE page_id BETWEEN 1 AND 7),
flows AS (
    SELECT page_id || '->' || (page_id + 1) AS flow, count(*) FILTER (next_page = page_id + 1) AS numerator,
           count(*) AS denominator
    FROM moves GROUP BY page_id
)
SELECT {_TASK_ID}, *, numerator / denominator AS rate, {percent_sql("numerator", "denominator")} AS rate_text
FROM flows WHERE numerator > 0"""

AREA_PRODUCT_TOP3 = f"""
SELECT area, place, product_name, click_count, remark FROM ({AREA_PRODUCT_REMARK}) WHERE place <= 3"""

OFFLINE_REPORT_RUN = f"""
SELECT 'category_top10' AS report, category_id AS subject, NULL::VARCHAR AS item, click_count AS amount,
       order_count || ',' || pay_count AS detail
FROM ({CATEGORY_TOP10})
UNION ALL SELECT 'category_session_top10', category_id, session_id, click_count, NULL FROM ({CATEGORY_SESSION_TOP10})
UNION ALL SELECT 'page_conversion_rate', flow, NULL, numerator, rate_text FROM ({PAGE_CONVERSION_RATE})
UNION ALL SELECT 'area_product_top3', area, product_name, click_count, remark FROM ({AREA_PRODUCT_TOP3})"""
