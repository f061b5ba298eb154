"""DuckDB SQL equivalents of the ``products`` jobs."""

from cartlens.sources.logs_sql import SESSION_STEPS, split_ids_sql

PRODUCT_CONVERSION = f"""
WITH once AS (SELECT DISTINCT * FROM user_visit_action),
ordered AS (SELECT unnest(list_distinct({split_ids_sql("order_product_ids")})) AS id FROM once),
paid AS (SELECT unnest(list_distinct({split_ids_sql("pay_product_ids")})) AS id FROM once),
counts AS (
    SELECT product_id, extend_info,
           (SELECT count(*) FROM once WHERE click_product_id = product_id AND click_product_id > -1) AS click_count,
           (SELECT count(*) FROM ordered WHERE id = product_id::VARCHAR) AS order_count,
           (SELECT count(*) FROM paid WHERE id = product_id::VARCHAR) AS pay_count
    FROM product_info
)
SELECT *, order_count / nullif(click_count, 0) AS order_rate, pay_count / nullif(order_count, 0) AS pay_rate
FROM counts"""

APPROX_HOT_PRODUCTS = """
SELECT click_product_id AS product_id, count(*) AS click_estimate, sum(count(*)) OVER ()::BIGINT AS total_clicks
FROM user_visit_action WHERE click_product_id > -1 GROUP BY 1 QUALIFY click_estimate * 500 >= total_clicks"""

APPROX_SIMILAR_PRODUCTS = """
WITH views AS (
    SELECT click_product_id AS product_id, session_id, count(*) OVER (PARTITION BY click_product_id) AS sessions
    FROM user_visit_action WHERE click_product_id > -1 AND session_id IS NOT NULL GROUP BY 1, 2 QUALIFY sessions >= 10
)
SELECT a.product_id AS product_a, b.product_id AS product_b, a.sessions AS sessions_a, b.sessions AS sessions_b,
       count(*) / (a.sessions + b.sessions - count(*)) AS similarity
FROM views a JOIN views b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY 1, 2, 3, 4 HAVING 13 * count(*) >= 3 * (a.sessions + b.sessions)"""

PRODUCT_LINKS = f"""
WITH {SESSION_STEPS}
SELECT nullif(previous, product_id) AS source, product_id AS target, count(*) AS weight
FROM (
    SELECT click_product_id AS product_id,
           lag(click_product_id) OVER (PARTITION BY session_id ORDER BY step) AS previous
    FROM steps WHERE click_product_id > -1
)
GROUP BY ALL"""
