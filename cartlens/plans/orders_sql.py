"""DuckDB SQL equivalents of the ``orders`` jobs."""

from cartlens.sources.logs_sql import TIMED_ACTIONS, split_ids_sql


def _build_items_sql(column: str, actions_table: str = "user_visit_action") -> str:
    return f"(SELECT DISTINCT *, unnest({split_ids_sql(column)}) AS item FROM {actions_table})"


ORDER_PAYMENT_MATCH = f"""
WITH {TIMED_ACTIONS}
SELECT o.event_id AS order_event_id, o.item AS product_id, o.user_id, p.event_id AS pay_event_id,
       p.second - o.second AS wait_seconds
FROM {_build_items_sql("order_product_ids", "timed")} o
LEFT JOIN {_build_items_sql("pay_product_ids", "timed")} p
  ON p.user_id = o.user_id AND p.item = o.item AND p.event_id <> o.event_id AND p.second - o.second BETWEEN 0 AND 86400
QUALIFY row_number() OVER (PARTITION BY o.event_id, o.item ORDER BY p.second, p.event_id) = 1"""

PRODUCT_PAIRS_ORDERED = f"""
WITH items AS (SELECT event_id, item, count(*) OVER (PARTITION BY item) AS orders FROM {_build_items_sql("order_product_ids")})
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_count, a.orders AS count_a, b.orders AS count_b,
       count(*) / a.orders AS confidence,
       count(*) * (SELECT count(DISTINCT event_id) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.event_id = b.event_id AND a.item < b.item
GROUP BY a.item, b.item, a.orders, b.orders HAVING count(*) >= 3"""

FREQUENT_CATEGORY_SETS = f"""
WITH RECURSIVE items AS MATERIALIZED (SELECT event_id, item FROM {_build_items_sql("order_category_ids")}),
total AS (SELECT count(DISTINCT event_id) AS orders FROM items),
held AS (
    SELECT DISTINCT event_id, NULL::VARCHAR AS categories, 0 AS set_size, '' AS last FROM items
    UNION ALL
    SELECT event_id, concat_ws(',', categories, item) AS larger, set_size + 1, item
    FROM held JOIN items USING (event_id)
    WHERE item > last AND set_size < 4
    QUALIFY count(*) OVER (PARTITION BY larger) * 500 >= greatest((FROM total), 2500)
)
SELECT categories, set_size, count(*) AS order_count, count(*) / (FROM total) AS support
FROM held WHERE set_size > 0 GROUP BY 1, 2"""
