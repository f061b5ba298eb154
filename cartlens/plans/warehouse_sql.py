"""DuckDB SQL equivalents of the ``warehouse`` jobs."""

from cartlens.plans.categories_sql import KIND_COUNTS, build_mentions_cte
from cartlens.plans.warehouse import WAREHOUSE_TABLES
from cartlens.sources.logs_sql import TIMED_ACTIONS, split_ids_sql
from cartlens.sources.schemas import SCHEMAS

WAREHOUSE_LOAD = "\nUNION ALL".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
FROM {table}""" for table in WAREHOUSE_TABLES for column in SCHEMAS[table].names)

ACTIONS_VALIDATE = f"""
WITH {TIMED_ACTIONS},
checked AS (
    SELECT event_id, CASE
        WHEN session_id IS NULL THEN 'no_session'
        WHEN event_id NOT IN (SELECT event_id FROM timed) THEN 'bad_time'
        WHEN action_date IS DISTINCT FROM left(action_time, 10) THEN 'date_mismatch'
        WHEN (search_keyword IS NOT NULL)::INT + (click_category_id <> -1 OR click_product_id <> -1)::INT
           + (order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL)::INT
           + (pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL)::INT <> 1 THEN 'bad_kind'
        WHEN NOT regexp_full_match(
            concat_ws(',', '0', order_category_ids, order_product_ids, pay_category_ids, pay_product_ids),
            '[0-9]+(,[0-9]+)*'
        ) THEN 'bad_list'
        WHEN user_id NOT IN (SELECT user_id FROM user_info) THEN 'unknown_user'
        WHEN city_id NOT IN (SELECT city_id FROM city_info) THEN 'unknown_city'
        WHEN click_product_id <> -1 AND click_product_id NOT IN (SELECT product_id FROM product_info)
            THEN 'unknown_product'
    END AS reason
    FROM user_visit_action
)
SELECT event_id, reason, count(*) AS copies FROM checked WHERE reason IS NOT NULL GROUP BY ALL"""

ACTIONS_DAILY_PARTITIONS = f"""
WITH {TIMED_ACTIONS}
SELECT coalesce(day, 'unknown') AS day, count(DISTINCT event_id) AS row_count,
       count(DISTINCT a.session_id) AS session_count, min(event_id) AS min_event_id, max(event_id) AS max_event_id
FROM user_visit_action a LEFT JOIN timed USING (event_id) GROUP BY 1"""

CATEGORY_DAILY_MERGE = f"""
WITH {build_mentions_cte("user_visit_action")}
SELECT action_date, category_id, {KIND_COUNTS} FROM mentions GROUP BY ALL"""

PRODUCT_ACTION_FACTS = f"""
WITH {TIMED_ACTIONS},
actions AS (SELECT DISTINCT * FROM user_visit_action),
lists AS (
    SELECT *, 'click' AS kind, [click_product_id::VARCHAR] AS ids FROM actions WHERE click_product_id > -1
    UNION ALL SELECT *, 'order', {split_ids_sql("order_product_ids")} FROM actions
    UNION ALL SELECT *, 'pay', {split_ids_sql("pay_product_ids")} FROM actions
),
items AS (SELECT *, unnest(ids) AS id, generate_subscripts(ids, 1)::INT AS item_no FROM lists)
SELECT event_id, kind, item_no, coalesce(day, 'unknown') AS day, user_id, session_id, id AS product_id, product_name,
       extend_info, age, gender, professional, city_name, area
FROM items
LEFT JOIN (SELECT event_id, day FROM timed) USING (event_id)
LEFT JOIN product_info ON id = product_info.product_id::VARCHAR
LEFT JOIN user_info USING (user_id)
LEFT JOIN city_info USING (city_id)"""
