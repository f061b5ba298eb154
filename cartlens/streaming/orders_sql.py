"""DuckDB reference queries for the final results of ``orders``."""

from cartlens.sources.logs_sql import CLICKS, TIMED_ACTIONS

STREAM_AD_CONVERSIONS = f"""
WITH {CLICKS}, {TIMED_ACTIONS}
SELECT record_id, ads_id, clicks.user_id, event_id AS order_event_id, second * 1000 - ts_ms AS delay_ms
FROM clicks JOIN timed ON clicks.user_id = timed.user_id::VARCHAR
WHERE order_product_ids IS NOT NULL AND delay_ms BETWEEN 0 AND 3600000
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY second, event_id) = 1"""

STREAM_UNPAID_ORDERS = f"""
WITH {TIMED_ACTIONS}
SELECT event_id, user_id, action_time, order_product_ids
FROM timed o
WHERE order_product_ids <> '' AND second < (SELECT max(second) FROM timed) - 1800 AND NOT EXISTS (
    FROM timed p
    WHERE p.user_id = o.user_id AND p.pay_product_ids = o.order_product_ids AND p.event_id <> o.event_id
      AND p.second - o.second BETWEEN 0 AND 1800
)"""
