"""DuckDB SQL equivalents of the final ``consumers`` results."""

from cartlens.streaming.dashboard_sql import REALTIME_ADS_RUN

ADS_TOPIC_CONSUME = f"""
WITH arrivals AS (SELECT *, epoch_us(received_at) // 1000 AS arrival_ms FROM ads_log),
later AS (
    FROM arrivals
    WHERE arrival_ms >= (SELECT min(arrival_ms) + (max(arrival_ms) - min(arrival_ms) + 1) // 3 FROM arrivals)
)
SELECT 'early' AS consumer_group, * FROM ({REALTIME_ADS_RUN})
UNION ALL SELECT 'late', * FROM (WITH ads_log AS (FROM later) FROM ({REALTIME_ADS_RUN}))"""
