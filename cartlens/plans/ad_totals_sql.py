"""DuckDB reference queries for ``ad_totals``."""

from cartlens.sources.logs_sql import CLICKS, NON_BLACKLISTED_CLICKS, json_counts_sql

FINAL_REFRESH = (
    "(SELECT (max(epoch_us(received_at)) // 6000000 + 1) * 6000 FROM ads_log)"
)


def build_top_ads_sql(clicks_table: str) -> str:
    """Build a query for the top three ads per day and area in ``clicks_table``."""
    return f"""
SELECT day, area, row_number() OVER (PARTITION BY day, area ORDER BY count(*) DESC, ads_id)::INT AS place, ads_id,
       count(*) AS click_count, count(*) / sum(count(*)) OVER (PARTITION BY day, area) AS share
FROM {clicks_table} GROUP BY day, area, ads_id QUALIFY place <= 3"""


def build_top_ads_json_sql(clicks_table: str) -> str:
    """Build a query that aggregates the rows of ``build_top_ads_sql`` into JSON."""
    return f"""
SELECT day, area, {json_counts_sql("ads_id", "click_count", "place")} AS top_json
FROM ({build_top_ads_sql(clicks_table)}) GROUP BY ALL"""


DAY_AREA_CITY_ADS = f"""
WITH {NON_BLACKLISTED_CLICKS} SELECT day, area, city, ads_id, count(*) AS click_count FROM unlisted GROUP BY ALL"""

DAY_AREA_ADS_COUNT = f"""
WITH {NON_BLACKLISTED_CLICKS} SELECT day, area, ads_id, count(*) AS click_count FROM unlisted GROUP BY ALL"""

DAY_AREA_ADS_TOP3 = f"WITH {NON_BLACKLISTED_CLICKS} {build_top_ads_sql('unlisted')}"

DAY_AREA_ADS_TOP3_JSON = (
    f"WITH {NON_BLACKLISTED_CLICKS} {build_top_ads_json_sql('unlisted')}"
)

LAST_HOUR_ADS_CLICK = f"""
WITH {CLICKS}
SELECT ads_id, ts_ms // 60000 * 60000 AS minute_ms, hour_minute, count(*) AS click_count
FROM clicks WHERE {FINAL_REFRESH} - ts_ms BETWEEN 1 AND 3600000 GROUP BY ALL"""

LAST_HOUR_ADS_CLICK_JSON = f"""
SELECT ads_id, {json_counts_sql("hour_minute", "click_count", "minute_ms")} AS minutes_json
FROM ({LAST_HOUR_ADS_CLICK}) GROUP BY ads_id"""

ADS_CLICK_ROLLUP = f"""
WITH {NON_BLACKLISTED_CLICKS}
SELECT CASE grouping(ads_id, area, city) WHEN 0 THEN 'city' WHEN 1 THEN 'area' WHEN 3 THEN 'ad' ELSE 'day' END AS grain,
       day, area, city, ads_id, count(*) AS click_count, count(DISTINCT user_id) AS user_count
FROM unlisted GROUP BY day, ROLLUP (ads_id, area, city)"""

ADS_SLIDING_HOUR_PEAK = f"""
WITH {CLICKS},
hours AS (
    SELECT ads_id, (ts_ms // 6000 + 1) * 6000 AS end_ms,
           count(*) OVER (PARTITION BY ads_id ORDER BY ts_ms // 6000 RANGE 599 PRECEDING) AS hour_count
    FROM clicks
)
SELECT ads_id, max(hour_count) AS peak_count, first(end_ms ORDER BY hour_count DESC, end_ms) AS peak_end_ms,
       count(*) AS click_count
FROM hours GROUP BY ads_id"""

ADS_MINUTE_SPIKES = f"""
WITH {CLICKS}
SELECT ads_id, ts_ms // 60000 * 60000 AS minute_ms, count(*) AS click_count,
       coalesce(sum(count(*)) OVER hour_before, 0)::BIGINT AS previous_hour_count, count(DISTINCT user_id) AS user_count
FROM clicks GROUP BY 1, 2
WINDOW hour_before AS (PARTITION BY ads_id ORDER BY minute_ms RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING)
QUALIFY click_count >= 10 AND 12 * click_count > previous_hour_count"""
