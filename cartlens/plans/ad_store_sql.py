"""DuckDB reference queries for ``ad_store``."""

from cartlens.plans.ad_totals_sql import LAST_HOUR_ADS_CLICK_JSON
from cartlens.sources.logs_sql import CLICKS

ADS_STORE_UPSERT = f"""
WITH {CLICKS},
recounted AS (
    SELECT 'day:area:city:ads' AS store_key, concat_ws(':', day, area, city, ads_id) AS store_field,
           count(*)::VARCHAR AS total
    FROM clicks GROUP BY 2
)
SELECT store_key, store_field, coalesce(total, old.store_value) AS store_value, old.store_value AS old_value
FROM recounted FULL JOIN ads_result_store old USING (store_key, store_field)"""

LAST_HOUR_ADS_REPLACE = f"""
SELECT * FROM ads_result_store WHERE store_key <> 'last:hour:clcik'
UNION ALL SELECT 'last:hour:clcik', * FROM ({LAST_HOUR_ADS_CLICK_JSON})"""

ADS_STORE_DECODE = """
WITH lists AS (
    SELECT *, store_key = 'last:hour:clcik' AS by_minute, try_cast(store_value AS JSON) -> '$[*]' AS elements
    FROM ads_result_store WHERE by_minute OR starts_with(store_key, 'area:ads:top3:')
),
elements AS (
    SELECT *, json_keys(element)[1] AS name, (element -> '$.*')[1]::VARCHAR AS number
    FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1)::INT AS entry_no FROM lists)
)
SELECT store_key, store_field, 1 AS entry_no, parts[1] AS day, parts[2] AS area,
       array_to_string(parts[3:-2], ':') AS city, parts[-1] AS ads_id, NULL AS hour_minute,
       try_cast(store_value AS BIGINT) AS click_count
FROM (SELECT *, string_split(store_field, ':') AS parts FROM ads_result_store)
WHERE store_key = 'day:area:city:ads' AND len(parts) >= 4 AND regexp_full_match(store_value, '[0-9]{1,18}')
UNION ALL
SELECT store_key, store_field, entry_no, if(by_minute, NULL, store_key[15:]), if(by_minute, NULL, store_field), NULL,
       if(by_minute, store_field, name), if(by_minute, name, NULL), try_cast(number AS BIGINT)
FROM elements
QUALIFY bool_and(coalesce(len(json_keys(element)) = 1 AND regexp_full_match(number, '[0-9]{1,18}'), false))
        OVER (PARTITION BY store_key, store_field)"""
