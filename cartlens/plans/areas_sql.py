"""DuckDB reference queries for ``areas``."""

from cartlens.sources.logs_sql import percent_sql

_ENRICHED_CLICKS = """
    user_visit_action JOIN city_info USING (city_id) JOIN product_info ON product_id = click_product_id
    WHERE click_product_id > -1"""

AREA_PRODUCT_CLICKS = f"SELECT area, product_name, count(*) AS click_count FROM {_ENRICHED_CLICKS} GROUP BY ALL"

AREA_PRODUCT_RANK = f"""
SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC)::INT AS place FROM ({AREA_PRODUCT_CLICKS})"""

AREA_PRODUCT_REMARK = f"""
WITH by_city AS (
    SELECT area, product_name, city_name, count(*) AS clicks, sum(count(city_name)) OVER product AS named,
           row_number() OVER (product ORDER BY count(city_name) DESC, city_name) <= 2 AND city_name IS NOT NULL AS shown
    FROM {_ENRICHED_CLICKS}
    GROUP BY 1, 2, 3
    WINDOW product AS (PARTITION BY area, product_name)
),
by_product AS (
    SELECT area, product_name, sum(clicks)::BIGINT AS click_count, greatest(max(named), 1) AS whole,
           coalesce(sum(clicks) FILTER (shown), 0) AS shown_clicks,
           string_agg(city_name || ':' || {percent_sql("clicks", "greatest(named, 1)")}, ', '
                      ORDER BY clicks DESC, city_name) FILTER (shown) AS leaders
    FROM by_city GROUP BY 1, 2
)
SELECT area, product_name, click_count, rank() OVER (PARTITION BY area ORDER BY click_count DESC)::INT AS place,
       concat_ws(', ', leaders, '其他:' || {percent_sql("whole - shown_clicks", "whole")}) AS remark
FROM by_product"""
