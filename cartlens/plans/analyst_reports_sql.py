"""DuckDB reference queries for ``analyst_reports``."""

from cartlens.sources.logs_sql import percent_sql

SQL_SHARE_SUMMARY = f"""
WITH labelled AS (
    SELECT 'product_occupations' AS report, click_product_id::VARCHAR AS subject, professional AS label
    FROM user_visit_action LEFT JOIN user_info USING (user_id) WHERE click_product_id > -1
    UNION ALL
    SELECT 'area_keywords', area, search_keyword
    FROM user_visit_action LEFT JOIN city_info USING (city_id) WHERE search_keyword IS NOT NULL
),
by_label AS (
    SELECT report, subject, label, count(*) AS actions, greatest(sum(count(label)) OVER own, 1) AS whole,
           row_number() OVER (own ORDER BY count(label) DESC, label) <= 2 AND label IS NOT NULL AS shown
    FROM labelled GROUP BY 1, 2, 3
    WINDOW own AS (PARTITION BY report, subject)
),
by_subject AS (
    SELECT report, subject, whole, sum(actions)::BIGINT AS action_count,
           coalesce(sum(actions) FILTER (shown), 0) AS shown_actions,
           string_agg(label || ':' || {percent_sql("actions", "whole")}, ', ' ORDER BY actions DESC, label)
               FILTER (shown) AS leaders
    FROM by_label GROUP BY 1, 2, 3
)
SELECT report, subject, action_count,
       concat_ws(', ', leaders, '其他:' || {percent_sql("whole - shown_actions", "whole")}) AS remark
FROM by_subject"""
