"""Analyst reports written in plain SQL using the library's ``share_summary`` function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.shares import register_share_summary
from cartlens.sources.tables import read_table

# Only each subject's top labels are collected, so the array stays small regardless of label cardinality.
_SUMMARY_SQL_TEMPLATE = """
WITH counts AS (SELECT subject, label, count(*) AS weight FROM ({labelled}) GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subject ORDER BY weight DESC, label) AS place
    FROM counts WHERE label IS NOT NULL
),
parts AS (
    SELECT subject, label, weight, NULL AS leader FROM counts
    UNION ALL SELECT subject, NULL, 0, struct(label, weight) FROM ranked WHERE place <= 2
)
SELECT '{report}' AS report, subject, action_count, share_summary(leaders, labelled) AS remark
FROM (
    SELECT subject, sum(weight) AS action_count, collect_list(leader) AS leaders,
           sum(weight) FILTER (WHERE label IS NOT NULL) AS labelled
    FROM parts GROUP BY subject
)"""

_LABEL_QUERIES = {
    "product_occupations": """
        SELECT string(click_product_id) AS subject, professional AS label
        FROM {user_visit_action} LEFT JOIN {user_info} USING (user_id) WHERE click_product_id > -1""",
    "area_keywords": """
        SELECT area AS subject, search_keyword AS label
        FROM {user_visit_action} LEFT JOIN {city_info} USING (city_id) WHERE search_keyword IS NOT NULL""",
}


def sql_share_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each product's clicks by user occupation and each area's searches by keyword, using SQL."""
    register_share_summary(spark)
    tables = {
        name: read_table(spark, source, name)
        for name in ("user_visit_action", "user_info", "city_info")
    }
    statements = (
        _SUMMARY_SQL_TEMPLATE.format(report=report, labelled=query)
        for report, query in _LABEL_QUERIES.items()
    )
    occupations, keywords = (spark.sql(statement, **tables) for statement in statements)
    return occupations.unionByName(keywords)
