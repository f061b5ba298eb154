"""Search keyword rankings and click-through metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    trim,
    when,
)

from cartlens.functions.text import keyword
from cartlens.operators.ranking import RANK_COLUMN, most_frequent, top_per_group
from cartlens.sources.actions import (
    deduplicate_actions,
    is_order,
    is_product_click,
    group_ordered_sessions,
    read_actions,
    with_valid_time,
)


def get_top_keywords(actions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most searched keywords per day, ignoring case and leading or trailing spaces."""
    searches = with_valid_time(actions.where(trim("search_keyword") != ""))
    counts = (
        deduplicate_actions(
            searches, "day", "user_id", keyword("search_keyword").alias("keyword")
        )
        .groupBy("day", "keyword")
        .agg(
            count("*").alias("search_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    top_keywords = top_per_group(
        counts, ["day"], [desc("search_count"), "keyword"], top_n
    )
    return top_keywords.select(
        "day", RANK_COLUMN, "keyword", "search_count", "user_count"
    )


def compute_click_through(actions: DataFrame) -> DataFrame:
    """For each keyword, count searches followed by a click or an order before the session's next search."""
    is_search = col("typed").isNotNull()
    is_click_event = ~is_search & is_product_click()
    is_order_event = ~is_search & col("orders")

    def build_pending_flag(is_conversion: Column) -> Column:
        return when(is_search, True).when(is_conversion, False)

    conditions = {
        "search_count": is_search,
        "clicked_searches": is_click_event & col("unclicked"),
        "ordered_searches": is_order_event & col("unordered"),
    }
    return (
        group_ordered_sessions(
            actions,
            keyword("search_keyword").alias("typed"),
            "click_product_id",
            is_order().alias("orders"),
        )
        .with_last_before(
            owner=col("typed"),
            unclicked=build_pending_flag(is_click_event),
            unordered=build_pending_flag(is_order_event),
        )
        .rows()
        .withColumns(
            {
                "keyword": coalesce("typed", "owner"),
                "product_id": when(is_click_event, col("click_product_id")),
            }
        )
        .where(col("keyword").isNotNull())
        .groupBy("keyword", "product_id")
        .agg(
            count("*").alias("clicks"),
            *(count_if(cond).alias(name) for name, cond in conditions.items()),
        )
        .groupBy("keyword")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            most_frequent("product_id", col("clicks")).alias("top_product_id"),
        )
    )


def search_keyword_top10(spark: SparkSession, source: str) -> DataFrame:
    """Each day's ten most searched keywords."""
    return get_top_keywords(read_actions(spark, source))


def search_click_through(spark: SparkSession, source: str) -> DataFrame:
    """For each keyword, count the searches that lead to a product click and those that lead to an order."""
    return compute_click_through(read_actions(spark, source))
