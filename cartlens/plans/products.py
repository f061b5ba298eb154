"""Product analytics: conversion rates, heavy hitters, co-view similarity and PageRank."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    posexplode,
    try_divide,
    when,
)

from cartlens.functions.text import id_set, plain_number
from cartlens.operators.graph import page_rank
from cartlens.operators.joins import lookup_join
from cartlens.operators.overlap import find_similar_pairs, encode_group_ids
from cartlens.sources.actions import (
    deduplicate_actions,
    is_order,
    is_payment,
    is_product_click,
    group_ordered_sessions,
    read_actions,
)
from cartlens.sources.tables import read_table
from cartlens.workspace import checkpoint, create_sized_session, stage, get_task_count


def compute_conversion_by_product(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute click, order and payment counts and conversion rates for every catalogue product."""
    count_columns = ["click_count", "order_count", "pay_count"]
    clicked_id = when(is_product_click(), col("click_product_id").cast("string")).alias(
        "clicked"
    )
    product_counts = (
        deduplicate_actions(
            actions.where(is_product_click() | is_order() | is_payment()),
            clicked_id,
            "order_product_ids",
            "pay_product_ids",
        )
        .select(
            posexplode(array("clicked", "order_product_ids", "pay_product_ids")).alias(
                "kind", "ids"
            )
        )
        .select("kind", explode(id_set("ids")).alias("id"))
        .groupBy(plain_number(col("id")).alias("product_id"))
        .agg(
            *(
                count_if(col("kind") == action_type).alias(name)
                for action_type, name in enumerate(count_columns)
            )
        )
    )
    return (
        products.select("product_id", "extend_info")
        .join(product_counts, "product_id", "left")
        .fillna(0, count_columns)
        .withColumn("order_rate", try_divide("order_count", "click_count"))
        .withColumn("pay_rate", try_divide("pay_count", "order_count"))
    )


def find_heavy_hitter_products(
    actions: DataFrame, min_share: Fraction = Fraction(2, 1_000)
) -> DataFrame:
    """Find the products with at least ``min_share`` of all clicks and return their exact counts.

    A frequent-items sketch yields at most ``2 / min_share`` candidates and a second scan counts only those,
    so the shuffle does not grow with the size of the catalogue.
    """
    clicks = actions.where(is_product_click()).select(_clicked_product())
    # One task merges all partition sketches, so coalesce to tie their number to cluster size, not input file count.
    frequent_items = clicks.coalesce(
        get_task_count(actions.sparkSession)
    ).stat.freqItems(["product_id"], float(min_share / 2))
    candidates = frequent_items.first()[0]
    return (
        clicks.groupBy(
            when(col("product_id").isin(candidates), col("product_id")).alias(
                "product_id"
            )
        )
        .agg(count("*").alias("click_estimate"))
        .withColumn("total_clicks", F.sum("click_estimate").over(Window.partitionBy()))
        .where(col("product_id").isNotNull())
        .where(
            col("click_estimate") * min_share.denominator
            >= col("total_clicks") * min_share.numerator
        )
    )


def find_similar_products(
    actions: DataFrame, min_similarity: float = 0.3, min_sessions: int = 10
) -> DataFrame:
    """Find product pairs whose session sets have a Jaccard similarity of at least ``min_similarity``.

    At such a low threshold, LSH would hash most products viewed by a crawler into the same buckets. An
    exact search that handles the largest sessions separately generates fewer candidates and has no false negatives.
    """
    clicks = actions.where(is_product_click() & col("session_id").isNotNull())
    encoded_clicks = encode_group_ids(
        clicks.selectExpr("click_product_id AS item", "session_id AS group")
    )
    views = stage(encoded_clicks.distinct(), "views")
    eligible_products = (
        views.groupBy("item").count().where(col("count") >= min_sessions)
    )
    return find_similar_pairs(
        lookup_join(views, eligible_products, ["item"], "left_semi"), min_similarity
    ).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "size_a AS sessions_a",
        "size_b AS sessions_b",
        "shared / (size_a + size_b - shared) AS similarity",
    )


def compute_product_pagerank(actions: DataFrame) -> DataFrame:
    """Compute the PageRank of every clicked product, using consecutive clicks within a session as edges."""
    product = col("product_id")
    transitions = checkpoint(
        group_ordered_sessions(actions.where(is_product_click()), _clicked_product())
        .with_neighbours(lambda window: {"previous": lag(product).over(window)})
        .rows()
        .groupBy(
            when(col("previous") != product, col("previous")).alias("source"),
            product.alias("target"),
        )
        .agg(count("*").alias("weight"))
    )
    is_edge = col("source").isNotNull()
    in_weight = F.sum(when(is_edge, col("weight")).otherwise(0)).alias("in_weight")
    nodes = transitions.groupBy(col("target").alias("node")).agg(in_weight)
    scores = page_rank(nodes, transitions.where(is_edge))
    return scores.join(nodes.hint("merge"), "node").withColumnRenamed(
        "node", "product_id"
    )


def _clicked_product() -> Column:
    return col("click_product_id").alias("product_id")


def product_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Compute click-to-order and order-to-payment rates for every product in the catalogue."""
    return compute_conversion_by_product(
        read_actions(spark, source), read_table(spark, source, "product_info")
    )


def approx_hot_products(spark: SparkSession, source: str) -> DataFrame:
    """Find the products that account for at least 0.2% of all product clicks."""
    return find_heavy_hitter_products(read_actions(spark, source))


def approx_similar_products(spark: SparkSession, source: str) -> DataFrame:
    """Find product pairs that are viewed in largely the same sessions."""
    spark = create_sized_session(read_actions(spark, source))
    return find_similar_products(read_actions(spark, source))


def product_browse_rank(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's PageRank in the product-to-product click graph."""
    return compute_product_pagerank(read_actions(spark, source))
