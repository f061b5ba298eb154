"""Order-to-payment matching and market basket analysis."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode, size

from cartlens.functions.text import id_set
from cartlens.operators.asof import asof_join
from cartlens.operators.itemsets import frequent_sets
from cartlens.operators.overlap import find_pairs_by_min_overlap
from cartlens.sources.actions import (
    DAY_SECONDS,
    deduplicate_actions,
    read_actions,
    with_valid_time,
)
from cartlens.workspace import checkpoint


def build_baskets(actions: DataFrame, list_column: str) -> DataFrame:
    """Build one basket per deduplicated action that has ids in ``list_column``, with the distinct ids as ``items``."""
    basket_actions = deduplicate_actions(
        actions.where(col(list_column).rlike("[^,]")), list_column
    )
    return basket_actions.select("event_id", id_set(list_column).alias("items"))


def match_payments(
    actions: DataFrame, tolerance_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Match each ordered product to the user's earliest payment for it within ``tolerance_seconds`` after the order.

    The payment may come from any session, but must be a different action from the order.
    """

    def explode_products(list_column: str) -> DataFrame:
        return with_valid_time(actions.where(col(list_column).isNotNull())).select(
            "user_id",
            explode(id_set(list_column)).alias("product_id"),
            col("second").alias("time"),
            col("event_id").alias("id"),
        )

    orders = explode_products("order_product_ids")
    payments = explode_products("pay_product_ids")
    matched = asof_join(
        orders,
        payments,
        ["user_id", "product_id"],
        tolerance_seconds,
        forward=True,
        skip_same_id=True,
    )
    return matched.selectExpr(
        "id AS order_event_id",
        "product_id",
        "user_id",
        "match.id AS pay_event_id",
        "match.time - time AS wait_seconds",
    )


def find_frequent_product_pairs(actions: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift."""
    orders = checkpoint(build_baskets(actions, "order_product_ids"))
    pairs = find_pairs_by_min_overlap(
        orders.select(explode("items").alias("item"), col("event_id").alias("group")),
        min_orders,
    )
    return pairs.selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS pair_count",
        "size_a AS count_a",
        "size_b AS count_b",
        "shared / size_a AS confidence",
    ).withColumn("lift", col("confidence") * orders.count() / col("count_b"))


def find_frequent_category_sets(
    actions: DataFrame,
    max_size: int = 4,
    min_orders: int = 5,
    min_support: Fraction = Fraction(2, 1_000),
) -> DataFrame:
    """Find itemsets of up to ``max_size`` categories that meet both ``min_orders`` and ``min_support``."""
    return frequent_sets(
        build_baskets(actions, "order_category_ids"), max_size, min_orders, min_support
    ).select(
        array_join("items", ",").alias("categories"),
        size("items").alias("set_size"),
        col("basket_count").alias("order_count"),
        "support",
    )


def order_payment_match(spark: SparkSession, source: str) -> DataFrame:
    """Match each ordered product to its payment within a day, to measure payment delays and abandonment."""
    return match_payments(read_actions(spark, source))


def product_pairs_ordered(spark: SparkSession, source: str) -> DataFrame:
    """Find product pairs that are frequently ordered together."""
    return find_frequent_product_pairs(read_actions(spark, source))


def frequent_category_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find sets of categories that are frequently ordered together."""
    return find_frequent_category_sets(read_actions(spark, source))
