"""Recommend products a user has not clicked, based on category affinity.

A product's score is proportional to P(category | user) * P(product | category). Each user's category
distribution is smoothed towards the global distribution.

All users share the same product ranking within a category, and across the categories they never clicked. A user's
exact top N is therefore among the highest-ranked unseen products of a few shared popularity rankings, which avoids
scoring each user against the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from cartlens.functions.times import day_start_seconds
from cartlens.operators.joins import lookup_join, with_group_totals
from cartlens.operators.ranking import (
    RANK_COLUMN,
    most_frequent,
    top_per_group,
    with_position,
)
from cartlens.sources.actions import is_product_click, read_actions, with_valid_time
from cartlens.workspace import checkpoint, create_sized_session, stage, get_task_count

# Number of clicked products at which a user's category affinity has the same weight as the global prior.
_PRIOR_PRODUCTS = 10
_POSITIONS_PER_BLOCK = 1_000


def recommend(actions: DataFrame, before_day: str, top_n: int = 10) -> DataFrame:
    """Recommend up to ``top_n`` products per user, from those that only other users clicked before ``before_day``."""
    clicks = with_valid_time(actions.where(is_product_click())).where(
        col("second") < day_start_seconds(before_day)
    )
    interactions = checkpoint(
        clicks.groupBy("user_id", col("click_product_id").alias("product_id")).agg(
            F.max("click_category_id").alias("named")
        )
    )
    products = checkpoint(
        interactions.groupBy("product_id", "named")
        .count()
        .groupBy("product_id")
        .agg(
            most_frequent("named", col("count")).alias("category_id"),
            F.sum("count").alias("users"),
        )
    )
    affinities = checkpoint(
        lookup_join(interactions, products, ["product_id"])
        .groupingSets(
            [("user_id", "category_id"), ("user_id",)], "user_id", "category_id"
        )
        .agg(count("*").alias("seen"))
    )
    popularity = col("users") / products.agg(F.sum("users")).scalar()
    affinity_score = when(
        col("category_id").isNotNull(), col("seen") * col("users") / col("total")
    ).otherwise(0)
    scored = (
        lookup_join(
            _candidate_positions(affinities, top_n),
            _rank_products(products),
            ["category_id", "position"],
        )
        .select(
            "user_id",
            "product_id",
            (affinity_score + _PRIOR_PRODUCTS * popularity).alias("score"),
        )
        .join(interactions.hint("merge"), ["user_id", "product_id"], "left_anti")
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    top_products = top_per_group(
        scored, ["user_id"], [desc("score"), "product_id"], top_n
    )
    return top_products.select("user_id", RANK_COLUMN, "product_id", "score")


def _rank_products(products: DataFrame) -> DataFrame:
    """Compute each product's popularity ``position`` within its category and overall (null ``category_id``)."""
    exploded = products.withColumn(
        "category_id", explode(array("category_id", lit(None)))
    )
    exploded = with_group_totals(exploded, ["category_id"], total=F.sum("users"))
    return stage(
        with_position(exploded, ["category_id"], "users", "product_id"), "charts"
    )


def _candidate_positions(affinities: DataFrame, top_n: int) -> DataFrame:
    """Generate enough positions to cover ``top_n`` unseen products, in blocks to avoid skew from crawlers."""
    max_position = col("seen") + top_n
    block_end = least(col("block") + _POSITIONS_PER_BLOCK - 1, max_position)
    return (
        affinities.withColumn(
            "block", explode(sequence(lit(1), max_position, lit(_POSITIONS_PER_BLOCK)))
        )
        .repartition(
            get_task_count(affinities.sparkSession), "user_id", "category_id", "block"
        )
        .withColumn("position", explode(sequence("block", block_end)))
    )


def product_recommendations(
    spark: SparkSession, source: str, before_day: str = "2019-07-25"
) -> DataFrame:
    """Recommend ten unseen products per user, based on all clicks before ``before_day``."""
    spark = create_sized_session(read_actions(spark, source))
    return recommend(read_actions(spark, source), before_day)
