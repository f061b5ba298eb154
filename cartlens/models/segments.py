"""Segment users by their category click distribution with k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartlens.operators.joins import lookup_join, with_group_totals
from cartlens.operators.kmeans import sparse_k_means
from cartlens.sources.actions import (
    deduplicate_actions,
    is_category_click,
    read_actions,
)
from cartlens.workspace import stage


def category_shares(actions: DataFrame, min_clicks: int) -> DataFrame:
    """Compute each category's ``share`` of a user's ``click_count``, for users with at least ``min_clicks`` clicks."""
    clicks = deduplicate_actions(
        actions.where(is_category_click()),
        "user_id",
        col("click_category_id").alias("category_id"),
    )
    counts = with_group_totals(
        clicks.groupBy("user_id", "category_id").count(),
        ["user_id"],
        click_count=F.sum("count"),
    )
    return counts.where(col("click_count") >= min_clicks).selectExpr(
        "user_id", "click_count", "category_id", "count / click_count AS share"
    )


def segment_users(
    actions: DataFrame, n_segments: int = 6, min_clicks: int = 10
) -> DataFrame:
    """Assign each user a ``segment``, with the squared ``distance`` from their category shares to its centroid."""
    shares = stage(category_shares(actions, min_clicks), "mixes")
    vectors = shares.selectExpr(
        "user_id AS point", "category_id AS axis", "share AS value"
    )
    assignments = sparse_k_means(vectors, n_segments).toDF(
        "user_id", "segment", "distance"
    )
    return lookup_join(
        shares.select("user_id", "click_count").distinct(), assignments, ["user_id"]
    )


def user_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster users with at least ten clicks into six segments by category affinity."""
    return segment_users(read_actions(spark, source))
