"""Detection of click fraud that a daily limit misses: single-account bursts and coordinated (lockstep) accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, floor, lit, xxhash64

from cartlens.functions.times import MINUTE_MS, SECOND_MS
from cartlens.operators.graph import connected_components
from cartlens.operators.joins import lookup_join, with_group_totals
from cartlens.operators.overlap import find_pairs_by_min_overlap
from cartlens.operators.ranking import most_frequent
from cartlens.operators.sliding import with_sliding_sum
from cartlens.plans.ad_totals import count_clicks
from cartlens.sources.ad_log import read_clicks
from cartlens.workspace import checkpoint


def detect_click_bursts(
    clicks: DataFrame, min_clicks: int = 20, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Find (user, ad) pairs with at least ``min_clicks`` in less than ``window_ms``, and each pair's peak window."""
    keys = ["user_id", "ads_id"]
    timestamp_counts = count_clicks(clicks, *keys, "ts_ms")
    return (
        with_sliding_sum(
            timestamp_counts, keys, "ts_ms", "click_count", 0, window_ms - 1, "burst"
        )
        .groupBy(*keys)
        .agg(
            F.max("burst").alias("peak_count"),
            most_frequent("ts_ms", col("burst")).alias("peak_start_ms"),
            F.sum("click_count").alias("click_count"),
        )
        .where(col("peak_count") >= min_clicks)
    )


def detect_lockstep_rings(clicks: DataFrame, min_slots: int = 3) -> DataFrame:
    """Find rings: connected components of users linked by at least ``min_slots`` shared (ad, area, city, second) slots.

    Botnet accounts tend to share exactly the same slots. Such accounts form a clique, so they are collapsed
    into one node, represented by their smallest user ID, to avoid enumerating every pair.
    """
    slot = concat_ws(",", "ads_id", "area", "city", floor(col("ts_ms") / SECOND_MS))
    user_slots = clicks.select("user_id", slot.alias("group")).distinct()
    shared = checkpoint(
        with_group_totals(user_slots, ["group"], users=count("*"))
        .where("users > 1")
        .drop("users")
    )
    members = checkpoint(_with_fingerprint_groups(shared, min_slots))

    representatives = members.where("user_id = team").select("user_id")
    clique_slots = lookup_join(
        shared, representatives, ["user_id"], "left_semi"
    ).withColumnRenamed("user_id", "item")
    edges = checkpoint(
        find_pairs_by_min_overlap(clique_slots, min_slots).selectExpr(
            "item_a AS a", "item_b AS b"
        )
    )
    cliques = members.where("user_id = team").select("team", "team_size")
    neighbour_counts = (
        lookup_join(
            edges.selectExpr("stack(2, a, b, b, a) AS (own, team)"), cliques, ["team"]
        )
        .groupBy(col("own").alias("team"))
        .agg(F.sum("team_size").alias("partners"))
    )
    linked_cliques = (
        cliques.join(neighbour_counts, "team", "left")
        .join(
            connected_components(edges).withColumnRenamed("node", "team"),
            "team",
            "left",
        )
        .selectExpr(
            "team",
            "team_size",
            "coalesce(component, team) AS ring_id",
            "team_size - 1 + coalesce(partners, 0) AS link_count",
        )
        .where("link_count > 0")
    )
    rings = with_group_totals(
        checkpoint(linked_cliques), ["ring_id"], ring_size=F.sum("team_size")
    )
    return lookup_join(members.drop("team_size"), rings, ["team"]).select(
        "user_id", "ring_id", "ring_size", "link_count"
    )


def _with_fingerprint_groups(shared_slots: DataFrame, min_slots: int) -> DataFrame:
    """Assign each user with at least ``min_slots`` shared slots to a ``team`` by the slots' 128-bit fingerprint."""
    hashes = (
        bit_xor(xxhash64(lit(salt), "group")).alias(f"half_{salt}") for salt in (0, 1)
    )
    fingerprints = (
        shared_slots.groupBy("user_id")
        .agg(count("*").alias("slots"), *hashes)
        .where(col("slots") >= min_slots)
    )
    members = with_group_totals(
        fingerprints,
        ["slots", "half_0", "half_1"],
        team=F.min("user_id"),
        team_size=count("*"),
    )
    return members.select("user_id", "team", "team_size")


def ads_click_bursts(spark: SparkSession, source: str) -> DataFrame:
    """Detect click bursts that the daily limit misses or catches too late."""
    return detect_click_bursts(read_clicks(spark, source))


def click_fraud_rings(spark: SparkSession, source: str) -> DataFrame:
    """Detect groups of accounts that click ads in lockstep, even when each account's click count is low."""
    return detect_lockstep_rings(read_clicks(spark, source))
