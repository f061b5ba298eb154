"""Click limit enforcement: a user who exceeds the daily limit on one ad is permanently blocked from all ads.

A block takes effect at the next two-second interval of arrival time; clicks in the rest of the interval in which
the limit was exceeded are still accepted. Because the rule is defined on arrival time, a batch run over the
stored log and a streaming run block the same clicks regardless of micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from cartlens.functions.times import SECOND_MS, next_boundary, round_down
from cartlens.operators.joins import lookup_join
from cartlens.plans.ad_totals import count_clicks
from cartlens.sources.actions import is_payment, read_actions
from cartlens.sources.ad_log import (
    CLICK_FIELDS,
    read_clicks,
    read_non_blacklisted_clicks,
)
from cartlens.workspace import stage

CLICK_LIMIT = 100
BLOCK_INTERVAL_MS = 2 * SECOND_MS
CANDIDATE_LIMITS = (3, 10, 30, 100, 1_000, 100_000)

COUNTER_GRAIN = ("day", "user_id", "ads_id")


def count_clicks_by_interval(
    clicks: DataFrame,
    counter_key: Column,
    interval_ms: Column | int = BLOCK_INTERVAL_MS,
) -> DataFrame:
    """Count clicks per ``counter_key``, user and ``received_ms`` interval, giving one row each at any click rate."""
    interval_start = round_down(col("received_ms"), interval_ms).alias("received_ms")
    return count_clicks(clicks, counter_key.alias("counter"), "user_id", interval_start)


def find_blocked_users(interval_counts: DataFrame, limit: int) -> DataFrame:
    """Return each ``user_id`` with a click that leaves a counter above ``limit``, and its ``listed_from_ms``.

    Assumes each counter in ``interval_counts`` belongs to one user. The ``earlier`` column holds its initial value.
    """
    running_count = F.sum("click_count").over(
        Window.partitionBy("counter").orderBy("received_ms")
    )
    return (
        interval_counts.withColumn("is_over", col("earlier") > limit - running_count)
        .where("is_over")
        .groupBy("user_id")
        .agg(
            next_boundary(F.min("received_ms"), BLOCK_INTERVAL_MS).alias(
                "listed_from_ms"
            )
        )
    )


def resolve_shared_counter_blocks(interval_counts: DataFrame, limit: int) -> DataFrame:
    """Find blocked users when counters are shared, so that blocking one user can delay or prevent another's block.

    Iterates ``find_blocked_users`` to a fixed point, excluding the clicks blocked by the previous iteration. Each
    iteration is correct up to a later time than the last, so the loop converges.
    """
    blocks = stage(find_blocked_users(interval_counts, limit), "blocks")
    while True:
        unblocked_counts = with_blocked_flag(interval_counts, blocks).where(
            "NOT blocked"
        )
        blocks, previous_blocks = (
            stage(find_blocked_users(unblocked_counts, limit), "blocks"),
            blocks,
        )
        if (
            blocks.exceptAll(previous_blocks)
            .union(previous_blocks.exceptAll(blocks))
            .isEmpty()
        ):
            return blocks


def with_blocked_flag(clicks: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``blocked``: whether the user was blacklisted at arrival time. A null ``listed_from_ms`` always blocks."""
    joined = lookup_join(
        clicks,
        blocks.selectExpr("user_id", "listed_from_ms", "true AS blocked"),
        ["user_id"],
        "left",
    )
    is_blocked = expr("coalesce(received_ms >= listed_from_ms, blocked, false)")
    return joined.withColumn("blocked", is_blocked).drop("listed_from_ms")


def find_users_over_limit(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """Find users with more than ``limit`` clicks on one ad in one day, with their first and worst offence."""
    worst_offence = F.min(struct(-col("click_count"), "day", "ads_id"))
    return (
        count_clicks(clicks, *COUNTER_GRAIN)
        .where(col("click_count") > limit)
        .groupBy("user_id")
        .agg(
            count("*").alias("offence_count"),
            F.min("day").alias("first_day"),
            F.max("click_count").alias("worst_count"),
            worst_offence["day"].alias("worst_day"),
            worst_offence["ads_id"].alias("worst_ads_id"),
        )
    )


def count_billable_clicks(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """Count accepted and blocked clicks per day and ad, starting from an empty blacklist."""
    interval_counts = count_clicks_by_interval(
        clicks, concat_ws(",", *COUNTER_GRAIN)
    ).withColumn("earlier", lit(0))
    # Materialise the blocks so Spark knows their size and can broadcast a small list before shuffling any clicks.
    blocks = stage(find_blocked_users(interval_counts, limit), "blocks")
    is_blocked = col("blocked")
    return (
        with_blocked_flag(clicks, blocks)
        .groupBy("day", "ads_id")
        .agg(
            count_if(~is_blocked).alias("passed_count"),
            count_if(is_blocked).alias("blocked_count"),
            count_distinct(when(is_blocked, col("user_id"))).alias("blocked_users"),
        )
    )


def sweep_limits(
    clicks: DataFrame, actions: DataFrame, limits: Sequence[int] = CANDIDATE_LIMITS
) -> DataFrame:
    """For each candidate limit, count the users exceeding it, their total clicks, and how many have ever paid."""
    payers = (
        actions.where(is_payment())
        .selectExpr("string(user_id) AS user_id", "true AS pays")
        .distinct()
    )
    user_stats = (
        count_clicks(clicks, *COUNTER_GRAIN)
        .groupBy("user_id")
        .agg(F.max("click_count").alias("peak"), F.sum("click_count").alias("clicks"))
        .join(payers, "user_id", "left")
    )

    def build_limit_metrics(limit: int) -> Column:
        exceeds_limit = col("peak") > limit
        return struct(
            lit(limit).alias("click_limit"),
            count_if(exceeds_limit).alias("user_count"),
            coalesce(F.sum(when(exceeds_limit, col("clicks"))), lit(0)).alias(
                "click_count"
            ),
            count_if(exceeds_limit & col("pays")).alias("paying_users"),
        )

    return user_stats.agg(
        array(*map(build_limit_metrics, limits)).alias("effects")
    ).select(inline("effects"))


def day_user_ads_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the stored log's clicks per day, user and ad, the grain at which the limit applies."""
    return count_clicks(read_clicks(spark, source), *COUNTER_GRAIN)


def blacklist_filter(spark: SparkSession, source: str) -> DataFrame:
    """Return the stored log's clicks, excluding users on the stored blacklist."""
    return read_non_blacklisted_clicks(spark, source).select("record_id", *CLICK_FIELDS)


def blacklist_users(
    spark: SparkSession, source: str, limit: int = CLICK_LIMIT
) -> DataFrame:
    """Audit the stored log for users who exceeded the daily limit on an ad, with details of their offences."""
    return find_users_over_limit(read_clicks(spark, source), limit)


def blacklist_replay(
    spark: SparkSession, source: str, limit: int = CLICK_LIMIT
) -> DataFrame:
    """Replay the blacklist rule over the stored log in one batch to count each ad's billable clicks."""
    return count_billable_clicks(read_clicks(spark, source), limit)


def blacklist_threshold_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Compare candidate click limits by how many users, clicks and paying customers each would affect."""
    return sweep_limits(read_clicks(spark, source), read_actions(spark, source))
