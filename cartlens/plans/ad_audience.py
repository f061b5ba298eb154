"""Ad reach and order attribution. Ad user IDs are joined to shop user IDs cast to plain decimal strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from cartlens.functions.people import age_band
from cartlens.functions.times import DAY_MS, SECOND_MS
from cartlens.operators.asof import asof_join
from cartlens.operators.joins import with_group_totals
from cartlens.plans.ad_totals import count_clicks
from cartlens.sinks.daily import DailyTable
from cartlens.sources.actions import is_order, read_actions, with_valid_time
from cartlens.sources.ad_log import read_clicks, read_non_blacklisted_clicks
from cartlens.sources.tables import read_table
from cartlens.workspace import make_unique_path


def to_order_events(actions: DataFrame) -> DataFrame:
    """Convert orders to events comparable with ad clicks: string ``user_id``, ``time`` in epoch ms and event ``id``."""
    return with_valid_time(actions.where(is_order())).select(
        col("user_id").cast("string"),
        (col("second") * SECOND_MS).alias("time"),
        col("event_id").alias("id"),
    )


def to_click_events(clicks: DataFrame) -> DataFrame:
    """Convert clicks to the schema of ``to_order_events``, plus ``ads_id``."""
    return clicks.selectExpr("user_id", "ts_ms AS time", "record_id AS id", "ads_id")


def attribute_orders(
    actions: DataFrame, clicks: DataFrame, lookback_ms: int = DAY_MS
) -> DataFrame:
    """Join each order to its user's latest ad click at most ``lookback_ms`` earlier, if any."""
    return asof_join(
        to_order_events(actions), to_click_events(clicks), ["user_id"], lookback_ms
    ).selectExpr(
        "id AS order_event_id",
        "bigint(user_id) AS user_id",
        "match.id AS record_id",
        "match.ads_id AS ads_id",
        "time - match.time AS delay_ms",
    )


def audience_profile(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Count each ad's clicks and users by registration status, age band and gender."""
    demographics = users.select(
        col("user_id").cast("string"),
        lit(True).alias("known"),
        age_band(col("age")).alias("age_band"),
        "gender",
    )
    segments = (
        count_clicks(clicks, "ads_id", "user_id")
        .join(demographics, "user_id", "left")
        .groupBy(
            "ads_id", col("known").isNotNull().alias("registered"), "age_band", "gender"
        )
        .agg(F.sum("click_count").alias("click_count"), count("*").alias("user_count"))
    )
    segments_with_totals = with_group_totals(
        segments, ["ads_id"], total=F.sum("click_count")
    )
    return segments_with_totals.withColumn(
        "share", col("click_count") / col("total")
    ).drop("total")


def build_reach_sketches(clicks: DataFrame) -> DataFrame:
    """Build one theta sketch of user IDs per ad and day, each at most 32 KiB.

    A sketch keeps the smallest hashes of a set, so it is unaffected by input order and duplicate clicks.
    """
    return clicks.groupBy("ads_id", "day").agg(
        count("*").alias("click_count"), theta_sketch_agg("user_id").alias("users")
    )


def reach_per_period(sketches: DataFrame, period: Column) -> DataFrame:
    """Sum clicks and estimate distinct users per ad and ``period``, an expression over the sketches' ``day``."""
    reach = theta_sketch_estimate(theta_union_agg("users"))
    return sketches.groupBy("ads_id", period).agg(
        F.sum("click_count").alias("click_count"), reach.alias("reach")
    )


def ad_order_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Run last-click order attribution with a 24-hour lookback, ignoring clicks from blacklisted users."""
    return attribute_orders(
        read_actions(spark, source), read_non_blacklisted_clicks(spark, source)
    )


def ads_audience_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each ad's audience by age band and gender."""
    return audience_profile(
        read_clicks(spark, source), read_table(spark, source, "user_info")
    )


def approx_ad_reach(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the daily sketches, then use only those to estimate each ad's reach per day and over ``all`` days."""
    sketches = build_reach_sketches(read_clicks(spark, source))
    table = DailyTable(
        spark, output or make_unique_path(spark, "ad-reach"), sketches.schema
    )
    table.replace_days(sketches)
    return reach_per_period(
        table.read().withColumn("day", explode(array("day", lit("all")))), col("day")
    )
