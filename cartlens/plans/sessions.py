"""Summarise client-defined sessions and sessionise actions into visits by inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    length,
    struct,
)

from cartlens.functions.times import format_timestamp
from cartlens.operators.gaps import gap_bucket, with_runs
from cartlens.sinks.results import open_results
from cartlens.sources.actions import (
    deduplicate_actions,
    is_order,
    is_payment,
    is_product_click,
    group_ordered_sessions,
    read_actions,
    with_valid_time,
)
from cartlens.workspace import checkpoint

SESSION_TABLE = "session_summary"
VISIT_GAP_SECONDS = 1_800


def summarise_sessions(actions: DataFrame) -> DataFrame:
    """Return one row per session with its first user, time range, entry and exit pages, and action counts."""
    conditions = {
        "search_count": col("search_keyword").isNotNull(),
        "click_count": is_product_click(),
        "order_count": is_order(),
        "pay_count": is_payment(),
    }
    detail_columns = ["user_id", "page_id", "action_time"]
    action = struct("second", "event_id", *detail_columns)
    first, last = F.min(action), F.max(action)
    return (
        group_ordered_sessions(
            actions,
            *detail_columns,
            *(cond.alias(name) for name, cond in conditions.items()),
        )
        .rows()
        .groupBy("session_id")
        .agg(
            first["user_id"].alias("user_id"),
            first["action_time"].alias("start_time"),
            last["action_time"].alias("end_time"),
            (F.max("second") - F.min("second")).alias("seconds"),
            first["page_id"].alias("entry_page"),
            last["page_id"].alias("exit_page"),
            count("*").alias("action_count"),
            *(count_if(name).alias(name) for name in conditions),
        )
    )


def compute_length_distribution(sessions: DataFrame) -> DataFrame:
    """Build histograms of duration and action count from session summaries, using power-of-two buckets."""
    return (
        sessions.selectExpr(
            "order_count",
            "stack(2, 'seconds', seconds, 'actions', action_count) AS (measure, value)",
        )
        .groupBy("measure", _floor_power_of_two(col("value")).alias("bucket_from"))
        .agg(
            count("*").alias("session_count"),
            count_if(col("order_count") > 0).alias("ordering_sessions"),
        )
        .withColumn(
            "share",
            col("session_count")
            / F.sum("session_count").over(Window.partitionBy("measure")),
        )
        .select("measure", "bucket_from", "session_count", "share", "ordering_sessions")
    )


def _floor_power_of_two(value: Column) -> Column:
    return call_function(
        "shiftleft", (value > 0).cast("bigint"), length(F.bin(value)) - 1
    )


def visits(actions: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Sessionise each user's actions into visits, splitting on gaps longer than ``gap_seconds``."""
    intervals = checkpoint(
        deduplicate_actions(with_valid_time(actions), "user_id", "session_id", "second")
        .groupBy(
            "user_id",
            "session_id",
            gap_bucket(col("second"), gap_seconds).alias("cell"),
        )
        .agg(
            F.min("second").alias("start"),
            F.max("second").alias("end"),
            count("*").alias("actions"),
        )
    )
    return (
        with_runs(intervals, ["user_id"], "start", "end", gap_seconds)
        .groupBy("user_id", col("run_no").alias("visit_no"))
        .agg(
            format_timestamp(F.min("start")).alias("start_time"),
            format_timestamp(F.max("end")).alias("end_time"),
            F.sum("actions").alias("action_count"),
            count_distinct("session_id").alias("session_count"),
        )
    )


def session_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and write the session table. Sessions are not split on inactivity, midnight or a change of user."""
    return open_results(spark, output).recreate(
        SESSION_TABLE, summarise_sessions(read_actions(spark, source))
    )


def session_length_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compute session duration and depth distributions, including the count of sessions with an order per bucket."""
    return compute_length_distribution(summarise_sessions(read_actions(spark, source)))


def user_visits_by_gap(spark: SparkSession, source: str) -> DataFrame:
    """Split each user's actions into visits by inactivity gap, regardless of client session IDs."""
    return visits(read_actions(spark, source))
