"""Category click, order and payment metrics, by user segment and over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from cartlens.functions.people import age_band
from cartlens.functions.text import id_list, id_set
from cartlens.functions.times import format_day
from cartlens.operators.joins import lookup_join, with_group_totals
from cartlens.operators.ranking import (
    RANK_COLUMN,
    top_overall,
    top_per_group,
    with_rank,
)
from cartlens.plans.requests import join_tasks, read_valid_tasks
from cartlens.sources.actions import (
    deduplicate_actions,
    is_category_click,
    read_actions,
    with_valid_time,
)
from cartlens.sources.tables import read_table
from cartlens.workspace import checkpoint

COUNTS = ["click_count", "order_count", "pay_count"]


def explode_categories(
    actions: DataFrame, columns: Sequence[str], once_per_action: bool = False
) -> DataFrame:
    """Explode each action into one row per ``category_id`` (string), with ``kind`` as an index into ``COUNTS``.

    An action is a click if it has a clicked category, else an order if it has an order list, else a payment.
    """
    action_type = (
        when(is_category_click(), 0)
        .when(col("order_category_ids").isNotNull(), 1)
        .otherwise(2)
    )
    order_or_pay_ids = (id_set if once_per_action else id_list)(
        coalesce("order_category_ids", "pay_category_ids")
    )
    category_ids = when(
        is_category_click(), array(col("click_category_id").cast("string"))
    ).otherwise(order_or_pay_ids)
    return actions.withColumn("kind", action_type).select(
        *columns, "kind", explode(category_ids).alias("category_id")
    )


def count_categories(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count clicks, orders and payments per ``keys`` and category; an id listed twice counts twice."""
    count_exprs = (
        count_if(col("kind") == action_type).alias(name)
        for action_type, name in enumerate(COUNTS)
    )
    return (
        explode_categories(actions, keys)
        .groupBy(*keys, "category_id")
        .agg(*count_exprs)
    )


def get_top_categories(
    counts: DataFrame, keys: Sequence[str] = (), top_n: int = 10
) -> DataFrame:
    """Return the top categories, overall or per ``keys``, ranked by clicks, then orders, then payments."""
    order_by = [*map(desc, COUNTS), "category_id"]
    top_categories = (
        top_per_group(counts, keys, order_by, top_n)
        if keys
        else top_overall(counts, order_by, top_n)
    )
    return top_categories.select(*keys, RANK_COLUMN, "category_id", *COUNTS)


def count_session_actions(
    actions: DataFrame, categories: DataFrame | None = None
) -> DataFrame:
    """Count actions per category and session, optionally filtered to ``categories``."""
    category_actions = explode_categories(
        actions.where(col("session_id").isNotNull()),
        ["session_id"],
        once_per_action=True,
    )
    if categories is not None:
        category_actions = category_actions.join(categories, "category_id", "left_semi")
    return category_actions.groupBy("category_id", "session_id").agg(
        count("*").alias("action_count")
    )


def get_top_sessions(
    actions: DataFrame, categories: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most active sessions in each of ``categories``."""
    counts = count_session_actions(actions, categories).withColumnRenamed(
        "action_count", "click_count"
    )
    top_sessions = top_per_group(
        counts, ["category_id"], [desc("click_count"), "session_id"], top_n
    )
    return top_sessions.select("category_id", RANK_COLUMN, "session_id", "click_count")


def get_top_categories_per_task(
    actions: DataFrame, users: DataFrame, tasks: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top categories per task. The log is pre-aggregated by date and age once for all tasks."""
    date_age_counts = count_categories(
        lookup_join(actions, users.select("user_id", "age"), ["user_id"]),
        ["action_date", "age"],
    )
    counts = (
        join_tasks(date_age_counts, tasks)
        .groupBy("task_id", "category_id")
        .agg(*(F.sum(c).alias(c) for c in COUNTS))
    )
    return get_top_categories(counts, ["task_id"], top_n)


def get_top_categories_per_segment(
    actions: DataFrame, users: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the most clicked categories per age band, gender and occupation, with lift over their overall share."""
    segment_keys = ["age_band", "gender", "professional"]
    counts = checkpoint(
        lookup_join(
            actions.where(is_category_click()),
            users.withColumn("age_band", age_band(col("age"))),
            ["user_id"],
        )
        .groupBy(*segment_keys, _clicked_category())
        .agg(count("*").alias("click_count"))
    )
    click_sum = F.sum("click_count")
    top_categories = top_per_group(
        with_group_totals(counts, segment_keys, segment_clicks=click_sum),
        segment_keys,
        [desc("click_count"), "category_id"],
        top_n,
    )
    share = col("click_count") / col("segment_clicks")
    lift = share / (col("category_clicks") / counts.agg(click_sum).scalar())
    return lookup_join(
        top_categories,
        counts.groupBy("category_id").agg(click_sum.alias("category_clicks")),
        ["category_id"],
    ).select(
        *segment_keys,
        RANK_COLUMN,
        "category_id",
        "click_count",
        share.alias("share"),
        lift.alias("lift"),
    )


def compute_daily_rank_changes(actions: DataFrame) -> DataFrame:
    """Compare each category's daily click rank with its rank on the previous calendar day."""
    clicks = deduplicate_actions(
        with_valid_time(actions.where(is_category_click())),
        "day_number",
        _clicked_category(),
    )
    counts = clicks.groupBy("day_number", "category_id").agg(
        count("*").alias("click_count")
    )
    previous_day_window = (
        Window.partitionBy("category_id").orderBy("day_number").rangeBetween(-1, -1)
    )
    return (
        with_rank(counts, ["day_number"], "click_count")
        .select(
            format_day(col("day_number")).alias("day"),
            "category_id",
            "click_count",
            RANK_COLUMN,
            coalesce(F.max("click_count").over(previous_day_window), lit(0)).alias(
                "previous_count"
            ),
            F.max(RANK_COLUMN).over(previous_day_window).alias("previous_place"),
        )
        .withColumn("places_gained", col("previous_place") - col(RANK_COLUMN))
    )


def estimate_rolling_visitors(actions: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute rolling exact clicks and approximate distinct users and sessions per category and day with clicks.

    Each day is aggregated once into theta sketches, and only the sketches are replicated across ``window_days``.
    """
    clicks = deduplicate_actions(
        with_valid_time(actions.where(is_category_click())),
        _clicked_category(),
        "day_number",
        "user_id",
        when(col("session_id").isNotNull(), xxhash64("session_id")).alias("session"),
    )
    return (
        clicks.groupBy("category_id", "day_number")
        .agg(
            count("*").alias("clicks"),
            theta_sketch_agg("user_id").alias("users"),
            theta_sketch_agg("session").alias("sessions"),
        )
        .withColumn("days_later", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(
            "category_id",
            format_day(col("day_number") + col("days_later")).alias("day"),
        )
        .agg(
            F.sum("clicks").alias("week_clicks"),
            theta_sketch_estimate(theta_union_agg("users")).alias("week_users"),
            theta_sketch_estimate(theta_union_agg("sessions")).alias("week_sessions"),
            F.min("days_later").alias("days_idle"),
        )
        .where("days_idle = 0")
        .drop("days_idle")
    )


def _clicked_category() -> Column:
    return col("click_category_id").alias("category_id")


def category_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks, orders and payments per category over the full log."""
    return count_categories(read_actions(spark, source))


def category_session_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count actions per category and session."""
    return count_session_actions(read_actions(spark, source))


def task_category_top10(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten categories for every stored task, applying each task's date and age filters."""
    users = read_table(spark, source, "user_info")
    return get_top_categories_per_task(
        read_actions(spark, source), users, read_valid_tasks(spark, source)
    )


def segment_category_top3(spark: SparkSession, source: str) -> DataFrame:
    """Return the three most clicked categories per age, gender and occupation segment."""
    return get_top_categories_per_segment(
        read_actions(spark, source), read_table(spark, source, "user_info")
    )


def category_rank_movement(spark: SparkSession, source: str) -> DataFrame:
    """Compute the day-over-day change in each category's click rank."""
    return compute_daily_rank_changes(read_actions(spark, source))


def approx_category_visitors_week(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct visitors and sessions per category over a rolling seven-day window."""
    return estimate_rolling_visitors(read_actions(spark, source))
