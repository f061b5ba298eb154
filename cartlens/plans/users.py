"""User activity profiles, retention cohorts and active-user counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from cartlens.functions.times import format_day, format_timestamp
from cartlens.operators.ranking import most_frequent
from cartlens.sources.actions import (
    deduplicate_actions,
    is_category_click,
    is_order,
    is_payment,
    read_actions,
    with_valid_time,
)
from cartlens.sources.tables import read_table


def build_activity_profiles(
    actions: DataFrame, users: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return one row per registered user with activity counts, last order time, top category and top area."""
    facts = deduplicate_actions(
        _with_area(with_valid_time(actions), cities),
        "user_id",
        "session_id",
        "day_number",
        "area",
        when(is_category_click(), col("click_category_id")).alias("category_id"),
        when(is_order(), col("second")).alias("ordered_at"),
        is_payment().alias("pays"),
    )
    # Grouping sets aggregate all four dimensions per user in one pass; each output row covers only one dimension.
    dimensions = ["session_id", "day_number", "category_id", "area"]
    dimension_stats = facts.groupingSets(
        [("user_id", dim) for dim in dimensions], "user_id", *dimensions
    ).agg(
        F.count("*").alias("actions"),
        F.count("ordered_at").alias("orders"),
        count_if("pays").alias("payments"),
        F.max("ordered_at").alias("ordered_at"),
    )

    def sum_over_dimension(dimension: str, count_column: str) -> Column:
        return F.sum(when(col(dimension).isNotNull(), col(count_column)))

    counts = {
        "session_count": F.count("session_id"),
        "active_days": F.count("day_number"),
        "click_count": sum_over_dimension("category_id", "actions"),
        "order_count": sum_over_dimension("day_number", "orders"),
        "pay_count": sum_over_dimension("day_number", "payments"),
    }
    profiles = dimension_stats.groupBy("user_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        format_timestamp(F.max("ordered_at")).alias("last_order_time"),
        most_frequent("category_id", col("actions")).alias("top_category_id"),
        most_frequent("area", col("actions")).alias("main_area"),
    )
    return (
        users.select("user_id")
        .join(profiles, "user_id", "left")
        .fillna(0, list(counts))
    )


def build_retention_cohorts(actions: DataFrame) -> DataFrame:
    """Group users into cohorts by first active day and compute each cohort's daily retention."""
    cohort_window = Window.partitionBy("cohort_day")
    return (
        with_valid_time(actions)
        .select("user_id", "day_number")
        .distinct()
        .withColumn(
            "first_day", F.min("day_number").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            format_day(col("first_day")).alias("cohort_day"),
            (col("day_number") - col("first_day")).alias("days_since"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_size", F.max("active_users").over(cohort_window))
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def count_rolling_active_users(
    actions: DataFrame, cities: DataFrame, window_days: int = 7
) -> DataFrame:
    """Count exact distinct users per area for each day with actions and its trailing ``window_days`` window.

    Each active day is carried forward only until the user's next active day. A user therefore appears once
    per window, so a plain count replaces a distinct count over data exploded ``window_days`` times.
    """
    day = col("day_number")
    days_to_next = (
        lead(day).over(Window.partitionBy("area", "user_id").orderBy(day)) - day
    )
    return (
        _with_area(with_valid_time(actions), cities)
        .select("area", "user_id", day)
        .distinct()
        .withColumn("covered_days", least(days_to_next, lit(window_days)))
        .withColumn("days_later", explode(sequence(lit(0), col("covered_days") - 1)))
        .groupBy("area", format_day(day + col("days_later")).alias("day"))
        .agg(
            count_if(col("days_later") == 0).alias("day_users"),
            F.count("*").alias("week_users"),
        )
        .where("day_users > 0")
        .withColumn("stickiness", col("day_users") / col("week_users"))
    )


def _with_area(actions: DataFrame, cities: DataFrame) -> DataFrame:
    return actions.join(cities.select("city_id", "area"), "city_id", "left")


def user_activity_profile(spark: SparkSession, source: str) -> DataFrame:
    """Build one profile per registered user, including users with no activity."""
    users = read_table(spark, source, "user_info")
    cities = read_table(spark, source, "city_info")
    return build_activity_profiles(read_actions(spark, source), users, cities)


def user_retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first active day."""
    return build_retention_cohorts(read_actions(spark, source))


def active_users_rolling(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact daily and rolling seven-day active-user counts per area."""
    return count_rolling_active_users(
        read_actions(spark, source), read_table(spark, source, "city_info")
    )
