"""Forecast hourly clicks per category as a daily level times an hour-of-day seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, row_number, sequence

from cartlens.functions.times import day_start_seconds
from cartlens.sources.actions import (
    DAY_SECONDS,
    deduplicate_actions,
    is_category_click,
    read_actions,
    with_valid_time,
)
from cartlens.workspace import checkpoint

_HALF_LIFE_DAYS = 7
# Number of clicks at which a category's seasonality has the same weight as the site-wide prior.
_PRIOR_CLICKS = 20_000


def forecast_day(actions: DataFrame, day: str) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` clicks on ``day`` for every category clicked before that day.

    The level is the category's exponentially weighted mean over days with traffic. The seasonality is each hour's
    share of the category's clicks, smoothed towards the site-wide share for low-volume categories.
    """
    counts = checkpoint(_hourly_clicks(actions, day))
    history = counts.where("days_before > 0")
    category_levels = (
        history.join(_day_decay_weights(history), "days_before")
        .groupBy("category_id")
        .agg(expr("sum(weight * count) AS level"), expr("sum(count) AS all_hours"))
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
    )
    hourly_totals = counts.groupBy("category_id", "hour_of_day").agg(
        expr("sum(if(days_before > 0, count, 0)) AS this_hour"),
        expr("sum(if(days_before = 0, count, 0)) AS actual"),
    )
    site_shares = history.groupBy("hour_of_day").agg(
        expr("sum(count) / sum(sum(count)) OVER () AS shop_share")
    )
    seasonality = (col("this_hour") + _PRIOR_CLICKS * col("shop_share")) / (
        col("all_hours") + _PRIOR_CLICKS
    )
    return (
        category_levels.join(hourly_totals, ["category_id", "hour_of_day"], "left")
        .join(site_shares, "hour_of_day", "left")
        .fillna(0)
        .select(
            "category_id",
            "hour_of_day",
            "actual",
            (col("level") * seasonality).alias("forecast"),
        )
    )


def _hourly_clicks(actions: DataFrame, day: str) -> DataFrame:
    """Count deduplicated clicks by category, ``days_before`` and hour, up to and including ``day``."""
    grain = {
        "category_id": col("click_category_id"),
        "days_before": day_start_seconds(day) // DAY_SECONDS - col("day_number"),
        "hour_of_day": (pmod("second", lit(DAY_SECONDS)) / 3_600).cast("int"),
    }
    clicks = (
        with_valid_time(actions.where(is_category_click()))
        .withColumns(grain)
        .where("days_before >= 0")
    )
    return deduplicate_actions(clicks, *grain).groupBy(*grain).count()


def _day_decay_weights(history: DataFrame) -> DataFrame:
    """Compute exponentially decaying daily weights that sum to 1. Days without traffic are skipped."""
    age = row_number().over(Window.orderBy("days_before"))
    days = (
        history.select("days_before")
        .distinct()
        .withColumn("weight", F.pow(0.5, age / _HALF_LIFE_DAYS))
    )
    return days.selectExpr("days_before", "weight / sum(weight) OVER () AS weight")


def category_click_forecast(
    spark: SparkSession, source: str, day: str = "2019-07-28"
) -> DataFrame:
    """Return forecast and actual clicks per category for each hour of ``day``."""
    return forecast_day(read_actions(spark, source), day)
