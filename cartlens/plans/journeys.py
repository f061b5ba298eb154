"""Session journey analysis: funnels, frequent paths, dwell times and order probabilities.

These jobs deduplicate actions and drop those without a session id or a valid timestamp.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    desc,
    flatten,
    floor,
    lag,
    lead,
    lit,
    percentile_approx,
    posexplode,
    transform,
    try_divide,
    when,
)

from cartlens.functions.text import format_page_path
from cartlens.functions.times import day_of
from cartlens.operators.markov import solve_absorbing_chain
from cartlens.operators.quantiles import values_at_positions
from cartlens.operators.ranking import RANK_COLUMN, top_overall
from cartlens.operators.subsequences import matched_prefix_length, compact_sequences
from cartlens.plans.requests import PURCHASE_PATH
from cartlens.sources.actions import is_order, group_ordered_sessions, read_actions
from cartlens.workspace import checkpoint, get_task_count


def compute_ordered_funnel(actions: DataFrame, path: Sequence[int]) -> DataFrame:
    """Count the sessions that reach each step of ``path`` in order, allowing other pages between steps."""
    if not path:
        raise ValueError("a funnel needs at least one page")
    sessions = group_ordered_sessions(
        actions.where(col("page_id").isin(*path)), "page_id"
    )
    depths = compact_sequences(sessions, "page_id", len(path)).select(
        matched_prefix_length(col("items"), path).alias("depth")
    )
    step_counts = array(
        *(count_if(col("depth") > step_index) for step_index in range(len(path)))
    )
    return (
        depths.agg(step_counts.alias("reaching"))
        .select(
            "reaching",
            posexplode(lit(list(path)).cast("array<bigint>")).alias("at", "page_id"),
        )
        .selectExpr(
            "at + 1 AS step",
            "page_id",
            "reaching[at] AS session_count",
            "try_divide(reaching[at], get(reaching, at - 1)) AS step_rate",
        )
    )


def get_top_page_paths(
    actions: DataFrame, length: int = 4, top_n: int = 100
) -> DataFrame:
    """Return the top paths of ``length`` consecutive pages by session count, collapsing adjacent repeats of a page."""
    page = col("page_id")
    lead_columns = [f"stop_{offset}" for offset in range(1, length)]
    page_visits = (
        group_ordered_sessions(actions, page)
        .with_neighbours(
            lambda window: {"stays": lag(page).over(window).eqNullSafe(page)}
        )
        .where(~col("stays"))
        .with_neighbours(
            lambda window: {
                name: lead(page, offset).over(window)
                for offset, name in enumerate(lead_columns, 1)
            },
            reach=length - 1,
        )
        .rows()
    )
    counts = (
        page_visits.dropna(subset=lead_columns)
        .groupBy("session_id", format_page_path(page, *lead_columns).alias("path"))
        .count()
        .groupBy("path")
        .agg(F.count("*").alias("session_count"), F.sum("count").alias("path_count"))
    )
    top_paths = top_overall(
        counts, [desc("session_count"), desc("path_count"), "path"], top_n
    )
    return top_paths.select(RANK_COLUMN, *counts.columns)


def compute_dwell_times(actions: DataFrame) -> DataFrame:
    """Return each action with ``is_entry`` and ``dwell``, the seconds until the session's next action (null if none)."""
    event_time = col("second")
    return (
        group_ordered_sessions(actions, "page_id")
        .with_neighbours(
            lambda window: {
                "dwell": lead(event_time).over(window) - event_time,
                "is_entry": lag(event_time).over(window).isNull(),
            }
        )
        .rows()
    )


def compute_page_metrics(actions: DataFrame) -> DataFrame:
    """Compute entries, exits, bounces, and the mean and exact median dwell time per page."""
    dwell = col("dwell")
    count = col("count")
    is_exit = col("dwell").isNull().cast("int")
    histogram = checkpoint(
        compute_dwell_times(actions)
        .groupBy("page_id", dwell)
        .agg(F.count("*").alias("count"), count_if("is_entry").alias("entries"))
    )
    totals = histogram.groupBy("page_id").agg(
        F.sum(count).alias("action_count"),
        F.sum("entries").alias("entry_count"),
        F.sum(count * is_exit).alias("exit_count"),
        F.sum(col("entries") * is_exit).alias("bounce_count"),
        try_divide(
            F.sum(dwell.cast("double") * count), F.sum(count * (1 - is_exit))
        ).alias("mean_dwell"),
    )
    median_positions = {
        "lower": lambda size: ceil(size / 2),
        "upper": lambda size: floor(size / 2) + 1,
    }
    medians = values_at_positions(
        histogram.where(dwell.isNotNull()),
        ["page_id"],
        "dwell",
        "count",
        median_positions,
    )
    return totals.join(
        medians.selectExpr("page_id", "(lower + upper) / 2 AS median_dwell"),
        "page_id",
        "left",
    )


def estimate_dwell_quantiles(actions: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time per page and day, with a relative rank error of at most ``1 / accuracy``."""
    return (
        compute_dwell_times(actions)
        .where(col("dwell").isNotNull())
        .groupBy("page_id", day_of(col("second") * 1_000).alias("day"))
        .agg(
            F.count("*").alias("dwell_count"),
            percentile_approx("dwell", [0.5, 0.9, 0.99], accuracy).alias("found"),
        )
        .selectExpr(
            "page_id",
            "day",
            "dwell_count",
            "found[0] AS p50",
            "found[1] AS p90",
            "found[2] AS p99",
        )
    )


def compute_order_probabilities(actions: DataFrame) -> DataFrame:
    """Compute each page's order probability from a Markov chain whose absorbing states are order and exit.

    Only transitions up to each session's first order are used.
    """
    is_order_action = col("orders")
    transitions = (
        group_ordered_sessions(actions, "page_id", is_order().alias("orders"))
        .with_last_before(has_ordered=when(is_order_action, True))
        .with_neighbours(lambda window: {"next_page": lead("page_id").over(window)})
        .rows()
        .where(col("has_ordered").isNull())
        .groupBy(
            col("page_id").alias("state"),
            when(~is_order_action, col("next_page")).alias("next_state"),
            is_order_action.alias("success"),
        )
        .agg(F.count("*").alias("weight"))
    )
    return solve_absorbing_chain(transitions).toDF(
        "page_id", "action_count", "order_probability", "expected_steps"
    )


def find_frequent_sequences(
    actions: DataFrame, max_length: int = 4, min_support: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Find sequences of two to ``max_length`` pages that occur in at least ``min_support`` of sessions, allowing gaps."""
    sequences = compact_sequences(
        group_ordered_sessions(actions, "page_id"), "page_id", max_length
    )
    sequences = checkpoint(
        sequences.select("items").repartition(get_task_count(actions.sparkSession))
    )
    session_count = max(sequences.count(), 1)
    # Set the threshold half a session below the exact minimum so that rounding inside PrefixSpan cannot shift it.
    adjusted_support = (math.ceil(min_support * session_count) - 0.5) / session_count
    patterns = PrefixSpan(
        minSupport=adjusted_support, maxPatternLength=max_length
    ).findFrequentSequentialPatterns(
        sequences.select(transform("items", lambda page: array(page)).alias("sequence"))
    )
    return patterns.where(F.size("sequence") > 1).select(
        format_page_path(flatten("sequence").cast("array<string>")).alias("pattern"),
        F.size("sequence").alias("page_count"),
        col("freq").alias("session_count"),
        (col("freq") / session_count).alias("support"),
    )


def page_funnel_ordered(
    spark: SparkSession, source: str, path: Sequence[int] = PURCHASE_PATH
) -> DataFrame:
    """Count the sessions that reach each step of the purchase funnel in order."""
    return compute_ordered_funnel(read_actions(spark, source), path)


def top_page_paths(spark: SparkSession, source: str) -> DataFrame:
    """Return the 100 most common four-page paths as candidates for tracking."""
    return get_top_page_paths(read_actions(spark, source))


def page_entry_exit_dwell(spark: SparkSession, source: str) -> DataFrame:
    """Compute entry, exit, bounce and dwell time metrics per page."""
    return compute_page_metrics(read_actions(spark, source))


def approx_dwell_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time per page and day."""
    return estimate_dwell_quantiles(read_actions(spark, source))


def page_order_probability(spark: SparkSession, source: str) -> DataFrame:
    """Compute the probability that a visitor on each page eventually places an order, by any path."""
    return compute_order_probabilities(read_actions(spark, source))


def frequent_page_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Find page sequences that occur in at least 10% of sessions, to discover untracked funnels."""
    return find_frequent_sequences(read_actions(spark, source))
