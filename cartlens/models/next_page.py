"""Predict a visitor's next page with a smoothed second-order Markov model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, when

from cartlens.functions.times import day_start_seconds
from cartlens.operators.joins import lookup_join, with_group_totals
from cartlens.operators.ranking import most_frequent
from cartlens.sources.actions import group_ordered_sessions, read_actions
from cartlens.workspace import checkpoint, stage

# Number of transitions at which a page pair's counts have the same weight as the first-order prior.
_PRIOR_TRANSITIONS = 100


def predict_next_pages(actions: DataFrame, from_day: str) -> DataFrame:
    """Train on sessions that start before ``from_day`` and predict every page transition in the remaining sessions.

    Predictions use the (previous, current) page pair when it has enough support, and back off to the current page
    alone, then to the most visited page.
    """
    transitions = checkpoint(_page_transitions(actions))
    is_training = col("session_start") < day_start_seconds(from_day)
    train_counts = checkpoint(
        transitions.where(is_training)
        .groupBy("previous_page", "page_id", "next_page")
        .count()
    )
    first_order, second_order = _best_successors(
        train_counts.where("next_page IS NOT NULL")
    )
    visits = train_counts.groupBy("page_id").agg(F.sum("count").alias("visits"))
    most_visited = visits.agg(most_frequent("page_id", col("visits"))).scalar()

    test_df = transitions.where(~is_training & col("next_page").isNotNull())
    test_df = lookup_join(
        lookup_join(test_df, second_order, ["previous_page", "page_id"], "left"),
        first_order,
        ["page_id"],
        "left",
    )
    predicted = coalesce(
        when(col("evidence") > col("bar"), col("particular")), "usual", most_visited
    )
    return test_df.select(
        "event_id", "page_id", "next_page", predicted.alias("predicted_page")
    )


def _page_transitions(actions: DataFrame) -> DataFrame:
    """Return each action's previous, current and next page, with its ``session_start`` time in seconds."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        previous = lag("page_id").over(window)
        start_time = when(previous.isNull(), col("second"))
        return {
            "previous_page": previous,
            "next_page": lead("page_id").over(window),
            "opening": start_time,
        }

    return (
        group_ordered_sessions(actions, "page_id")
        .with_neighbours(build_window_columns)
        .with_last_before(started=col("opening"))
        .rows()
        .selectExpr(
            "event_id",
            "previous_page",
            "page_id",
            "next_page",
            "coalesce(started, opening) AS session_start",
        )
    )


def _best_successors(transition_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the best next page and score per page (``usual``, ``bar``) and per pair (``particular``, ``evidence``)."""
    successors = transition_counts.groupBy("page_id", "next_page").agg(
        F.sum("count").alias("moves")
    )
    priors = with_group_totals(successors, ["page_id"], total=F.sum("moves"))
    priors = checkpoint(
        priors.withColumn("prior", _PRIOR_TRANSITIONS * col("moves") / col("total"))
    )
    prior = col("prior")
    smoothed_count = col("count") + col("prior")
    first_order = priors.groupBy("page_id").agg(
        most_frequent("next_page", prior).alias("usual"), F.max(prior).alias("bar")
    )
    second_order = (
        transition_counts.join(priors, ["page_id", "next_page"])
        .groupBy("previous_page", "page_id")
        .agg(
            most_frequent("next_page", smoothed_count).alias("particular"),
            F.max(smoothed_count).alias("evidence"),
        )
    )
    # Staging gives the tables size statistics, so Spark broadcasts small ones before shuffling any transitions.
    return stage(first_order, "successors"), stage(second_order, "successors")


def next_page_prediction(
    spark: SparkSession, source: str, from_day: str = "2019-07-25"
) -> DataFrame:
    """Return the predicted and actual next page for each transition in sessions starting on or after ``from_day``."""
    return predict_next_pages(read_actions(spark, source), from_day)
