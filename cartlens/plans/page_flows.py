"""Page transitions and step-by-step conversion rates along a page path.

These reports use the raw log: duplicate rows are counted, and each session is sorted by
``action_time`` as a string, then by ``event_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    get,
    lead,
    lit,
    posexplode,
    stack,
    transform,
    try_divide,
    when,
)

from cartlens.functions.text import (
    id_list,
    format_page_path,
    format_percent,
    plain_number,
)
from cartlens.operators.joins import lookup_join
from cartlens.operators.ordering import COPIES, order_groups
from cartlens.plans.requests import PURCHASE_PATH, read_valid_tasks, within_task_bounds
from cartlens.sources.actions import read_actions
from cartlens.sources.tables import create_parameter_df, read_table


def count_page_transitions(
    actions: DataFrame,
    keys: Sequence[str] = (),
    apart_by: Sequence[str] = (),
    log: DataFrame | None = None,
) -> DataFrame:
    """Count ``actions`` per ``keys``, ``page_id`` and ``next_page``, which is null if there is no next action.

    An action with a null session id or time has no previous or next action. ``apart_by`` adds partition
    columns that transitions never cross. Pass the source table of ``actions`` as ``log``
    to estimate session sizes without recomputing upstream joins.
    """
    page = col("page_id")
    has_session_and_time = (
        col("session_id").isNotNull() & col("action_time").isNotNull()
    )
    orphan_id = when(~has_session_and_time, col("event_id")).alias("loner")
    sessions = order_groups(
        actions.select(
            *apart_by, "session_id", orphan_id, "action_time", "event_id", page, *keys
        ),
        keys=[*apart_by, "session_id", "loner"],
        order=["action_time", "event_id"],
        sized_by=(actions if log is None else log).select("session_id"),
        keep_copies=True,
    )
    # An action with n copies yields one transition to the next action and n - 1 self-transitions.
    weighted_targets = stack(
        lit(2), "following", lit(1).cast("bigint"), page, col(COPIES) - 1
    )
    return (
        sessions.with_neighbours(lambda window: {"following": lead(page).over(window)})
        .rows()
        .select("*", weighted_targets.alias("target", "weight"))
        .where("weight > 0")
        .groupBy(
            *apart_by,
            *keys,
            page,
            when(col("loner").isNull(), col("target")).alias("next_page"),
        )
        .agg(F.sum("weight").alias("actions"))
    )


def compute_flow_rates(
    transitions: DataFrame, flows: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the fraction of actions on ``page_id`` that are followed by ``to_page``, per ``keys`` and flow."""
    converted_count = when(
        col("next_page") == col("to_page"), col("actions")
    ).otherwise(0)
    return (
        transitions.join(
            flows, [column for column in flows.columns if column != "to_page"]
        )
        .groupBy(*keys, format_page_path("page_id", "to_page").alias("flow"))
        .agg(
            F.sum(converted_count).alias("numerator"),
            F.sum("actions").alias("denominator"),
        )
        .withColumn("rate", try_divide("numerator", "denominator"))
    )


def build_path_flows(spark: SparkSession, path: Sequence[int | str]) -> DataFrame:
    """Return the distinct transitions in a page path as rows of ``page_id`` and ``to_page``."""
    pages = _parse_page_ids(path)
    page_pairs = dict.fromkeys(
        pair for pair in zip(pages, pages[1:]) if None not in pair
    )
    return create_parameter_df(spark, page_pairs, "page_id bigint, to_page bigint")


def is_on_path(path: Sequence[int | str]) -> Column:
    """Return a predicate matching actions whose page is in ``path``."""
    return col("page_id").isin(
        [page for page in _parse_page_ids(path) if page is not None]
    )


def _parse_page_ids(path: Sequence[int | str]) -> list[int | None]:
    """Parse path entries as bigint page ids; invalid or non-canonical entries, such as ``07``, become ``None``."""

    def parse_page_id(text: str) -> int | None:
        is_canonical = text.removeprefix("-").isdecimal() and str(int(text)) == text
        return int(text) if is_canonical and -(2**63) <= int(text) < 2**63 else None

    return [parse_page_id(str(entry)) for entry in path]


def compute_conversion_rates(
    actions: DataFrame, path: Sequence[int | str], log: DataFrame | None = None
) -> DataFrame:
    """Compute the conversion rate of each observed transition in ``path``.

    Pages outside the path are ignored, so the sequence 1, 99, 2 counts as ``1->2``.
    """
    transitions = count_page_transitions(actions.where(is_on_path(path)), log=log)
    rates = compute_flow_rates(
        transitions, build_path_flows(actions.sparkSession, path)
    ).where("numerator > 0")
    return rates.withColumn(
        "rate_text", format_percent(col("numerator"), col("denominator"))
    )


def compute_conversion_rates_per_task(
    actions: DataFrame, users: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Compute conversion rates for each task's date range, age range and path in a single scan of the log."""
    paths = tasks.withColumn(
        "path", transform(id_list("target_page_flow"), plain_number)
    )
    task_pages = paths.withColumn("page_id", explode(array_distinct("path")))
    flows = (
        paths.select("task_id", "path", posexplode("path").alias("at", "page_id"))
        .select("task_id", "page_id", get("path", col("at") + 1).alias("to_page"))
        .distinct()
    )
    actions_with_age = lookup_join(actions, users.select("user_id", "age"), ["user_id"])
    task_actions = actions_with_age.join(task_pages, "page_id").where(
        within_task_bounds()
    )
    return compute_flow_rates(
        count_page_transitions(task_actions, apart_by=["task_id"], log=actions),
        flows,
        ["task_id"],
    ).where("numerator > 0")


def compute_conversion_rates_per_day_and_area(
    actions: DataFrame, cities: DataFrame, path: Sequence[int]
) -> DataFrame:
    """Compute each transition's rate by the date and area of its source action; unknown cities get a null area."""
    transitions = count_page_transitions(
        actions.where(is_on_path(path)), keys=["action_date", "city_id"]
    )
    transitions_with_area = transitions.join(
        cities.select("city_id", "area"), "city_id", "left"
    )
    return compute_flow_rates(
        transitions_with_area,
        build_path_flows(actions.sparkSession, path),
        ["action_date", "area"],
    )


def compute_all_flow_rates(actions: DataFrame) -> DataFrame:
    """Compute each page transition's count and its share of the source page's actions."""
    return (
        count_page_transitions(actions)
        .withColumn("page_count", F.sum("actions").over(Window.partitionBy("page_id")))
        .where(col("next_page").isNotNull())
        .selectExpr(
            "page_id AS from_page",
            "next_page AS to_page",
            "actions AS flow_count",
            "page_count",
            "actions / page_count AS rate",
        )
    )


def page_counts(
    spark: SparkSession, source: str, path: Sequence[int] = PURCHASE_PATH
) -> DataFrame:
    """Count all actions on each page of a path, giving the denominators of its conversion rates."""
    return (
        read_actions(spark, source)
        .where(is_on_path(path))
        .groupBy("page_id")
        .agg(count("*").alias("action_count"))
    )


def page_flow_counts(spark: SparkSession, source: str) -> DataFrame:
    """Compute counts and conversion rates for all page transitions on the site."""
    return compute_all_flow_rates(read_actions(spark, source))


def page_conversion_by_task(spark: SparkSession, source: str) -> DataFrame:
    """Compute page conversion rates for all stored tasks at once."""
    users = read_table(spark, source, "user_info")
    return compute_conversion_rates_per_task(
        read_actions(spark, source), users, read_valid_tasks(spark, source)
    )


def page_conversion_by_day_area(
    spark: SparkSession, source: str, path: Sequence[int] = PURCHASE_PATH
) -> DataFrame:
    """Compute purchase path conversion rates by day and area to identify drop-off."""
    return compute_conversion_rates_per_day_and_area(
        read_actions(spark, source), read_table(spark, source, "city_info"), path
    )
