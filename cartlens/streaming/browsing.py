"""Live reports on the action stream. Actions may be out of order or duplicated; each is counted once."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, when

from cartlens.functions.text import format_page_path
from cartlens.operators.joins import lookup_join
from cartlens.operators.ordering import order_groups
from cartlens.operators.ranking import RANK_COLUMN
from cartlens.plans.categories import COUNTS, count_categories, get_top_categories
from cartlens.plans.page_flows import compute_flow_rates, is_on_path, build_path_flows
from cartlens.plans.requests import PURCHASE_PATH
from cartlens.sinks.incremental import KeyedTable, SortLayout, RowTable
from cartlens.sources.actions import (
    filter_session_actions,
    is_category_click,
    read_actions,
)
from cartlens.sources.deliveries import split_action_log
from cartlens.streaming.job import StreamJob
from cartlens.streaming.replay import replay
from cartlens.workspace import (
    cached,
    checkpoint,
    bind_to_session,
    make_unique_path,
    clone_session,
)

_ACTIONS_PER_STATE_PARTITION = 5_000_000


class CategoryLeaderboard(StreamJob):
    """Maintains the top categories for each ``action_date``.

    Spark's state store holds the seen event IDs and running counts, and the query emits the counts that changed.
    Counts only increase, so only the updated categories and the previous top N need to be ranked.
    """

    output_mode = "update"
    INPUT = (
        "event_id",
        "action_date",
        "click_category_id",
        "order_category_ids",
        "pay_category_ids",
    )

    def __init__(self, spark: SparkSession, folder: str, places: int = 10) -> None:
        super().__init__(spark, folder)
        self.places = places
        columns = (
            f"action_date string, {RANK_COLUMN} int, category_id string, "
            + ", ".join(f"{c} bigint" for c in COUNTS)
        )
        keys = ["action_date", "category_id"]
        self.table = KeyedTable(
            spark,
            f"{folder}/leaderboard",
            columns,
            keys,
            SortLayout(period="action_date"),
        )

    def prepare(self, actions: DataFrame) -> DataFrame:
        relevant = actions.where(
            is_category_click()
            | coalesce("order_category_ids", "pay_category_ids").isNotNull()
        )
        return count_categories(
            relevant.select(*self.INPUT).dropDuplicates(["event_id"]), ["action_date"]
        )

    def process(self, updated_counts: DataFrame, batch_name: str) -> None:
        # Fully evaluate the batch, even on a retry, so that the state store commits.
        with cached(updated_counts):
            updated_counts.count()
            previous_top = self.table.read(touched=updated_counts.select("action_date"))
            candidates = (
                previous_top.drop(RANK_COLUMN)
                .unionByName(updated_counts)
                .groupBy(*self.table.keys)
                .agg(*(F.max(c).alias(c) for c in COUNTS))
            )
            self.table.upsert(
                batch_name,
                get_top_categories(candidates, ["action_date"], self.places),
                remove=previous_top,
            )


class PathConversion(StreamJob):
    """Maintains the conversion rate of each transition in a page path.

    A late action may fall between two previously adjacent actions. Transitions in the affected session ranges are
    therefore computed with and without the batch's actions, and the delta is applied to the stored totals.
    """

    INPUT = ("event_id", "session_id", "action_time", "page_id")

    def __init__(
        self, spark: SparkSession, folder: str, path: Sequence[int] = PURCHASE_PATH
    ) -> None:
        super().__init__(spark, folder)
        self.path = path
        step_schema = (
            "session_id string, second bigint, event_id bigint, page_id bigint"
        )
        rate_schema = "flow string, numerator bigint, denominator bigint, rate double"
        self.steps = RowTable(
            spark, f"{folder}/steps", step_schema, SortLayout("session_id")
        )
        self.rates = RowTable(spark, f"{folder}/rates", rate_schema)

    def prepare(self, actions: DataFrame) -> DataFrame:
        return filter_session_actions(actions.where(is_on_path(self.path))).select(
            "session_id", "second", "event_id", "page_id"
        )

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        batch_steps = checkpoint(batch_df.distinct())
        stored_steps = checkpoint(self._known_around(batch_steps))
        new_steps = batch_steps.join(stored_steps, "event_id", "left_anti")
        flows = build_path_flows(self.spark, self.path)
        flow_labels = flows.select(format_page_path("page_id", "to_page").alias("flow"))
        totals = (
            compute_flow_rates(
                self._changed_moves(stored_steps, new_steps, batch_steps), flows
            )
            .unionByName(self.rates.read())
            .unionByName(flow_labels, allowMissingColumns=True)
            .groupBy("flow")
            .agg(
                *(
                    coalesce(F.sum(name), lit(0)).alias(name)
                    for name in ("numerator", "denominator")
                )
            )
        )
        # Write the rates first: they must be computed from the steps table as it was before this batch.
        self.rates.replace(
            batch_name,
            totals.withColumn("rate", try_divide("numerator", "denominator")),
        )
        self.steps.append(batch_name, new_steps)

    def _known_around(self, batch_steps: DataFrame) -> DataFrame:
        """Return the stored steps within each session's time range in the batch, plus the nearest on either side."""
        time_ranges = batch_steps.groupBy("session_id").agg(
            F.min("second").alias("first"), F.max("second").alias("last")
        )
        step = struct("second", "event_id", "page_id")
        return (
            lookup_join(
                self.steps.read(touched=batch_steps), time_ranges, ["session_id"]
            )
            .selectExpr(
                "*",
                "second < first AS is_before",
                "if(second BETWEEN first AND last, event_id, NULL) AS within",
            )
            .groupBy("session_id", "is_before", "within")
            .agg(
                when(col("is_before"), F.max(step)).otherwise(F.min(step)).alias("step")
            )
            .select("session_id", "step.*")
        )

    @staticmethod
    def _changed_moves(
        stored_steps: DataFrame, new_steps: DataFrame, batch_steps: DataFrame
    ) -> DataFrame:
        """Return transition deltas: +1 for each step's current transition, -1 for each stored step's previous one."""
        steps = stored_steps.withColumn("is_known", lit(True)).unionByName(
            new_steps, allowMissingColumns=True
        )
        reversed_steps = steps.selectExpr(
            "session_id", "~second AS age", "~event_id AS tie", "page_id", "is_known"
        )
        return (
            order_groups(
                reversed_steps,
                ["session_id"],
                ["age", "tie"],
                sized_by=stored_steps.unionByName(batch_steps),
            )
            .with_last_before(
                now=col("page_id"), before=when(col("is_known"), col("page_id"))
            )
            .rows()
            .selectExpr(
                "page_id",
                "stack(2, now, 1, before, if(is_known, -1, 0)) AS (next_page, actions)",
            )
        )


def stream_category_top10(spark: SparkSession, source: str) -> DataFrame:
    """Replay the full log and return the top ten categories per day."""
    # Size the state partitions to the log: their number cannot change later, and each commits files in every batch.
    actions = read_actions(spark, source).select(*CategoryLeaderboard.INPUT)
    num_partitions = math.ceil((actions.count() + 1) / _ACTIONS_PER_STATE_PARTITION)
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    stream_session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )
    job = CategoryLeaderboard(stream_session, make_unique_path(spark, "leaderboard"))
    replay(job, split_action_log(actions))
    return bind_to_session(spark, job.table.read())


def stream_page_conversion(
    spark: SparkSession, source: str, path: Sequence[int] = PURCHASE_PATH
) -> DataFrame:
    """Compute the purchase path's conversion rates incrementally, accounting for late actions."""
    job = PathConversion(spark, make_unique_path(spark, "path-conversion"), path)
    replay(job, split_action_log(read_actions(spark, source).select(*job.INPUT)))
    return job.rates.read()
