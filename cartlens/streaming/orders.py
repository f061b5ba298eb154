"""Streaming order matching: ad click conversions and unpaid order alerts.

Either side of a match may arrive arbitrarily late, so both jobs keep a narrow history table and match each
micro-batch against the history rows for the same users and nearby times. A stream-stream join would instead
pair every click of a high-volume user with every one of that user's orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from cartlens.functions.times import HOUR_MS, round_down, format_timestamp
from cartlens.operators.asof import MATCH_COLUMN, asof_join
from cartlens.operators.joins import lookup_join
from cartlens.plans.ad_audience import to_click_events, to_order_events
from cartlens.sinks.incremental import KeyedTable, SortLayout, RowTable
from cartlens.sources.actions import read_actions, with_valid_time
from cartlens.sources.ad_log import parse_clicks
from cartlens.sources.deliveries import split_action_log, split_ad_log
from cartlens.sources.tables import read_table
from cartlens.streaming.job import StreamJob
from cartlens.streaming.replay import replay
from cartlens.workspace import cached, checkpoint, make_unique_path

_MAX_EVENT_TIME_KEY = "latest_action_second"


def _build_user_period_layout(period_length: int) -> SortLayout:
    return SortLayout("user_id", period=f"time - pmod(time, {period_length})")


def _shift_event_times(events: DataFrame, *offsets: int) -> DataFrame:
    """Return one (user_id, time + offset) row per event and offset, for looking up adjacent periods."""
    return events.select(
        "user_id",
        explode(array(*(col("time") + offset for offset in offsets))).alias("time"),
    )


class AdConversions(StreamJob):
    """Match each click to the same user's earliest order in the following ``within_ms``, dropping unmatched clicks."""

    ACTION_INPUT = ("event_id", "user_id", "action_time", "order_product_ids")

    def __init__(
        self, spark: SparkSession, folder: str, within_ms: int = HOUR_MS
    ) -> None:
        super().__init__(spark, folder)
        self.within_ms = within_ms
        event_schema = "user_id string, time bigint, id bigint, ads_id string"
        self.history = RowTable(
            spark,
            f"{folder}/history",
            event_schema,
            _build_user_period_layout(within_ms),
        )
        conversion_schema = "record_id bigint, ads_id string, user_id string, order_event_id bigint, delay_ms bigint"
        self.table = KeyedTable(
            spark, f"{folder}/conversions", conversion_schema, keys=["record_id"]
        )

    def prepare(self, records: DataFrame, actions: DataFrame) -> DataFrame:
        """Union clicks and orders into one stream, in which orders have a null ``ads_id``."""
        return to_click_events(parse_clicks(records)).unionByName(
            to_order_events(actions), allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: str) -> None:
        new_events = checkpoint(batch.distinct())
        # Read before appending. Only a retried batch is already in the history, and the as-of join deduplicates it.
        history = checkpoint(
            self.history.read(
                touched=_shift_event_times(
                    new_events, -self.within_ms, 0, self.within_ms
                )
            )
        )
        self.history.append(batch_id, new_events)
        events = new_events.unionByName(history)
        orders = checkpoint(events.where("ads_id IS NULL").drop("ads_id"))
        clicks = checkpoint(
            self._near_orders(events.where("ads_id IS NOT NULL"), orders)
        )
        conversions = (
            asof_join(clicks, orders, ["user_id"], self.within_ms, forward=True)
            .where(col(MATCH_COLUMN).isNotNull())
            .selectExpr(
                "*",
                "id AS record_id",
                "match.id AS order_event_id",
                "match.time - time AS delay_ms",
            )
        )
        self.table.upsert(batch_id, conversions)

    def _near_orders(self, clicks: DataFrame, orders: DataFrame) -> DataFrame:
        """Keep candidate clicks: those whose user has an order in the same or the next ``within_ms`` period."""
        period = round_down(col("time"), self.within_ms).alias("period")
        order_periods = (
            _shift_event_times(orders, -self.within_ms, 0)
            .select("user_id", period)
            .distinct()
        )
        return lookup_join(
            clicks.select("*", period),
            order_periods,
            ["user_id", "period"],
            "left_semi",
        ).drop("period")


class UnpaidOrders(StreamJob):
    """Alert on orders whose user doesn't pay for the same product list within ``within_seconds``.

    An unpaid order becomes an alert once the maximum event time seen passes its deadline. The alert is retracted
    if a late-arriving payment was made within the deadline.
    """

    INPUT = (
        "event_id",
        "user_id",
        "action_time",
        "order_product_ids",
        "pay_product_ids",
    )

    def __init__(
        self, spark: SparkSession, folder: str, within_seconds: int = 1_800
    ) -> None:
        super().__init__(spark, folder)
        self.within_seconds = within_seconds
        schema = "time bigint, user_id bigint, id bigint, products string"
        layout = _build_user_period_layout(within_seconds)
        keys = ["time", "user_id", "id"]
        self.payments = RowTable(spark, f"{folder}/payments", schema, layout)
        self.unpaid = KeyedTable(
            spark, f"{folder}/unpaid", f"{schema}, is_overdue boolean", keys, layout
        )

    def alerts(self) -> DataFrame:
        """Return the open alerts."""
        overdue = self.unpaid.read().where("is_overdue")
        action_time = format_timestamp(col("time")).alias("action_time")
        return overdue.select(
            col("id").alias("event_id"),
            "user_id",
            action_time,
            col("products").alias("order_product_ids"),
        )

    def prepare(self, actions: DataFrame) -> DataFrame:
        return with_valid_time(actions).selectExpr(
            "second AS time",
            "user_id",
            "event_id AS id",
            "order_product_ids",
            "pay_product_ids",
        )

    def process(self, batch: DataFrame, batch_id: str) -> None:
        def select_events(column: str) -> DataFrame:
            return batch.where(col(column) != "").select(
                "time", "user_id", "id", col(column).alias("products")
            )

        with cached(batch):
            (batch_max_time,) = batch.agg(F.max("time")).first()
            if batch_max_time is None:
                return
            prev_max_time = self.unpaid.notes.get(_MAX_EVENT_TIME_KEY, batch_max_time)
            max_time = max(prev_max_time, batch_max_time)
            timeout = self.within_seconds
            payments = select_events("pay_product_ids")
            self.payments.append(batch_id, payments.distinct())
            newly_due = self.unpaid.read().where(
                col("time").between(prev_max_time - timeout, max_time - timeout - 1)
            )
            payer_orders = self.unpaid.read(
                touched=_shift_event_times(payments, -timeout, 0)
            )
            stored_orders = newly_due.unionByName(payer_orders).drop("is_overdue")
            self._review(
                checkpoint(
                    select_events("order_product_ids").unionByName(stored_orders)
                ),
                max_time,
                batch_id,
            )

    def _review(self, orders: DataFrame, max_time: int, batch_id: str) -> None:
        payments = self.payments.read(
            touched=_shift_event_times(orders, 0, self.within_seconds)
        )
        join_keys = ["user_id", "products"]
        candidates = checkpoint(
            lookup_join(
                payments, orders.select(*join_keys).distinct(), join_keys, "left_semi"
            )
        )
        unpaid = (
            asof_join(
                orders,
                candidates,
                join_keys,
                self.within_seconds,
                forward=True,
                skip_same_id=True,
            )
            .where(col(MATCH_COLUMN).isNull())
            .withColumn("is_overdue", col("time") < max_time - self.within_seconds)
        )
        self.unpaid.upsert(
            batch_id, unpaid, remove=orders, notes={_MAX_EVENT_TIME_KEY: max_time}
        )


def stream_ad_conversions(spark: SparkSession, source: str) -> DataFrame:
    """Join the ad stream with the action stream to report clicks followed by an order within one hour."""
    job = AdConversions(spark, make_unique_path(spark, "conversions"))
    actions = read_actions(spark, source).select(*job.ACTION_INPUT)
    replay(
        job,
        split_ad_log(read_table(spark, source, "ads_log")),
        split_action_log(actions),
    )
    return job.table.read()


def stream_unpaid_orders(spark: SparkSession, source: str) -> DataFrame:
    """Replay the full action log and return alerts for orders not paid within 30 minutes."""
    job = UnpaidOrders(spark, make_unique_path(spark, "unpaid-orders"))
    replay(job, split_action_log(read_actions(spark, source).select(*job.INPUT)))
    return job.alerts()
