"""Typed views of the action log.

The collector has at-least-once delivery, so an ``event_id`` may appear in duplicate rows.
``action_time`` is an unvalidated string from the client.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, unix_date

from cartlens.functions.times import epoch_seconds, is_valid_time
from cartlens.operators.ordering import OrderedGroups, order_groups
from cartlens.sources.tables import read_table

NO_ID = -1
DAY_SECONDS = 86_400


def read_actions(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw action log."""
    return read_table(spark, source, "user_visit_action")


def is_category_click() -> Column:
    return col("click_category_id") != NO_ID


def is_product_click() -> Column:
    return col("click_product_id") > NO_ID


def is_order() -> Column:
    return col("order_product_ids").isNotNull()


def is_payment() -> Column:
    return col("pay_product_ids").isNotNull()


def with_valid_time(actions_df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``action_time`` and derive the epoch ``second``, ``day`` and ``day_number`` columns."""
    action_time = col("action_time")
    return actions_df.where(is_valid_time(action_time)).withColumns(
        {
            "second": epoch_seconds(action_time),
            "day": substring_index(action_time, " ", 1),
            "day_number": unix_date(action_time.try_cast("date")),
        }
    )


def deduplicate_actions(actions_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id`` and ``columns``, then deduplicate. Only these columns are shuffled."""
    return actions_df.select("event_id", *columns).distinct()


def filter_session_actions(actions_df: DataFrame) -> DataFrame:
    """Keep actions with a non-null ``session_id`` and a valid ``action_time``."""
    return with_valid_time(actions_df.where(col("session_id").isNotNull()))


def group_ordered_sessions(
    actions_df: DataFrame, *columns: Column | str
) -> OrderedGroups:
    """Group deduplicated actions by session, ordered by ``second`` and then ``event_id``, keeping ``columns``."""
    return order_groups(
        filter_session_actions(actions_df).select(
            "session_id", "second", "event_id", *columns
        ),
        keys=["session_id"],
        order=["second", "event_id"],
        sized_by=actions_df.where(col("session_id").isNotNull()),
    )
