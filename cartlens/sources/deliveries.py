"""Split a stored log into a series of deliveries for backfilling incremental jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis

from cartlens.sources.ad_log import received_ms

NUM_DELIVERIES = 3


def split_action_log(
    actions_df: DataFrame, deliveries: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split the action log into deliveries by ascending ranges of the collector-assigned ``event_id``."""
    return _split_at(
        actions_df,
        col("event_id"),
        _compute_split_points(actions_df, col("event_id"), deliveries),
    )


def split_ad_log(
    records_df: DataFrame, deliveries: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split the ad log into deliveries covering equal time intervals, in arrival order."""
    return split_ad_log_at(
        records_df, _compute_split_points(records_df, received_ms(), deliveries)
    )


def split_ad_log_at(
    records_df: DataFrame, split_points_ms: Sequence[int]
) -> list[DataFrame]:
    """Split the ad log by arrival time; each of the ascending ``split_points_ms`` starts a new delivery."""
    return _split_at(
        records_df,
        col("received_at"),
        [timestamp_millis(lit(point)) for point in split_points_ms],
    )


def _compute_split_points(
    log_df: DataFrame, split_column: Column, deliveries: int
) -> list[int]:
    low, high = (
        bound or 0
        for bound in log_df.agg(F.min(split_column), F.max(split_column)).first()
    )
    return [
        low + (high - low + 1) * index // deliveries for index in range(1, deliveries)
    ]


def _split_at(
    log_df: DataFrame, split_column: Column, split_points: Sequence[Column | int]
) -> list[DataFrame]:
    lower_filters = [lit(True), *(split_column >= point for point in split_points)]
    upper_filters = [*(split_column < point for point in split_points), lit(True)]
    return [
        log_df.where(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters)
    ]
