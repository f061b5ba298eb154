"""As-of joins: match each row to the nearest preceding or following event with the same join key.

Both sides are unioned and sorted per key, and the last event is forward-filled onto each row.
This costs a sort and avoids a range join, which would pair each row with every event in its time range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct, when

from cartlens.operators.ordering import order_groups

MATCH_COLUMN = "match"


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    forward: bool = False,
    skip_same_id: bool = False,
) -> DataFrame:
    """Return each row of ``df`` once, with a ``match`` struct of the nearest event's non-key columns, or null.

    Both sides must have the join ``keys``, an integer ``time`` and an ``id``; equal ids on one side are
    duplicates. The match is the latest event 0 to ``tolerance`` before the row (ties: larger id) or, if
    ``forward``, the earliest 0 to ``tolerance`` after it (ties: smaller id). With ``skip_same_id``, a row
    that also appears in ``events`` does not match itself.
    """

    def make_sort_key(column: str) -> Column:
        return (bitwise_not(column) if forward else col(column)).alias(f"_{column}")

    def pack_side(side: DataFrame, name: str, rank: int) -> DataFrame:
        values = struct(*(column for column in side.columns if column not in keys))
        return side.select(
            *keys,
            make_sort_key("time"),
            lit(rank).alias("_side"),
            make_sort_key("id"),
            values.alias(name),
        )

    unioned = pack_side(events, "_event", 0).unionByName(
        pack_side(df, "_row", 1), allowMissingColumns=True
    )
    groups = order_groups(unioned, keys, ["_time", "_side", "_id"]).with_last_before(
        _nearest=col("_event")
    )
    match = col("_nearest")
    if skip_same_id:
        groups = groups.with_last_before(
            _runner_up=when(col("_event").isNotNull(), match)
        )
        match = when(match["id"] == col("_row.id"), col("_runner_up")).otherwise(match)
    in_range = F.abs(match["time"] - col("_row.time")) <= tolerance
    return (
        groups.rows()
        .where("_side = 1")
        .select(*keys, "_row.*", when(in_range, match).alias(MATCH_COLUMN))
    )
