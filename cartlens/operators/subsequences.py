"""Per-group item arrays for matching ordered, not necessarily contiguous, subsequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    get,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from cartlens.operators.ordering import OrderedGroups


def compact_sequences(
    groups: OrderedGroups, item_col: str, max_length: int
) -> DataFrame:
    """Return an ``items`` array per group with exactly the group's subsequences of up to ``max_length`` items.

    Normal-sized groups are collected unchanged. Oversized groups are pruned to the rows an earliest match can
    use: each item's first occurrence, each item's first occurrence after one of those, and so on,
    ``max_length`` times. The pruned size depends on the number of distinct items, not on the row count.
    """

    def prune_to_earliest_matches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        group_window = Window.partitionBy(*keys).orderBy(*groups.order)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        flagged = (
            df.withColumn("_at", row_number().over(group_window))
            .withColumn(
                "_same_at",
                lag("_at").over(Window.partitionBy(*keys, item_col).orderBy("_at")),
            )
            .withColumn("_usable", col("_same_at").isNull())
        )
        for _ in range(max_length - 1):
            last_usable_pos = F.max(when(col("_usable"), col("_at"))).over(
                preceding_window
            )
            flagged = flagged.withColumn(
                "_usable", col("_usable") | (last_usable_pos >= col("_same_at"))
            )
        return flagged.where("_usable").select(*df.columns)

    items = sort_array(collect_list(struct(*groups.order, item_col)))[item_col]
    return (
        groups.condense(prune_to_earliest_matches)
        .groupBy(*groups.keys)
        .agg(items.alias("items"))
    )


def matched_prefix_length(items: Column, pattern: Sequence) -> Column:
    """Return the length of the longest prefix of ``pattern`` that is a subsequence of ``items``."""
    pattern_array = array(*map(lit, pattern))
    return aggregate(
        items,
        lit(0),
        lambda acc, item: acc + item.eqNullSafe(get(pattern_array, acc)).cast("int"),
    )
