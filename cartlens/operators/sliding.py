"""Sliding window sums over counts per time step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, coalesce, col, explode, lit

from cartlens.functions.times import round_down

_SPANS_PER_BLOCK = 8


def with_sliding_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    count_col: str,
    start: int,
    end: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the group's sum of ``count_col`` from ``time_col + start`` to ``time_col + end`` inclusive.

    ``df`` has one row per group and integer time step. Time is partitioned into blocks, and rows near a
    boundary are replicated to the adjacent block, so each task handles a bounded range of a skewed group.
    The result is the difference of two cumulative sums, so its cost is independent of the window width.
    """
    block_length = _SPANS_PER_BLOCK * (max(end, 0) - min(start, 0) + 1)

    def get_block(offset: int) -> Column:
        return round_down(col(time_col) - offset, block_length)

    def cumulative_sum(offset: int) -> Column:
        window = (
            Window.partitionBy(*keys, "_block")
            .orderBy(time_col)
            .rangeBetween(Window.unboundedPreceding, offset)
        )
        return coalesce(F.sum(count_col).over(window), lit(0))

    return (
        df.withColumn(
            "_block",
            explode(
                array_distinct(array(get_block(0), get_block(start), get_block(end)))
            ),
        )
        .withColumn(output_col, cumulative_sum(end) - cumulative_sum(start - 1))
        .where(col("_block") == get_block(0))
        .drop("_block")
    )
