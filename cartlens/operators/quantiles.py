"""Exact order statistics for integers, computed from histograms instead of by sorting each group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, shiftright, when

from cartlens.operators.joins import lookup_join


def values_at_positions(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    positions: dict[str, Callable[[Column], Column]],
    bin_bits: int = 20,
) -> DataFrame:
    """Return the values at the given positions in each group's ascending sort order.

    ``histogram`` gives the frequency (``count_col``) of each non-null value (``value_col``) per group.
    ``positions`` maps each output column name to a function from the group size to a 1-based position.
    A coarse pass finds the bin of ``2**bin_bits`` values containing a position, and a fine pass searches
    only that bin, so neither window grows with the row count.
    """
    binned = histogram.select(
        *keys, value_col, count_col, shiftright(value_col, bin_bits).alias("_bin")
    )
    window = Window.partitionBy(*keys)
    bins = (
        binned.groupBy(*keys, "_bin")
        .agg(F.sum(count_col).alias("_count"))
        .withColumns(
            {
                "_size": F.sum("_count").over(window),
                "_end": F.sum("_count").over(window.orderBy("_bin")),
            }
        )
        .withColumn("_start", col("_end") - col("_count"))
    )
    targets = {
        name: position_fn(col("_size")) for name, position_fn in positions.items()
    }
    has_target = exists(
        array(*targets.values()),
        lambda pos: (pos > col("_start")) & (pos <= col("_end")),
    )
    cumulative_count = col("_start") + F.sum(count_col).over(
        Window.partitionBy(*keys, "_bin").orderBy(value_col)
    )
    return (
        lookup_join(binned, bins.where(has_target), [*keys, "_bin"])
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            *(
                F.min(when(col("_reached") >= pos, col(value_col))).alias(name)
                for name, pos in targets.items()
            )
        )
    )
