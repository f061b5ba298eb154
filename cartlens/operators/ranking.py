"""Ranking operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from cartlens.operators.joins import lookup_join
from cartlens.workspace import checkpoint

RANK_COLUMN = "place"


def top_overall(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank in ``place``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(RANK_COLUMN, row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    share_ties: bool = False,
    place: str = RANK_COLUMN,
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank in ``place``. With ``share_ties``, tied rows share a rank.

    Spark plans this as a window group limit on both sides of the shuffle, so a skewed group shuffles only ``n``
    rows per input task. This applies for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.rank() if share_ties else row_number()
    return df.withColumn(
        place, rank.over(Window.partitionBy(*keys).orderBy(*order))
    ).where(col(place) <= n)


def with_rank(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add each row's rank as ``place``: one plus the number of rows in its group with a larger ``count_col``.

    Only the distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    tie_counts = df.groupBy(*keys, count_col).agg(F.count("*").alias("_ties"))
    cumulative_count = F.sum("_ties").over(
        Window.partitionBy(*keys).orderBy(desc(count_col))
    )
    ranks = tie_counts.select(
        *keys,
        count_col,
        (cumulative_count - col("_ties") + 1).cast("int").alias(RANK_COLUMN),
    )
    return lookup_join(df, ranks, [*keys, count_col])


def with_position(
    df: DataFrame, keys: Sequence[str], count_col: str, tiebreak_col: str
) -> DataFrame:
    """Add a 1-based ``position`` per group, ordered by ``count_col`` descending, then by the unique ``tiebreak_col``.

    A global sort spreads a large group over consecutive partitions. Rows are numbered within each partition,
    then offset by the group's row count in the preceding partitions.
    """
    sorted_df = checkpoint(
        df.orderBy(*keys, desc(count_col), tiebreak_col).withColumns(
            {"_task": spark_partition_id(), "_at": monotonically_increasing_id()}
        )
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_task")
    ) - col("_rows")
    partition_stats = sorted_df.groupBy(*keys, "_task").agg(
        F.count("*").alias("_rows"), F.min("_at").alias("_first")
    )
    offsets = partition_stats.select(
        *keys, "_task", (preceding_rows + 1 - col("_first")).alias("_offset")
    )
    return lookup_join(sorted_df, offsets, [*keys, "_task"]).select(
        *df.columns, (col("_at") + col("_offset")).alias("position")
    )


def most_frequent(value: Column | str, count: Column) -> Column:
    """Aggregate to the non-null ``value`` with the highest ``count``, breaking ties by the smallest value."""
    value = col(value) if isinstance(value, str) else value
    return F.min(when(value.isNotNull(), struct(-count, value.alias("value"))))["value"]
