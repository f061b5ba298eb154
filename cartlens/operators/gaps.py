"""Sessionize activity into runs separated by inactivity gaps (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from cartlens.functions.times import round_down
from cartlens.operators.joins import lookup_join


def gap_bucket(time: Column, max_gap: int) -> Column:
    """Return a time bucket too narrow to contain a gap above ``max_gap``, so its rows can be safely pre-aggregated."""
    return round_down(time, max_gap)


def with_runs(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, max_gap: int
) -> DataFrame:
    """Add ``run_no`` (1-based per group), ``run_start`` and ``run_end``; a gap above ``max_gap`` starts a new run.

    Each row of ``spans`` is an interval from ``start`` to ``end`` that contains no such gap. Only one row per
    group and ``gap_bucket`` is sorted, so window partition size is bounded by the time range, not by traffic.
    """
    spans = spans.withColumn("_cell", gap_bucket(col(start), max_gap))
    time_window = Window.partitionBy(*keys).orderBy("_cell")
    run_window = Window.partitionBy(*keys, "run_no")
    previous_end = F.max(end).over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = (
        spans.groupBy(*keys, "_cell")
        .agg(F.min(start).alias(start), F.max(end).alias(end))
        .withColumn("_opens", coalesce(col(start) - previous_end > max_gap, lit(True)))
        .withColumn("run_no", count_if("_opens").over(time_window))
        .withColumns(
            {
                "run_start": F.min(start).over(run_window),
                "run_end": F.max(end).over(run_window),
            }
        )
        .drop(start, end, "_opens")
    )
    return lookup_join(spans, buckets, [*keys, "_cell"]).drop("_cell")
