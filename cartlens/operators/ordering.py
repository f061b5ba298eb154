"""Skew-tolerant window operations on ordered groups of any size.

A window partitioned by session or user sorts each group in a single task, which stalls when a crawler
accounts for a third of the log. ``order_groups`` therefore first estimates group sizes from a small
sample of the key columns. Regular groups use plain windows after one shuffle, sized to their row count.
Skewed groups are range-partitioned into consecutive slices of bounded size; each operation runs within
the slices, then corrects the boundary rows using a few rows per slice.

Sampling only selects the code path for a group. Every row is processed, and both paths produce the same
result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cartlens.operators.joins import lookup_join
from cartlens.workspace import stage, get_task_count, get_rows_per_task

SLICE = ("task_no", "slice_no")
COPIES = "copies"

SLICE_ROWS_SETTING = "spark.cartlens.sliceRows"
"""Config key for the maximum rows of one group per task. If unset, it is derived from the input and cluster size."""

_HARMLESS_GROUP_ROWS = 20_000
_SAMPLED_PER_GROUP = 50
_MOST_LISTED_GROUPS = 10_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``.

    ``whole`` holds the regular groups. ``sliced`` holds the skewed groups, split across ``ranges`` range partitions.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None
    ranges: int = 0

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(*SLICE))
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows. Later window operations treat the remaining rows as adjacent."""
        return self._apply(
            lambda rows: rows.where(condition), lambda rows: rows.where(condition)
        )

    def with_neighbours(
        self, columns: Callable[[WindowSpec], dict[str, Column]], reach: int = 1
    ) -> OrderedGroups:
        """Add new ``columns`` built from ``lead`` and ``lag`` calls with offsets of at most ``reach`` rows."""

        def is_near_boundary(offset: int) -> Column:
            slice_no = col("slice_no")
            window = self._window(*SLICE)
            return (
                lag(slice_no, offset).over(window).isNull()
                | lead(slice_no, offset).over(window).isNull()
            )

        def transform_sliced(rows: DataFrame) -> DataFrame:
            boundary_flags = {
                "_open": is_near_boundary(reach),
                "_border": is_near_boundary(2 * reach),
            }
            per_slice = self._dealt_out(rows).withColumns(
                {**columns(self._window(*SLICE)), **boundary_flags}
            )
            boundary_rows = (
                per_slice.where("_border")
                .withColumns(columns(self._window()))
                .where("_open")
            )
            return (
                per_slice.where("NOT _open")
                .unionByName(boundary_rows)
                .drop(*boundary_flags)
            )

        return self._apply(
            lambda rows: rows.withColumns(columns(self._window())), transform_sliced
        )

    def with_last_before(self, **exprs: Column) -> OrderedGroups:
        """Add a column per named expression with its last non-null value over all preceding rows in the group."""

        def last_before(expr: Column | str, window: WindowSpec) -> Column:
            return last(expr, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        def transform_whole(rows: DataFrame) -> DataFrame:
            return rows.withColumns(
                {
                    name: last_before(expr, self._window())
                    for name, expr in exprs.items()
                }
            )

        def transform_sliced(rows: DataFrame) -> DataFrame:
            sort_key = struct(*self.order)
            window = self._window(*SLICE)
            last_per_slice = rows.groupBy(*self.keys, *SLICE).agg(
                *(
                    max_by(expr, when(expr.isNotNull(), sort_key)).alias(name)
                    for name, expr in exprs.items()
                )
            )
            cross_slice_window = Window.partitionBy(*self.keys).orderBy(*SLICE)
            previous_values = struct(
                *(last_before(name, cross_slice_window).alias(name) for name in exprs)
            )
            filled = {
                name: coalesce(last_before(expr, window), f"_carried.{name}")
                for name, expr in exprs.items()
            }
            carry = last_per_slice.select(
                *self.keys, *SLICE, previous_values.alias("_carried")
            )
            return (
                self._dealt_out(lookup_join(rows, carry, [*self.keys, *SLICE]))
                .withColumns(filled)
                .drop("_carried")
            )

        return self._apply(transform_whole, transform_sliced)

    def condense(
        self, prune: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> DataFrame:
        """Return all rows, with skewed groups pruned enough to be processed without slicing.

        ``prune(rows, keys)`` may only drop rows that are irrelevant regardless of what precedes or follows the
        group segment identified by ``keys``. It is applied per slice, then again per group to the remaining rows.
        """
        if self.sliced is None:
            return self.whole
        pruned = prune(self._dealt_out(self.sliced), [*self.keys, *SLICE]).drop(*SLICE)
        return self.whole.unionByName(prune(pruned, self.keys))

    def _dealt_out(self, sliced: DataFrame) -> DataFrame:
        """Restore one partition per range; hash partitioning or adaptive coalescing could reintroduce the skew."""
        return sliced.repartitionById(
            max(self.ranges, get_task_count(sliced.sparkSession)), "task_no"
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _apply(
        self,
        whole_fn: Callable[[DataFrame], DataFrame],
        sliced_fn: Callable[[DataFrame], DataFrame],
    ) -> OrderedGroups:
        return replace(
            self,
            whole=whole_fn(self.whole),
            sliced=None if self.sliced is None else sliced_fn(self.sliced),
        )


def order_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sized_by: DataFrame | None = None,
    keep_copies: bool = False,
) -> OrderedGroups:
    """Partition ``rows`` for window operations. Rows with equal ``keys`` and ``order`` must be exact duplicates.

    Rows are deduplicated unless ``keep_copies`` is set, in which case the ``copies`` column gives the number
    of input rows each row represents. ``sized_by`` is an optional superset of ``rows`` that is cheaper to
    scan. If given, group sizes are estimated from it instead, using whichever ``keys`` it contains.
    """
    sized_by = rows if sized_by is None else sized_by
    regular_row_count, skewed = _estimate_sizes(
        sized_by, [key for key in keys if key in sized_by.columns]
    )
    whole = rows if skewed is None else rows.where(~skewed.contains_row)
    if (
        tasks := math.ceil(regular_row_count / get_rows_per_task(rows.sparkSession))
    ) > 1:
        whole = whole.repartition(
            max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
        )
    if keep_copies:
        whole = whole.withColumn(COPIES, lit(1).cast("bigint"))
    else:
        sort_key = struct(*order)
        is_duplicate = (
            lag(sort_key)
            .over(Window.partitionBy(*keys).orderBy(*order))
            .eqNullSafe(sort_key)
        )
        whole = (
            whole.withColumn("_is_copy", is_duplicate)
            .where("NOT _is_copy")
            .drop("_is_copy")
        )
    if skewed is None:
        return OrderedGroups(keys, order, whole, None)

    slice_no = call_function(
        "div", monotonically_increasing_id(), lit(skewed.slice_rows)
    )
    sliced = (
        rows.where(skewed.contains_row)
        .groupBy(*rows.columns)
        .agg(count("*").alias(COPIES))
        .select(*whole.columns)
        .repartitionByRange(skewed.tasks, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns({"task_no": spark_partition_id(), "slice_no": slice_no})
    )
    # Range boundaries are non-deterministic, so materialise the slices before they are read more than once.
    return OrderedGroups(keys, order, whole, stage(sliced, "slices"), skewed.tasks)


class _SkewedGroups(NamedTuple):
    """A predicate matching the groups too large for one task, with the task count and slice size to split them."""

    contains_row: Column
    tasks: int
    slice_rows: int


def _estimate_sizes(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[float, _SkewedGroups | None]:
    """Estimate the total row count of the regular groups and identify the skewed groups, if any."""
    configured_rows = int(rows.sparkSession.conf.get(SLICE_ROWS_SETTING, "0"))
    size_threshold = configured_rows or _HARMLESS_GROUP_ROWS
    fraction = min(1.0, _SAMPLED_PER_GROUP / size_threshold)
    group_hash = xxhash64(*keys)
    largest_groups = (
        rows.select(group_hash.alias("group"))
        .sample(fraction, seed=0)
        .rollup("group")
        .agg((count("*") / fraction).alias("size"))
        .where(col("size") > size_threshold)
        .orderBy(desc("size"))
        .limit(_MOST_LISTED_GROUPS)
        .collect()
    )
    total_rows = largest_groups[0].size if largest_groups else 0
    tasks = max(
        get_task_count(rows.sparkSession),
        math.ceil(total_rows / get_rows_per_task(rows.sparkSession)),
    )
    max_slice_rows = configured_rows or max(
        size_threshold, math.ceil(total_rows / tasks)
    )
    if (
        len(largest_groups) == _MOST_LISTED_GROUPS
        and largest_groups[-1].size > max_slice_rows
    ):
        return 0, _SkewedGroups(lit(True), tasks, max_slice_rows)
    skewed_sizes = {
        row.group: row.size
        for row in largest_groups
        if row.group is not None and row.size > max_slice_rows
    }
    if not skewed_sizes:
        return total_rows, None
    skewed_rows = sum(skewed_sizes.values())
    num_ranges = min(tasks, math.ceil(skewed_rows / size_threshold))
    return total_rows - skewed_rows, _SkewedGroups(
        group_hash.isin(*skewed_sizes), num_ranges, max_slice_rows
    )
