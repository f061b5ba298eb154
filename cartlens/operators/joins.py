"""Joins that stay balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using null-safe equality on ``keys``, whose types must match on both sides.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the output partitioning; aggregating by the same keys before or after the join prevents it.
    Adding a hash of the keys to the join condition forces a dedicated shuffle and makes the sort cheap. A small
    ``lookup_df`` is still broadcast.
    """
    if mismatched := [
        key for key in keys if dict(df.dtypes)[key] != dict(lookup_df.dtypes)[key]
    ]:
        raise TypeError(
            f"the keys {mismatched} have different types on the two sides, so they would hash differently"
        )
    key_aliases = {key: f"_their_{key}" for key in keys}
    left_keys, right_keys = (
        [f"`{name}`" for name in names] for names in (keys, key_aliases.values())
    )
    hash_condition = (
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})"
    )
    condition = " AND ".join(
        [hash_condition, *map("{} <=> {}".format, left_keys, right_keys)]
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this does not shuffle a whole group into one task."""
    return lookup_join(
        df,
        df.groupBy(*keys).agg(*(expr.alias(name) for name, expr in aggregates.items())),
        keys,
    )
