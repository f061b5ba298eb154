"""Exact set similarity join: find item pairs that share enough groups without enumerating every group's pairs.

Uses prefix filtering (Chaudhuri et al., ICDE 2006). Two items that share n groups must share one outside each
item's n - 1 widest groups. Those widest groups form the item's suffix, and candidates are generated only from
the rest, its prefix. The smaller item of a pair has a longer suffix, since matching an item of at least its own
size requires more overlap. As a result, crawler sessions only pair up items that they could make similar.
Suffix groups are then checked only for the candidates that could still reach the threshold.

Staged results compress too well for their size to predict the cost of a broadcast, so they use sort-merge joins.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartlens.operators.joins import lookup_join
from cartlens.workspace import stage, get_task_count

_ITEMS_PER_TILE = 500


def find_overlapping_pairs(
    members: DataFrame,
    min_item_overlap: Callable[[Column], Column],
    min_pair_overlap: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` with their group counts ``size_a``, ``size_b`` and ``shared``.

    ``members`` holds distinct (``item``, ``group``) rows. A pair qualifies if it shares at least
    ``min_pair_overlap(size_a, size_b)`` groups; that function must be symmetric and non-decreasing in each size.
    ``min_item_overlap(size)`` is a lower bound on the overlap of any qualifying pair with an item of that size.
    """
    thresholds = {
        "larger": min_item_overlap,
        "smaller": lambda size: min_pair_overlap(size, size),
    }
    with_cutoffs = stage(
        _with_cutoffs(_with_group_widths(members), thresholds), "cutoffs"
    )
    min_overlap = min_pair_overlap(col("size"), col("other_size"))
    candidates = _narrow_overlaps(with_cutoffs, min_overlap).where(
        col("shared") + col("cutoff.set_aside") >= min_overlap
    )

    # Any shared group not yet counted is wider than the pair's lower cutoff, which belongs to ``item``.
    suffixes = with_cutoffs.where(
        col("width") > least("smaller.width", "larger.width")
    ).select("item", "group", "width")
    other_members = with_cutoffs.select(
        col("item").alias("other"), "group", lit(True).alias("_found")
    )
    candidate_suffixes = lookup_join(
        candidates, suffixes.hint("merge"), ["item"], "left"
    )
    verified_pairs = (
        lookup_join(
            candidate_suffixes, other_members.hint("merge"), ["other", "group"], "left"
        )
        .groupBy("item", "other", "size", "other_size", col("shared").alias("_narrow"))
        .agg(
            count_if(col("_found") & (col("width") > col("cutoff.width"))).alias(
                "_wide"
            )
        )
        .withColumn("shared", col("_narrow") + col("_wide"))
        .where(col("shared") >= min_overlap)
    )
    sides = struct("item", "size"), struct(
        col("other").alias("item"), col("other_size").alias("size")
    )
    first = least(*sides)
    second = greatest(*sides)
    return verified_pairs.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
        "shared",
    )


def find_pairs_by_min_overlap(members: DataFrame, min_overlap: int) -> DataFrame:
    """Find item pairs that share at least ``min_overlap`` groups. See ``find_overlapping_pairs``."""
    return find_overlapping_pairs(
        members,
        lambda size: lit(min_overlap),
        lambda size, other_size: lit(min_overlap),
    )


def find_similar_pairs(members: DataFrame, min_jaccard: float) -> DataFrame:
    """Find item pairs with a Jaccard similarity of at least ``min_jaccard``. See ``find_overlapping_pairs``."""

    def ceil_with_tolerance(bound: Column) -> Column:
        return ceil(bound * (1 - 1e-12))

    return find_overlapping_pairs(
        members,
        lambda size: ceil_with_tolerance(size * min_jaccard),
        lambda size, other_size: ceil_with_tolerance(
            (size + other_size) * (min_jaccard / (1 + min_jaccard))
        ),
    )


def encode_group_ids(members: DataFrame) -> DataFrame:
    """Replace each ``group`` with a unique numeric ID, which is much cheaper to shuffle than a long string."""
    groups = stage(
        members.select("group")
        .distinct()
        .withColumn("number", monotonically_increasing_id()),
        "groups",
    )
    return lookup_join(members, groups.hint("merge"), ["group"]).selectExpr(
        "item", "number AS group"
    )


def _with_group_widths(members: DataFrame) -> DataFrame:
    """Add the number of items in each group as its ``width``."""
    members = stage(members, "members")
    widths = members.groupBy("group").agg(count("*").alias("width"))
    return stage(lookup_join(members, widths.hint("merge"), ["group"]), "widths")


def _with_cutoffs(
    members: DataFrame, thresholds: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Add each item's ``size`` and its prefix cutoffs as the ``smaller`` and the ``larger`` item of a pair.

    A cutoff holds the maximum group ``width`` in the prefix and the number of groups in the suffix (``set_aside``).
    """
    item_window = Window.partitionBy("item")

    def find_cutoff(needed: Column) -> Column:
        return F.min(when(col("set_aside") < needed, struct("width", "set_aside")))

    cutoffs = (
        members.groupBy("item", "width")
        .agg(count("*").alias("_groups"))
        .withColumns(
            {
                "size": F.sum("_groups").over(item_window),
                "set_aside": F.sum("_groups").over(item_window.orderBy(desc("width")))
                - col("_groups"),
            }
        )
        .where(col("size") >= thresholds["larger"](col("size")))
        .groupBy("item", "size")
        .agg(
            *(
                find_cutoff(threshold(col("size"))).alias(role)
                for role, threshold in thresholds.items()
            )
        )
        .where(col("larger.width") > 1)
    )
    return lookup_join(members.where(col("width") > 1), cutoffs.hint("merge"), ["item"])


def _narrow_overlaps(placed: DataFrame, needed: Column) -> DataFrame:
    """Count the groups in both items' prefixes. Wide groups are salted into tiles to spread them across tasks."""

    def select_prefixes(role: str, tile: Column) -> DataFrame:
        side = struct(col(role).alias("cutoff"), "size", "item").alias(role)
        prefixes = placed.where(col("width") <= col(role)["width"]).select(
            "group", tile.alias("_tile"), side
        )
        return prefixes.repartition(
            get_task_count(placed.sparkSession), "group", "_tile"
        )

    num_tiles = ceil(col("width") / _ITEMS_PER_TILE)
    lower = least("smaller", "larger")
    higher = greatest("smaller", "larger")
    return (
        select_prefixes("smaller", explode(sequence(lit(0), num_tiles - 1)))
        .join(
            select_prefixes("larger", pmod(xxhash64("item"), num_tiles)).hint("merge"),
            ["group", "_tile"],
        )
        .where("(smaller.size, smaller.item) < (larger.size, larger.item)")
        .select(
            lower["item"],
            higher["item"],
            lower["size"],
            higher["size"],
            lower["cutoff"],
        )
        .toDF("item", "other", "size", "other_size", "cutoff")
        .where(least("size", "other_size") >= needed)
        .groupBy("item", "other", "size", "other_size", "cutoff")
        .agg(count("*").alias("shared"))
    )
