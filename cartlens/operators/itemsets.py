"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, and a few hundred duplicates of one very large basket make all of its
subsets frequent. This module uses Apriori instead (Agrawal and Srikant, VLDB 1994): each level extends the
previous level's frequent itemsets by one item. Infrequent items are pruned first, which bounds the length of
any basket by the mean basket size divided by the minimum support.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, lit, sort_array, try_divide

from cartlens.operators.joins import lookup_join
from cartlens.workspace import checkpoint, stage


def frequent_sets(
    baskets: DataFrame, max_size: int, min_count: int, min_support: Fraction
) -> DataFrame:
    """Return frequent itemsets as sorted ``items`` with their ``basket_count`` and ``support`` across all ``baskets``.

    ``baskets`` must have an ``items`` array of distinct values. Identical baskets are merged into one weighted row.
    """
    weighted = checkpoint(
        _merge_duplicate_baskets(baskets.withColumn("weight", lit(1)))
    )
    num_baskets = weighted.agg(F.sum("weight")).first()[0] or 0
    count_threshold = max(min_count, math.ceil(min_support * num_baskets))

    def find_frequent(occurrences: DataFrame) -> DataFrame:
        counts = occurrences.groupBy("items").agg(F.sum("weight").alias("basket_count"))
        return stage(
            counts.where(col("basket_count") >= count_threshold), "frequent-sets"
        )

    singletons = weighted.selectExpr(
        "sha2(to_json(items), 256) AS basket", "weight", "explode(items) AS item"
    )
    singletons = singletons.withColumn("items", array("item"))
    levels = [find_frequent(singletons)]
    frequent_by_basket = lookup_join(
        singletons, levels[0], ["items"], "left_semi"
    ).groupBy("basket", "weight")
    pruned = checkpoint(
        _merge_duplicate_baskets(
            frequent_by_basket.agg(collect_list("item").alias("items"))
        )
    )

    prefixes = _extend_itemsets(
        pruned.selectExpr("slice(items, 1, 0) AS items", "items AS rest", "weight")
    )
    for _ in range(max_size - 1):
        candidates = _extend_itemsets(prefixes)
        levels.append(find_frequent(candidates))
        prefixes = lookup_join(candidates, levels[-1], ["items"], "left_semi")
    return reduce(DataFrame.unionByName, levels).withColumn(
        "support", try_divide("basket_count", lit(num_baskets))
    )


def _merge_duplicate_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy(sort_array("items").alias("items")).agg(
        F.sum("weight").alias("weight")
    )


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Generate candidates by extending each itemset with each later item in its basket (the ``rest`` column)."""
    return prefixes.selectExpr("*", "posexplode(rest) AS (at, item)").selectExpr(
        "array_append(items, item) AS items",
        "slice(rest, at + 2, size(rest)) AS rest",
        "weight",
    )
