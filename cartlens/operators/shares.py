"""One-line summaries of each group's percentage breakdown by label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from cartlens.functions.text import format_percent
from cartlens.operators.ranking import top_per_group

# Report label for everything outside the top labels (Chinese for "others").
OTHER_LABEL = "其他"

_COUNTS_TYPE = "ARRAY<STRUCT<label: STRING, weight: BIGINT>>"

_SHARE_LISTING_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION share_listing(leaders {_COUNTS_TYPE}, whole BIGINT) RETURNS STRING
RETURN array_join(
    transform(
        array_append(
            leaders,
            struct('{OTHER_LABEL}' AS label, aggregate(leaders, whole, (rest, c) -> rest - c.weight) AS weight)
        ),
        c -> c.label || ':' || bround(CAST(c.weight * 100 AS DECIMAL(19)) / whole, 2) || '%'
    ),
    ', '
)"""

_SHARE_SUMMARY_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION share_summary(counts {_COUNTS_TYPE}, total BIGINT DEFAULT NULL) RETURNS STRING
RETURN share_listing(
    slice(
        array_sort(
            filter(counts, c -> c.label IS NOT NULL),
            (a, b) -> CASE WHEN a.weight != b.weight THEN int(sign(b.weight - a.weight))
                           WHEN a.label < b.label THEN -1 WHEN a.label > b.label THEN 1 ELSE 0 END
        ),
        1,
        2
    ),
    greatest(coalesce(total, aggregate(counts, 0L, (so_far, c) -> so_far + if(c.label IS NULL, 0, c.weight))), 1)
)"""


def register_share_summary(spark: SparkSession) -> None:
    """Register the SQL function ``share_summary(counts, total)``, which returns the same text as the function below.

    ``counts`` is an array of (label, weight) with unique labels, such as ``collect_list(struct(label, n))``. It
    may be truncated to the top two labels if ``total``, the combined weight of all non-null labels, is provided.
    """
    spark.sql(_SHARE_LISTING_DDL)
    spark.sql(_SHARE_SUMMARY_DDL)


def share_summary(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    weight_col: str | None = None,
    top_n: int = 2,
    rest_label: str = OTHER_LABEL,
) -> DataFrame:
    """Return each group's ``total`` weight and a ``summary`` like ``A:66.67%, B:16.67%, 其他:16.67%``.

    The summary lists the ``top_n`` labels by weight (ties go to the smaller label) and always ends with the remainder.
    Null labels count towards ``total`` but not the percentages. Without ``weight_col``, each row has weight 1.
    Only the top labels are collected, so a group may have any number of distinct labels.
    """
    weights = df.groupBy(*keys, label_col).agg(
        (F.sum(weight_col) if weight_col else count("*")).alias("_weight")
    )
    has_label = col(label_col).isNotNull()
    top_labels = top_per_group(
        weights,
        keys,
        [has_label.desc(), desc("_weight"), label_col],
        top_n,
        place="_place",
    ).where(has_label)
    top_entry = struct(
        "_place",
        col(label_col).cast("string").alias("label"),
        col("_weight").alias("weight"),
    )
    group_totals = (
        weights.unionByName(
            top_labels.select(*keys, top_entry.alias("_leader")),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            F.sum("_weight").alias("total"),
            F.sum(when(has_label, col("_weight"))).alias("_labelled"),
            F.sum("_leader.weight").alias("_leading"),
            sort_array(collect_list("_leader")).alias("_leaders"),
        )
    )
    denominator = coalesce("_labelled", lit(1))

    def format_share(label: Column, weight: Column) -> Column:
        return concat(label, lit(":"), format_percent(weight, denominator))

    top_shares = transform(
        "_leaders", lambda entry: format_share(entry["label"], entry["weight"])
    )
    other_share = format_share(
        lit(rest_label), denominator - coalesce("_leading", lit(0))
    )
    return group_totals.select(
        *keys, "total", concat_ws(", ", top_shares, other_share).alias("summary")
    )
