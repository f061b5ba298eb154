"""Page-level pruning for sorted Parquet files.

Parquet stores min/max statistics for every page. When files are sorted by a numeric column and have small pages,
a few range predicates on that column read only the matching pages, regardless of file size.
"""

from __future__ import annotations

from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from cartlens.operators.joins import lookup_join

# Writer options for files that are read with range predicates.
SHORT_PAGES = {"parquet.page.row.count.limit": "500"}

# Maximum number of range predicates; up to this many distinct values use point lookups.
MOST_RANGES = 256

_COARSENING_BITS = 8


def prune_to_matching_rows(
    stored_df: DataFrame, touched: DataFrame, column: str, bucket_bits: int
) -> DataFrame:
    """Return the rows of ``stored_df`` whose value in the integer ``column`` occurs in ``touched``.

    Small batches use point lookups. Larger ones use one range per bucket of ``2**bucket_bits`` values, widening the
    buckets until at most ``MOST_RANGES`` remain. This bounds the filter size; a semi join removes false positives.
    """
    for bits in chain([0], count(bucket_bits, _COARSENING_BITS)):
        buckets_df = touched.groupBy(shiftright(column, min(bits, 63))).agg(
            F.min(column), F.max(column)
        )
        if (
            len(bounds := buckets_df.coalesce(1).limit(MOST_RANGES + 1).collect())
            <= MOST_RANGES
        ):
            break
    predicates = (
        f"({column} >= {low}L AND {column} <= {high}L)"
        for _, low, high in bounds
        if low is not None
    )
    pruned_df = stored_df.where(" OR ".join(predicates) or "false")
    return (
        lookup_join(pruned_df, touched.select(column).distinct(), [column], "left_semi")
        if bits
        else pruned_df
    )
