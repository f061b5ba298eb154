"""Mix possibly overlapping data sources according to target weights."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    lit,
    sequence,
    shiftright,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from cartlens.llm.frames import to_arrow_table, pack_rows, store, unpack_rows
from cartlens.llm.quotas import Pattern, Source, capped_targets, allocate_tokens
from cartlens.llm.words import word_count
from cartlens.operators.joins import lookup_join
from cartlens.workspace import get_task_count

MOST_PATTERNS = 200_000

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_PLAN = (
    "pattern array<string>, pattern_size long, ends array<long>, "
    "quotas array<struct<source: string, source_size: long, target: double>>"
)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    epochs: float = 1.0,
    max_epochs: int = 2,
    sources: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled, and for which sources.

    The total budget is ``epochs`` times the corpus word count, split by ``weights``: a mapping, or a function that
    builds one from the observed sources (sorted by code point, nulls last). ``sources`` is an array of a document's
    sources and defaults to just its ``source``. Spark sums the word counts per membership pattern, and a min-cost flow
    over these totals fills the source targets with minimal repetition. Each pattern's documents are then cycled through
    in a seeded order and split into consecutive ranges, one per source. A whole document is assigned to the range that
    contains its midpoint, so each allocation is accurate to within one document, and no document is sampled more than
    ``max_epochs`` times.

    Adds ``size`` (word count), the ``quotas`` of the document's sources (``source``, ``source_size``, ``target``),
    ``drawn_for`` (one source per copy) and ``taken`` (sampled words, including repeats). Null is treated as a regular
    source. Documents with no words, or no source with a positive weight, are not sampled. Every row is treated as a
    document, regardless of id or length. Raises ``ValueError`` if there are more than ``MOST_PATTERNS`` patterns,
    because planning runs on the driver.
    """
    sources = array(col("source")) if sources is None else sources
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    rows = pack_rows(
        docs,
        pattern=array_sort(
            array_distinct(coalesce(sources.cast("array<string>"), array()))
        ),
        size=word_count(col("text")),
        draw=sample_hash,
        # Bucket by hash range so that the prefix sum of even the largest source is spread across many tasks.
        stretch=shiftright(
            sample_hash, 64 - (8 * get_task_count(docs.sparkSession)).bit_length()
        ),
    )
    buckets = store(
        rows.groupBy("pattern", "stretch").agg(F.sum("size").alias("size")), "mix-sizes"
    )
    plan = _plan_mix(buckets, weights, epochs, max_epochs)
    buckets = buckets.select(
        "pattern",
        "stretch",
        _exclusive_prefix_sum(["pattern"], "stretch").alias("start"),
    )

    joined = rows.join(lookup_join(buckets, plan, ["pattern"]), ["pattern", "stretch"])
    doc_offset = col("start") + _exclusive_prefix_sum(["pattern", "stretch"], "draw")
    joined = joined.withColumn("middle", doc_offset + col("size") / 2)
    epoch_indices = sequence(lit(0), lit(max_epochs - 1))
    midpoints = transform(
        epoch_indices, lambda epoch: col("middle") + epoch * col("pattern_size")
    )
    assigned_sources = transform(
        F.filter(
            midpoints,
            lambda midpoint: (midpoint < array_max("ends")) & (col("size") > 0),
        ),
        lambda midpoint: col("pattern")[
            F.size(F.filter("ends", lambda end: end <= midpoint))
        ],
    )
    mixed = joined.select("row", "size", "quotas", assigned_sources.alias("drawn_for"))
    return unpack_rows(mixed.withColumn("taken", col("size") * F.size("drawn_for")))


def _exclusive_prefix_sum(keys: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _pattern_sizes(buckets: DataFrame) -> dict[Pattern, int]:
    rows = (
        buckets.groupBy("pattern").agg(F.sum("size")).limit(MOST_PATTERNS + 1).collect()
    )
    if len(rows) > MOST_PATTERNS:
        raise ValueError(
            f"the documents have more than {MOST_PATTERNS} combinations of sources; use coarser sources"
        )
    return {
        tuple(pattern): size
        for pattern, size in sorted(
            rows, key=lambda row: list(map(_source_sort_key, row.pattern))
        )
    }


def _plan_mix(
    buckets: DataFrame, weights: Weights, epochs: float, max_epochs: int
) -> DataFrame:
    """Build the sampling plan, with one row per pattern.

    ``ends`` holds the end of each source's allocation, as a word offset into the pattern's repeated documents.
    """
    sizes = _pattern_sizes(buckets)
    source_sizes: Counter[Source] = Counter()
    for pattern, size in sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    weights = (
        weights(sorted(source_sizes, key=_source_sort_key))
        if callable(weights)
        else weights
    )
    targets = capped_targets(
        source_sizes, weights, epochs * sum(sizes.values()), max_epochs
    )
    allocations = allocate_tokens(
        sizes, {source: round(target) for source, target in targets.items()}, max_epochs
    )
    plan = {
        "pattern": list(sizes),
        "pattern_size": list(sizes.values()),
        "ends": [
            list(accumulate(allocations[source].get(pattern, 0) for source in pattern))
            for pattern in sizes
        ],
        "quotas": [
            [
                (source, source_sizes[source], float(targets[source]))
                for source in pattern
            ]
            for pattern in sizes
        ],
    }
    schema = StructType.fromDDL(_PLAN)
    return buckets.sparkSession.createDataFrame(to_arrow_table(schema, plan), schema)
