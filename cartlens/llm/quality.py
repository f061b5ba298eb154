"""Flag low-quality documents using count-based heuristics and per-language perplexity thresholds."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    exp,
    floor,
    greatest,
    hypot,
    lit,
    octet_length,
    sha2,
    sqrt,
    unhex,
)

from cartlens.llm.arrays import (
    RaggedArray,
    RangeHashes,
    Runs,
    changes,
    range_mask,
    distinct_mask,
    offsets_to_row_indices,
    row_sums,
    mix64,
    sort_hashes,
    window_start_mask,
)
from cartlens.llm.frames import pack_rows, store, unpack_rows
from cartlens.llm.kneser_ney import TextMetrics, TokenizedTexts, mean_losses
from cartlens.llm.words import (
    NOT_SPACE,
    utf8_start_mask,
    byte_lookup_table,
    split_words,
)
from cartlens.operators.joins import lookup_join
from cartlens.operators.quantiles import values_at_positions

MIN_WORDS = 20
REPEAT_WIDTH = 8
MAX_REPEATED_PERCENT = 30

_SYMBOLS = byte_lookup_table("#*$%&|<>")
_NOT_LINE_FEED = ~byte_lookup_table("\n")
_STANDARD_DEVIATIONS = 3
# Z-score of the upper quartile of a normal distribution.
_QUARTILE_DEVIATIONS = 0.6745
# Approximate standard deviation of typical document losses, in nats. Sets the uncertainty of a small-sample median.
_DEFAULT_SPREAD = 1.0
_LOSS_STEPS = 100
_MAX_BROADCAST_BYTES = 1 << 20
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "varied boolean, family long"
)


def evaluate_quality(
    docs: DataFrame,
    band: tuple[float, float] = (1 / 10, 3),
    order: int = 3,
    block_tokens: int = 500_000,
) -> DataFrame:
    """Compute quality metrics for each document and flag whether it is ``kept``.

    The base metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in an 8-gram that is
    repeated within the text). ``base_failed`` means fewer than 20 words, or more than 30% of them repeated.

    A Kneser-Ney model of the given ``order`` is trained on all distinct texts, ``block_tokens`` at a time, without
    pruning any word or n-gram in any language. Each word is predicted from the other texts and from the preceding part
    of its own, so neither a text nor its exact duplicates leak into its score; near-duplicates do. A word that begins
    with a symbol is always treated as unseen.

    A document is rejected if its ``perplexity`` is above ``max_perplexity`` (e.g. gibberish) or below
    ``min_perplexity`` (e.g. keyword stuffing). The bounds are the ``band`` factors times the median over the documents
    of the same ``lang`` that pass the base rules. The upper bound is at least three standard deviations above the
    language's median loss. The standard deviation is estimated from the upper quartile, which is robust to outliers,
    and includes the uncertainty of a small-sample median, so that rare languages are not dropped by chance.

    The model memorizes heavily duplicated prose, but one copy must remain for deduplication. Duplicates therefore count
    once toward the median, and ``varied`` texts (at least two thirds distinct bigrams) are exempt from the lower bound.

    Each row is evaluated individually, regardless of id or length. A null text has no words, and a text without words
    has no perplexity. A null ``lang`` is treated as a regular language.
    """
    scored = mean_losses(
        docs.select("text", _text_digest().alias("digest")),
        [lit(True)],
        order,
        block_tokens,
        held_out=True,
        predict_symbols=False,
        distinct=True,
        measures=TextMetrics(_METRICS_SCHEMA, _compute_metrics),
    )
    metrics = scored.select("row.*", col("losses")[0].alias("loss"))

    min_loss, max_loss = (col("median") + math.log(factor) for factor in band)
    stddev = hypot(col("spread"), _DEFAULT_SPREAD / sqrt("votes"))
    loss = col("loss")
    max_loss = greatest(max_loss, col("median") + _STANDARD_DEVIATIONS * stddev)
    quality_cols = {
        "perplexity": exp("loss"),
        "min_perplexity": exp(min_loss),
        "max_perplexity": exp(max_loss),
        "kept": ~col("base_failed")
        & (loss <= max_loss)
        & ((loss >= min_loss) | col("varied")),
    }
    result = lookup_join(
        _with_metrics(docs, metrics), _median_losses(docs, metrics), ["lang"], "left"
    ).withColumns(quality_cols)
    return unpack_rows(
        result.drop("lang", "loss", "family", "median", "spread", "votes")
    )


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _with_metrics(docs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Pack the documents with their ``lang``, and join their metrics and ``loss`` on the text digest."""
    return lookup_join(
        pack_rows(docs, lang=col("lang"), digest=_text_digest()),
        metrics,
        ["digest"],
        "left",
    ).drop("digest")


def _median_losses(docs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute each language's ``median`` loss, estimated standard deviation (``spread``) and sample size (``votes``)."""
    histogram = (
        _with_metrics(docs.select("text", "lang"), metrics)
        .where(~col("base_failed"))
        .groupBy("lang", "family")
        .agg(floor(avg(F.round(col("loss") * _LOSS_STEPS))).alias("step"))
        .groupBy("lang", "step")
        .count()
    )
    histogram = store(histogram, "losses")
    positions = {
        "middle": lambda count: floor(count / 2) + 1,
        "upper": lambda count: ceil(count * 3 / 4),
    }
    quantiles = values_at_positions(histogram, ["lang"], "step", "count", positions)
    medians = lookup_join(
        quantiles,
        histogram.groupBy("lang").agg(F.sum("count").alias("votes")),
        ["lang"],
    )
    median = col("middle") / _LOSS_STEPS
    upper_quartile = col("upper") / _LOSS_STEPS
    stddev = (upper_quartile - median) / _QUARTILE_DEVIATIONS
    medians = store(
        medians.select("lang", median.alias("median"), stddev.alias("spread"), "votes"),
        "median-losses",
    )
    estimated_bytes = medians.select(F.sum(octet_length("lang") + 32)).first()[0] or 0
    return broadcast(medians) if estimated_bytes <= _MAX_BROADCAST_BYTES else medians


def _compute_metrics(split: TokenizedTexts) -> dict:
    texts, words, byte_hashes, word_hashes = split
    ngram_stats = _WordWindowStats(word_hashes, words.offsets)
    n_words = np.diff(words.offsets)
    n_repeat_words = ngram_stats.repeated_words()
    return {
        "n_words": n_words,
        "word_chars": row_sums(
            NOT_SPACE.take(texts.values) & utf8_start_mask(texts.values), texts.offsets
        ),
        "n_symbols": row_sums(_SYMBOLS.take(texts.values), texts.offsets),
        "n_dup_lines": _count_duplicate_lines(texts, words, byte_hashes),
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words),
        "varied": 3 * ngram_stats.distinct_pairs() >= 2 * (n_words - 1),
        "family": ngram_stats.family(),
    }


class _WordWindowStats:
    """Per-text statistics over word n-grams."""

    def __init__(self, word_hashes: np.ndarray, offsets: np.ndarray):
        self._hashes = RangeHashes(word_hashes)
        self._offsets = offsets
        self._text_marks = np.repeat(
            mix64(np.arange(len(offsets) - 1)), np.diff(offsets)
        )

    def repeated_words(self) -> np.ndarray:
        starts, windows = self._windows(REPEAT_WIDTH)
        order, sorted_hashes = sort_hashes(windows.values ^ self._text_marks[starts])
        is_group_start = changes(sorted_hashes)
        starts = starts[order[~(is_group_start & np.roll(is_group_start, -1))]]
        return row_sums(
            range_mask(self._offsets[-1], starts, starts + REPEAT_WIDTH), self._offsets
        )

    def distinct_pairs(self) -> np.ndarray:
        starts, bigrams = self._windows(2)
        return row_sums(
            distinct_mask(bigrams.values ^ self._text_marks[starts]), bigrams.offsets
        )

    def family(self) -> np.ndarray:
        """Return each text's word trigram MinHash, which exact duplicates and most near-duplicates share."""
        _, trigrams = self._windows(3)
        return np.minimum.reduceat(
            np.append(trigrams.values, ~np.uint64(0)), trigrams.offsets[:-1]
        ).view(np.int64)

    def _windows(self, width: int) -> tuple[np.ndarray, RaggedArray]:
        starts = np.flatnonzero(window_start_mask(self._offsets, width))
        return starts, RaggedArray(
            self._hashes.windows(width)[starts], np.searchsorted(starts, self._offsets)
        )


def _count_duplicate_lines(
    texts: RaggedArray, words: Runs, byte_hashes: RangeHashes
) -> np.ndarray:
    lines = split_words(texts, _NOT_LINE_FEED)
    hashes = byte_hashes.between(lines.starts, lines.ends) ^ mix64(
        offsets_to_row_indices(lines.offsets)
    )
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    return row_sums(has_word & ~distinct_mask(hashes), lines.offsets)
