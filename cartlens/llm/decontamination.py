"""Benchmark contamination detection for training documents, using an Aho-Corasick automaton."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, pmod, xxhash64

from cartlens.llm.arrays import (
    RaggedArray,
    Runs,
    range_mask,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    row_indices_at,
    find_runs,
    build_struct_lists,
)
from cartlens.llm.frames import annotate, bounded_slices, pack_rows, store, unpack_rows
from cartlens.llm.words import (
    LETTER_OR_DIGIT,
    utf8_start_mask,
    lower_ascii,
    split_words,
)

_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    width: int = 13,
    min_hit_percent: float = 5,
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag the words in each document that are covered by an n-gram from a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Each of an item's
    ``text_columns``, such as its question and answer, is split into n-grams of ``width`` words; a shorter text forms a
    single n-gram. All n-grams go into one broadcast automaton, so the documents are read once and never shuffled.
    If the n-grams exceed ``automaton_bytes`` (an automaton needs about 50 times their size in memory), they are
    hash-partitioned across several passes.

    Adds ``n_words``, ``n_hit``, the sorted matching ``item_ids`` (as strings), the matched ``spans`` (zero-based,
    end-exclusive code point offsets into the original text, plus the same range in words), and ``contaminated``, which
    is true if there are hits and they cover at least ``min_hit_percent`` percent of the words. Each row is evaluated
    independently, regardless of its id or length. Null text has no words, an item without words matches nothing,
    duplicate items count once, and a null ``item_id`` becomes an empty string.
    """
    text_col = explode(array(*text_columns)).alias("text")
    items_df = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), text_col
    )
    ngrams_df = store(
        items_df.mapInArrow(
            partial(_extract_item_windows, width), "item_id string, window binary"
        ),
        "test-windows",
    )
    total_bytes = (
        ngrams_df.select(F.sum(F.length("window") + F.length("item_id"))).first()[0]
        or 1
    )
    n_passes = math.ceil(total_bytes / automaton_bytes)

    hits_df = pack_rows(
        docs, item_ids=array().cast("array<string>"), spans=array().cast(_SPANS_TYPE)
    )
    for pass_index in range(n_passes):
        shard_df = ngrams_df.where(
            pmod(xxhash64("item_id", "window"), lit(n_passes)) == pass_index
        )
        automaton = docs.sparkSession.sparkContext.broadcast(
            _build_automaton(shard_df.toArrow())
        )
        hits_df = annotate(
            store(hits_df, "test-hits") if pass_index else hits_df,
            partial(_scan, automaton),
            _RESULT_SCHEMA,
        )
    n_hit = col("n_hit")
    return unpack_rows(
        hits_df.withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words")),
        )
    )


class _NormalisedTexts(NamedTuple):
    """A batch of texts concatenated into one string, with words delimited by spaces and two spaces between texts."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    original: Runs


def _normalise(texts: RaggedArray) -> _NormalisedTexts:
    words = split_words(texts, LETTER_OR_DIGIT)
    lengths = words.ends - words.starts
    starts = (
        lengths_to_offsets(lengths + 1)[:-1] + offsets_to_row_indices(words.offsets) + 1
    )
    buffer = np.full(
        lengths.sum() + len(lengths) + len(words.offsets), ord(" "), np.uint8
    )
    word_bytes = lower_ascii(texts).values[LETTER_OR_DIGIT.take(texts.values)]
    buffer[range_mask(len(buffer), starts, starts + lengths)] = word_bytes
    # Latin-1 maps each byte to one character, so the automaton's match positions are byte offsets.
    return _NormalisedTexts(
        buffer.tobytes().decode("latin-1"), starts, starts + lengths, words
    )


def _extract_item_windows(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(batch["text"]):
            text, starts, ends, words = _normalise(
                RaggedArray.from_arrow(batch["text"][row_slice])
            )
            row_indices = offsets_to_row_indices(words.offsets)
            first_word = np.arange(len(starts))
            last_word = (
                np.minimum(first_word + width, words.offsets[row_indices + 1]) - 1
            )
            is_valid = (last_word - first_word + 1 == width) | (
                first_word == words.offsets[row_indices]
            )
            ngrams = [
                text[a - 1 : b + 1].encode("latin-1")
                for a, b in zip(starts[is_valid], ends[last_word[is_valid]])
            ]
            item_ids = batch["item_id"][row_slice].take(row_indices[is_valid])
            yield pa.record_batch(
                {"item_id": item_ids, "window": pa.array(ngrams, pa.binary())}
            )


def _build_automaton(ngrams: pa.Table) -> ahocorasick.Automaton | None:
    """Build an automaton mapping each n-gram to its word count and item ids. Returns None if there are no n-grams."""
    automaton = ahocorasick.Automaton()
    for row in (
        ngrams.group_by("window").aggregate([("item_id", "distinct")]).to_pylist()
    ):
        automaton.add_word(
            row["window"].decode("latin-1"),
            (row["window"].count(b" ") - 1, row["item_id_distinct"]),
        )
    automaton.make_automaton()
    return automaton if len(automaton) else None


def _scan(automaton: Broadcast, batch: pa.RecordBatch) -> dict:
    """Scan a batch with one automaton and merge its hits with those from earlier passes."""
    texts = RaggedArray.from_arrow(batch["row"].field("text"))
    text, starts, _, words = _normalise(texts)
    matches = list(automaton.value.iter(text)) if automaton.value else []
    ends = np.searchsorted(
        starts, np.array([position for position, _ in matches], np.int64)
    )
    hit_mask = range_mask(
        len(starts),
        ends - np.array([length for _, (length, _) in matches], np.int64),
        ends,
    )

    prev_spans = batch["spans"].flatten()
    prev_starts = (
        words.offsets[batch["spans"].value_parent_indices().to_numpy()]
        + prev_spans.field("first_word").to_numpy()
    )
    hit_mask |= range_mask(
        len(starts), prev_starts, prev_starts + prev_spans.field("n_words").to_numpy()
    )
    item_ids = [set(ids) for ids in batch["item_ids"].to_pylist()]
    for row, (_, (_, ids)) in zip(
        row_indices_at(words.offsets, ends - 1).tolist(), matches
    ):
        item_ids[row].update(ids)
    return {
        "n_words": np.diff(words.offsets),
        "n_hit": row_sums(hit_mask, words.offsets),
        "item_ids": [sorted(ids) for ids in item_ids],
        "spans": _to_original_spans(texts, words, find_runs(hit_mask, words.offsets)),
    }


def _to_original_spans(texts: RaggedArray, words: Runs, spans: Runs) -> pa.Array:
    row_indices = offsets_to_row_indices(spans.offsets)
    byte_offsets = np.stack(
        [
            texts.offsets[row_indices],
            words.starts[spans.starts],
            words.ends[spans.ends - 1],
        ]
    )
    row_start, start, end = byte_offsets - np.searchsorted(
        np.flatnonzero(~utf8_start_mask(texts.values)), byte_offsets
    )
    return build_struct_lists(
        spans.offsets,
        start=start - row_start,
        end=end - row_start,
        first_word=spans.starts - words.offsets[row_indices],
        n_words=spans.ends - spans.starts,
    )
