"""Remove word sequences duplicated from earlier documents, using one FM-index per shard."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cartlens.llm.arrays import (
    RaggedArray,
    Runs,
    range_mask,
    mask_to_spans,
    offsets_to_row_indices,
    row_sums,
    row_indices_at,
    find_runs,
)
from cartlens.llm.fm_index import FMIndex
from cartlens.llm.frames import to_arrow_table, result_schema, unpack_rows
from cartlens.llm.lending import DedupWindowSpec, fetch_remote_passages
from cartlens.llm.shards import Shard, Shards
from cartlens.llm.words import hash_words, split_words

_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def remove_repeated_words(
    docs: DataFrame, width: int = 13, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every sequence of ``width`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Each shard indexes its own documents and the
    passages fetched from other shards. Its documents are then streamed through backward search, and a full-width match
    is a duplicate if its interval contains an earlier document. Matching uses the original input, before any removal.

    Adds ``n_words``, ``n_removed`` and the removed ``spans`` (zero-based word indices, end exclusive). These words and
    their trailing whitespace are removed from ``text``. A null text has no words and stays null. Rows with equal ids
    are not deduplicated against each other, and null ids sort last. A shard grows to fit its longest text.
    """
    shards = Shards(docs, shard_bytes)
    schema = result_schema(shards.packed, _RESULT_SCHEMA)
    remote_passages = fetch_remote_passages(shards, word_windows(width))
    return unpack_rows(
        shards.deliver(
            remote_passages, partial(_remove_duplicate_spans, width, schema), schema
        )
    )


def word_windows(width: int) -> DedupWindowSpec:
    """Build the deduplication spec for windows of ``width`` words."""

    def tokenize_and_hash(texts: RaggedArray) -> tuple[Runs, np.ndarray]:
        words = split_words(texts)
        return words, hash_words(texts, words)

    return DedupWindowSpec(width, tokenize_and_hash)


def _remove_duplicate_spans(
    width: int, schema: StructType, shard: Shard, borrowed: pa.Table
) -> pa.Table:
    words = split_words(shard.texts)
    ends = _find_duplicate_ends(shard, words, borrowed, width)
    is_duplicate = range_mask(len(words.starts), ends - width, ends)

    spans = find_runs(is_duplicate, words.offsets)
    size = len(shard.texts.values)
    byte_ends = np.minimum(
        np.append(words.starts, size)[spans.ends],
        shard.texts.offsets[offsets_to_row_indices(spans.offsets) + 1],
    )
    deduped = (
        shard.texts.where(~range_mask(size, words.starts[spans.starts], byte_ends))
        .to_binary()
        .view(pa.string())
    )
    results = {
        "row": shard.rows,
        "text": pc.if_else(shard.rows.field("text").is_valid(), deduped, None),
        "n_words": np.diff(words.offsets),
        "n_removed": row_sums(is_duplicate, words.offsets),
        "spans": mask_to_spans(is_duplicate, words.offsets),
    }
    return to_arrow_table(schema, results)


def _find_duplicate_ends(
    shard: Shard, words: Runs, borrowed: pa.Table, width: int
) -> np.ndarray:
    passages = RaggedArray.from_arrow(borrowed["passage"])
    remote_words = split_words(passages)
    word_bytes = [
        shard.texts.cut(words.starts, words.ends),
        passages.cut(remote_words.starts, remote_words.ends),
    ]
    encoded = pa.concat_arrays(
        [part.to_binary() for part in word_bytes]
    ).dictionary_encode()
    symbols = encoded.indices.to_numpy().astype(np.int64) + 1
    local_symbols = RaggedArray(symbols[: len(words.starts)], words.offsets)
    all_symbols = RaggedArray(
        symbols,
        np.append(words.offsets, remote_words.offsets[1:] + len(local_symbols.values)),
    )
    index = FMIndex(
        all_symbols,
        np.append(shard.ids, borrowed["doc_id"].to_numpy()),
        len(encoded.dictionary),
    )

    # The query documents are themselves indexed, so require two occurrences to exclude self-matches.
    matches = index.matching_statistics(local_symbols, width, occurrences=2)
    full_matches = np.flatnonzero(matches.lengths == width)
    is_duplicate = (
        index.earliest_ids(matches.intervals[:, full_matches])
        < shard.ids[row_indices_at(local_symbols.offsets, full_matches)]
    )
    return full_matches[is_duplicate] + 1
