"""Exact substring deduplication across documents, using one suffix array per shard."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, when
from pyspark.sql.types import StructType

from cartlens.llm.arrays import (
    RaggedArray,
    Runs,
    changes,
    range_mask,
    mask_to_spans,
    row_sums,
    row_indices_at,
    window_start_mask,
)
from cartlens.llm.frames import to_arrow_table, result_schema, unpack_rows
from cartlens.llm.lending import DedupWindowSpec, fetch_remote_passages
from cartlens.llm.shards import MAX_DOC_ID, Shard, Shards
from cartlens.llm.suffix_array import SuffixArray
from cartlens.llm.words import BYTE_CODES

_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept_bytes binary"


def remove_repeated_bytes(
    docs: DataFrame, width: int = 50, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of ``width`` UTF-8 bytes that also occurs in a document with a smaller id.

    Each shard builds a suffix array and groups its suffixes by common prefix. Suffixes fetched from other shards
    are matched to these groups by binary search. A substring is a duplicate if its group contains an earlier
    document. Matches are computed on the original input and never cross document boundaries.

    Adds ``n_bytes``, ``n_removed``, the removed ``spans`` (zero-based byte offsets, end exclusive) and ``kept_bytes``.
    ``text`` is replaced by the remaining text, with U+FFFD for partially removed characters. Null text has zero bytes
    and stays null. Rows with equal ids are not deduplicated against each other, and null ids sort last. A shard grows
    to fit its longest text and needs about 100 bytes of memory per input byte.
    """
    shards = Shards(docs, shard_bytes)
    schema = result_schema(shards.packed, _RESULT_SCHEMA)
    remote_passages = fetch_remote_passages(
        shards, DedupWindowSpec(width, _split_into_bytes)
    )
    deduplicated = shards.deliver(
        remote_passages, partial(_remove_duplicate_spans, width, schema), schema
    )
    text = when(
        col("row.text").isNotNull(), make_valid_utf8(col("kept_bytes").cast("string"))
    )
    return unpack_rows(deduplicated.withColumn("text", text))


def _split_into_bytes(texts: RaggedArray) -> tuple[Runs, np.ndarray]:
    boundaries = np.arange(len(texts.values) + 1)
    return Runs(boundaries[:-1], boundaries[1:], texts.offsets), BYTE_CODES.take(
        texts.values
    )


def _remove_duplicate_spans(
    width: int, schema: StructType, shard: Shard, borrowed: pa.Table
) -> pa.Table:
    texts = shard.texts
    starts = _find_duplicate_starts(
        shard,
        RaggedArray.from_arrow(borrowed["passage"]),
        borrowed["doc_id"].to_numpy(),
        width,
    )
    duplicate_mask = range_mask(len(texts.values), starts, starts + width)
    results = {
        "row": shard.rows,
        "n_bytes": texts.lengths,
        "n_removed": row_sums(duplicate_mask, texts.offsets),
        "spans": mask_to_spans(duplicate_mask, texts.offsets),
        "kept_bytes": texts.where(~duplicate_mask).to_binary(),
    }
    return to_arrow_table(schema, results)


def _find_duplicate_starts(
    shard: Shard, passages: RaggedArray, passage_ids: np.ndarray, width: int
) -> np.ndarray:
    suffixes = SuffixArray(shard.texts.values, width)
    # Suffixes with the same prefix form a group, identified by its first suffix in sort order.
    repeat_ranks = suffixes.repeats()
    first_ranks = (
        np.maximum.accumulate(
            repeat_ranks * changes(repeat_ranks - np.arange(len(repeat_ranks)))
        )
        - 1
    )
    repeat_starts = suffixes.order[repeat_ranks]
    group_ids = np.arange(len(suffixes.order), dtype=np.int32)
    group_ids[repeat_starts] = suffixes.order[first_ranks]

    remote_starts = np.flatnonzero(window_start_mask(passages.offsets, width))
    matches = suffixes.find(passages.values, remote_starts)
    matches, remote_ids = (
        matches[matches >= 0],
        np.repeat(passage_ids, passages.lengths)[remote_starts[matches >= 0]],
    )

    is_repeated = np.zeros(len(group_ids), bool)
    is_repeated[np.concatenate([repeat_starts, group_ids[repeat_starts], matches])] = (
        True
    )
    starts = np.flatnonzero(is_repeated & window_start_mask(shard.texts.offsets, width))
    local_ids = shard.ids[row_indices_at(shard.texts.offsets, starts)]
    min_doc_ids = np.full(len(group_ids), MAX_DOC_ID)
    np.minimum.at(
        min_doc_ids,
        group_ids[np.concatenate([starts, matches])],
        np.concatenate([local_ids, remote_ids]),
    )
    return starts[min_doc_ids[group_ids[starts]] < local_ids]
