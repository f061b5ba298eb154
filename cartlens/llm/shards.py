"""Partition documents into shards of bounded size, and count their hashes across the corpus."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from cartlens.llm.arrays import RaggedArray, unique_counts, find_sorted
from cartlens.llm.frames import group_for_cogroup, pack_rows
from cartlens.llm.parcels import (
    PARCELS,
    ShuffleRouter,
    decode_messages,
    records,
    encode_messages,
)

MAX_DOC_ID = np.iinfo(np.int64).max

_SHARDS_PER_BUCKET = 8
_KEY_COUNT_DTYPE = np.dtype([("key", "i8"), ("count", "u4")])


class Shard(NamedTuple):
    """A shard loaded in a task. Row order is deterministic, and null ids are treated as ``MAX_DOC_ID``."""

    number: int
    rows: pa.StructArray
    ids: np.ndarray
    texts: RaggedArray


def _open(key: tuple[pa.Scalar], table: pa.Table) -> Shard:
    rows = table["row"].combine_chunks()
    keys = pa.table(
        {
            "id": rows.field("doc_id").cast(pa.int64()).fill_null(MAX_DOC_ID),
            "text": rows.field("text"),
        }
    )
    order = pc.sort_indices(keys, [("id", "ascending"), ("text", "ascending")])
    rows = rows.take(order)
    return Shard(
        key[0].as_py(),
        rows,
        keys["id"].take(order).to_numpy(),
        RaggedArray.from_arrow(rows.field("text")),
    )


class Shards:
    """Whole documents, hash-partitioned by id and text into shards of about ``shard_bytes``.

    Large sources and duplicate texts cannot skew a shard; duplicates are only colocated if their ids match too. All
    stages of a query plan reuse the same shuffle of the texts, and a retried task sees exactly the same rows as the
    failed attempt.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int):
        total_bytes = (
            docs.select(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0]
            or 1
        )
        n_shards = math.ceil(total_bytes / shard_bytes)
        self.routes = ShuffleRouter.to(math.ceil(n_shards / _SHARDS_PER_BUCKET))
        self.packed = pack_rows(
            docs, shard=pmod(xxhash64("doc_id", "text"), lit(n_shards))
        )

    def map(
        self, func: Callable[[Shard], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each shard."""
        return group_for_cogroup(self.packed, "shard").applyInArrow(
            lambda key, table: func(_open(key, table)), schema
        )

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[Shard, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the shards with ``messages`` by ``receiver`` and apply ``func`` to each shard and its messages."""
        cogrouped = group_for_cogroup(self.packed, "shard").cogroup(
            messages.groupBy("receiver")
        )
        return cogrouped.applyInArrow(
            lambda key, table, received: func(_open(key, table), received), schema
        )


def count_repeats(
    shards: Shards, hash_func: Callable[[Shard], np.ndarray]
) -> DataFrame:
    """Return messages giving each shard the corpus-wide counts of its hashes that occur more than once.

    Counts are pre-aggregated in each shard and again at every hop, so even a hot key costs only one record per sender.
    Hashes that collide on a key are counted together; collisions are rare and consistent across shards.
    """
    router = shards.routes

    def emit_local_counts(shard: Shard) -> pa.Table:
        keys, counts = unique_counts(router.keys(hash_func(shard)))
        return router.forward(
            records(_KEY_COUNT_DTYPE, key=keys, count=counts), keys, shard.number, hop=0
        )

    def aggregate_and_reply(messages: DataFrame, hop: int) -> DataFrame:
        def merge_and_forward(
            stop: tuple[pa.Scalar, ...], parcels: pa.Table
        ) -> pa.Table:
            sums, _ = _sums(decode_messages(parcels, _KEY_COUNT_DTYPE)[0])
            return router.forward(sums, sums["key"], stop[0].as_py(), hop)

        if hop == router.hops:
            return messages.groupBy("receiver").applyInArrow(
                _sum_bucket_counts, PARCELS
            )
        totals = aggregate_and_reply(
            messages.groupBy("receiver").applyInArrow(merge_and_forward, PARCELS),
            hop + 1,
        )
        return (
            group_for_cogroup(messages, "receiver")
            .cogroup(totals.groupBy("receiver"))
            .applyInArrow(_relay_counts, PARCELS)
        )

    return aggregate_and_reply(shards.map(emit_local_counts, PARCELS), hop=1)


def lookup_corpus_counts(repeats: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Look up each key's corpus count in the ``count_repeats`` replies to its sender, defaulting to 1."""
    key_counts, _ = decode_messages(repeats, _KEY_COUNT_DTYPE)
    order = np.argsort(key_counts["key"])
    return np.append(key_counts["count"][order], 1)[
        find_sorted(key_counts["key"][order], keys)
    ]


def _sums(key_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key, returning the totals and each input record's index into them."""
    keys, inverse = np.unique(key_counts["key"], return_inverse=True)
    counts = np.minimum(
        np.bincount(inverse, key_counts["count"]), np.iinfo(np.uint32).max
    )
    return records(_KEY_COUNT_DTYPE, key=keys, count=counts), inverse


def _sum_bucket_counts(bucket: tuple[pa.Scalar, ...], parcels: pa.Table) -> pa.Table:
    key_counts, senders = decode_messages(parcels, _KEY_COUNT_DTYPE)
    sums, inverse = _sums(key_counts)
    return _encode_count_replies(
        key_counts["key"], sums["count"][inverse], senders, bucket[0].as_py()
    )


def _relay_counts(
    stop: tuple[pa.Scalar, ...], parcels: pa.Table, repeats: pa.Table
) -> pa.Table:
    key_counts, senders = decode_messages(parcels, _KEY_COUNT_DTYPE)
    return _encode_count_replies(
        key_counts["key"],
        lookup_corpus_counts(repeats, key_counts["key"]),
        senders,
        stop[0].as_py(),
    )


def _encode_count_replies(
    keys: np.ndarray, counts: np.ndarray, senders: np.ndarray, stop: int
) -> pa.Table:
    repeated = np.flatnonzero(counts > 1)
    return encode_messages(
        records(_KEY_COUNT_DTYPE, key=keys[repeated], count=counts[repeated]),
        senders[repeated],
        stop,
    )
