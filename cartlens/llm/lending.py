"""Fetch, for each shard, the passages from other shards that its documents may duplicate.

Comparing all pairs of shards would be quadratic in corpus size. Instead, each text window is assigned an *anchor*:
the minimum hash of its k-grams (winnowing; Schleimer et al., SIGMOD 2003). Identical windows have the same anchor, and
consecutive windows that share an anchor form a *passage*. When an anchor occurs in several shards:

* a passage that also occurs in an earlier document fetches only that copy, regardless of the number of duplicates;
* the first occurrence of a passage fetches the earlier, different passages (*variants*) with the same anchor;
* if the anchor is *hot* (has too many variants, e.g. around a very common line), each window becomes its own anchor.

A shard therefore fetches at most a small multiple of its own size, and for every window that occurs in an earlier
document, it holds or fetches such an occurrence. Hashes only select what to fetch; the shard's index decides matches.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartlens.llm.arrays import (
    RaggedArray,
    RangeHashes,
    Runs,
    changes,
    unique_counts,
    merge_overlaps,
    ranges,
    offsets_to_row_indices,
    row_indices_at,
    find_runs,
    mix64,
    window_start_mask,
)
from cartlens.llm.frames import store
from cartlens.llm.parcels import (
    PARCELS,
    ShuffleRouter,
    decode_messages,
    records,
    encode_messages,
)
from cartlens.llm.shards import Shard, Shards, lookup_corpus_counts, count_repeats
from cartlens.operators.joins import lookup_join

_CACHE_BLOCK_SIZE = 1 << 14
_MAX_VARIANTS = 4
# Sentinel for a passage whose anchor was already found to be hot in its own shard; real anchors are odd.
_HOT_ANCHOR = 0
_CANDIDATE_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("content", "u8"),
        ("doc_id", "i8"),
        ("holder", "u4"),
        ("start", "u4"),
        ("length", "u4"),
    ]
)
_FETCH_REQUEST_DTYPE = np.dtype([("lender", "i8"), ("start", "u4"), ("length", "u4")])


class DedupWindowSpec(NamedTuple):
    """The deduplication window: ``width`` consecutive units, whose spans and hashes ``split`` extracts from texts."""

    width: int
    split: Callable[[RaggedArray], tuple[Runs, np.ndarray]]


def fetch_remote_passages(shards: Shards, windows: DedupWindowSpec) -> DataFrame:
    """Return the bytes (``passage``) fetched for each shard (``receiver``), with their source ``doc_id``."""
    if windows.width < 1:
        raise ValueError("a window must have a positive width")
    routes = shards.routes
    shared_anchors = count_repeats(shards, partial(_distinct_anchors, windows))
    candidates_df = shards.deliver(
        shared_anchors, partial(_emit_passage_candidates, windows, routes), PARCELS
    )
    requests_df = store(
        _plan_fetch_requests(routes, candidates_df, _MAX_VARIANTS), "loans"
    )
    is_hot = col("lender") == col("receiver")
    window_candidates_df = shards.deliver(
        requests_df.where(is_hot),
        partial(_emit_window_candidates, windows, routes),
        PARCELS,
    )
    requests_df = requests_df.where(~is_hot).unionByName(
        _plan_fetch_requests(routes, window_candidates_df, math.inf)
    )
    # Extract each passage once, even if every shard requests it; the join that fans it out can be split across tasks.
    ranges_df = requests_df.select(
        col("lender").alias("receiver"), "start", "end"
    ).distinct()
    passages_df = shards.deliver(
        ranges_df,
        _serve_fetch_requests,
        "lender long, start long, end long, doc_id long, passage binary",
    )
    return lookup_join(requests_df, passages_df, ["lender", "start", "end"]).select(
        "receiver", "doc_id", "passage"
    )


class _Passages:
    """The passages in a batch of texts, anchored on k-grams of ``anchor_width`` units."""

    def __init__(self, texts: RaggedArray, windows: DedupWindowSpec, anchor_width: int):
        self._units, unit_hashes = windows.split(texts)
        self._hashes = RangeHashes(unit_hashes)
        anchors = _compute_anchors(
            self._hashes.windows(anchor_width),
            windows.width - anchor_width + 1,
            len(unit_hashes),
        )
        anchors *= window_start_mask(self._units.offsets, windows.width)
        spans = find_runs(anchors, self._units.offsets)
        self._firsts = spans.starts
        self._ends = (
            spans.starts if anchor_width == windows.width else spans.ends - 1
        ) + windows.width
        self._texts = offsets_to_row_indices(spans.offsets)
        self.anchors = mix64(anchors[spans.starts])

    def offers(
        self,
        routes: ShuffleRouter,
        indices: np.ndarray,
        shard: Shard,
        shard_offsets: np.ndarray,
    ) -> np.ndarray:
        """Build candidates for the passages at ``indices``. ``shard_offsets`` maps text positions to shard positions."""
        unit_starts = self._firsts[indices]
        unit_ends = self._ends[indices]
        text_indices = self._texts[indices]
        byte_starts = self._units.starts[unit_starts] + shard_offsets[text_indices]
        return records(
            _CANDIDATE_DTYPE,
            anchor=routes.keys(self.anchors[indices]) | 1,
            content=self._hashes.between(unit_starts, unit_ends),
            doc_id=shard.ids[row_indices_at(shard.texts.offsets, byte_starts)],
            holder=np.full(len(byte_starts), shard.number),
            start=byte_starts,
            length=self._units.ends[unit_ends - 1] - self._units.starts[unit_starts],
        )


def _compute_anchors(
    hashes: np.ndarray, window_size: int, output_size: int
) -> np.ndarray:
    """Compute the sliding-window minimum of ``hashes`` with the low bit set, in blocks that fit the CPU cache."""
    anchors = np.zeros(output_size, np.uint64)
    for start in range(0, len(hashes), _CACHE_BLOCK_SIZE):
        minima = hashes[start : start + _CACHE_BLOCK_SIZE + window_size - 1]
        width = 1
        while width < window_size:
            step = min(width, window_size - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        anchors[start : start + len(minima)] = minima | np.uint64(1)
    return anchors


def _extract_anchored_passages(shard: Shard, windows: DedupWindowSpec) -> _Passages:
    """Extract passages. Anchors spanning two thirds of a window rarely match by chance and are few enough to shuffle."""
    return _Passages(shard.texts, windows, max(1, 2 * windows.width // 3))


def _distinct_anchors(windows: DedupWindowSpec, shard: Shard) -> np.ndarray:
    return unique_counts(_extract_anchored_passages(shard, windows).anchors)[0]


def _emit_passage_candidates(
    windows: DedupWindowSpec, routes: ShuffleRouter, shard: Shard, shared: pa.Table
) -> pa.Table:
    passages = _extract_anchored_passages(shard, windows)
    shared_indices = np.flatnonzero(
        lookup_corpus_counts(shared, routes.keys(passages.anchors)) > 1
    )
    candidates = passages.offers(
        routes, shared_indices, shard, np.zeros_like(shard.ids)
    )
    return _send_candidates(routes, candidates, shard.number, _MAX_VARIANTS)


def _emit_window_candidates(
    windows: DedupWindowSpec, routes: ShuffleRouter, shard: Shard, crowded: pa.Table
) -> pa.Table:
    starts = crowded["start"].to_numpy()
    texts = shard.texts.cut(starts, crowded["end"].to_numpy())
    passages = _Passages(texts, windows, windows.width)
    candidates = passages.offers(
        routes, np.arange(len(passages.anchors)), shard, starts - texts.offsets[:-1]
    )
    return _send_candidates(routes, candidates, shard.number, math.inf)


def _send_candidates(
    routes: ShuffleRouter, candidates: np.ndarray, shard: int, max_variants: float
) -> pa.Table:
    """Route the shard's first copy of each passage by anchor. Excess variants are routed by content to avoid skew."""
    candidates = candidates[
        np.lexsort((candidates["start"], candidates["content"], candidates["anchor"]))
    ]
    candidates = candidates[changes(candidates["anchor"], candidates["content"])]
    is_excess = (
        np.arange(len(candidates))
        - np.searchsorted(candidates["anchor"], candidates["anchor"])
        > max_variants
    )
    candidates["anchor"][is_excess] = _HOT_ANCHOR
    return routes.forward(
        candidates,
        np.where(is_excess, routes.keys(candidates["content"]), candidates["anchor"]),
        shard,
        hop=0,
    )


def _plan_fetch_requests(
    routes: ShuffleRouter, candidates_df: DataFrame, max_variants: float
) -> DataFrame:
    """Return the byte ranges each shard needs from a source shard (``lender``). A self-request marks a hot anchor."""

    def match_at_hop(incoming_df: DataFrame, hop: int) -> DataFrame:
        by_receiver = incoming_df.groupBy("receiver")
        schema = f"{PARCELS}, is_loan boolean"
        return by_receiver.applyInArrow(
            lambda parcels: _match_candidates(routes, hop, max_variants, parcels),
            schema,
        )

    request_dfs = []
    for hop in range(1, routes.hops + 1):
        messages_df = match_at_hop(candidates_df, hop)
        request_dfs.append(messages_df.where("is_loan"))
        candidates_df = messages_df.where("NOT is_loan")
    by_shard = reduce(DataFrame.unionByName, request_dfs).groupBy("receiver")
    return by_shard.applyInArrow(
        _merge_fetch_requests, "receiver long, lender long, start long, end long"
    )


def _match_candidates(
    routes: ShuffleRouter, hop: int, max_variants: float, parcels: pa.Table
) -> pa.Table:
    """Resolve one bucket's candidates into fetch requests. Intermediate hops forward the unresolved candidates."""
    candidates, _ = decode_messages(parcels, _CANDIDATE_DTYPE)
    candidates = candidates[
        np.lexsort(
            [candidates[name] for name in ("holder", "doc_id", "content", "anchor")]
        )
    ]
    anchors, doc_ids, shard_ids = (
        candidates[name].copy() for name in ("anchor", "doc_id", "holder")
    )
    is_new_variant = changes(anchors, candidates["content"])
    variant_starts = np.flatnonzero(is_new_variant)
    variant_ids = np.cumsum(is_new_variant) - 1
    first_copy = variant_starts[variant_ids]
    duplicates = np.flatnonzero(doc_ids > doc_ids[first_copy])
    originals = np.flatnonzero(doc_ids == doc_ids[first_copy])

    is_last_hop = hop == routes.hops
    low, high = (
        np.searchsorted(anchors[variant_starts], anchors[originals], side)
        for side in ("left", "right")
    )
    # Intermediate hops forward one variant more than the limit, so the last hop can detect that the anchor is hot.
    is_hot = (
        (high if is_last_hop else variant_ids[originals]) - low > max_variants
    ) | (anchors[originals] == _HOT_ANCHOR)
    should_pair = ~is_hot & is_last_hop
    forwarded = candidates[originals[~is_hot & (not is_last_hop)]]
    left = np.repeat(originals[should_pair], (high - low)[should_pair])
    right = variant_starts[ranges(low[should_pair], high[should_pair])]
    needs_fetch = (doc_ids[right] < doc_ids[left]) & (
        shard_ids[right] != shard_ids[left]
    )

    requesters = np.concatenate([duplicates, left[needs_fetch], originals[is_hot]])
    sources = np.concatenate(
        [first_copy[duplicates], right[needs_fetch], originals[is_hot]]
    )
    requests = records(
        _FETCH_REQUEST_DTYPE,
        lender=shard_ids[sources],
        start=candidates["start"][sources],
        length=candidates["length"][sources],
    )
    bucket = parcels["receiver"][0].as_py()
    messages = [
        encode_messages(requests, shard_ids[requesters], bucket),
        routes.forward(forwarded, forwarded["anchor"], bucket, hop),
    ]
    return pa.concat_tables(messages).append_column(
        "is_loan", pa.array(np.repeat([True, False], list(map(len, messages))))
    )


def _merge_fetch_requests(shard: tuple[pa.Scalar, ...], parcels: pa.Table) -> pa.Table:
    requests, _ = decode_messages(parcels, _FETCH_REQUEST_DTYPE)
    starts = requests["lender"] << 32 | requests["start"]
    order = np.argsort(starts)
    starts, ends = merge_overlaps(starts[order], (starts + requests["length"])[order])
    receiver = np.full(len(starts), shard[0].as_py())
    return pa.table(
        {
            "receiver": receiver,
            "lender": starts >> 32,
            "start": starts % 2**32,
            "end": ends % 2**32,
        }
    )


def _serve_fetch_requests(shard: Shard, wanted: pa.Table) -> pa.Table:
    starts = wanted["start"].to_numpy()
    ends = wanted["end"].to_numpy()
    doc_ids = shard.ids[row_indices_at(shard.texts.offsets, starts)]
    passages = shard.texts.cut(starts, ends).to_binary()
    return pa.table(
        {
            "lender": wanted["receiver"],
            "start": starts,
            "end": ends,
            "doc_id": doc_ids,
            "passage": passages,
        }
    )
