"""An exact Jaccard self-join on word shingles that clusters near duplicates without enumerating all their pairs.

1. Count shingles across the corpus and deduplicate documents with identical shingle sets.
2. Apply prefix filtering: two similar sets share one of their rarest shingles (Xiao et al., WWW 2008). Sets sharing
   such a shingle are assigned to the *neighbourhood* of their smallest id, so every edge lies in some neighbourhood.
3. Hash-partition each neighbourhood into *tiles* of bounded size. In each tile, find candidate pairs with an R-tree
   of count vectors, verify them, and emit at most one edge per set.
4. If a neighbourhood has multiple tiles, query all of them with the sets still outside its largest component.

The cost is therefore linear in the size of a cluster of exact or near duplicates. It is quadratic only for a cluster
whose pairs all fall just below the threshold, and even then task size is bounded and no pairs are written.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from cartlens.llm.arrays import (
    RaggedArray,
    RangeHashes,
    lengths_to_offsets,
    distinct_mask,
    ranges,
    offsets_to_row_indices,
    row_sums,
    mix64,
)
from cartlens.llm.count_tree import SetSimilarityMatcher
from cartlens.llm.frames import pack_rows, store, unpack_rows
from cartlens.llm.parcels import ShuffleRouter
from cartlens.llm.shards import Shard, Shards, lookup_corpus_counts, count_repeats
from cartlens.llm.words import hash_words, lower_ascii, split_words
from cartlens.operators.graph import connected_components
from cartlens.operators.joins import lookup_join, with_group_totals

_EDGE_SCHEMA = "a long, b long"
_PROFILE_SCHEMA = "doc_id long, n_shingles long, digest binary, shared binary, rarest array<long>, n_leading long"
# Fixed overhead per set, in shingles, when sizing tiles. Limits how many tiny sets end up in one tile.
_SET_OVERHEAD = 200


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A document's shingles are its distinct ``width``-word n-grams, ASCII-lowercased and compared by 64-bit hash; a
    shorter text is a single shingle. No matches are missed and candidates are never capped. Count vectors have
    ``coordinates`` token buckets. A tile holds about ``tile_shingles`` shingles, or its largest set if that is bigger.

    Rows with a null id, a null text or no words match nothing. Rows that share an id are treated as one document with
    the union of their matches. Other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        coordinates: int = 128,
        tile_shingles: int = 500_000,
        shard_bytes: int = 1 << 20,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )
        self._similarity = Fraction(threshold).limit_denominator(10**6)
        self._coordinates = coordinates
        self._tile_shingles = tile_shingles
        shards = Shards(docs.select("doc_id", "text"), shard_bytes)
        counts = count_repeats(
            shards, lambda shard: _build_shingle_sets(shard.texts, width).values
        )
        profiles = shards.deliver(
            counts,
            partial(_profile_documents, shards.routes, width, self._similarity),
            _PROFILE_SCHEMA,
        )
        self._profiles = store(profiles, "shingle-profiles")
        self._linkable = self._profiles.dropna(subset=["doc_id", "digest"])
        profile_aggs = (
            any_value(name).alias(name)
            for name in ("n_shingles", "shared", "rarest", "n_leading")
        )
        distinct_sets = self._linkable.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), *profile_aggs
        )
        self._sets = store(distinct_sets, "shingle-sets")
        self._members = _assign_neighbourhoods(self._sets, tile_shingles)

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id)."""
        edges = store(
            self._search(
                _self_join_tiles(self._members), _find_spanning_edges, _EDGE_SCHEMA
            ),
            "links",
        )
        components = connected_components(
            store(self.copies(), "copies").toDF("a", "b").unionByName(edges)
        )
        multi_tile_members = self._members.where("tiles > 1")
        if not multi_tile_members.isEmpty():
            assignments = _unmatched_query_tiles(
                multi_tile_members, components, self._tile_shingles
            )
            cross_tile_edges = store(
                self._search(assignments, _find_spanning_edges, _EDGE_SCHEMA), "links"
            )
            if not cross_tile_edges.isEmpty():
                components = connected_components(
                    components.toDF("a", "b").unionByName(cross_tile_edges)
                )
        return _with_components(
            self._profiles.select("doc_id", "n_shingles"), components
        )

    def copies(self) -> DataFrame:
        """Return each ``doc_id`` with the same shingle set as a smaller id, and the smallest such id as ``copy_of``."""
        canonical_ids = self._sets.selectExpr("digest", "doc_id AS copy_of")
        joined = lookup_join(
            self._linkable.select("digest", "doc_id"), canonical_ids, ["digest"]
        )
        return joined.where("doc_id != copy_of").drop("digest")

    def pairs(self) -> DataFrame:
        """Return every matching pair ``a`` < ``b`` with its ``similarity``, excluding the duplicates in ``copies``.

        Unlike ``groups``, the output grows quadratically with the size of a near-duplicate cluster.
        """
        members = self._members.withColumns(
            {"component_id": col("doc_id"), "blocks": col("tiles")}
        )
        edges = self._search(
            _pair_blocks_with_tiles(members, members),
            _find_all_edges,
            f"{_EDGE_SCHEMA}, similarity double",
        )
        return edges.distinct()

    def _search(
        self, assignments: DataFrame, find_edges: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Call ``find_edges`` for each tile with its matcher and the row indices of its query and indexed sets."""
        similarity = self._similarity
        coordinates = self._coordinates

        def search_tile(tile: pa.Table) -> pa.Table:
            sizes = tile["n_shingles"].to_numpy()
            labels = tile["component_id"].to_numpy()
            matcher = SetSimilarityMatcher(
                RaggedArray.from_arrow(tile["shared"], np.uint64),
                sizes,
                labels,
                similarity,
                coordinates,
            )
            return find_edges(
                matcher,
                np.flatnonzero(tile["is_query"]),
                np.flatnonzero(tile["is_indexed"]),
            )

        tile_keys = ["leader", "block", "tile"]
        assignments = assignments.select(
            *tile_keys, "doc_id", "component_id", "is_query", "is_indexed"
        )
        tiled_sets = lookup_join(
            assignments, self._sets.select("doc_id", "n_shingles", "shared"), ["doc_id"]
        )
        return tiled_sets.groupBy(*tile_keys).applyInArrow(search_tile, schema)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near duplicates, keeping rows whose id is null or the smallest in its ``JaccardJoin`` component."""
    duplicate_ids = (
        JaccardJoin(docs, width, threshold)
        .groups()
        .where("doc_id != component_id")
        .select("doc_id")
    )
    packed_df = pack_rows(docs, doc_id=col("doc_id").cast("long"))
    return unpack_rows(
        lookup_join(packed_df, duplicate_ids, ["doc_id"], "left_anti").select("row")
    )


def _build_shingle_sets(texts: RaggedArray, width: int) -> RaggedArray:
    words = split_words(texts)
    doc_starts = words.offsets[:-1]
    doc_ends = words.offsets[1:]
    counts = np.maximum(doc_ends - doc_starts - width + 1, doc_ends > doc_starts)
    starts = ranges(doc_starts, doc_starts + counts)
    offsets = lengths_to_offsets(counts)
    row_indices = offsets_to_row_indices(offsets)
    hashes = RangeHashes(hash_words(lower_ascii(texts), words)).between(
        starts, np.minimum(starts + width, doc_ends[row_indices])
    )
    return RaggedArray(hashes, offsets).where(
        distinct_mask(hashes ^ mix64(row_indices))
    )


def _profile_documents(
    routes: ShuffleRouter,
    width: int,
    similarity: Fraction,
    shard: Shard,
    counted: pa.Table,
) -> pa.Table:
    """Build each document's join profile. ``digest`` is null if the document shares too few shingles to match.

    ``shared`` holds the shingles that also occur in other documents. Any matching set contains a shingle from the
    ``rarest`` prefix, and one of equal or greater size contains one of the first ``n_leading`` of these.
    """
    sets = _build_shingle_sets(shard.texts, width)
    doc_freqs = lookup_corpus_counts(counted, routes.keys(sets.values))
    n_shared = row_sums(doc_freqs > 1, sets.offsets)

    def compute_prefix_lengths(ratio: Fraction) -> np.ndarray:
        min_overlap = (
            sets.lengths * ratio.numerator + ratio.denominator - 1
        ) // ratio.denominator
        return np.clip(n_shared - min_overlap + 1, 0, n_shared)

    n_rarest = compute_prefix_lengths(similarity)
    n_leading = compute_prefix_lengths(2 * similarity / (1 + similarity))
    shared_mask = (doc_freqs > 1) & np.repeat(n_rarest > 0, sets.lengths)
    shared = sets.where(shared_mask)
    sorted_shingles = shared.values[
        np.lexsort(
            (
                shared.values,
                doc_freqs[shared_mask],
                offsets_to_row_indices(shared.offsets),
            )
        )
    ]
    rarest = sorted_shingles[
        ranges(shared.offsets[:-1], shared.offsets[:-1] + n_rarest)
    ]
    digests = np.stack(
        [
            row_sums(sets.values, sets.offsets),
            row_sums(mix64(sets.values), sets.offsets),
        ],
        axis=1,
    )
    return pa.table(
        {
            "doc_id": shard.rows.field("doc_id").cast(pa.int64()),
            "n_shingles": sets.lengths,
            "digest": pa.array(
                [digest.tobytes() for digest in digests],
                pa.binary(),
                mask=n_rarest == 0,
            ),
            "shared": RaggedArray(sorted_shingles, shared.offsets).to_binary(),
            "rarest": pa.ListArray.from_arrays(
                lengths_to_offsets(n_rarest), rarest.view(np.int64)
            ),
            "n_leading": n_leading,
        }
    )


def _assign_neighbourhoods(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Return one row per set and neighbourhood it belongs to, with the ``leader`` and tile count (``tiles``)."""
    postings = sets.select(
        "doc_id",
        "n_shingles",
        "n_leading",
        posexplode("rarest").alias("place", "shingle"),
    )
    leaders = (
        postings.groupBy("shingle")
        .agg(
            F.min("doc_id").alias("leader"),
            expr("count(*) > 1 AND bool_or(place < n_leading)").alias("promising"),
        )
        .where("promising")
    )
    members = (
        lookup_join(postings, leaders, ["shingle"])
        .select("leader", "doc_id", "n_shingles")
        .distinct()
    )
    return store(
        with_group_totals(
            members, ["leader"], tiles=_required_tile_count(tile_shingles)
        ),
        "neighbourhoods",
    )


def _required_tile_count(tile_shingles: int, counted: str = "true") -> Column:
    tiles_by_size = expr(
        f"ceil(sum(if({counted}, n_shingles + {_SET_OVERHEAD}, 0)) / {tile_shingles})"
    )
    return least(tiles_by_size, count_if(expr(counted)))


def _salted_bucket(bucket_count_col: str, salt: Column | str) -> Column:
    return pmod(xxhash64("doc_id", salt), bucket_count_col)


def _self_join_tiles(members: DataFrame) -> DataFrame:
    """Assign sets to tiles. Multi-tile neighbourhoods use two salts so that a large cluster connects across tiles."""
    salted = members.withColumn(
        "block", explode(sequence(lit(1), least("tiles", lit(2))))
    )
    role_flags = {"is_query": lit(True), "is_indexed": lit(True)}
    return salted.withColumns(
        {
            "tile": _salted_bucket("tiles", "block"),
            "component_id": col("doc_id"),
            **role_flags,
        }
    )


def _unmatched_query_tiles(
    members: DataFrame, components: DataFrame, tile_shingles: int
) -> DataFrame:
    """Split the sets outside a neighbourhood's largest component into query blocks, paired with each of its tiles."""
    members = store(_with_components(members, components), "divided-neighbourhoods")
    sizes = members.groupBy("leader", "component_id").count()
    largest_components = sizes.groupBy("leader").agg(
        F.max(struct("count", "component_id"))["component_id"].alias("core")
    )
    is_unmatched = "component_id != core"
    members = lookup_join(members, largest_components, ["leader"])
    members = with_group_totals(
        members, ["leader"], blocks=_required_tile_count(tile_shingles, is_unmatched)
    ).where("blocks > 0")
    members = store(members, "strays")
    return _pair_blocks_with_tiles(members.where(is_unmatched), members)


def _pair_blocks_with_tiles(queries: DataFrame, indexed: DataFrame) -> DataFrame:
    def explode_buckets(bucket_count_col: str) -> Column:
        return explode(sequence(lit(0), col(bucket_count_col) - 1))

    queries = queries.withColumn(
        "block", _salted_bucket("blocks", "leader")
    ).withColumn("tile", explode_buckets("tiles"))
    indexed = indexed.withColumn("tile", _salted_bucket("tiles", "leader")).withColumn(
        "block", explode_buckets("blocks")
    )
    assignments = queries.withColumn("is_query", lit(True)).unionByName(
        indexed.withColumn("is_query", lit(False))
    )
    return assignments.withColumn("is_indexed", ~col("is_query"))


def _find_spanning_edges(
    linker: SetSimilarityMatcher, queries: np.ndarray, indexed: np.ndarray
) -> pa.Table:
    """Return at most one edge per set, giving the same connected components as the tile's full edge list."""
    initial_labels = linker.labels.copy()
    linker.link(queries, indexed)
    is_merged = initial_labels != linker.labels
    return pa.table({"a": initial_labels[is_merged], "b": linker.labels[is_merged]})


def _find_all_edges(
    linker: SetSimilarityMatcher, queries: np.ndarray, indexed: np.ndarray
) -> pa.Table:
    ids = linker.labels
    edge_tables = [pa.table({"a": ids[:0], "b": ids[:0], "similarity": np.empty(0)})]
    for query, matches, similarities in linker.partners(queries, indexed):
        edges = pa.table(
            {
                "a": ids[matches],
                "b": np.full(len(matches), ids[query]),
                "similarity": similarities,
            }
        )
        edge_tables.append(edges.filter(ids[matches] < ids[query]))
    return pa.concat_tables(edge_tables).combine_chunks()


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, components.toDF("doc_id", "component_id"), ["doc_id"], "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))
