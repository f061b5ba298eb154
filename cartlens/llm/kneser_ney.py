"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998) over all words and n-grams in a corpus.

Tokens are whitespace-delimited words, and each n-gram is identified by a 64-bit hash of its words. Model size grows
with the corpus, so no task holds a full model. Texts are stored in *blocks*. For each n-gram length, longest first,
blocks send partial counts to hash-range *partitions* (``parts``) and receive the corpus totals in the same order.
Even the most frequent n-gram therefore adds only one record per block to its partition. An initial exchange assigns
integer word IDs, since an ID takes less than half the space of a hash in every block that contains the word.

Lower-order n-grams use continuation counts: the number of distinct words that precede them. Each response therefore
designates one block as the *owner* of an n-gram, and only that block counts it towards the next length.

Shuffling or rewriting a table doubles its disk usage. The texts, blocks and partitions of a large corpus are therefore
processed in a few *passes* (``wave``), each of which frees its shuffle files and superseded data before the next starts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from cartlens.llm.arrays import (
    RaggedArray,
    RangeHashes,
    Runs,
    changes,
    lengths_to_offsets,
    row_sums,
    mix64,
    sort_hashes,
    stable_argsort,
)
from cartlens.llm.frames import (
    to_arrow_table,
    bounded_slices,
    with_staging_session,
    group_for_cogroup,
)
from cartlens.llm.parcels import (
    PARCELS,
    decode_matrix,
    decode_messages,
    decode_column_messages,
    records,
    encode_messages,
    encode_column_messages,
    encode_matrix,
)
from cartlens.llm.words import BYTE_CODES, LETTER_OR_DIGIT, split_words
from cartlens.workspace import StagedTable, bind_to_session, scratch

_START_TOKEN = 1
_HASH_FACTOR = np.uint64(0xD1342543DE82EF95)
_SUMMARY = -1
_FEWEST_WAVES, _MOST_WAVES = 4, 6
_PARTITIONS_PER_PASS = 32
_FEWEST_PARTS_PER_CORE = 4
_TYPICAL_TOKEN_BYTES = 6
_BLOCKS_PER_TASK = 10
_BLOCK_SCHEMA = (
    "size long, n_words long, words binary, symbols binary, tokens binary, lengths binary, members binary, "
    "owned binary, sums array<struct<tallies: binary, ranks: binary>>"
)
_LOSS_SCHEMA = "n_tokens long, losses array<double>"
# Row layout of the n-gram statistics: the count; as a context, the number of distinct words that follow it 1, 2 and 3+
# times; and the sum of their counts in excess of 3. Highest-order n-grams are never contexts and have only the count.
_COUNT, _FOLLOWERS, _SURPLUS = 0, slice(1, 4), 4
# Per model and n-gram length: the total count, and the number of n-grams with a count of 0, 1, 2, 3, 4 and 5+.
_HISTOGRAM_DTYPE = np.dtype([("total", "i8"), ("ngrams", "i8", (6,))])


class TokenizedTexts(NamedTuple):
    """A batch of texts with their word spans, byte-range hashes and word hashes."""

    texts: RaggedArray
    words: Runs
    byte_hashes: RangeHashes
    word_hashes: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> TokenizedTexts:
        words = split_words(texts)
        byte_hashes = RangeHashes(BYTE_CODES.take(texts.values))
        return cls(
            texts, words, byte_hashes, byte_hashes.between(words.starts, words.ends)
        )


class TextMetrics(NamedTuple):
    """Additional per-text metrics: ``columns`` is their DDL schema, and ``finds`` computes them in the same order."""

    columns: str
    finds: Callable[[TokenizedTexts], dict[str, np.ndarray]]


def mean_losses(
    docs: DataFrame,
    corpus_filters: Sequence[Column],
    order: int,
    block_tokens: int,
    held_out: bool = False,
    predict_symbols: bool = True,
    distinct: bool = False,
    measures: TextMetrics | None = None,
) -> DataFrame:
    """Fit one model per corpus filter and compute the mean per-token loss, in nats, of each ``text`` under each model.

    Returns ``row`` (the other columns), ``n_tokens`` and ``losses`` (in filter order; null if the text has no tokens).

    With ``held_out``, each token is predicted from the other rows and the preceding tokens of its own text, which
    prevents memorization; only the discounts and vocabulary size still come from the full corpus. Without
    ``predict_symbols``, tokens that do not start with a letter or digit are scored as out-of-vocabulary. With
    ``distinct``, duplicate rows are counted and returned once. ``measures`` are appended to ``row``, so the caller
    does not have to tokenize the texts again.

    ``docs`` is read several times, so materialize it first if it is expensive or non-deterministic.
    """
    if order < 1 or block_tokens < 1:
        raise ValueError("order and block_tokens must be positive")
    spark = docs.sparkSession
    other_columns = struct(*docs.drop("text").columns)
    packed_df = with_staging_session(
        docs.select(
            other_columns.alias("row"), "text", array(*corpus_filters).alias("members")
        )
    )
    with scratch(spark) as in_outer_scope:
        corpus = _Corpus(packed_df, block_tokens, distinct, measures)
        models, replies = _fit(corpus, order, len(corpus_filters))
        score_fn = partial(_score_block, models, held_out, predict_symbols)
        schema = StructType(
            [StructField("row", corpus.row), *StructType.fromDDL(_LOSS_SCHEMA)]
        )
        return bind_to_session(
            spark,
            _union_tables(
                in_outer_scope(corpus.consume, replies, score_fn, schema, "mean-losses")
            ),
        )


def _fit(corpus: _Corpus, order: int, models: int) -> tuple[list[_Model], StagedTable]:
    """Return each model's global parameters and the unigram replies. Higher-order totals are stored in the blocks."""
    corpus.update(
        corpus.ask(["words"], _Block.list_words, _assign_word_ids, corpus.n_words),
        _Block.renumbered,
    )
    histograms = {}
    for length in range(order, 0, -1):
        columns = [
            "words",
            "tokens",
            "lengths",
            "members" if length == order else "owned",
        ]
        level = _NgramLevel(length, length == order, models)
        max_records = corpus.size if length > 1 else corpus.n_words
        # Only intermediate orders need a large shuffle: unigrams are few, and the highest order has just one statistic.
        replies = corpus.ask(
            columns, level.tally, level.add_up, max_records, bulky=1 < length < order
        )
        summaries, _ = decode_messages(
            replies.rows.where(col("wave") == _SUMMARY).toArrow(), _HISTOGRAM_DTYPE
        )
        histograms[length] = summaries.reshape(-1, models)
        if length > 1:
            corpus.update(replies, level.take_in)
    return [
        _Model.of({n: hist[:, model] for n, hist in histograms.items()})
        for model in range(models)
    ], replies


def _score_block(
    models: Sequence[_Model],
    held_out: bool,
    predict_symbols: bool,
    block: _Block,
    replies: pa.Table,
) -> dict:
    higher_orders = dict(enumerate(reversed(block.field("sums")), 2))
    ngrams = {
        length: _HashGroups.of(block.hashes(length)) for length in (1, *higher_orders)
    }
    totals = {1: _NgramTotals(decode_column_messages(replies)[0][1:], ngrams[1].at)}
    for length, encoded in higher_orders.items():
        stats = decode_matrix(encoded["tallies"])
        totals[length] = _NgramTotals(
            stats,
            _decode_ranks(encoded["ranks"], stats.shape[1]).take(ngrams[length].at),
        )
    means = np.empty((len(block.lengths), len(models)))
    token_offsets = lengths_to_offsets(block.lengths)
    for i, model in enumerate(models):
        model_totals = {
            length: _NgramTotals(np.split(stats, len(models))[i], indices)
            for length, (stats, indices) in totals.items()
        }
        losses = model.losses(
            block,
            ngrams,
            model_totals,
            block.members()[i] if held_out else None,
            predict_symbols,
        )
        means[:, i] = row_sums(losses, token_offsets) / np.maximum(block.lengths, 1)
    offsets = np.arange(len(means) + 1) * len(models)
    loss_lists = pa.ListArray.from_arrays(
        offsets, means.ravel(), mask=pa.array(block.lengths == 0)
    )
    return {
        "row": pc.list_flatten(block.stored["rows"]),
        "n_tokens": block.lengths,
        "losses": loss_lists,
    }


def _union_tables(tables: Iterable[StagedTable]) -> DataFrame:
    return reduce(DataFrame.unionByName, (table.rows for table in tables))


def _hash_range_index(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map each hash to one of ``n_ranges`` equal-width hash ranges."""
    return (hashes >> 32) * n_ranges >> 32


def _pass_count(docs: DataFrame, block_tokens: int) -> int:
    """Scale the number of passes with corpus size, up to a limit. Use one pass if several would leave cores idle."""
    parts = (docs.select(F.sum(octet_length("text"))).first()[0] or 0) // (
        _TYPICAL_TOKEN_BYTES * block_tokens
    )
    if (
        parts
        < _FEWEST_WAVES
        * _FEWEST_PARTS_PER_CORE
        * docs.sparkSession.sparkContext.defaultParallelism
    ):
        return 1
    return min(max(parts // _PARTITIONS_PER_PASS, _FEWEST_WAVES), _MOST_WAVES)


def _task_count(spark: SparkSession, n_blocks: float) -> int:
    """Return the task count per pass. Startup costs as much as processing a block, so each task handles several."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            math.ceil(n_blocks), cores * math.ceil(n_blocks / _BLOCKS_PER_TASK / cores)
        ),
    )


class _Corpus:
    """Tokenized blocks, staged in one table per pass. ``size`` and ``n_words`` are summed over all blocks."""

    def __init__(
        self,
        packed_df: DataFrame,
        block_tokens: int,
        distinct: bool,
        measures: TextMetrics | None,
    ):
        metric_fields = StructType.fromDDL(measures.columns) if measures else []
        self.row = StructType([*packed_df.schema["row"].dataType, *metric_fields])
        self._block_tokens = block_tokens
        self._waves = _pass_count(packed_df, block_tokens)
        self._tables = []
        for pass_index in range(self._waves):
            texts_df = packed_df.where(
                pmod(xxhash64("text"), lit(self._waves)) == pass_index
            )
            blocks_df = _tokenize(
                texts_df.distinct() if distinct else texts_df,
                block_tokens,
                self.row,
                measures,
            )
            block_id = monotonically_increasing_id() * self._waves + pass_index
            self._tables.append(
                StagedTable(blocks_df.withColumn("block", block_id), "tokens")
            )
        self.size, self.n_words = (
            n or 0
            for n in _union_tables(self._tables)
            .select(F.sum("size"), F.sum("n_words"))
            .first()
        )
        self._tasks = _task_count(
            packed_df.sparkSession, self.size / block_tokens / self._waves
        )

    def ask(
        self,
        columns: Sequence[str],
        map_fn: Callable[[_Block, _HashRangePass], np.ndarray],
        reduce_fn: Callable[[pa.Table, int, int], pa.Table],
        max_records: int,
        bulky: bool = False,
    ) -> StagedTable:
        """Map over the blocks' ``columns``, reduce by hash range, and stage the replies by each block's ``wave``.

        ``map_fn`` returns a matrix whose first row holds the block's hashes for the current pass, in ascending order.
        Every pass scans all blocks, so the number of passes is halved unless the shuffle is large (``bulky``).
        """
        blocks_df = (
            _union_tables(self._tables).select("block", *columns).coalesce(self._tasks)
        )
        n_passes = self._waves if bulky else math.ceil(self._waves / 2)
        parts = n_passes * max(
            1, math.ceil(max_records / self._block_tokens / n_passes)
        )

        def map_blocks(
            hash_pass: _HashRangePass, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                _Block(batch.slice(row, 1))
                for batch in batches
                for row in range(len(batch))
            ):
                matrix = map_fn(block, hash_pass)
                receivers = _hash_range_index(matrix[0].view(np.uint64), parts)
                yield from encode_column_messages(
                    matrix, receivers, block.field("block"), compress=False
                ).to_batches()

        def reduce_partition(
            part: tuple[pa.Scalar, ...], parcels: pa.Table
        ) -> pa.Table:
            return reduce_fn(parcels, part[0].as_py(), parts)

        def build_replies(pass_index: int) -> DataFrame:
            messages_df = blocks_df.mapInArrow(
                partial(map_blocks, _HashRangePass(pass_index, n_passes)), PARCELS
            )
            by_partition = messages_df.repartition(self._tasks, "receiver").groupBy(
                "receiver"
            )
            block_pass = when(col("receiver") == _SUMMARY, _SUMMARY).otherwise(
                col("receiver") % self._waves
            )
            return by_partition.applyInArrow(reduce_partition, PARCELS).withColumn(
                "wave", block_pass
            )

        replies = StagedTable(build_replies(0), "ngram-counts", partition_by="wave")
        for pass_index in range(1, n_passes):
            replies.append(build_replies(pass_index))
        return replies

    def consume(
        self,
        replies: StagedTable,
        process_fn: Callable[[_Block, pa.Table], dict],
        schema: StructType,
        label: str,
    ) -> list[StagedTable]:
        """Stage the output of ``process_fn`` for each block and its ``replies``, deleting both inputs pass by pass."""

        def process_block(block_table: pa.Table, parcels: pa.Table) -> pa.Table:
            return to_arrow_table(schema, process_fn(_Block(block_table), parcels))

        results = []
        for pass_index, blocks in enumerate(self._tables):
            replies_df = (
                replies.rows.where(col("wave") == pass_index)
                .drop("wave")
                .repartition(self._tasks, "receiver")
            )
            by_block = group_for_cogroup(
                blocks.rows.repartition(self._tasks, "block"), "block"
            )
            cogrouped = by_block.cogroup(replies_df.groupBy("receiver"))
            results.append(
                StagedTable(cogrouped.applyInArrow(process_block, schema), label)
            )
            blocks.discard()
            replies.discard_partition(pass_index)
        return results

    def update(
        self, replies: StagedTable, update_fn: Callable[[_Block, pa.Table], dict]
    ) -> None:
        """Rewrite each block with the fields that ``update_fn`` computes from its ``replies``."""

        def update_block(block: _Block, parcels: pa.Table) -> dict:
            fields = update_fn(block, parcels)
            return {
                name: [fields[name]] if name in fields else block.stored[name]
                for name in schema.names
            }

        schema = self._tables[0].rows.schema
        self._tables = self.consume(replies, update_block, schema, "tokens")


def _tokenize(
    packed_df: DataFrame,
    block_tokens: int,
    row_schema: StructType,
    measures: TextMetrics | None,
) -> DataFrame:
    """Tokenize texts into one row per block, in the format ``_Block`` reads. A text is never split across blocks."""
    schema = StructType.fromDDL(_BLOCK_SCHEMA).add("rows", ArrayType(row_schema))

    def build_block(chunks: list[tuple]) -> list[pa.RecordBatch]:
        rows, *arrays = zip(*chunks)
        hashes, is_symbol, lengths, members = map(np.concatenate, arrays)
        starts = lengths_to_offsets(lengths)[:-1]
        hashes = np.insert(hashes, starts, _START_TOKEN)
        is_symbol = np.insert(is_symbol, starts, False)
        first_positions, tokens = _encode_ranks(hashes)
        fields = {
            "size": len(hashes),
            "n_words": len(first_positions),
            "words": encode_matrix(hashes[first_positions]),
            "symbols": np.packbits(is_symbol[first_positions]).tobytes(),
            "tokens": tokens,
            "lengths": lengths.tobytes(),
            "members": members.tobytes(),
            "owned": None,
            "sums": [],
        }
        rows = pa.ListArray.from_arrays([0, len(lengths)], pa.concat_arrays(rows))
        return to_arrow_table(
            schema, {**{name: [field] for name, field in fields.items()}, "rows": rows}
        ).to_batches()

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, size = [], 0
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in bounded_slices(batch["text"], block_tokens)
        ):
            rows = chunk["row"]
            tokenized = TokenizedTexts.of(RaggedArray.from_arrow(chunk["text"]))
            if measures:
                rows = pa.StructArray.from_arrays(
                    [*rows.flatten(), *measures.finds(tokenized).values()],
                    row_schema.names,
                )
            is_symbol = ~LETTER_OR_DIGIT[tokenized.texts.values[tokenized.words.starts]]
            members = (
                chunk["members"]
                .flatten()
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            chunks.append(
                (
                    rows,
                    tokenized.word_hashes,
                    is_symbol,
                    np.diff(tokenized.words.offsets),
                    members,
                )
            )
            size += len(is_symbol) + len(chunk)
            if size >= block_tokens:
                yield from build_block(chunks)
                chunks, size = [], 0
        if chunks:
            yield from build_block(chunks)

    return packed_df.mapInArrow(tokenize, schema)


class _HashRangePass(NamedTuple):
    """A pass over one of ``waves`` equal-width hash ranges."""

    number: int
    waves: int

    def among(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that ``_hash_range_index`` assigns to this pass."""
        low, high = (
            -(-index * 2**32 // self.waves) * 2**32
            for index in (self.number, self.number + 1)
        )
        return np.flatnonzero(
            (hashes >= np.uint64(low)) & (hashes <= np.uint64(high - 1))
        )


class _HashGroups(NamedTuple):
    """Groups of equal hashes in ascending order: ``firsts`` holds first positions and ``at`` maps positions to groups.

    ``order`` lists all positions sorted by hash, and ``opens`` flags the start of each group in that order.
    """

    firsts: np.ndarray
    at: np.ndarray
    order: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> _HashGroups:
        order, sorted_hashes = sort_hashes(hashes.view(np.uint64))
        is_group_start = changes(sorted_hashes)
        inverse = np.empty(len(order), np.int64)
        group_ids = is_group_start.astype(np.int64)
        group_ids[:1] = 0
        inverse[order] = np.cumsum(group_ids, out=group_ids)
        return cls(
            order.take(np.flatnonzero(is_group_start)), inverse, order, is_group_start
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.at, values, len(self.firsts)).astype(np.int64)


def _encode_ranks(hashes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Rank hashes by frequency, then first occurrence; return their first positions and compressed per-position ranks.

    Singletons rank last, in order of occurrence, so they all share one code that means "the next singleton".
    """
    groups = _HashGroups.of(hashes)
    counts = np.bincount(groups.at)
    ranking = stable_argsort(groups.firsts - counts * len(hashes))
    codes = np.empty(len(counts), np.int64)
    codes[ranking] = np.arange(1, len(counts) + 1)
    return groups.firsts[ranking], encode_matrix((codes * (counts > 1)).take(groups.at))


def _decode_ranks(compressed: bytes, distinct: int) -> np.ndarray:
    """Decode the per-position ranks written by ``_encode_ranks``, given the number of ``distinct`` hashes."""
    ranks = decode_matrix(compressed)[0]
    ranks -= 1
    singletons = np.flatnonzero(ranks < 0)
    ranks[singletons] = np.arange(distinct - len(singletons), distinct)
    return ranks


class _Block:
    """A stored block, decoded for use within a task.

    Each text is prefixed with one extra position holding ``_START_TOKEN``, which pads the context before the text.
    ``tokens`` holds each position's rank among the distinct ``words``. For each length counted so far, ``sums`` holds
    the dictionary-encoded corpus totals of the block's n-grams: distinct values in ``tallies``, indices in ``ranks``.
    ``owned`` holds the count of each owned n-gram of the latest length, at the end position of its first occurrence.
    """

    def __init__(self, stored: pa.Table | pa.RecordBatch):
        self.stored = stored
        self.words = decode_matrix(self.field("words"))[0].view(np.uint64)
        if "tokens" in stored.schema.names:
            self.lengths = np.frombuffer(self.field("lengths"), np.int64)
            self.starts = lengths_to_offsets(self.lengths + 1)[:-1]
            self.tokens = _decode_ranks(self.field("tokens"), len(self.words))

    def field(self, name: str) -> int | bytes | list[dict]:
        return self.stored[name][0].as_py()

    def symbols(self) -> np.ndarray:
        return (
            np.unpackbits(np.frombuffer(self.field("symbols"), np.uint8))
            .view(bool)
            .take(self.tokens)
        )

    def members(self) -> np.ndarray:
        """Return a mask per model of the token positions in its training corpus."""
        text_mask = np.frombuffer(self.field("members"), bool).reshape(
            len(self.lengths), -1
        )
        token_mask = np.repeat(text_mask.T, self.lengths + 1, axis=1)
        token_mask[:, self.starts] = False
        return token_mask

    def hashes(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position."""
        hashes = token_hashes = mix64(self.words + 1).take(self.tokens)
        for _ in range(1, length):
            prefix_hashes = hashes
            hashes = np.empty_like(hashes)
            np.multiply(prefix_hashes[:-1], _HASH_FACTOR, out=hashes[1:])
            hashes[self.starts] = 0
            hashes += token_hashes
        return hashes

    def list_words(self, hash_pass: _HashRangePass) -> np.ndarray:
        return np.sort(self.words.take(hash_pass.among(self.words)))[None]

    def renumbered(self, replies: pa.Table) -> dict:
        """Return the ``words`` field with hashes replaced by the IDs that the partitions assigned."""
        word_ids = np.empty(len(self.words), np.int64)
        word_ids[sort_hashes(self.words)[0]] = decode_column_messages(replies)[0][0]
        return {"words": encode_matrix(word_ids)}


def _assign_word_ids(parcels: pa.Table, part: int, parts: int) -> pa.Table:
    """Reply to each word sent to this partition with an ID that is unique across the corpus."""
    (hashes,), senders = decode_column_messages(parcels)
    return encode_column_messages(
        _HashGroups.of(hashes).at[None] * parts + part, senders, part, compress=False
    )


class _NgramLevel(NamedTuple):
    """The map, reduce and update steps for counting n-grams of one length."""

    length: int
    is_longest: bool
    models: int

    def tally(self, block: _Block, hash_pass: _HashRangePass) -> np.ndarray:
        """Return a block's partial aggregates: a row of hashes, followed by each model's statistics."""
        hashes = block.hashes(self.length)
        positions = hash_pass.among(hashes)
        ngrams = _HashGroups.of(hashes.take(positions))
        distinct_hashes = hashes.take(positions.take(ngrams.firsts)).view(np.int64)
        if self.is_longest:
            return np.stack(
                [
                    distinct_hashes,
                    *map(ngrams.sums, block.members().take(positions, axis=1)),
                ]
            )
        terms = []
        for owned_counts in decode_matrix(block.field("owned")):
            # Wrapping past the last position is safe: the first is a start token, whose owned count is zero.
            counts = owned_counts.take(positions)
            next_counts = owned_counts.take(positions + 1, mode="wrap")
            terms += [
                counts > 0,
                next_counts == 1,
                next_counts == 2,
                next_counts > 2,
                np.maximum(next_counts - 3, 0),
            ]
        return np.stack([distinct_hashes, *map(ngrams.sums, terms)])

    def add_up(self, parcels: pa.Table, part: int, parts: int) -> pa.Table:
        """Aggregate a partition; return its histograms and, per record, an ownership flag followed by the totals."""
        partials, senders = decode_column_messages(parcels)
        ngrams = _HashGroups.of(partials[0])
        totals = np.stack([ngrams.sums(stats) for stats in partials[1:]])
        counts = totals.reshape(self.models, -1, len(ngrams.firsts))[:, _COUNT]
        frequencies = np.stack(
            [
                np.bincount(np.minimum(model_counts, 5), minlength=6)
                for model_counts in counts
            ]
        )
        histograms = records(
            _HISTOGRAM_DTYPE, total=counts.sum(axis=1), ngrams=frequencies
        )
        replies = partials
        replies[0] = 0
        replies[0, ngrams.firsts] = 1
        totals.take(ngrams.at, axis=1, out=replies[1:], mode="clip")
        summary = encode_messages(histograms, np.full(len(histograms), _SUMMARY), part)
        return pa.concat_tables(
            [
                encode_column_messages(
                    replies, senders, part, compress=not self.is_longest
                ),
                summary,
            ]
        )

    def take_in(self, block: _Block, parcels: pa.Table) -> dict:
        """Compute a block's updated fields from its replies, which arrive in ascending hash order."""
        replies = decode_column_messages(parcels)[0]
        ngrams = _HashGroups.of(block.hashes(self.length))
        is_owner, totals = replies[0], replies[1:]
        owned_counts = np.zeros((self.models, len(ngrams.at)), np.int64)
        for model_counts, stats in zip(owned_counts, np.split(totals, self.models)):
            model_counts[ngrams.firsts] = stats[_COUNT] * is_owner
        first_positions, ranks = _encode_ranks(
            reduce(
                lambda acc, row: mix64(acc + row), totals.view(np.uint64), np.uint64(0)
            )
        )
        encoded_totals = {
            "tallies": encode_matrix(totals.take(first_positions, axis=1)),
            "ranks": ranks,
        }
        return {
            "owned": encode_matrix(owned_counts),
            "sums": [*block.field("sums"), encoded_totals],
        }


class _NgramTotals(NamedTuple):
    """Corpus totals for one n-gram length. ``at`` maps each position in a block to its column of ``tallies``."""

    tallies: np.ndarray
    at: np.ndarray


class _Model(NamedTuple):
    """Global model parameters: vocabulary size (``words``), ``discounts`` per length, and empty-context statistics."""

    words: int
    discounts: dict[int, np.ndarray]
    total: int
    followers: np.ndarray

    @classmethod
    def of(cls, histograms: dict[int, np.ndarray]) -> _Model:
        frequencies = {
            length: hist["ngrams"].sum(axis=0) for length, hist in histograms.items()
        }
        discounts = {
            length: _estimate_discounts(n) for length, n in frequencies.items()
        }
        followers = np.array([*frequencies[1][1:3], frequencies[1][3:].sum()])
        return cls(
            int(frequencies[1].sum()),
            discounts,
            int(histograms[1]["total"].sum()),
            followers,
        )

    def losses(
        self,
        block: _Block,
        ngrams: dict[int, _HashGroups],
        totals: dict[int, _NgramTotals],
        held_out: np.ndarray | None,
        predict_symbols: bool,
    ) -> np.ndarray:
        """Return each token's negative log probability in nats. ``held_out`` flags the positions used in training."""
        size = len(block.tokens)
        terms = []
        is_counted = held_out
        is_predicted = True if predict_symbols else ~block.symbols()
        if held_out is not None:
            text_indices = np.repeat(
                np.arange(len(block.lengths), dtype=np.int32), block.lengths + 1
            )
            repeats = {
                n: _RepeatedNgrams.of(groups, text_indices)
                for n, groups in ngrams.items()
            }
            repeats[0] = _RepeatedNgrams(
                np.arange(size),
                np.repeat(block.starts + block.lengths + 1, block.lengths + 1),
            )
        for length in sorted(totals, reverse=True):
            count = totals[length].tallies[_COUNT].take(totals[length].at)
            discounts = self.discounts[length]
            if length > 1:
                context_stats = totals[length - 1].tallies
                context_indices = np.roll(totals[length - 1].at, 1)
                n1, n2, n3_plus = context_stats[_FOLLOWERS]
                context_total = (
                    n1 + 2 * n2 + 3 * n3_plus + context_stats[_SURPLUS]
                ).take(context_indices)
                backoff_mass = (
                    discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
                ).take(context_indices)
            else:
                context_total = np.full(size, self.total)
                backoff_mass = np.full(size, self.followers @ discounts[1:])
            if held_out is not None:
                repeats[length].deduct(is_counted, count)
                discount_delta = np.append(np.diff(discounts), 0).take(
                    count, mode="clip"
                )
                # A context ends one position earlier. The last position is never a context, so it can wrap to a start token.
                next_positions = repeats[length - 1].places + 1
                next_positions[next_positions == size] = 0
                context_repeats = repeats[length - 1]._replace(places=next_positions)
                context_repeats.deduct(is_counted, context_total)
                context_repeats.deduct(is_counted * discount_delta, backoff_mass)
                # Only the first occurrence of an n-gram contributes to the continuation count of its suffix.
                is_counted = is_counted & (count == 0)
            discounted_count = count - discounts.take(count, mode="clip")
            terms.append((discounted_count * is_predicted, backoff_mass, context_total))
        # ``_START_TOKEN`` is in the vocabulary but never predicted, so its share goes to out-of-vocabulary words.
        probability = np.full(size, 1 / self.words)
        for discounted_count, backoff_mass, context_total in reversed(terms):
            np.divide(
                discounted_count + backoff_mass * probability,
                context_total,
                out=probability,
                where=context_total > 0,
            )
        return -np.log(np.delete(probability, block.starts))


class _RepeatedNgrams(NamedTuple):
    """N-grams repeated within a text: ``places`` holds their grouped positions and ``ends`` each entry's group end."""

    places: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, ngrams: _HashGroups, text_indices: np.ndarray) -> _RepeatedNgrams:
        is_group_start = ngrams.opens | changes(text_indices.take(ngrams.order))
        repeated_indices = np.flatnonzero(
            ~(is_group_start & np.roll(is_group_start, -1))
        )
        boundaries = np.append(
            np.flatnonzero(is_group_start.take(repeated_indices)), len(repeated_indices)
        )
        return cls(
            ngrams.order.take(repeated_indices),
            np.repeat(boundaries[1:], np.diff(boundaries)),
        )

    def deduct(self, values: np.ndarray, totals: np.ndarray) -> None:
        """Subtract, in place, each position's value and all later values in its group from its total."""
        totals -= values
        running_sum = np.cumsum(values.take(self.places))
        totals[self.places] -= running_sum.take(self.ends - 1) - running_sum


def _estimate_discounts(n: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+, falling back to half of each if the corpus is too small."""
    if n[1:5].all():
        scale = n[1] / (n[1] + 2 * n[2])
        estimates = np.array(
            [
                count - (count + 1) * scale * n[count + 1] / n[count]
                for count in (1, 2, 3)
            ]
        )
        if estimates.min() > 0:
            # Sums of multiples of a power of two are exact, so the model doesn't depend on row order.
            return np.append(0, np.ceil(estimates * 2**16) / 2**16)
    return np.array([0, 0.5, 1.0, 1.5])
