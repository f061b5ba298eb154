"""Deduplicate blocks of lines across a corpus. Everything here runs in the JVM."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    isnull,
    lit,
    sequence,
    shiftleft,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cartlens.llm.frames import bind_once, pack_rows, store, unpack_rows
from cartlens.llm.words import WHITE_SPACE
from cartlens.operators.joins import lookup_join, with_group_totals
from cartlens.workspace import scratch

_DOCUMENT_KEYS = ["doc_id", "text_hash"]


def line_chunks(text: Column, window: int = 2) -> Column:
    """Split a text into content-defined chunks of whole lines. Joining them with newlines restores the text.

    A chunk starts at each line where the rolling hash of the last ``window`` line hashes is a local minimum. Boundaries
    depend only on nearby lines, so a block is split the same way wherever it appears. Chunks have three lines on
    average, and at least two unless the text has only one.
    """
    return when(
        text.isNotNull(),
        bind_once(split(text, "\n"), lambda lines: _chunk_lines(lines, window))[
            "block"
        ],
    )


def _chunk_lines(lines: Column, window: int) -> Column:
    def compute_rolling_hashes(hashes: Column) -> Column:
        def hash_window(_: Column, index: Column) -> Column:
            terms = (
                shiftleft(coalesce(get(hashes, index - lag), lit(0)), lag)
                for lag in range(window)
            )
            return reduce(lambda a, b: a.bitwiseXOR(b), terms)

        return transform(hashes, hash_window)

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            prev_hash, curr_hash, next_hash = (
                get(rolling_hashes, index + offset) for offset in (-1, 0, 1)
            )
            is_local_min = (
                index.between(2, size(rolling_hashes) - 2)
                & (curr_hash < prev_hash)
                & (curr_hash <= next_hash)
            )
            return (index == 0) | (index == size(rolling_hashes)) | is_local_min

        return F.filter(sequence(lit(0), size(rolling_hashes)), is_boundary)

    def build_chunks(boundaries: Column) -> Column:
        return transform(
            F.slice(boundaries, 2, size(boundaries)),
            lambda end, i: _block(lines, boundaries[i], end),
        )

    return bind_once(
        bind_once(
            bind_once(
                transform(lines, lambda line: xxhash64(line)), compute_rolling_hashes
            ),
            find_boundaries,
        ),
        build_chunks,
    )


def _line_pair_blocks(lines: Column) -> Column:
    """Return the blocks spanning each pair of consecutive non-blank lines."""

    def build_blocks(non_blank_indices: Column) -> Column:
        return transform(
            F.slice(non_blank_indices, 2, size(non_blank_indices)),
            lambda last, i: _block(lines, non_blank_indices[i], last + 1),
        )

    line_indices = sequence(lit(0), size(lines) - 1)
    return bind_once(
        F.filter(line_indices, lambda i: lines[i].rlike(f"[^{WHITE_SPACE}]")),
        build_blocks,
    )


def _block(lines: Column, start: Column, end: Column) -> Column:
    text = array_join(F.slice(lines, start + 1, end - start), "\n")
    return struct(start.alias("start"), end.alias("end"), text.alias("block"))


def remove_repeated_lines(docs: DataFrame, window: int = 2) -> DataFrame:
    """Remove every block of lines that exactly duplicates a previous block in the same or an earlier document.

    Chunks from ``line_chunks`` are compared in full, including leading and trailing blank lines. Chunk boundaries miss
    short blocks and the edges of long ones, so each pair of consecutive non-blank lines is also compared, along with the
    blank lines between them. Any duplicate block consists of such pairs, regardless of its length or surrounding lines.

    A block needs at least two non-blank lines, so a single heading or a run of blank lines is never a duplicate, nor is
    a block that overlaps its first occurrence. Hashes select the candidates; duplicates are confirmed on the text.

    ``text`` is replaced by the remaining lines (empty if fully duplicated), and ``n_lines`` and ``n_removed_lines`` are
    added. A null text has no lines and stays null. Null IDs sort last. Different texts with the same ID are ordered by
    hash, and rows with the same ID and text count as one document. Runtime is linear in the size of a text.
    """
    packed_df = pack_rows(docs, doc_id=col("doc_id"), text_hash=xxhash64("text"))
    text = col("row.text")
    removed = col("removed")

    def drop_removed_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    with scratch(docs.sparkSession) as in_outer_scope:
        duplicates_df = in_outer_scope(
            store, _find_repeated_lines(packed_df, window), "removed-lines"
        )
    # Use a sort-merge join: line indices compress so well that their stored size understates a broadcast's driver memory.
    cleaned_df = lookup_join(
        packed_df, duplicates_df.hint("merge"), _DOCUMENT_KEYS, "left"
    ).select(
        "row",
        when(removed.isNull(), text)
        .otherwise(bind_once(split(text, "\n"), drop_removed_lines))
        .alias("text"),
        coalesce(_line_count(text), lit(0)).alias("n_lines"),
        coalesce(array_size(removed), lit(0)).cast("long").alias("n_removed_lines"),
    )
    return unpack_rows(cleaned_df)


def _find_repeated_lines(packed_df: DataFrame, window: int) -> DataFrame:
    """Return the indices of the lines to drop (``removed``) for each document that contains duplicates."""

    def extract_blocks(lines: Column) -> Column:
        # Eligible two-line chunks are already covered by the line pairs.
        long_chunks = F.filter(
            _chunk_lines(lines, window), lambda chunk: chunk["end"] - chunk["start"] > 2
        )
        return concat(long_chunks, _line_pair_blocks(lines))

    blocks_df = (
        packed_df.where(col("row.text").contains("\n"))
        .select(
            *_DOCUMENT_KEYS, inline(bind_once(split("row.text", "\n"), extract_blocks))
        )
        .where(btrim("block", lit(WHITE_SPACE)).contains("\n"))
        .withColumn("block_hash", xxhash64("block"))
    )
    duplicate_hashes_df = (
        blocks_df.groupBy("block_hash").count().where("count > 1").select("block_hash")
    )
    # Blocks overlap, so filter on hashes alone and re-extract the text only for the candidates.
    candidate_spans_df = (
        lookup_join(
            blocks_df.drop("block"), duplicate_hashes_df, ["block_hash"], "left_semi"
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )

    def extract_candidate_blocks(lines: Column) -> Column:
        return transform(
            "spans", lambda span: _block(lines, span["start"], span["end"])
        )

    exploded_blocks = inline(
        bind_once(split("row.text", "\n"), extract_candidate_blocks)
    )
    candidates_df = store(
        lookup_join(packed_df, candidate_spans_df, _DOCUMENT_KEYS).select(
            *_DOCUMENT_KEYS, exploded_blocks
        ),
        "suspect-blocks",
    )

    def build_sort_key(line_col: str) -> Column:
        return struct(
            isnull("doc_id").alias("unnamed"),
            *_DOCUMENT_KEYS,
            col(line_col).alias("line"),
        )

    return (
        with_group_totals(
            candidates_df, ["block"], first_end=F.min(build_sort_key("end"))
        )
        .where(build_sort_key("start") >= col("first_end"))
        .select(
            *_DOCUMENT_KEYS, explode(sequence("start", col("end") - 1)).alias("line")
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_set("line").alias("removed"))
    )


def _line_count(text: Column) -> Column:
    return array_size(split(text, "\n")).cast("long")
