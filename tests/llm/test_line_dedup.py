import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from cartlens.llm.line_dedup import line_chunks, remove_repeated_lines
from tests.llm.corpora import (
    SORT_LAST,
    assert_extra_columns_preserved,
    copied_corpus,
    documents,
    odd_corpus,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows_equal


def make_lines(prefix, count):
    return [f"{prefix} line {i}" for i in range(count)]


def chunk_documents(spark, rows):
    chunks = line_chunks(col("text")).alias("chunks")
    return (
        documents(spark, rows)
        .select("doc_id", "text", xxhash64("text").alias("tie"), chunks)
        .collect()
    )


def test_chunks_are_multiline_and_reconstruct_text(spark):
    for row in chunk_documents(spark, odd_corpus() + copied_corpus()):
        assert row.text == (None if row.chunks is None else "\n".join(row.chunks))
        assert "\n" not in (row.text or "") or all(
            "\n" in chunk for chunk in row.chunks
        )


def test_chunk_boundaries_are_shift_invariant(spark):
    block = make_lines("shared", 300)
    shifted_rows = chunk_documents(
        spark,
        [
            (
                n,
                "\n".join(
                    make_lines(f"head {n}", n) + block + make_lines(f"foot {n}", n)
                ),
            )
            for n in range(8)
        ],
    )
    common_chunks = set.intersection(*(set(row.chunks) for row in shifted_rows))
    assert (
        sum(chunk.count("\n") + 1 for chunk in common_chunks) > 280
        and 80 < len(common_chunks) < 120
    )


@pytest.mark.parametrize("corpus", [copied_corpus, odd_corpus])
def test_keeps_only_first_occurrence_of_duplicate_blocks(spark, corpus):
    first_end_by_block, expected = {}, {}
    rows = sorted(
        chunk_documents(spark, corpus()),
        key=lambda row: (SORT_LAST if row.doc_id is None else row.doc_id, row.tie),
    )
    for row_index, row in enumerate(rows):
        if (row.doc_id, row.text) not in expected:
            lines, removed_indices = (row.text or "").split("\n"), set()
            chunk_spans = pairwise(
                accumulate(
                    (chunk.count("\n") + 1 for chunk in row.chunks or []), initial=0
                )
            )
            short_spans = (
                (start, end + 1)
                for start in range(len(lines))
                for end in range(start, min(start + 9, len(lines)))
            )
            trimmed_spans = (
                (start, end)
                for start, end in short_spans
                if words_of(lines[start]) and words_of(lines[end - 1])
            )
            for start, end in sorted({*chunk_spans, *trimmed_spans}):
                block = tuple(lines[start:end])
                is_duplicate = first_end_by_block.setdefault(
                    block, (row_index, end)
                ) <= (row_index, start)
                if is_duplicate and sum(bool(words_of(line)) for line in block) > 1:
                    removed_indices.update(range(start, end))
            retained_lines = [
                line for i, line in enumerate(lines) if i not in removed_indices
            ]
            text_and_line_count = (
                (None, 0)
                if row.text is None
                else ("\n".join(retained_lines), row.text.count("\n") + 1)
            )
            expected[row.doc_id, row.text] = (
                row.doc_id,
                *text_and_line_count,
                len(removed_indices),
            )
    result_df = remove_repeated_lines(documents(spark, corpus())).select(
        "doc_id", "text", "n_lines", "n_removed_lines"
    )
    assert_rows_equal(result_df, [expected[row.doc_id, row.text] for row in rows])


def test_fully_removes_short_duplicate_blocks_in_different_contexts(spark):
    rows, expected = [], []
    for size in range(2, 9):
        for trial in range(10):
            block = ("\n\n" if trial % 2 else "\n").join(
                make_lines(f"block {size} {trial}", size)
            )
            for is_first in (True, False):
                doc_id = len(rows)
                header = make_lines(f"head {doc_id}", 3)
                footer = make_lines(f"foot {doc_id}", 3)
                rows.append((doc_id, "\n".join([*header, block, *footer])))
                expected.append(
                    rows[-1] if is_first else (doc_id, "\n".join(header + footer))
                )
    assert_rows_equal(
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text"), expected
    )


def test_keeps_block_overlapping_its_first_occurrence(spark):
    result_df = remove_repeated_lines(
        documents(spark, [(1, "a\na\na"), (2, "b\nb\nb\nb\nb")])
    )
    assert_rows_equal(result_df.select("doc_id", "text"), [(1, "a\na\na"), (2, "b\nb")])


def test_removes_duplicate_blocks_but_keeps_single_and_blank_lines(spark):
    rows = [
        (1, "a\nb\nc"),
        (2, "a\nb\nc"),
        (3, "Contents\n\n"),
        (4, "Contents\n\n"),
        (5, "a\nb \nc"),
    ]
    result_df = remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert_rows_equal(
        result_df, [(doc_id, "" if doc_id == 2 else text) for doc_id, text in rows]
    )


def test_hash_collisions_do_not_remove_distinct_blocks(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0).cast("long"))
    result_df = remove_repeated_lines(
        documents(spark, [(1, "a\nb"), (2, "c\nd"), (3, "c\nd")])
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"), [(1, "a\nb"), (2, "c\nd"), (3, "")]
    )


def test_long_documents_avoid_quadratic_runtime(spark):
    text = "\n".join(map(str, random.Random(0).sample(range(10**6), 100_000)))
    result_df = remove_repeated_lines(documents(spark, [(1, text), (2, text)]))
    assert_rows_equal(
        result_df.select("doc_id", "n_removed_lines"), [(1, 0), (2, 100_000)]
    )


def test_handles_empty_tables_and_column_name_collisions(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
    assert_extra_columns_preserved(
        remove_repeated_lines(with_clashing_columns(documents(spark, [(1, "a\nb")]))),
        set(),
    )


def test_persists_only_removed_lines_and_does_not_broadcast_them(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("cartlens.workspace.shared_folder", lambda _: str(tmp_path))
    result_df = remove_repeated_lines(documents(spark, [(1, "a\nb"), (2, "a\nb")]))
    assert_rows_equal(result_df.select("doc_id", "text"), [(1, "a\nb"), (2, "")])
    assert [path.name.rpartition("-")[0] for path in tmp_path.glob("cartlens/*")] == [
        "removed-lines"
    ]
    result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
