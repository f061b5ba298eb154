"""Test FM-index and suffix array deduplication against a brute-force dictionary of all windows."""

import random

import pytest

from cartlens.llm import parcels
from cartlens.llm.lending import fetch_remote_passages
from cartlens.llm.shards import Shards
from cartlens.llm.substring_dedup import remove_repeated_words, word_windows
from cartlens.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import compute_duplicate_masks, mask_to_spans
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    copied_corpus,
    documents,
    odd_corpus,
    prose,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows_equal


def tiny_alphabet():
    """Generate documents from a two-word vocabulary, so that nearly every anchor is a hot key."""
    rng = random.Random(2)
    return [
        (doc_id, " ".join(rng.choices(["ab", "abc"], k=rng.randrange(60))))
        for doc_id in range(150)
    ]


CASES = [
    (copied_corpus, 1 << 20),
    (copied_corpus, 1000),
    (odd_corpus, 8000),
    (tiny_alphabet, 600),
]


def utf8(text):
    return (text or "").encode()


def drop_marked_units(units, mask):
    return [unit for unit, is_duplicate in zip(units, mask) if not is_duplicate]


@pytest.mark.parametrize("width", [13, 1])
@pytest.mark.parametrize(("corpus", "shard_bytes"), CASES)
def test_removes_repeated_words_regardless_of_sharding(
    spark, corpus, shard_bytes, width
):
    docs = corpus()
    result_rows = remove_repeated_words(
        documents(spark, docs), width, shard_bytes
    ).collect()
    expected = [
        (
            doc_id,
            len(mask),
            sum(mask),
            mask_to_spans(mask),
            text is None,
            drop_marked_units(words_of(text), mask),
        )
        for (doc_id, text), mask in zip(
            docs, compute_duplicate_masks(docs, words_of, width)
        )
    ]
    actual = [
        (r.doc_id, r.n_words, r.n_removed, r.spans, r.text is None, words_of(r.text))
        for r in result_rows
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize(("corpus", "shard_bytes"), CASES)
def test_removes_repeated_bytes_regardless_of_sharding(spark, corpus, shard_bytes):
    docs = corpus()
    result_rows = remove_repeated_bytes(
        documents(spark, docs), shard_bytes=shard_bytes
    ).collect()
    expected = [
        (
            doc_id,
            len(mask),
            sum(mask),
            mask_to_spans(mask),
            text is None,
            bytes(drop_marked_units(utf8(text), mask)),
        )
        for (doc_id, text), mask in zip(docs, compute_duplicate_masks(docs, utf8, 50))
    ]
    actual = [
        (r.doc_id, r.n_bytes, r.n_removed, r.spans, r.text is None, bytes(r.kept_bytes))
        for r in result_rows
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("corpus", [copied_corpus, tiny_alphabet])
def test_multi_hop_routing_does_not_change_results(spark, monkeypatch, corpus):
    monkeypatch.setattr(parcels, "_MOST_RECEIVERS", 2)
    docs = corpus()
    docs_df = documents(spark, corpus())
    assert Shards(docs_df, 500).routes.hops > 1
    expected = [
        (doc_id, mask_to_spans(mask))
        for (doc_id, _), mask in zip(docs, compute_duplicate_masks(docs, words_of, 13))
    ]
    assert_rows_equal(
        remove_repeated_words(docs_df, shard_bytes=500)
        .select("doc_id", "spans")
        .collect(),
        expected,
    )


def test_preserves_whitespace_and_never_matches_across_document_boundaries(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (2, "d e"), (3, " x\ta  b\nc\n\ny\n"), (4, "c d e")]
    )
    assert_rows_equal(
        remove_repeated_words(docs_df, width=3).select("doc_id", "text"),
        [(1, "a b c"), (2, "d e"), (3, " x\ty\n"), (4, "c d e")],
    )


def test_split_multibyte_character_yields_valid_text(spark):
    row = (
        remove_repeated_bytes(documents(spark, [(1, "abcé"), (2, "abcè!")]), width=4)
        .where("doc_id = 2")
        .first()
    )
    assert (row.text, bytes(row.kept_bytes)) == ("�!", b"\xa8!")


@pytest.mark.parametrize(
    ("operator", "results"),
    [(remove_repeated_words, {"spans", "n_words"}), (remove_repeated_bytes, {"spans"})],
)
def test_handles_empty_input_and_column_name_collisions(spark, operator, results):
    assert operator(documents(spark, [])).collect() == []
    assert operator(documents(spark, [(1, None)])).first().n_removed == 0
    assert_extra_columns_preserved(
        operator(with_clashing_columns(documents(spark, [(1, "a")]))), results
    )


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    rng = random.Random(3)
    passage = prose(rng, 60)
    docs = [
        (doc_id, f"{prose(rng, 20)} {passage} {prose(rng, 20)}")
        for doc_id in range(600)
    ]
    remote_df = fetch_remote_passages(
        Shards(documents(spark, docs), 8000), word_windows(13)
    )
    shard_loads = (
        remote_df.selectExpr("receiver", "length(passage) AS size")
        .groupBy("receiver")
        .sum("size")
        .collect()
    )
    assert len(shard_loads) > 20 and max(size for _, size in shard_loads) < 2 * 8000
