import random
from itertools import combinations

import pytest

from cartlens.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.brute_force import brute_force_shingle_clusters
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    copied_corpus,
    documents,
    apply_random_edits,
    odd_corpus,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def drifting_copies():
    """Generate successively edited copies, so most pairs fall just below the threshold and only cluster transitively."""
    rng = random.Random(4)
    texts = [prose(rng, 100)]
    while len(texts) < 250:
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.choice([1, 1, 2])))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def overlapping_choices():
    """Generate documents from a small vocabulary, so all shingles are frequent and most pairs are join candidates."""
    rng = random.Random(5)
    return [
        (doc_id, " ".join(rng.sample("abcdefghijklmnop", rng.randrange(8, 12))))
        for doc_id in range(150)
    ]


@pytest.mark.parametrize(
    ("corpus", "width", "threshold", "tile_shingles"),
    [
        (copied_corpus, 5, 0.8, 500_000),
        (odd_corpus, 3, 0.9, 500_000),
        (drifting_copies, 3, 0.9, 3000),
        (overlapping_choices, 1, 0.8, 4000),
    ],
)
def test_groups_match_brute_force_clusters(
    spark, corpus, width, threshold, tile_shingles
):
    docs_df = documents(spark, corpus())
    groups_df = JaccardJoin(
        docs_df, width, threshold, tile_shingles=tile_shingles, shard_bytes=5000
    ).groups()
    assert_rows_equal(
        groups_df, brute_force_shingle_clusters(corpus(), width, threshold)
    )


def test_pairs_and_copies_cover_all_matches(spark):
    rows = overlapping_choices()
    rows += [(1000 + doc_id, text.upper()) for doc_id, text in rows[:20]]
    sets = {doc_id: frozenset(text.lower().split()) for doc_id, text in rows}
    first_ids = {words: doc_id for doc_id, words in reversed(sets.items())}
    canonical_ids = sorted(first_ids.values())
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(canonical_ids, 2)
    ]
    join = JaccardJoin(documents(spark, rows), width=1, tile_shingles=6000)
    assert_rows_equal(join.pairs(), [pair for pair in scored_pairs if pair[2] >= 0.8])
    assert_rows_equal(
        join.copies(),
        [
            (doc_id, first_ids[words])
            for doc_id, words in sets.items()
            if first_ids[words] < doc_id
        ],
    )


def test_keeps_one_document_per_group_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(30)]
    rows = [
        (3, words[:10]),
        (2, words[:9]),
        (5, words[20:29]),
        (4, words[20:28]),
        (6, []),
        (7, []),
        (None, words[:9]),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in rows])
    )
    deduplicated_df = drop_near_duplicates(docs_df, width=1, threshold=0.9)
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(None,), (2,), (4,), (5,), (6,), (7,)]
    )
    assert_extra_columns_preserved(deduplicated_df, set())


def test_empty_table_has_no_groups(spark):
    join = JaccardJoin(documents(spark, []))
    assert (
        join.groups().collect()
        == join.pairs().collect()
        == join.copies().collect()
        == []
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(documents(spark, []), threshold=0)
