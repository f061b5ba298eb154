import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartlens.llm import mixing
from cartlens.llm.mixing import mix_sources
from cartlens.llm.quotas import STEPS_PER_EPOCH, capped_targets, allocate_tokens
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    odd_corpus,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows_equal, create_df, to_sorted_rows
from tests.support import settings as session_settings

PATTERNS = [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "b", "c")]


def test_redistributes_excess_until_all_targets_are_within_caps():
    sizes = {"a": 10, "b": 100, "c": 35, None: 0, "d": 7}
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    assert capped_targets(sizes, weights, 210, 2) == {
        "a": 20,
        "b": 120,
        "c": 70,
        None: 0,
        "d": 0,
    }


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(
        st.sampled_from(PATTERNS), st.integers(0, 3), min_size=1, max_size=3
    ),
    st.fixed_dictionaries({source: st.integers(0, 3) for source in "abc"}),
)
def test_token_allocation_is_min_cost_max_flow(sizes, quotas):
    def score_allocations(allocations):
        usage = sum(map(Counter, allocations), Counter())
        if any(tokens > 2 * sizes[pattern] for pattern, tokens in usage.items()):
            return -1, 0
        negated_costs = (
            -token * STEPS_PER_EPOCH // sizes[p]
            for p, tokens in usage.items()
            for token in range(1, tokens + 1)
        )
        return usage.total(), sum(negated_costs)

    def enumerate_allocations(source):
        source_patterns = [pattern for pattern in sizes if source in pattern]
        return [
            dict(zip(source_patterns, counts))
            for counts in product(range(4), repeat=len(source_patterns))
            if sum(counts) <= quotas[source]
        ]

    allocated = allocate_tokens(sizes, quotas, 2)
    assert all(
        sum(allocated[s].values()) <= quotas[s]
        and all(s in pattern for pattern in allocated[s])
        for s in quotas
    )
    assert score_allocations(allocated.values()) == max(
        map(score_allocations, product(*map(enumerate_allocations, quotas)))
    )


@pytest.fixture(scope="module")
def overlapping(spark):
    rng = random.Random(0)
    memberships = (
        [["web"]] * 600
        + [["web", "news"]] * 200
        + [["news", "web", "news"]] * 100
        + [["code"]] * 100
    )
    rows = [
        (doc_id, "w " * rng.randrange(1, 40), tags)
        for doc_id, tags in enumerate([*memberships, [], None])
    ]
    return create_df(spark, rows, "doc_id bigint, text string, tags array<string>")


def test_allocates_shared_documents_to_source_without_exclusive_documents(overlapping):
    mixed_rows = mix_sources(
        overlapping, {"web": 2, "news": 1, "code": 1}, epochs=1, sources=col("tags")
    ).collect()
    targets = {quota.source: quota.target for row in mixed_rows for quota in row.quotas}
    for source, target in targets.items():
        assert sum(
            row.size * row.drawn_for.count(source) for row in mixed_rows
        ) == pytest.approx(target, abs=60)
    for row in mixed_rows:
        assert set(row.drawn_for) <= set(
            row.tags or []
        ) and row.taken == row.size * len(row.drawn_for)
        assert (
            len(row.drawn_for) == 2 if row.tags == ["code"] else len(row.drawn_for) <= 1
        )
    assert len(mixed_rows) == 1002


def test_sampling_depends_on_seed_but_not_partitioning(spark, overlapping):
    def sample_documents(docs_df, seed):
        return to_sorted_rows(
            mix_sources(
                docs_df, {"web": 1}, 0.5, sources=col("tags"), seed=seed
            ).select("doc_id", "taken")
        )

    baseline = sample_documents(overlapping, 1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert (
            sample_documents(overlapping.repartition(5), 1)
            == baseline
            != sample_documents(overlapping, 2)
        )


def test_handles_edge_cases_empty_tables_and_column_name_collisions(spark):
    recorded_calls = []

    def assign_equal_weights(sources):
        recorded_calls.append(sources)
        return dict.fromkeys(sources, 1)

    mixed_df = mix_sources(
        with_clashing_columns(documents(spark, odd_corpus())),
        assign_equal_weights,
        epochs=5,
    )
    expected = [
        (doc_id, len(words_of(text)), 2 * len(words_of(text)))
        for doc_id, text in odd_corpus()
    ]
    assert_rows_equal(mixed_df.select("doc_id", "size", "taken"), expected)
    assert_extra_columns_preserved(mixed_df, {"size"})
    assert mix_sources(documents(spark, []), assign_equal_weights).collect() == []
    assert recorded_calls == [["a", "b", None], []]


def test_rejects_too_many_source_combinations_before_collecting(
    overlapping, monkeypatch
):
    monkeypatch.setattr(mixing, "MOST_PATTERNS", 3)
    with pytest.raises(ValueError, match="combinations of sources"):
        mix_sources(overlapping, {}, sources=col("tags"))
