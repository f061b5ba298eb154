"""Test the task-local data structures against brute-force reference implementations."""

from fractions import Fraction
from itertools import combinations
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm.arrays import (
    RaggedArray,
    range_mask,
    lengths_to_offsets,
    stable_argsort,
)
from cartlens.llm.count_tree import SetSimilarityMatcher
from cartlens.llm.fm_index import FMIndex, WaveletTree
from cartlens.llm.parcels import decode_messages, records, encode_messages
from cartlens.llm.suffix_array import SuffixArray

thorough_settings = settings(max_examples=150, deadline=None, database=None)
repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11]), max_size=40
).map(b"".join)
integer_arrays = st.builds(
    lambda values, dtype: np.array(values, np.uint64).astype(dtype),
    st.lists(
        st.sampled_from([0, 1, 2**62, 2**63 - 1, 2**63, 2**64 - 1])
        | st.integers(0, 2**64 - 1)
    ),
    st.sampled_from([np.uint64, np.int64, np.int32, np.uint8]),
)
small_texts = st.lists(st.lists(st.integers(1, 3), max_size=15), min_size=1, max_size=5)


def make_ragged(rows):
    return RaggedArray(
        np.array([value for row in rows for value in row], np.int64),
        lengths_to_offsets(list(map(len, rows))),
    )


@thorough_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 6))))
def test_range_mask_covers_union_of_ranges(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    assert range_mask(26, starts, starts + lengths).tolist() == [
        pos in covered for pos in range(26)
    ]


@thorough_settings
@given(integer_arrays)
def test_stable_argsort_handles_full_range_of_integer_dtypes(values):
    assert stable_argsort(values).tolist() == sorted(
        range(len(values)), key=values.tolist().__getitem__
    )


@thorough_settings
@given(st.lists(st.tuples(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1))))
def test_messages_route_every_record_to_its_receiver(rows):
    dtype = np.dtype([("to", "u4"), ("value", "i8")])
    receivers, values = np.array(rows, np.int64).reshape(-1, 2).T
    messages = encode_messages(records(dtype, to=receivers, value=values), receivers, 7)
    decoded, senders = decode_messages(messages, dtype)
    assert sorted(decoded.tolist()) == sorted(rows) and (senders == 7).all()
    assert (
        decoded["to"]
        == np.repeat(messages["receiver"].to_numpy(), messages["size"].to_numpy())
    ).all()


@thorough_settings
@given(repetitive_bytes, repetitive_bytes, st.integers(1, 30))
def test_suffix_array_order_lcp_and_search_match_brute_force(data, query, width):
    suffix_array = SuffixArray(np.frombuffer(data, np.uint8), width)
    sorted_suffixes = sorted(data[pos:] for pos in range(len(data)))
    assert [data[pos:] for pos in suffix_array.order] == sorted_suffixes
    lcp = [
        min(width, len(commonprefix(pair)))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert suffix_array.common_prefixes().tolist() == lcp
    assert suffix_array.common_prefixes(np.arange(0, len(data), 3)).tolist() == lcp[::3]
    assert suffix_array.repeats().tolist() == [
        rank for rank, length in enumerate(lcp) if length == width
    ]

    starts = np.arange(len(query) - width + 1)
    for start, match_pos in zip(
        starts, suffix_array.find(np.frombuffer(query, np.uint8), starts)
    ):
        pattern = query[start : start + width]
        assert (
            data.startswith(pattern, match_pos)
            if match_pos >= 0
            else pattern not in data
        )


@thorough_settings
@given(st.lists(st.integers(0, 3) | st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_ranks_count_every_symbol_in_every_prefix(sequence):
    ranks = WaveletTree(np.array(sequence), 41).rank(
        np.arange(41), np.tile(np.arange(len(sequence) + 1), (41, 1)).T
    )
    assert (
        ranks[1:] == np.cumsum(np.equal.outer(sequence, np.arange(41)), axis=0)
    ).all() and not ranks[0].any()


def test_wavelet_tree_uses_less_than_entropy_plus_one_bit_per_symbol():
    sequence = np.minimum(np.random.default_rng(0).zipf(1.5, 100_000), 4095)
    probabilities = np.unique(sequence, return_counts=True)[1] / len(sequence)
    bits_per_symbol = sum(
        level.words.nbytes * 8 for level in WaveletTree(sequence, 4096).levels
    ) / len(sequence)
    assert bits_per_symbol < 1 - (probabilities * np.log2(probabilities)).sum() < 6


@thorough_settings
@given(small_texts, small_texts, st.integers(1, 8))
def test_matching_statistics_return_longest_indexed_suffixes(
    indexed_texts, queries, limit
):
    def find_matching_ids(pattern):
        return [
            -i for i, text in enumerate(indexed_texts) if bytes(pattern) in bytes(text)
        ]

    index = FMIndex(make_ragged(indexed_texts), -np.arange(len(indexed_texts)), 3)
    matches = index.matching_statistics(make_ragged(queries), limit)
    prefixes = [text[:end] for text in queries for end in range(1, len(text) + 1)]
    expected_lengths = [
        max(
            n
            for n in range(min(limit, len(p)) + 1)
            if find_matching_ids(p[len(p) - n :])
        )
        for p in prefixes
    ]
    assert matches.lengths.tolist() == expected_lengths
    full_match_positions = np.flatnonzero(matches.lengths == limit)
    expected_ids = [
        min(find_matching_ids(prefixes[pos][-limit:])) for pos in full_match_positions
    ]
    assert (
        index.earliest_ids(matches.intervals[:, full_match_positions]).tolist()
        == expected_ids
    )


def link_similar_sets(sets, threshold, n_groups):
    set_ids = np.arange(len(sets))
    matcher = SetSimilarityMatcher(
        make_ragged(sets), np.array(list(map(len, sets))), set_ids, threshold, n_groups
    )
    matcher.link(set_ids, set_ids)
    return matcher


@thorough_settings
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=70),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
    st.integers(1, 8),
)
def test_count_tree_clusters_match_brute_force(sets, threshold, n_groups):
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    assert link_similar_sets(sets, threshold, n_groups).labels.tolist() == labels


def test_avoids_all_pairs_comparison_for_disjoint_sets_and_near_duplicates():
    rng = np.random.default_rng(0)
    disjoint_sets = [set(rng.integers(2**40, size=100).tolist()) for _ in range(500)]
    assert link_similar_sets(disjoint_sets, Fraction(4, 5), 128).verified == 0
    matcher = link_similar_sets(
        [disjoint_sets[0] | {i} for i in range(2000)], Fraction(4, 5), 128
    )
    assert not matcher.labels.any() and matcher.verified == 1999
