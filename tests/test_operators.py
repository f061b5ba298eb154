"""Compare operators not covered by other test modules with brute-force results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, desc

from cartlens.operators import graph, overlap
from cartlens.operators.gaps import with_runs
from cartlens.operators.graph import connected_components, page_rank
from cartlens.operators.itemsets import frequent_sets
from cartlens.operators.joins import lookup_join, with_group_totals
from cartlens.operators.markov import solve_absorbing_chain
from cartlens.operators.quantiles import values_at_positions
from cartlens.operators.ranking import top_per_group, with_rank, with_position
from cartlens.operators.shares import register_share_summary, share_summary
from cartlens.operators.sliding import with_sliding_sum
from tests.support import (
    assert_rows_equal,
    exact_page_rank,
    create_df,
    to_sorted_rows,
    settings,
)


def test_group_totals_treat_null_key_as_own_group(spark):
    df = create_df(spark, [(None, 1), (None, 2), ("", 4)], "key string, n bigint")
    assert_rows_equal(
        with_group_totals(df, ["key"], total=F.sum("n")),
        [(None, 1, 3), (None, 2, 3), ("", 4, 4)],
    )


def test_lookup_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        lookup_join(
            create_df(spark, [(1,)], "key int"),
            create_df(spark, [(1,)], "key bigint"),
            ["key"],
        )


def test_ties_share_rank_and_can_exceed_top_n(spark):
    df = create_df(
        spark,
        [("a", n) for n in (3, 3, 2, 1)] + [(None, n) for n in (3, 2, 2, 2)],
        "key string, n bigint",
    )
    expected = [("a", 3, 1), ("a", 3, 1), ("a", 2, 3), (None, 3, 1)] + [
        (None, 2, 2)
    ] * 3
    assert_rows_equal(
        top_per_group(df, ["key"], [desc("n")], 3, share_ties=True), expected
    )
    assert_rows_equal(with_rank(df, ["key"], "n"), [*expected, ("a", 1, 4)])


def test_positions_are_consecutive_across_partitions(spark):
    rows = [
        (key, row_id % 5, row_id)
        for key, size in (("hot", 200), (None, 30), ("one", 1))
        for row_id in range(size)
    ]
    expected = [
        (*row, position)
        for key in ("hot", None, "one")
        for position, row in enumerate(
            sorted((r for r in rows if r[0] == key), key=lambda r: (-r[1], r[2])), 1
        )
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(
            with_position(
                create_df(spark, rows, "key string, n bigint, id bigint"),
                ["key"],
                "n",
                "id",
            ),
            expected,
        )


def test_share_summary_supports_arbitrary_grouping_and_label(spark):
    df = create_df(
        spark,
        [(1, 10), (1, 9), (1, 8), (1, 8), (1, None), (2, None), (None, 5)],
        "shop int, size int",
    )
    assert_rows_equal(
        share_summary(df, ["shop"], "size", rest_label="rest"),
        [
            (1, 5, "8:50.00%, 9:25.00%, rest:25.00%"),
            (2, 1, "rest:100.00%"),
            (None, 1, "5:100.00%, rest:0.00%"),
        ],
    )


@pytest.mark.parametrize("bin_bits", [2, 20])
def test_values_at_positions_are_exact(spark, bin_bits):
    rng = random.Random(1)
    values = {
        "wide": sorted(rng.randrange(-60, 60) for _ in range(301)) + [10**13],
        None: [5],
        "same": [7] * 20,
    }
    histogram = [
        (key, value, n)
        for key, group in values.items()
        for value, n in Counter(group).items()
    ]
    positions = {
        "first": lambda size: size - size + 1,
        "middle": lambda size: ceil(size / 2),
        "last": lambda size: size,
    }
    result_df = values_at_positions(
        create_df(spark, histogram, "key string, value bigint, n bigint"),
        ["key"],
        "value",
        "n",
        positions,
        bin_bits,
    )
    assert_rows_equal(
        result_df,
        [
            (key, group[0], group[(len(group) - 1) // 2], group[-1])
            for key, group in values.items()
        ],
    )


@pytest.mark.parametrize(("first", "last"), [(-5, 0), (-6, -2), (0, 4), (-3, 3)])
def test_sliding_sums_span_block_boundaries(spark, first, last):
    rng = random.Random(2)
    rows = [
        (key, time, rng.randint(1, 9))
        for key in "ab"
        for time in rng.sample(range(-150, 150), 120)
    ]
    expected = [
        (
            *row,
            sum(n for k, t, n in rows if k == row[0] and first <= t - row[1] <= last),
        )
        for row in rows
    ]
    counts_df = create_df(spark, rows, "key string, time bigint, n bigint")
    assert_rows_equal(
        with_sliding_sum(counts_df, ["key"], "time", "n", first, last, "total"),
        expected,
    )


def test_gap_equal_to_threshold_does_not_split_run(spark):
    runs = {
        ("a", 1): [(-10, -10), (0, 0)],
        ("a", 2): [(11, 95), (40, 41), (105, 105)],
        ("a", 3): [(116, 116)],
        ("b", 1): [(7, 7)],
    }
    expected = [
        (key, *interval, run_number, run[0][0], run[-1][1])
        for (key, run_number), run in runs.items()
        for interval in run
    ]
    intervals_df = create_df(
        spark, [row[:3] for row in expected], "key string, start bigint, end bigint"
    )
    assert_rows_equal(with_runs(intervals_df, ["key"], "start", "end", 10), expected)


@pytest.fixture(scope="module")
def memberships():
    rng = random.Random(3)
    group_sizes = [60, 60, 45, 30] + [rng.randint(1, 8) for _ in range(70)]
    groups_by_item = defaultdict(set)
    for group, size in enumerate(group_sizes):
        for item in rng.sample(range(60 if size > 8 or group % 2 else 12), size):
            groups_by_item[item].add(group)
    return dict(sorted(groups_by_item.items()))


def _compute_pairwise_overlaps(groups_by_item):
    return [
        (
            a,
            b,
            len(groups_by_item[a]),
            len(groups_by_item[b]),
            len(groups_by_item[a] & groups_by_item[b]),
        )
        for a, b in combinations(groups_by_item, 2)
    ]


def _members(spark, groups_by_item):
    return create_df(
        spark,
        [(item, group) for item, groups in groups_by_item.items() for group in groups],
        "item bigint, group bigint",
    )


@pytest.mark.parametrize("at_least", [1, 4])
def test_finds_all_pairs_meeting_min_overlap(spark, memberships, monkeypatch, at_least):
    monkeypatch.setattr(overlap, "_ITEMS_PER_TILE", 7)
    expected = [
        pair for pair in _compute_pairwise_overlaps(memberships) if pair[4] >= at_least
    ]
    assert_rows_equal(
        overlap.find_pairs_by_min_overlap(_members(spark, memberships), at_least),
        expected,
    )


def test_similar_pairs_jaccard_threshold_is_inclusive(spark, memberships):
    similarity = {
        pair: Fraction(pair[4], pair[2] + pair[3] - pair[4])
        for pair in _compute_pairwise_overlaps(memberships)
    }
    assert Fraction(3, 10) in similarity.values()
    expected = [pair for pair, value in similarity.items() if value >= Fraction(3, 10)]
    assert_rows_equal(
        overlap.find_similar_pairs(_members(spark, memberships), 0.3), expected
    )


def test_skewed_groups_below_min_overlap_produce_no_pairs(spark):
    skewed_df = spark.range(100_000).selectExpr(
        "id AS item", "explode(array(-1L, -2L)) AS group"
    )
    members_df = skewed_df.union(
        create_df(spark, [(5, 1), (77, 1)], "item bigint, group bigint")
    )
    assert_rows_equal(
        overlap.find_pairs_by_min_overlap(members_df, 3), [(5, 77, 3, 3, 3)]
    )


def test_frequent_itemsets_respect_max_size(spark):
    rng = random.Random(4)
    baskets = [rng.sample("abcdefg", rng.randint(1, 4)) for _ in range(95)] + [
        list("abchijklmnopqrstuvwxyz")
    ] * 5
    counts = Counter(
        items
        for basket in baskets
        for size in (1, 2, 3)
        for items in combinations(sorted(basket), size)
    )
    result_df = frequent_sets(
        create_df(spark, [(basket,) for basket in baskets], "items array<string>"),
        3,
        2,
        Fraction(1, 20),
    )
    assert_rows_equal(
        result_df, [(list(items), n, n / 100) for items, n in counts.items() if n >= 5]
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 501),
        (501, 500),
    ]
    expected = (
        [(n, 0) for n in chain]
        + [(n, 200) for n in (*range(200, 260), 999)]
        + [(500, 500), (501, 500)]
    )
    assert_rows_equal(
        connected_components(create_df(spark, edges, "a bigint, b bigint")), expected
    )


def test_page_rank_handles_split_hubs_rank_sinks_dangling_and_isolated_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "_LINKS_PER_PART", 2)
    edges = [
        (1, 2, 3),
        (1, 3, 1),
        (2, 3, 1),
        (3, 1, 2),
        (3, 4, 1),
        (2, 5, 1),
        (5, 6, 1),
        (6, 5, 1),
    ]
    nodes_df = create_df(spark, [(node,) for node in range(1, 8)], "node bigint")
    scores = dict(
        to_sorted_rows(
            page_rank(
                nodes_df,
                create_df(spark, edges, "source bigint, target bigint, weight bigint"),
            )
        )
    )
    assert scores == pytest.approx(exact_page_rank(range(1, 8), edges), abs=1e-9)


def _run_absorption(spark, transitions):
    return to_sorted_rows(
        solve_absorbing_chain(
            create_df(
                spark,
                transitions,
                "state bigint, next_state bigint, success boolean, weight bigint",
            )
        )
    )


def test_absorption_with_self_loop_and_zero_success_probability_state(spark):
    transitions = [
        (1, 1, False, 1),
        (1, 2, False, 6),
        (1, 3, False, 3),
        (2, None, True, 1),
        (2, None, False, 3),
        (3, None, False, 2),
    ]
    result = _run_absorption(spark, transitions)
    assert_rows_equal(
        result, [(1, 10, 1 / 6, 19 / 9), (2, 4, 0.25, 1.0), (3, 2, 0.0, 1.0)]
    )
    assert result[2][2] == 0


def test_absorption_with_1001_state_path_ending_in_high_probability_self_loop(spark):
    transitions = [(n, n + 1, False, 1) for n in range(1_000)] + [
        (1_000, 1_000, False, 1_000),
        (1_000, None, True, 1),
    ]
    assert_rows_equal(
        _run_absorption(spark, transitions),
        [(n, 1 if n < 1_000 else 1_001, 1.0, 2_001.0 - n) for n in range(1_001)],
    )


def test_absorption_with_1001_states_leading_into_low_exit_probability_cycle(spark):
    transitions = [
        (0, 1, False, 999),
        (0, None, True, 1),
        (1, 0, False, 999),
        (1, None, False, 1),
    ]
    transitions += [(n, 0, False, 1) for n in range(2, 1_001)]
    expected_cycle = [
        (0, 1_000, 1_000 / 1_999, 1_000.0),
        (1, 1_000, 999 / 1_999, 1_000.0),
    ]
    assert_rows_equal(
        _run_absorption(spark, transitions),
        expected_cycle + [(n, 1, 1_000 / 1_999, 1_001.0) for n in range(2, 1_001)],
    )


def test_random_chain_with_low_exit_probability_cycle_matches_linear_solver(spark):
    rng, num_states = np.random.default_rng(0), 1_001
    weights = rng.integers(1, 5, (num_states, num_states)) * (
        rng.random((num_states, num_states)) < 0.01
    )
    weights[0, 1] = weights[1, 0] = 30_000
    exit_weights = rng.integers(1, 3, (num_states, 2))
    transitions = [(a, b, False, weights[a, b]) for a, b in np.argwhere(weights)]
    transitions += [
        (state, None, bool(success), weight)
        for (state, success), weight in np.ndenumerate(exit_weights)
    ]
    totals = weights.sum(axis=1) + exit_weights.sum(axis=1)
    success_probs, expected_steps = np.linalg.solve(
        np.diag(totals) - weights, np.column_stack([exit_weights[:, 1], totals])
    ).T
    assert_rows_equal(
        _run_absorption(spark, transitions),
        zip(range(num_states), totals, success_probs, expected_steps),
    )


def test_groups_containing_every_item_generate_no_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    narrow_overlaps = overlap._narrow_overlaps

    def narrow_overlaps_spy(*args):
        candidate_counts.append(narrow_overlaps(*args).count())
        return narrow_overlaps(*args)

    monkeypatch.setattr(overlap, "_narrow_overlaps", narrow_overlaps_spy)
    groups_expr = "explode(concat(array(-1L, -2L, -3L), sequence(7 * greatest(id, 1), 7 * greatest(id, 1) + 6))) AS group"
    members_df = spark.range(50_000).selectExpr("id AS item", groups_expr)
    assert_rows_equal(overlap.find_similar_pairs(members_df, 0.3), [(0, 1, 10, 10, 10)])
    assert candidate_counts == [1]


def test_share_summary_can_be_called_from_sql(spark):
    register_share_summary(spark)
    summaries_df = spark.sql(
        """SELECT shop, share_summary(collect_list(struct(colour, n)))
           FROM VALUES (1, 'red', 4), (1, 'tan', 1), (1, '', 1), (1, NULL, 9), (2, NULL, 3),
                       (3, 'red', 1), (3, 'tan', 799) AS sales(shop, colour, n)
           GROUP BY shop"""
    )
    expected = [
        (1, "red:66.67%, :16.67%, 其他:16.67%"),
        (2, "其他:100.00%"),
        (3, "tan:99.88%, red:0.12%, 其他:0.00%"),
    ]
    assert_rows_equal(summaries_df, expected)
