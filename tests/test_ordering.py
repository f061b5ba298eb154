"""Test order-dependent operators against plain Python references, with both unsliced and sliced groups."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lag, lead

from cartlens.operators import ordering
from cartlens.operators.asof import asof_join
from cartlens.operators.ordering import COPIES, SLICE, SLICE_ROWS_SETTING, order_groups
from cartlens.operators.subsequences import compact_sequences
from tests.support import assert_rows_equal, create_df, to_sorted_rows, settings

SCHEMA = "key string, at bigint, value bigint"


@pytest.fixture(
    params=["1", "9", "100000"], ids=lambda slice_rows: f"slices of {slice_rows}"
)
def any_slices(request, spark):
    with settings(spark, {SLICE_ROWS_SETTING: request.param}):
        yield


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    sizes = {"hot": 90, None: 25, "": 10, "pair": 2, "single": 1}
    return {
        key: [(key, i - 5, rng.choice([None] * 6 + [1, 2, 3])) for i in range(size)]
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def with_copies(groups):
    rows = [row for group in groups.values() for row in group]
    return random.Random(2).sample(
        rows + rows[::7] + [rows[3]] * 30, len(rows) + len(rows[::7]) + 30
    )


def test_lag_and_lead_cross_slice_boundaries(spark, any_slices, groups, with_copies):
    result = order_groups(
        create_df(spark, with_copies, SCHEMA), ["key"], ["at"]
    ).with_neighbours(
        lambda window: {
            "before": lag("at").over(window),
            "third": lead("at", 3).over(window),
        },
        reach=3,
    )
    expected = [
        (
            *row,
            group[i - 1][1] if i else None,
            group[i + 3][1] if i + 3 < len(group) else None,
        )
        for group in groups.values()
        for i, row in enumerate(group)
    ]
    assert_rows_equal(result.rows(), expected)


def test_lead_skips_filtered_out_rows(spark, any_slices, groups, with_copies):
    filtered = order_groups(
        create_df(spark, with_copies, SCHEMA), ["key"], ["at"]
    ).where(col("value").isNotNull())
    expected = []
    for group in groups.values():
        rows = [row for row in group if row[2] is not None]
        expected += [
            (*row, following)
            for row, following in zip(rows, [row[1] for row in rows[1:]] + [None])
        ]
    assert_rows_equal(
        filtered.with_neighbours(
            lambda window: {"following": lead("at").over(window)}
        ).rows(),
        expected,
    )


def test_last_non_null_value_is_forward_filled_across_all_null_slices(
    spark, any_slices, groups, with_copies
):
    result = order_groups(
        create_df(spark, with_copies, SCHEMA), ["key"], ["at"]
    ).with_last_before(last=col("value"))
    expected = [
        (
            *row,
            next(
                (value for _, _, value in reversed(group[:i]) if value is not None),
                None,
            ),
        )
        for group in groups.values()
        for i, row in enumerate(group)
    ]
    assert_rows_equal(result.rows(), expected)


def test_keep_copies_preserves_duplicate_counts(spark, any_slices, with_copies):
    df = order_groups(
        create_df(spark, with_copies, SCHEMA), ["key"], ["at"], keep_copies=True
    ).rows()
    assert_rows_equal(
        df.groupBy("key", "at", "value").sum(COPIES),
        [(*row, n) for row, n in Counter(with_copies).items()],
    )


def test_skewed_group_is_sliced_by_default(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id div 10) AS key", "id AS at"
    )
    ordered = order_groups(df, ["key"], ["at"])
    slice_counts = ordered.sliced.groupBy("key", *SLICE).count().collect()
    assert {row.key for row in slice_counts} == {-1}
    assert max(row["count"] for row in slice_counts) < 100_000
    assert order_groups(df.where("key >= 0"), ["key"], ["at"]).sliced is None


def test_all_groups_are_sliced_when_oversized_group_count_exceeds_limit(
    spark, tiny_slices, with_copies, monkeypatch
):
    monkeypatch.setattr(ordering, "_MOST_LISTED_GROUPS", 2)
    ordered = order_groups(create_df(spark, with_copies, SCHEMA), ["key"], ["at"])
    assert ordered.whole.isEmpty()
    assert_rows_equal(ordered.rows(), set(with_copies))


@pytest.mark.parametrize(("forward", "skip_same_id"), [(False, False), (True, True)])
def test_asof_join_finds_nearest_event(spark, any_slices, forward, skip_same_id):
    rng = random.Random(3)
    all_rows = [
        (rng.choice("aaab"), rng.randrange(-20, 20), row_id)
        for row_id in range(-30, 40)
    ]
    rows = all_rows[:50] + [("lonely", 0, 99)]
    events = all_rows[35:]
    sign = 1 if forward else -1

    def find_nearest_id(key, time, row_id):
        candidates = [
            e
            for e in events
            if e[0] == key
            and 0 <= sign * (e[1] - time) <= 2
            and not (skip_same_id and e[2] == row_id)
        ]
        return (
            min(candidates, key=lambda event: (sign * event[1], sign * event[2]))[2]
            if candidates
            else None
        )

    schema = "key string, time bigint, id bigint"
    joined_df = asof_join(
        create_df(spark, rows * 2, schema),
        create_df(spark, events * 2, schema),
        ["key"],
        2,
        forward,
        skip_same_id,
    )
    assert_rows_equal(
        joined_df.select("key", "time", "id", col("match.id").alias("found")),
        [(*row, find_nearest_id(*row)) for row in rows],
    )


def test_compaction_preserves_subsequences_up_to_max_length(spark):
    rng = random.Random(4)
    sequences = {
        "random": [rng.choice([1] * 30 + [2] * 30 + [3, 4]) for _ in range(400)],
        "phases": [1] * 150 + [2] * 3 + [3] * 150 + [1],
        "short": [4, 3, 4],
    }
    rows = [
        (key, i, item)
        for key, items in sequences.items()
        for i, item in enumerate(items)
    ]
    with settings(spark, {SLICE_ROWS_SETTING: "40"}):
        compacted = dict(
            to_sorted_rows(
                compact_sequences(
                    order_groups(create_df(spark, rows, SCHEMA), ["key"], ["at"]),
                    "value",
                    4,
                )
            )
        )

    def has_subsequence(items, pattern):
        remaining = iter(items)
        return all(item in remaining for item in pattern)

    patterns = [
        pattern
        for length in range(1, 5)
        for pattern in product([1, 2, 3, 4], repeat=length)
    ]
    for key, items in sequences.items():
        assert [has_subsequence(compacted[key], pattern) for pattern in patterns] == [
            has_subsequence(items, pattern) for pattern in patterns
        ]
        assert len(compacted[key]) < 70
