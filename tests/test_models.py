"""Model tests covering holdout accuracy, data leakage and behavior with insufficient training data."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import desc

from cartlens.models.forecast import category_click_forecast, forecast_day
from cartlens.models.fraud_score import clicker_signals, score_clickers
from cartlens.models.next_page import next_page_prediction, predict_next_pages
from cartlens.models.propensity import score_sessions, session_order_propensity
from cartlens.models.recommendations import product_recommendations, recommend
from cartlens.models.segments import segment_users, user_segments
from cartlens.sources.actions import read_actions
from cartlens.sources.ad_log import parse_clicks
from cartlens.sources.logs_sql import SESSION_STEPS, TIMED_ACTIONS
from cartlens.sources.tables import read_table
from tests.support import (
    action,
    assert_rows_equal,
    create_df,
    record,
    to_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def sample(data_dir):
    return f"{data_dir}/sf0.1"


def _create_actions_df(spark, rows):
    return create_df(spark, rows, "user_visit_action")


def _make_session_actions(session_id, day, pages, first_event_id, **values):
    return [
        action(
            first_event_id + i,
            f"{day} 10:00:{i:02}",
            session_id=session_id,
            page_id=page,
            **values,
        )
        for i, page in enumerate(pages)
    ]


def test_propensity_meets_auc_and_calibration_targets_on_holdout(spark, sample):
    scored = to_sorted_rows(session_order_propensity(spark, sample))
    labels_sql = f"""WITH {SESSION_STEPS} SELECT session_id, bool_or(step > 5 AND order_product_ids IS NOT NULL)
                   FROM steps GROUP BY 1 HAVING count(*) >= 5 AND min(day) >= '2019-07-25'"""
    assert_rows_equal([row[:2] for row in scored], run_sql(sample, labels_sql))
    labels, scores = (np.array(column) for column in list(zip(*scored))[1:])
    auc = (
        np.searchsorted(np.sort(scores[~labels]), scores[labels]).mean()
        / (~labels).sum()
    )
    assert auc >= 0.65
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_propensity_features_use_only_first_five_actions(spark, awkward):
    first_pages = [1, 2, 3, 4, 5]
    same_prefix_actions = _make_session_actions(
        "leaves", "2019-07-26", first_pages, 20_000
    ) + _make_session_actions("orders", "2019-07-26", first_pages, 20_010)
    same_prefix_actions.append(
        action(
            20_020,
            "2019-07-26 11:00:00",
            session_id="orders",
            user_id=2,
            order_product_ids="1",
        )
    )
    actions_df = read_actions(spark, awkward).union(
        _create_actions_df(spark, same_prefix_actions)
    )
    scored = {
        row[0]: row[1:]
        for row in to_sorted_rows(
            score_sessions(
                actions_df, read_table(spark, awkward, "user_info"), "2019-07-25"
            )
        )
    }
    assert scored["orders"] == (True, scored["leaves"][1]) and not scored["leaves"][0]
    assert all(0 <= score <= 1 for _, score in scored.values())


def test_propensity_defaults_to_one_half_without_training_data(spark):
    actions_df = _create_actions_df(
        spark, _make_session_actions("new", "2019-07-26", [1] * 5, 0)
    )
    assert_rows_equal(
        score_sessions(actions_df, create_df(spark, [], "user_info"), "2019-07-25"),
        [("new", False, 0.5)],
    )


def _get_train_test_products(source):
    """Return the products each user clicked in the training period and in the holdout period."""
    train_products = defaultdict(set)
    test_products = defaultdict(set)
    sql = f"""WITH {TIMED_ACTIONS}
              SELECT DISTINCT user_id, click_product_id, day < '2019-07-25' FROM timed WHERE click_product_id > -1"""
    for user, product, is_training in to_sorted_rows(run_sql(source, sql)):
        (train_products if is_training else test_products)[user].add(product)
    return train_products, test_products


def _check_recommendations(rows, train_products):
    catalog = set().union(*train_products.values())
    recs_by_user = defaultdict(list)
    for user, rank, product, score in rows:
        assert rank == len(recs_by_user[user]) + 1 and math.isfinite(score)
        recs_by_user[user].append((-score, product))
    assert set(recs_by_user) <= set(train_products)
    for user, seen in train_products.items():
        products = {product for _, product in recs_by_user[user]}
        assert (
            recs_by_user[user] == sorted(recs_by_user[user])
            and products <= catalog
            and not products & seen
        )
        assert (
            len(products)
            == len(recs_by_user[user])
            == min(10, len(catalog) - len(seen))
        )


def test_recommendations_beat_popularity_baseline(spark, sample):
    train_products, test_products = _get_train_test_products(sample)
    rows = to_sorted_rows(product_recommendations(spark, sample))
    _check_recommendations(rows, train_products)
    popular_products = [
        product
        for product, _ in Counter(
            product for seen in train_products.values() for product in seen
        ).most_common()
    ]
    baseline_hits = sum(
        not test_products[user].isdisjoint(
            islice((p for p in popular_products if p not in seen), 10)
        )
        for user, seen in train_products.items()
    )
    assert (
        len({user for user, _, product, _ in rows if product in test_products[user]})
        > baseline_hits
    )


def test_recommendations_exhaust_small_catalog_and_ignore_holdout_clicks(
    spark, awkward
):
    rows = to_sorted_rows(product_recommendations(spark, awkward))
    _check_recommendations(rows, _get_train_test_products(awkward)[0])
    assert_rows_equal(
        recommend(
            read_actions(spark, awkward).where("action_time < '2019-07-25'"),
            "2019-07-25",
        ),
        rows,
    )


def _check_segments(rows, clicks):
    """Validate assignments and centroid distances, and return the ratio of within-cluster to total sum of squares."""
    counts = defaultdict(Counter)
    for user, category, count in clicks:
        counts[user][category] += count
    assert [row[:2] for row in rows] == sorted(
        (user, user_counts.total())
        for user, user_counts in counts.items()
        if user_counts.total() >= 10
    )
    categories = sorted({category for _, category, _ in clicks})
    features = np.array(
        [
            [counts[user][category] / total for category in categories]
            for user, total, _, _ in rows
        ]
    )
    segments, distances = (np.array(column) for column in list(zip(*rows))[2:])
    assert set(segments) <= set(range(6))
    centroid_distances = {
        segment: ((features - features[segments == segment].mean(axis=0)) ** 2).sum(
            axis=1
        )
        for segment in set(segments)
    }
    assert distances == pytest.approx(
        [centroid_distances[segment][i] for i, segment in enumerate(segments)], abs=1e-9
    )
    assert (
        distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9
    ).mean() >= 0.95
    return distances.sum() / max(((features - features.mean(axis=0)) ** 2).sum(), 1e-9)


def test_segments_explain_at_least_20_percent_of_variance(spark, sample):
    sql = """SELECT user_id, click_category_id, count(DISTINCT event_id)
             FROM user_visit_action WHERE click_category_id <> -1 GROUP BY ALL"""
    assert (
        _check_segments(
            to_sorted_rows(user_segments(spark, sample)),
            to_sorted_rows(run_sql(sample, sql)),
        )
        <= 0.8
    )


@pytest.mark.parametrize(
    "clicks",
    [
        [(1, 5, 10), (2, 5, 30), (3, 6, 9)],
        [
            (1, -2, 3),
            (1, 2**40, 7),
            (2, -2, 9),
            (2, 2**40, 21),
            *((3, category, 1) for category in range(700)),
        ],
    ],
    ids=["one category", "many categories"],
)
def test_users_with_same_category_distribution_share_segment(spark, clicks):
    click_events = [
        (user, category) for user, category, count in clicks for _ in range(count)
    ]
    actions_df = _create_actions_df(
        spark,
        [
            action(n, None, user_id=user, click_category_id=category)
            for n, (user, category) in enumerate(click_events)
        ]
        * 2,
    )
    rows = to_sorted_rows(segment_users(actions_df))
    _check_segments(rows, clicks)
    assert rows[0][2] == rows[1][2]


def test_segmentation_uses_all_categories_at_high_cardinality(spark):
    rng = random.Random(0)
    clicks = [
        (user, category, rng.randint(1, 3))
        for user in range(1_200)
        for category in rng.sample(range(3_000), 10)
    ]
    click_events = [
        (user, category) for user, category, count in clicks for _ in range(count)
    ]
    rows = [
        action(n, None, user_id=user, click_category_id=category)
        for n, (user, category) in enumerate(click_events)
    ]
    _check_segments(
        to_sorted_rows(segment_users(_create_actions_df(spark, rows))), clicks
    )


def test_next_page_accuracy_meets_most_frequent_successor_baseline(spark, sample):
    sql = f"""WITH {SESSION_STEPS}
              SELECT event_id, page_id, next_page, min(day) OVER (PARTITION BY session_id) < '2019-07-25'
              FROM steps QUALIFY next_page IS NOT NULL"""
    transitions = to_sorted_rows(run_sql(sample, sql))
    successors = defaultdict(Counter)
    for _, page, next_page, is_training in transitions:
        successors[page][next_page] += is_training
    baseline = {
        page: counts.most_common(1)[0][0] for page, counts in successors.items()
    }
    rows = to_sorted_rows(next_page_prediction(spark, sample))
    assert [row[:3] for row in rows] == [
        transition[:3] for transition in transitions if not transition[3]
    ]
    accuracy = np.mean(
        [
            (predicted == actual, baseline[page] == actual)
            for _, page, actual, predicted in rows
        ],
        axis=0,
    )
    assert accuracy[0] >= accuracy[1] - 0.01


def test_next_page_uses_previous_page_and_backs_off_to_shorter_context(spark):
    paths = [[1, 5, 6]] * 60 + [[2, 5, 7]] * 50 + [[9, 9, 9]] * 50
    train_actions = [
        row
        for n, path in enumerate(paths)
        for row in _make_session_actions(f"t{n}", "2019-07-20", path, 10 * n)
    ]
    test_actions = _make_session_actions("new", "2019-07-25", [42, 5, 2, 5, 7], 9_000)
    predicted = to_sorted_rows(
        predict_next_pages(
            _create_actions_df(spark, train_actions + test_actions), "2019-07-25"
        )
    )
    assert [row[3] for row in predicted] == [9, 6, 5, 7]
    assert [
        row[3]
        for row in to_sorted_rows(
            predict_next_pages(_create_actions_df(spark, test_actions), "2019-07-25")
        )
    ] == [None] * 4


def test_forecast_beats_historical_mean_baseline(spark, sample):
    sql = f"""
        WITH {TIMED_ACTIONS},
        clicks AS (SELECT click_category_id AS category, day, second // 3600 % 24 AS hour FROM timed),
        past AS (FROM clicks WHERE category <> -1 AND day < '2019-07-28'),
        flat AS (
            SELECT category, unnest(range(24)) AS hour, count(*) / 24 / (SELECT count(DISTINCT day) FROM past) AS mean
            FROM past GROUP BY 1
        )
        SELECT category, hour, count(day), mean
        FROM flat LEFT JOIN (FROM clicks WHERE day = '2019-07-28') USING (category, hour) GROUP BY ALL"""
    forecast = to_sorted_rows(category_click_forecast(spark, sample))
    baseline = to_sorted_rows(run_sql(sample, sql))
    assert [row[:3] for row in forecast] == [row[:3] for row in baseline]
    errors = [math.dist(*list(zip(*rows))[2:]) for rows in (forecast, baseline)]
    assert errors[0] <= 0.8 * errors[1]


def test_forecast_does_not_leak_target_day_data(spark, awkward):
    actions_df = read_actions(spark, awkward)
    forecast = to_sorted_rows(forecast_day(actions_df, "2019-07-28").drop("actual"))
    assert all(math.isfinite(value) and value >= 0 for _, _, value in forecast)
    assert_rows_equal(
        forecast_day(actions_df.where("action_time < '2019-07-28'"), "2019-07-28").drop(
            "actual"
        ),
        forecast,
    )


def test_bots_below_click_limit_are_flagged_unless_they_pay(spark):
    rng = random.Random(1)
    lines = [
        f"{rng.randrange(10**8)},n,c,v{user},{rng.randrange(9)}"
        for user in range(1_000)
        for _ in range(rng.randint(1, 9))
    ]
    for bot_id in ("robot", "7"):
        lines += [
            f"{hour * 3_600_000 + i * 2_000},n,c{i},{bot_id},{hour}"
            for hour in range(20)
            for i in range(15)
        ]
    clicks_df = parse_clicks(
        create_df(
            spark,
            [record(n, 0, line) for n, line in enumerate([*lines, lines[0], None])],
            "ads_log",
        )
    )
    scored_df = score_clickers(
        clicker_signals(
            clicks_df,
            _create_actions_df(spark, [action(1, user_id=7, pay_product_ids="1")]),
        )
    )
    ranked = scored_df.orderBy(desc("score")).collect()
    assert len(ranked) == 1_002 and {row.user_id for row in ranked[:2]} == {
        "robot",
        "7",
    }
    assert [row.user_id for row in ranked if row.proposed] == ["robot"]
