"""Test physical plan properties that results on small datasets would not reveal."""

import re

import pytest
from pyspark.sql.functions import count

from cartlens.cli import available_jobs
from cartlens.operators import graph
from cartlens.operators.joins import with_group_totals
from cartlens.plans.categories import get_top_sessions, count_categories
from cartlens.plans.journeys import compute_dwell_times
from cartlens.plans.products import compute_product_pagerank, find_similar_products
from cartlens.plans.requests import filtered_actions
from cartlens.sources.actions import read_actions
from cartlens.workspace import checkpoint
from tests.support import action, assert_rows_equal, create_df, settings


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward, plan_of):
    plan = plan_of(count_categories(filtered_actions(spark, awkward)), "formatted")
    assert (
        "GreaterThanOrEqual(action_date,2019-07-17)" in plan
        and "LessThanOrEqual(age,50)" in plan
    )
    assert not re.search("session_id|search_keyword|nickname", plan)


def test_unskewed_sessions_are_deduplicated_and_ordered_in_one_shuffle_and_sort(
    spark, awkward, plan_of
):
    plan = plan_of(compute_dwell_times(read_actions(spark, awkward)))
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, awkward, plan_of):
    actions_df = read_actions(spark, awkward)
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(get_top_sessions(actions_df, count_categories(actions_df))),
    )


@pytest.mark.parametrize(
    "name",
    [
        "task_audience_counts",
        "task_category_top10",
        "page_conversion_by_task",
        "ad_order_attribution",
    ],
)
def test_range_conditions_avoid_nested_loop_joins(spark, awkward, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(available_jobs()[name](spark, awkward))
    )


def test_group_totals_use_skew_join_for_hot_key(spark, plan_of):
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_settings):
        df = spark.range(0, 30_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
        )
        joined_df = with_group_totals(df, ["key"], size=count("*"))
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in plan_of(joined_df)


def test_pagerank_does_not_broadcast_vertices_or_edges(spark, plan_of, monkeypatch):
    checkpoint_inputs = []

    def record_checkpoint(df):
        checkpoint_inputs.append(df)
        return checkpoint(df)

    monkeypatch.setattr(graph, "checkpoint", record_checkpoint)
    ranks_df = compute_product_pagerank(
        create_df(
            spark,
            [action(n, click_product_id=n % 2) for n in range(5)],
            "user_visit_action",
        )
    )
    assert_rows_equal(ranks_df.collect(), [(0, 0.5, 2), (1, 0.5, 2)])
    assert not any("Broadcast" in plan_of(df) for df in [*checkpoint_inputs, ranks_df])


def test_product_similarity_uses_bigint_keys_instead_of_session_ids(spark, plan_of):
    views = [
        (product_id, label * 40)
        for product_id, labels in enumerate(["abcc", "abd", "de", "e"])
        for label in labels
    ]
    actions = [
        action(n, click_product_id=product_id, session_id=session_id)
        for n, (product_id, session_id) in enumerate(views)
    ]
    pairs_df = find_similar_products(
        create_df(spark, actions, "user_visit_action"), min_sessions=2
    )
    assert_rows_equal(pairs_df, [(0, 1, 3, 3, 0.5)])
    assert set(re.findall(r"group:(\w+)", plan_of(pairs_df, "formatted"))) == {"bigint"}
