"""Compare sketch estimates and iterative algorithm results with exact values."""

import math

import pytest
from pyspark.sql.functions import desc, lit

from cartlens.plans.ad_audience import (
    approx_ad_reach,
    reach_per_period,
    build_reach_sketches,
)
from cartlens.plans.ad_audience_sql import EXACT_AD_REACH
from cartlens.plans.categories import approx_category_visitors_week
from cartlens.plans.categories_sql import EXACT_CATEGORY_VISITORS_WEEK
from cartlens.plans.journeys import approx_dwell_quantiles
from cartlens.plans.journeys_sql import SORTED_DWELLS
from cartlens.plans.products import find_heavy_hitter_products, product_browse_rank
from cartlens.plans.products_sql import PRODUCT_LINKS
from tests.support import assert_rows_equal, exact_page_rank, to_sorted_rows, run_sql


@pytest.fixture(params=["awkward", "sample"])
def source(request, awkward, data_dir):
    return awkward if request.param == "awkward" else f"{data_dir}/sf0.1"


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (approx_ad_reach, EXACT_AD_REACH),
        (approx_category_visitors_week, EXACT_CATEGORY_VISITORS_WEEK),
    ],
    ids=["reach", "visitors"],
)
def test_distinct_counts_are_within_five_percent(spark, source, job, sql):
    estimated = to_sorted_rows(job(spark, source))
    exact = to_sorted_rows(run_sql(source, sql))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_reach_ignores_duplicates_and_row_order(spark):
    clicks_df = spark.range(60_000).selectExpr(
        "'1' AS ads_id", "string(id % 2) AS day", "string(id) AS user_id"
    )
    reordered_df = (
        clicks_df.union(clicks_df).repartition(5).sortWithinPartitions(desc("user_id"))
    )
    reach = [
        reach_per_period(build_reach_sketches(df), lit("all")).first().reach
        for df in (clicks_df, reordered_df)
    ]
    assert reach[0] == reach[1] == pytest.approx(60_000, rel=0.05)


def test_dwell_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, source
):
    estimated = to_sorted_rows(approx_dwell_quantiles(spark, source))
    exact = to_sorted_rows(run_sql(source, SORTED_DWELLS))
    assert [row[:3] for row in estimated] == [
        (page, day, len(dwell_times)) for page, day, dwell_times in exact
    ]
    for (_, _, count, *quantiles), (_, _, dwell_times) in zip(estimated, exact):
        for quantile, q in zip(quantiles, (0.5, 0.9, 0.99)):
            assert (
                quantile
                in dwell_times[
                    max(math.floor((q - 0.01) * count), 1)
                    - 1 : math.ceil((q + 0.01) * count)
                ]
            )


def test_finds_heavy_hitters_in_long_tail_distribution(spark):
    actions_df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id < 600 THEN 1 WHEN id < 900 THEN 2 ELSE id END AS click_product_id"
    )
    assert_rows_equal(
        find_heavy_hitter_products(actions_df),
        [(0, 66_667, 200_000), (1, 400, 200_000)],
    )


def test_browse_rank_converges_to_exact_page_rank(spark, awkward):
    transitions = to_sorted_rows(run_sql(awkward, PRODUCT_LINKS))
    edges = [row for row in transitions if row[0] is not None]
    exact = exact_page_rank(sorted({target for _, target, _ in transitions}), edges)
    ranked = to_sorted_rows(product_browse_rank(spark, awkward))
    assert {product: score for product, score, _ in ranked} == pytest.approx(
        exact, abs=1e-9
    )
    assert [weight for _, _, weight in ranked] == [
        sum(w for _, target, w in edges if target == product) for product in exact
    ]
