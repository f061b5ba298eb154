"""Test that memory-intensive jobs scale task count with input size, regardless of the caller's shuffle partitions."""

import uuid

import pytest

from cartlens.cli import available_jobs
from tests.support import (
    action,
    assert_rows_equal,
    ms,
    record,
    to_sorted_rows,
    settings,
    write_source,
)

ROWS = 600
TASK_ROWS = 20
NOON = ms("2019-07-18 12:00")


@pytest.fixture(scope="module")
def logs(tmp_path_factory):
    """Write synthetic logs with 60 sessions and 60 users who click ads."""
    actions = [
        action(
            n,
            user_id=n % 30,
            session_id=f"s{n % 60}",
            page_id=n % 7,
            click_product_id=n % 47,
            click_category_id=1,
        )
        for n in range(ROWS)
    ]
    return write_source(
        tmp_path_factory.mktemp("logs"),
        user_visit_action=actions,
        user_info=[{"user_id": n, "age": 30} for n in range(30)],
        task_conditions=[{"task_id": "all", "params": "{}"}],
        ads_log=[
            record(n, NOON, f"{NOON},north,c{n % 3},u{n % 60},{n % 7}")
            for n in range(ROWS)
        ],
    )


@pytest.fixture
def assert_is_spread(spark, logs):
    def check_parallelism(job_name, **extra_settings):
        job = available_jobs()[job_name]
        sc = spark.sparkContext
        job_group_id = uuid.uuid4().hex
        small_task_settings = {
            "spark.cartlens.taskRows": str(TASK_ROWS),
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            with settings(spark, small_task_settings | extra_settings):
                actual = to_sorted_rows(job(spark, logs))
                assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert actual
        assert_rows_equal(actual, job(spark, logs))
        tracker = sc.statusTracker()
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group_id)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        assert (
            max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
            >= ROWS / TASK_ROWS
        )

    return check_parallelism


def test_audience_count_parallelism_scales_with_input_size(assert_is_spread):
    assert_is_spread("task_audience_counts")


def test_click_rollup_parallelism_scales_with_input_size(assert_is_spread):
    assert_is_spread("ads_click_rollup")


def test_session_ordering_parallelism_scales_with_input_size(assert_is_spread):
    assert_is_spread("top_page_paths", **{"spark.cartlens.sliceRows": str(TASK_ROWS)})


def test_product_recommendation_parallelism_scales_with_input_size(assert_is_spread):
    assert_is_spread("product_recommendations")
