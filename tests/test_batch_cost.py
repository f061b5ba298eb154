"""Test that micro-batch cost scales with input size, not stored state size. The logs are synthetic."""

import uuid

import pytest

from cartlens.streaming.ad_history import ClickArchive, MinuteCounts
from cartlens.streaming.ad_stream import AdStream
from cartlens.streaming.blacklist import create_click_limit_stream
from cartlens.streaming.browsing import PathConversion
from cartlens.streaming.dashboard import realtime_job
from cartlens.streaming.orders import AdConversions, UnpaidOrders
from cartlens.workspace import scratch, run_concurrently, stage
from tests.support import action, create_df, ms, record

NOW, DAY = ms("2019-07-27 12:00"), 86_400_000
STORED_ROWS = 30_000


def _create_ad_history(spark, rows):
    """Generate three days of clicks whose user and ad cardinality grows with ``rows``."""
    event_ms_expr = f"{NOW} - 1 - id * {3 * DAY} DIV {rows}"
    log_line_expr = (
        f"concat_ws(',', {event_ms_expr}, id % 5, id % 7, id, id DIV 3) AS log_line"
    )
    received_at_expr = f"timestamp_millis({event_ms_expr}) AS received_at"
    return spark.range(rows, numPartitions=1).selectExpr(
        "id AS record_id", received_at_expr, log_line_expr
    )


def _create_action_history(spark, rows):
    time_expr = f"TIMESTAMP_NTZ '2019-07-27 12:00:00' - make_dt_interval(0, 0, 0, id * {3 * 86_400} DIV {rows})"
    return spark.range(rows, numPartitions=1).selectExpr(
        "id AS event_id",
        "id DIV 3 AS user_id",
        "string(id DIV 3) AS session_id",
        "id % 3 + 1 AS page_id",
        f"string({time_expr}) AS action_time",
        "if(id % 2 = 0, string(id), NULL) AS order_product_ids",
        "if(id % 2 = 1, string(id), NULL) AS pay_product_ids",
    )


def _create_new_ad_clicks(spark):
    """Create three clicks: one on time, one two days late, and one with an event time in 1970."""
    records = [
        record(-1 - n, NOW, f"{event_ms},1,1,{n},{n}")
        for n, event_ms in enumerate([NOW, NOW - 2 * DAY, 1_564_228])
    ]
    return create_df(spark, records, "ads_log")


def _create_new_actions(spark):
    times = ["2019-07-27 12:00:01", "2019-07-25 12:00:00", "1970-01-19 02:30:00"]
    product_fields = {"order_product_ids": "1", "pay_product_ids": "2"}
    rows = [
        action(-1 - n, time, user_id=n, session_id=str(n), **product_fields)
        for n, time in enumerate(times)
    ]
    return create_df(spark, rows, "user_visit_action")


def _count_input_records(spark, func):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    func()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def _create_archive_and_minute_counts_stream(spark, folder):
    return AdStream(
        spark, folder, [ClickArchive(spark, folder), MinuteCounts(spark, folder)]
    )


ADS = (_create_ad_history, _create_new_ad_clicks)
ACTIONS = (_create_action_history, _create_new_actions)


@pytest.mark.parametrize(
    ("make_job", "logs"),
    [
        (realtime_job, [ADS]),
        (_create_archive_and_minute_counts_stream, [ADS]),
        (PathConversion, [ACTIONS]),
        (AdConversions, [ADS, ACTIONS]),
        (UnpaidOrders, [ACTIONS]),
    ],
    ids=[
        "live job",
        "ad history",
        "path conversion",
        "ad conversions",
        "unpaid orders",
    ],
)
def test_records_read_do_not_scale_with_state_size(
    spark, tmp_path, make_job, logs, record_property
):
    def measure_reads(rows):
        job = make_job(spark, f"{tmp_path}/{rows}")
        job.process(
            job.prepare(
                *(
                    stage(create_history(spark, rows), "history")
                    for create_history, _ in logs
                )
            ),
            "history",
        )
        batch_df = job.prepare(*(create_batch(spark) for _, create_batch in logs))
        return _count_input_records(spark, lambda: job.process(batch_df, "small"))

    small_state_reads, large_state_reads = run_concurrently(
        spark,
        lambda: measure_reads(STORED_ROWS),
        lambda: measure_reads(10 * STORED_ROWS),
    )
    record_property("records read", (small_state_reads, large_state_reads))
    assert 0 < large_state_reads < 2 * small_state_reads < STORED_ROWS


def test_ad_conversions_do_not_reread_batch_from_history(spark, tmp_path):
    job = AdConversions(spark, str(tmp_path))
    batch_df = stage(
        job.prepare(
            _create_ad_history(spark, STORED_ROWS),
            _create_action_history(spark, STORED_ROWS // 10),
        ),
        "batch",
    )
    with scratch(spark):
        records_read = _count_input_records(
            spark, lambda: job.process(batch_df, "large")
        )
    # Expected scans: one to deduplicate, two for the sorted history, and one each for the orders and the clicks.
    assert STORED_ROWS < records_read < 6 * batch_df.count()
