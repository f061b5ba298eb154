"""Test the action streaming jobs with late data, duplicates and crash recovery."""

from cartlens.streaming.browsing import CategoryLeaderboard, PathConversion
from cartlens.streaming.orders import AdConversions, UnpaidOrders
from cartlens.streaming.recovery import fail_before_checkpoint_commit
from cartlens.streaming.replay import Replay
from tests.support import action, assert_rows_equal, create_df, ms, record


def _at(event_id, time_of_day, **values):
    return action(event_id, f"2019-07-18 {time_of_day}", **values)


def _create_action_batches(spark, *batches):
    return [create_df(spark, rows, "user_visit_action") for rows in batches]


def test_category_leaves_and_reenters_leaderboard(spark, tmp_path):
    def make_clicks(category_id, *event_ids):
        return [
            action(event_id, action_date=None, click_category_id=category_id)
            for event_id in event_ids
        ]

    def create_job():
        return CategoryLeaderboard(spark, str(tmp_path), places=1)

    other_day_payment = action(99, pay_category_ids="5,5")
    replay = Replay(
        spark,
        _create_action_batches(
            spark,
            [*make_clicks(7, 1), other_day_payment],
            make_clicks(8, 2, 3) + make_clicks(7, 1, 1),
            make_clicks(7, 4, 5, 1),
        ),
    )
    with replay.running(create_job()) as run_next_batch:
        run_next_batch()
    fail_before_checkpoint_commit(replay, create_job())
    assert_rows_equal(
        create_job().table.read(),
        [(None, 1, "8", 2, 0, 0), ("2019-07-18", 1, "5", 0, 0, 2)],
    )
    replay.finish(create_job())
    assert_rows_equal(
        create_job().table.read(),
        [(None, 1, "7", 3, 0, 0), ("2019-07-18", 1, "5", 0, 0, 2)],
    )


def test_late_action_retracts_the_page_transition_it_splits(spark, tmp_path):
    def create_job():
        return PathConversion(spark, str(tmp_path), path=(1, 2, 3, 4))

    first = _at(1, "10:00:00", page_id=1)
    last = _at(3, "10:00:20", page_id=2)
    late = _at(2, "10:00:20", page_id=3)
    replay = Replay(
        spark,
        _create_action_batches(
            spark, [first, last], [late, first], [_at(4, "11:00:00", page_id=3), late]
        ),
    )
    with replay.running(job := create_job()) as run_next_batch:
        run_next_batch()
        assert_rows_equal(
            job.rates.read(),
            [("1->2", 1, 1, 1.0), ("2->3", 0, 1, 0.0), ("3->4", 0, 0, None)],
        )
    fail_before_checkpoint_commit(replay, create_job())
    replay.finish(create_job())
    assert_rows_equal(
        create_job().rates.read(),
        [("1->2", 0, 1, 0.0), ("2->3", 1, 1, 1.0), ("3->4", 0, 2, 0.0)],
    )


def test_conversions_are_matched_and_updated_regardless_of_arrival_order(
    spark, tmp_path
):
    def make_click_batch(record_id, time_of_day, user):
        return create_df(
            spark,
            [record(record_id, 0, f"{ms('2019-07-18 ' + time_of_day)},n,c,{user},9")],
            "ads_log",
        )

    def make_order(event_id, time_of_day, user):
        return _at(event_id, time_of_day, user_id=user, order_product_ids="")

    click_batches = [
        make_click_batch(1, "10:00:00", "1"),
        make_click_batch(2, "20:00:00", "2"),
        make_click_batch(3, "20:00:00", "02"),
    ]
    order_batches = _create_action_batches(
        spark,
        [make_order(11, "11:00:00", 1), make_order(12, "20:00:00", 2)],
        [],
        [make_order(13, "10:30:00", 1), make_order(14, "09:59:59", 1)],
    )
    job = AdConversions(spark, str(tmp_path))
    with Replay(spark, click_batches, order_batches).running(job) as run_next_batch:
        run_next_batch()
        assert_rows_equal(job.table.read(), [(1, "9", "1", 11, 3_600_000)])
        run_next_batch()
        run_next_batch()
    assert_rows_equal(
        job.table.read(), [(1, "9", "1", 13, 1_800_000), (2, "9", "2", 12, 0)]
    )


def test_conversions_handle_nulls_duplicates_and_interrupted_batch(
    spark, tmp_path, monkeypatch
):
    def make_click(record_id, time_of_day, user):
        return record(record_id, 0, f"{ms('2019-07-18 ' + time_of_day)},n,c,{user},9")

    def make_order(event_id, time_of_day, user):
        return _at(event_id, time_of_day, user_id=user, order_product_ids="")

    def process_batch(job, batch_name, clicks, orders):
        job.process(
            job.prepare(
                create_df(spark, 2 * clicks, "ads_log"),
                *_create_action_batches(spark, 2 * orders),
            ),
            batch_name,
        )

    # Synthetic data: every row is duplicated, two clicks share ID 1, and some rows have a null line, ID, user or time.
    clicks = [
        make_click(1, "10:00:00", 1),
        make_click(1, "10:59:59", 1),
        make_click(2, "09:59:59", 1),
        make_click(None, "12:00:00", 2),
    ]
    orders = [
        make_order(11, "11:00:00", 1),
        make_order(12, "10:00:00", None),
        action(13, None, order_product_ids=""),
    ]
    interrupted_job = AdConversions(spark, str(tmp_path))
    process_batch(interrupted_job, "batch-0", [], [])
    monkeypatch.setattr(interrupted_job.table, "upsert", lambda *args: None)
    process_batch(interrupted_job, "batch-1", clicks, orders)
    job = AdConversions(spark, str(tmp_path))
    process_batch(job, "batch-1", clicks, orders)
    assert_rows_equal(
        job.table.last_set(), [(1, "9", "1", 11, 3_600_000), (1, "9", "1", 11, 1_000)]
    )
    process_batch(job, "batch-2", [record(3, 0, None)], [make_order(14, "12:00:00", 2)])
    assert_rows_equal(
        job.table.read(), [(1, "9", "1", 11, 3_600_000), (None, "9", "2", 14, 0)]
    )


def test_unpaid_order_alert_is_raised_on_timeout_and_retracted_by_late_payment(
    spark, tmp_path
):
    def create_job():
        return UnpaidOrders(spark, str(tmp_path))

    order = _at(1, "10:00:00", order_product_ids="1,2")
    order_with_payment = _at(2, "10:00:00", order_product_ids="7", pay_product_ids="7")
    batches = _create_action_batches(
        spark,
        [order, order_with_payment, _at(3, "10:30:00", pay_product_ids="2,1")],
        [_at(4, "10:30:01", user_id=5)],
        [_at(5, "10:30:00", pay_product_ids="1,2")],
        [order],
    )
    replay = Replay(spark, batches)
    with replay.running(job := create_job()) as run_next_batch:
        run_next_batch()
        assert job.alerts().isEmpty()
    fail_before_checkpoint_commit(replay, create_job())
    assert_rows_equal(create_job().alerts().select("event_id"), [(1,), (2,)])
    replay.finish(create_job())
    assert_rows_equal(create_job().alerts(), [(2, 1, "2019-07-18 10:00:00", "7")])
