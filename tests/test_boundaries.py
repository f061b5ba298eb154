"""Boundary condition tests for each business rule, using small synthetic inputs and hand-computed results."""

import pytest

from cartlens.cli import available_jobs
from tests.support import action, assert_rows_equal, ms, record, write_source

NOON = ms("2019-07-18 12:00")
HOUR = 3_600_000
DAY = 86_400_000


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, actions=(), **tables):
        return available_jobs()[name](
            spark, write_source(tmp_path, user_visit_action=actions, **tables)
        )

    return run_job


def at(event_id, time_of_day, **values):
    return action(event_id, f"2019-07-18 {time_of_day}", **values)


def user(user_id, age, gender="f", professional="cook"):
    return {
        "user_id": user_id,
        "age": age,
        "gender": gender,
        "professional": professional,
    }


def clicks(*events):
    return [
        record(record_id, NOON, f"{click_ms},n,c,{user_id},{ad_id}")
        for record_id, (click_ms, user_id, ad_id) in enumerate(events)
    ]


def test_session_spans_midnight_and_user_change(run):
    order_and_payment = action(
        1,
        "2019-07-19 03:00:00",
        user_id=8,
        page_id=9,
        order_product_ids="",
        pay_product_ids="1",
    )
    actions = [
        at(3, "23:59:59", user_id=8, page_id=5, click_product_id=0),
        at(2, "23:59:59", user_id=7, page_id=4, search_keyword=""),
        order_and_payment,
        order_and_payment,
        action(4, "2019-02-30 10:00:00"),
        at(5, "10:00:00", session_id=None),
    ]
    expected = [
        (
            "s",
            7,
            "2019-07-18 23:59:59",
            "2019-07-19 03:00:00",
            10_801,
            4,
            9,
            3,
            1,
            1,
            1,
            1,
        )
    ]
    assert_rows_equal(run("session_summary", actions), expected)


def test_new_visit_starts_when_gap_exceeds_1800_seconds(run):
    actions = [
        at(1, "10:00:00"),
        at(2, "10:30:00", session_id="t"),
        at(3, "11:00:01", session_id=None),
    ] * 2
    assert_rows_equal(
        run("user_visits_by_gap", actions),
        [
            (1, 1, "2019-07-18 10:00:00", "2019-07-18 10:30:00", 2, 2),
            (1, 2, "2019-07-18 11:00:01", "2019-07-18 11:00:01", 1, 0),
        ],
    )


def test_actions_are_attributed_to_latest_strictly_earlier_search(run):
    actions = [
        action(1, click_product_id=1),
        action(2, search_keyword=" Pen ", click_product_id=2),
        action(3, click_product_id=9),
        action(4, search_keyword="  ", click_product_id=8),
        action(5, search_keyword="ink", order_product_ids="1"),
        action(6, search_keyword="PEN"),
        action(7, order_product_ids=""),
    ]
    assert_rows_equal(
        run("search_click_through", actions),
        [("pen", 2, 1, 1, 8), ("ink", 1, 0, 0, None)],
    )


def test_payment_matches_orders_from_previous_24_hours(run):
    actions = [
        at(1, "10:00:00", order_product_ids="1,2,3,3,,07", pay_product_ids="3"),
        at(3, "10:00:00", pay_product_ids="1,7"),
        at(2, "10:00:00", pay_product_ids="1", session_id="other"),
        action(4, "2019-07-19 10:00:00", pay_product_ids="2"),
        action(5, "2019-07-19 10:00:01", pay_product_ids="3"),
        at(6, "09:59:59", pay_product_ids="3"),
        at(7, "10:00:01", pay_product_ids="3", user_id=2),
    ]
    expected = [
        (1, "1", 1, 2, 0),
        (1, "2", 1, 4, 86_400),
        (1, "3", 1, None, None),
        (1, "07", 1, None, None),
    ]
    assert_rows_equal(run("order_payment_match", actions), expected)


def test_order_is_attributed_to_last_click_in_previous_24_hours(run):
    orders = [
        at(10 + user_id, "12:00:00", user_id=user_id, order_product_ids="")
        for user_id in (1, 2, 3, 4)
    ]
    ads_log = clicks(
        (NOON - DAY, 1, "edge"),
        (NOON - DAY - 1, 2, "early"),
        (NOON + 1, 2, "after"),
        (NOON, "02", "stranger"),
        (NOON, 3, "tied"),
        (NOON, 3, "winner"),
        (NOON, 4, "listed"),
    )
    assert_rows_equal(
        run("ad_order_attribution", orders, ads_log=ads_log, ads_blacklist=[("4",)]),
        [
            (11, 1, 0, "edge", DAY),
            (12, 2, None, None, None),
            (13, 3, 5, "winner", 0),
            (14, 4, None, None, None),
        ],
    )


def test_audience_filters_include_bounds_and_exclude_nulls(run):
    users = [user(1, 20), user(2, 30, gender=None), user(3, 31, gender="F")]
    actions = [
        action(1, city_id=7),
        action(1, city_id=7),
        action(2, user_id=2, session_id=None),
        action(3, user_id=3),
        action(4, "2019-07-19 00:00:00", session_id="t"),
        action(5, None),
        action(6, user_id=99),
    ]
    tasks = {
        "bounds": '{"startDate": "2019-07-18", "endDate": "2019-07-18", "startAge": 20, "endAge": 30}',
        "women": '{"gender": "f", "professionals": "cook,,pilot"}',
        "padded": '{"city": "07"}',
        "broken": '{"city"',
    }
    result_df = run(
        "task_audience_counts", actions, user_info=users, task_conditions=tasks.items()
    )
    assert_rows_equal(
        result_df, [("bounds", 3, 1, 2), ("women", 4, 2, 1), ("padded", 0, 0, 0)]
    )


def test_page_conversion_skips_pages_outside_task_page_flow(run):
    actions = [action(n, page_id=page) for n, page in enumerate([1, 9, 2])]
    actions += [
        actions[2],
        action(3, None, page_id=1),
        action(4, page_id=1, user_id=2, session_id="t"),
    ]
    tasks = {
        "young": '{"endAge": 20, "targetPageFlow": "1,2,2"}',
        "all": '{"targetPageFlow": "1,9,2,1"}',
    }
    assert_rows_equal(
        run(
            "page_conversion_by_task",
            actions,
            user_info=[user(1, 20), user(2, 21)],
            task_conditions=tasks.items(),
        ),
        [
            ("young", "1->2", 1, 2, 0.5),
            ("young", "2->2", 1, 2, 0.5),
            ("all", "1->9", 1, 3, 1 / 3),
            ("all", "9->2", 1, 1, 1.0),
        ],
    )


def test_page_paths_overlap_skip_reloads_and_break_ties_lexicographically(run):
    pages_by_session = {
        "a": [1, 2, 2, 1, 2, 1, 2],
        "b": [10, 1, 2, 1],
        "c": [1, 2, 3, 3],
    }
    page_views = [
        (session, page) for session, pages in pages_by_session.items() for page in pages
    ]
    assert_rows_equal(
        run(
            "top_page_paths",
            [
                action(n, session_id=session, page_id=page)
                for n, (session, page) in enumerate(page_views)
            ],
        ),
        [(1, "1->2->1->2", 1, 2), (2, "10->1->2->1", 1, 1), (3, "2->1->2->1", 1, 1)],
    )


def test_click_is_late_when_lag_exceeds_one_minute(run):
    ads_log = clicks(
        *((NOON - lag, "u", 1) for lag in [-1, *range(17), 60_000, 60_001])
    )
    ads_log += [
        record(20, NOON + HOUR, ads_log[1]["log_line"]),
        record(21, NOON + 2 * HOUR, None),
    ]
    assert_rows_equal(
        run("ads_arrival_lag", ads_log=ads_log),
        [
            ("2019-07-18 12", 20, 0, 0, 1, 1, 60_000, 60_001),
            ("2019-07-18 13", 1, 0, 1, 0, 1, HOUR, HOUR),
            ("2019-07-18 14", 1, 1, 0, 0, 0, None, None),
        ],
    )


def test_spike_requires_ten_clicks_and_more_than_five_times_the_mean(run):
    events = [(NOON, 0, "few")] * 9
    events += [
        (NOON + 59_999, n % 2, ad_id)
        for ad_id in ("above", "equal", "faded")
        for n in range(10)
    ]
    events += [(NOON - HOUR, 0, "above")] * 119 + [
        (NOON - HOUR, 0, "equal"),
        (NOON - HOUR - 1, 0, "faded"),
    ] * 120
    spikes_df = run("ads_minute_spikes", ads_log=clicks(*events)).where(
        f"minute_ms = {NOON}"
    )
    assert_rows_equal(
        spikes_df, [("above", NOON, 10, 119, 2), ("faded", NOON, 10, 0, 2)]
    )


def test_sliding_hour_window_includes_start_and_excludes_end(run):
    ads_log = clicks(
        (NOON, "u", "in"),
        (NOON + HOUR - 1, "u", "in"),
        (NOON + 5_999, "u", "out"),
        (NOON + HOUR, "u", "out"),
    )
    assert_rows_equal(
        run("ads_sliding_hour_peak", ads_log=ads_log),
        [("in", 2, NOON + HOUR, 2), ("out", 1, NOON + 6_000, 2)],
    )


def test_rolling_week_spans_seven_calendar_days(run):
    visits = [("11 23:59:59", 1, 1), ("12 00:00:00", 2, 1), ("18 23:59:59", 3, 1)]
    visits += [("18 10:00:00", 3, 2), ("18 10:00:00", 4, 9)]
    actions = [
        action(n, f"2019-07-{time}", user_id=user_id, city_id=city_id)
        for n, (time, user_id, city_id) in enumerate(visits)
    ]
    assert_rows_equal(
        run(
            "active_users_rolling",
            actions,
            city_info=[(1, "c", "north"), (2, "d", None)],
        ),
        [
            ("north", "2019-07-11", 1, 1, 1.0),
            ("north", "2019-07-12", 1, 2, 0.5),
            ("north", "2019-07-18", 1, 2, 0.5),
            (None, "2019-07-18", 2, 2, 1.0),
        ],
    )
