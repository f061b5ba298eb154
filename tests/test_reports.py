"""Test the four stored reports and their parameters on a dataset small enough to verify by hand."""

import pytest
from cartlens.plans.journeys import page_funnel_ordered
from cartlens.plans.requests import (
    STANDARD_PARAMETERS,
    STANDARD_REQUEST,
    ReportRequest,
    filtered_actions,
    parse_requests,
    read_request,
)
from tests.support import action, assert_rows_equal, create_df, write_source

UNFILTERED_REQUEST = ReportRequest(page_path=(1, 2, 3, 4), task_id="t")


def _make_click_fields(category_id, product_id):
    return {"click_category_id": category_id, "click_product_id": product_id}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    events = [
        (1, "s1", 1, "18 10:00:00", 1, _make_click_fields(1, 1)),
        (1, "s1", 3, "18 10:00:10", 2, _make_click_fields(1, 2)),
        (1, "s1", 4, "18 10:00:20", 1, {"order_category_ids": "1,2"}),
        (1, "s2", 1, "18 10:01:00", 1, _make_click_fields(2, 1)),
        (1, "s2", 2, "18 10:01:10", 2, _make_click_fields(1, 1)),
        (1, "s2", 3, "18 10:01:20", 3, {"order_category_ids": "2,2"}),
        (1, "s2", 4, "18 10:01:30", 3, {"pay_category_ids": "2,3"}),
        (2, "s3", 1, "18 11:00:00", 3, {"search_keyword": "pen"}),
        (2, "s3", 4, "18 11:00:10", 3, _make_click_fields(3, 3)),
        (2, "s3", 2, "18 11:00:20", 3, _make_click_fields(3, 3)),
        (2, "s3", 3, "18 11:00:30", 4, {"pay_category_ids": "1,"}),
        (2, "s3", 4, "18 11:00:30", 4, _make_click_fields(3, 2)),
        (3, "s4", 1, "18 12:00:00", 5, _make_click_fields(4, 3)),
        (3, "s4", 99, "18 12:00:10", 5, {"search_keyword": "ink"}),
        (3, "s4", 2, "18 12:00:20", 1, _make_click_fields(4, 1)),
        (2, "s5", 1, "26 09:00:00", 1, _make_click_fields(5, 1)),
        (9, "s6", 1, "18 13:00:00", 99, _make_click_fields(1, 3)),
    ]
    return write_source(
        tmp_path_factory.mktemp("shop"),
        user_visit_action=[
            action(
                event_id,
                f"2019-07-{time}",
                user_id=user,
                session_id=session,
                page_id=page,
                city_id=city,
                **fields,
            )
            for event_id, (user, session, page, time, city, fields) in enumerate(
                events, 1
            )
        ],
        user_info=[
            {"user_id": user_id, "age": age}
            for user_id, age in ((1, 30), (2, 50), (3, 60))
        ],
        city_info=[
            (1, "c1", "north"),
            (2, "c2", "north"),
            (3, "c3", "south"),
            (4, "c4", "south"),
            (5, "c5", "north"),
        ],
        product_info=[(1, "pen", None), (2, "ink", None), (3, "pen", None)],
    )


@pytest.mark.parametrize(
    ("asked", "events"),
    [
        (STANDARD_REQUEST, range(1, 13)),
        (ReportRequest("", None, 0, -1), range(1, 17)),
        (ReportRequest(start_date="2019-07-26"), [16]),
        (ReportRequest(start_age=51), [13, 14, 15]),
    ],
)
def test_each_filter_bound_is_optional(spark, shop, asked, events):
    assert_rows_equal(
        filtered_actions(spark, shop, asked).select("event_id"),
        [(event_id,) for event_id in events],
    )


def test_funnel_supports_arbitrary_length_and_repeated_pages(spark, shop):
    expected = [
        (1, 1, 6, None),
        (2, 4, 3, 0.5),
        (3, 4, 1, 1 / 3),
        (4, 4, 0, 0.0),
        (5, 8, 0, None),
    ]
    assert_rows_equal(page_funnel_ordered(spark, shop, (1, 4, 4, 4, 8)), expected)


def test_standard_parameters_parse_to_standard_request(spark):
    assert read_request(spark, STANDARD_PARAMETERS) == ReportRequest(
        "2019-07-17", "2019-07-25", 20, 50, tuple("1234567")
    )


def test_only_json_objects_with_integer_ages_are_valid(spark):
    # Synthetic requests, most of them deliberately malformed.
    valid = {
        " {} ": None,
        '{startAge: 7, extra: [1, {"startAge": "x"}]}': 7,
        '{"startAge": "2147483647", "endAge": null}': 2147483647,
        '{"startAge": -3, "endAge": ""}': None,
        '{"StartAge": "ten"}': None,
    }
    invalid = [
        None,
        "",
        "null",
        "7",
        '"{}"',
        "[]",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]",
        "{},{}] x",
        "{'startAge': 1}",
        '{"a": 1,}',
    ]
    invalid += [
        f'{{"endAge": {age}}}'
        for age in ("2147483648", "1.5", '" 5"', '"5\\n"', "true", "[5]", "{}", "NaN")
    ]
    conditions_df = create_df(
        spark, [(text, text) for text in [*valid, *invalid]], "task_conditions"
    )
    expected = [(text, True, age) for text, age in valid.items()] + [
        (text, False, None) for text in invalid
    ]
    assert_rows_equal(
        parse_requests(conditions_df).select("task_id", "is_valid", "start_age"),
        expected,
    )
