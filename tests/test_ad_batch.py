"""Test the batch ad jobs on handwritten records. The malformed lines and store entries are synthetic."""

import pytest

from cartlens.plans import ad_store
from cartlens.plans.ad_feed import MalformedAdRecordError, ads_log_rejects
from cartlens.plans.ad_fraud import detect_lockstep_rings
from cartlens.plans.ad_totals import ads_click_rollup
from cartlens.plans.blacklist import count_billable_clicks, find_users_over_limit
from cartlens.sources.ad_log import CLICK_FIELDS, parse_clicks, get_rejected_lines
from tests.support import (
    assert_rows_equal,
    create_df,
    ms,
    record,
    to_sorted_rows,
    write_source,
)


def _make_records(lines):
    return [record(record_id, *line) for record_id, line in enumerate(lines)]


def test_each_line_is_parsed_or_rejected_with_one_reason(spark):
    reject_reasons = {
        None: "no_line",
        "": "no_line",
        "x,a,b,c": "too_few_fields",
        ",,,,": "bad_time",
        "1\n,a,b,c,d": "bad_time",
        "12345678901234,a,b,c,d": "bad_time",
        "1,a,b,c,,e": "empty_field",
    }
    records_df = create_df(
        spark,
        _make_records(
            (0, line) for line in [*reject_reasons, '007,"a,b", null,\n,,more']
        ),
        "ads_log",
    )
    assert_rows_equal(
        get_rejected_lines(records_df).drop("record_id"), reject_reasons.items()
    )
    assert_rows_equal(
        parse_clicks(records_df).select(*CLICK_FIELDS), [(7, '"a', 'b"', " null", "\n")]
    )


def test_strict_mode_raises_only_on_malformed_lines(spark, tmp_path):
    valid_records = _make_records([(0, "1,a,b,c,d")])
    assert ads_log_rejects(
        spark, write_source(tmp_path / "clean", ads_log=valid_records), strict=True
    ).isEmpty()
    with pytest.raises(MalformedAdRecordError, match="record 5 .* too_few_fields"):
        ads_log_rejects(
            spark,
            write_source(
                tmp_path / "bad", ads_log=[*valid_records, record(5, 0, "1,a")]
            ),
            strict=True,
        )


def test_blacklisting_starts_at_next_interval_and_applies_to_all_ads(spark):
    lines = [(time, "0,a,b,robot,1") for time in (0, 100, 2_000, 3_999, 4_000)] + [
        (4_000, "0,a,b,robot,2")
    ]
    clicks_df = parse_clicks(
        create_df(spark, _make_records(lines + [(0, "0,a,b,human,1")] * 2), "ads_log")
    )
    assert_rows_equal(
        count_billable_clicks(clicks_df, limit=2),
        [("1970-01-01", "1", 6, 1, 1), ("1970-01-01", "2", 0, 1, 1)],
    )
    assert_rows_equal(
        find_users_over_limit(clicks_df, limit=2),
        [("robot", 1, "1970-01-01", 5, "1970-01-01", "1")],
    )


def test_rollup_rerun_overwrites_only_days_in_its_input(spark, tmp_path):
    day1_line, day2_line = (
        f"{ms(day)},a,b,u,1" for day in ("2019-07-01", "2019-07-02")
    )
    output_dir = str(tmp_path / "rollup")
    ads_click_rollup(
        spark,
        write_source(
            tmp_path / "both", ads_log=_make_records([(0, day1_line), (0, day2_line)])
        ),
        output_dir,
    )
    rerun_df = ads_click_rollup(
        spark,
        write_source(tmp_path / "one", ads_log=_make_records([(0, day2_line)] * 3)),
        output_dir,
    )
    assert_rows_equal(
        rerun_df.where("grain = 'day'").select("day", "click_count"),
        [("2019-07-01", 1), ("2019-07-02", 3)],
    )


def test_store_upsert_is_idempotent(spark, awkward, tmp_path):
    first_run_rows = to_sorted_rows(
        ad_store.ads_store_upsert(spark, awkward, str(tmp_path))
    )
    assert (
        to_sorted_rows(ad_store.ads_store_upsert(spark, awkward, str(tmp_path)))
        == first_run_rows
    )


def test_last_hour_rebuild_spans_midnight_and_drops_inactive_ads(spark, tmp_path):
    times = [
        "2019-07-20 23:01:05.999",
        "2019-07-20 23:01:06",
        "2019-07-21 00:01:05.999",
        "2019-07-21 00:01:06",
    ]
    source_dir = write_source(
        tmp_path,
        ads_log=_make_records((0, f"{ms(time)},a,b,u,1") for time in times),
        ads_result_store=[
            ("last:hour:clcik", "idle", "[]"),
            ("last:hour:clcik", "1", "[]"),
            ("other", "idle", "kept"),
        ],
    )
    assert_rows_equal(
        ad_store.last_hour_ads_replace(spark, source_dir, as_of_ms=ms(times[-1])),
        [
            ("last:hour:clcik", "1", '[{"23:01":1},{"00:01":1}]'),
            ("other", "idle", "kept"),
        ],
    )


def test_malformed_store_entries_are_dropped_entirely(spark):
    malformed_values = [
        "[]",
        "{}",
        '{"a":1}',
        '[{"a":1}] x',
        '[{"a":1},]',
        '[{"a":1,"b":2}]',
        '[{"a":1},{}]',
        '[{"a":1},null]',
        "[{a:1}]",
    ]
    malformed_values += [
        f'[{{"a":1}},{{"b":{count}}}]'
        for count in ('"1"', "-1", "1.0", "1e2", "01", "null", "1" * 19)
    ]
    entries = [
        ("last:hour:clcik", str(i), value) for i, value in enumerate(malformed_values)
    ] + [
        ("day:area:city:ads", "d:a:c:1", "1\n"),
        ("day:area:city:ads", "d:a:c:2", '[{"a":1}]'),
        ("day:area:city:ads", ":::", "007"),
        ("day:area:city:ads", "d:a:x:\ny:9", "9" * 18),
        ("area:ads:top3:x:y", "north", ' [ {"\\u0041\\"" : 0} , {"":5} ] '),
        ("area:ads:top3", "north", '[{"a":1}]'),
    ]
    assert_rows_equal(
        ad_store.decode_entries(create_df(spark, entries, "ads_result_store")).drop(
            "store_key", "store_field"
        ),
        [
            (1, "", "", "", "", None, 7),
            (1, "d", "a", "x:\ny", "9", None, 10**18 - 1),
            (1, "x:y", "north", None, 'A"', None, 0),
            (2, "x:y", "north", None, "", None, 5),
        ],
    )


def test_large_json_array_is_fully_decoded(spark):
    value = "[" + ",".join(f'{{"{i}":1}}' for i in range(20_000)) + "]"
    assert (
        ad_store.decode_entries(
            create_df(spark, [("last:hour:clcik", "1", value)], "ads_result_store")
        ).count()
        == 20_000
    )


def test_large_botnet_is_detected_as_one_ring_without_enumerating_pairs(spark):
    clicks_df = spark.range(150_000).selectExpr(
        "concat('bot', id div 3) AS user_id",
        "id % 3 * 1000 AS ts_ms",
        "'1' AS ads_id",
        "'a' AS area",
        "'b' AS city",
    )
    assert_rows_equal(
        detect_lockstep_rings(clicks_df)
        .groupBy("ring_id", "ring_size", "link_count")
        .count(),
        [("bot0", 50_000, 49_999, 50_000)],
    )
