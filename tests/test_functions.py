from fractions import Fraction

from pyspark.sql import functions as F

from cartlens.functions.people import age_band
from cartlens.functions.text import (
    counts_json,
    id_list,
    id_set,
    keyword,
    format_percent,
    plain_number,
)
from cartlens.functions.times import (
    day_of,
    epoch_seconds,
    hour_minute_of,
    is_valid_time,
    next_boundary,
    format_timestamp,
)
from tests.awkward import INVALID_TIMESTAMPS, EDGE_CASE_TIMESTAMPS
from tests.support import create_df, ms


def apply_column_function(spark, function, values, column_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {column_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_is_valid_time_rejects_malformed_and_nonexistent_timestamps(spark):
    assert apply_column_function(spark, is_valid_time, INVALID_TIMESTAMPS) == [
        False
    ] * len(INVALID_TIMESTAMPS)
    assert apply_column_function(
        spark, is_valid_time, ["2020-02-29 23:59:59", "2019-02-29 00:00:00"]
    ) == [True, False]


def test_timestamps_round_trip_regardless_of_time_zone(spark):
    timestamps = [
        *EDGE_CASE_TIMESTAMPS,
        "2019-11-03 01:30:00",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ]
    assert apply_column_function(spark, epoch_seconds, timestamps) == [
        ms(ts) // 1_000 for ts in timestamps
    ]
    assert (
        apply_column_function(
            spark, lambda col: format_timestamp(epoch_seconds(col)), timestamps
        )
        == timestamps
    )


def test_extracts_day_and_minute_from_epoch_milliseconds(spark):
    timestamps = [0, ms("2019-07-21") - 1, ms("2019-07-21"), 9_999_999_999_999]
    assert apply_column_function(spark, day_of, timestamps, "bigint") == [
        "1970-01-01",
        "2019-07-20",
        "2019-07-21",
        "2286-11-20",
    ]
    assert apply_column_function(spark, hour_minute_of, timestamps, "bigint") == [
        "00:00",
        "23:59",
        "00:00",
        "17:46",
    ]


def test_next_boundary_is_strictly_later(spark):
    assert apply_column_function(
        spark, lambda col: next_boundary(col, 6), [-1, 0, 5, 6], "bigint"
    ) == [0, 6, 6, 12]


def test_format_percent_rounds_half_to_even(spark):
    ratios = [
        (count, total)
        for total in (1, 3, 7, 160, 800, 20_000)
        for count in range(min(total, 200) + 1)
    ]
    formatted_df = create_df(spark, ratios, "part bigint, whole bigint").select(
        format_percent(F.col("part"), F.col("whole"))
    )
    expected = [
        "{}.{:02}%".format(*divmod(round(Fraction(*ratio) * 10_000), 100))
        for ratio in ratios
    ]
    assert [row[0] for row in formatted_df.collect()] == expected


def test_id_lists_drop_only_empty_ids(spark):
    assert apply_column_function(spark, id_list, [None, "", ",2,,2, 3,"]) == [
        None,
        [],
        ["2", "2", " 3"],
    ]
    assert apply_column_function(spark, id_set, ["2,02,2"]) == [["2", "02"]]


def test_plain_number_parses_only_canonical_integers(spark):
    values = ["7", "-7", "0", "07", "+7", " 7", "7.0", "-0", "9" * 20]
    assert apply_column_function(spark, plain_number, values) == [7, -7, 0] + [None] * 6


def test_keyword_lowercases_and_trims_only_spaces(spark):
    assert apply_column_function(
        spark, keyword, [" A  b ", "\tA", "ÉΣ", "  ", None]
    ) == ["a  b", "\ta", "éς", None, None]


def test_age_band_is_null_for_placeholder_ages(spark):
    assert apply_column_function(spark, age_band, [-1, 0, 1, 29, 119, 120], "int") == [
        None,
        None,
        0,
        20,
        110,
        None,
    ]


def test_counts_json_is_ordered_compact_and_escaped(spark):
    df = create_df(
        spark, [(2, 'a"b', 5), (1, "广", 7)], "at int, name string, n bigint"
    )
    assert (
        df.agg(counts_json(F.col("at"), F.col("name"), F.col("n"))).first()[0]
        == '[{"广":7},{"a\\"b":5}]'
    )
