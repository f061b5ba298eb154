"""Typed clicks from the raw ad log.

The line format is ``epoch_ms,area,city,user,ad``. Quotes are treated as literal characters, whitespace is not
trimmed, and fields after the fifth are ignored. The functions support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    lit,
    size,
    split,
    unix_millis,
    when,
)

from cartlens.functions.times import day_of
from cartlens.operators.joins import lookup_join
from cartlens.sources.tables import read_table

CLICK_FIELDS = ["ts_ms", "area", "city", "user_id", "ads_id"]
CLICK_COLUMNS = "record_id bigint, ts_ms bigint, area string, city string, user_id string, ads_id string"
REJECT_COLUMNS = "record_id bigint, log_line string, reason string"

_TIME_DIGITS = 13
_TIME_FIELD_PATTERN = rf"\A[0-9]{{1,{_TIME_DIGITS}}},"
_CLICK_LINE_PATTERN = _TIME_FIELD_PATTERN + r"[^,]++,[^,]++,[^,]++,[^,]"


def is_click_line() -> Column:
    """Check whether ``log_line`` starts with a timestamp and four non-empty fields; null for a null line."""
    return col("log_line").rlike(_CLICK_LINE_PATTERN)


def received_ms() -> Column:
    """Return a record's arrival time in epoch milliseconds, rounded down."""
    return unix_millis("received_at")


def reject_reason() -> Column:
    """Return the first validation failure for ``log_line``, or null if it is a valid click."""
    line = coalesce("log_line", lit(""))
    return (
        when(is_click_line(), None)
        .when(line == "", "no_line")
        .when(
            size(split(line, ",", len(CLICK_FIELDS))) < len(CLICK_FIELDS),
            "too_few_fields",
        )
        .when(~line.rlike(_TIME_FIELD_PATTERN), "bad_time")
        .otherwise("empty_field")
    )


def with_click_fields(records_df: DataFrame) -> DataFrame:
    """Add ``received_ms``, plus the five click fields and event ``day``, which are meaningful only for valid clicks."""
    fields = {
        name: get("fields", position) for position, name in enumerate(CLICK_FIELDS)
    }
    # Longer values, such as nanosecond timestamps, are invalid and would overflow the date conversion.
    fields["ts_ms"] = when(
        length(fields["ts_ms"]) <= _TIME_DIGITS, fields["ts_ms"].try_cast("bigint")
    )
    return (
        records_df.withColumn("fields", split("log_line", ",", len(CLICK_FIELDS) + 1))
        .withColumns({"received_ms": received_ms(), **fields})
        .withColumn("day", day_of(col("ts_ms")))
        .drop("fields")
    )


def parse_clicks(records_df: DataFrame) -> DataFrame:
    """Keep the valid click records and parse their fields."""
    return with_click_fields(records_df.where(is_click_line()))


def get_rejected_lines(records_df: DataFrame) -> DataFrame:
    """Return the records that ``parse_clicks`` drops, with their rejection ``reason``."""
    return records_df.select(
        "record_id", "log_line", reject_reason().alias("reason")
    ).where("reason IS NOT NULL")


def exclude_blacklisted_users(
    clicks_df: DataFrame, blacklist_df: DataFrame
) -> DataFrame:
    """Drop the clicks of blacklisted users. The list grows, so Spark decides by size whether to broadcast it."""
    return lookup_join(clicks_df, blacklist_df, ["user_id"], "left_anti")


def read_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Read all valid clicks from the stored ad log."""
    return parse_clicks(read_table(spark, source, "ads_log"))


def read_non_blacklisted_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Read clicks from the stored ad log, excluding users on the stored blacklist."""
    return exclude_blacklisted_users(
        read_clicks(spark, source), read_table(spark, source, "ads_blacklist")
    )
