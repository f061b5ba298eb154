"""Ad feed data quality: parsed records, rejected records and arrival lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    expr,
    substring_index,
    when,
)

from cartlens.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    day_of,
    hour_minute_of,
    format_hour,
    round_down,
)
from cartlens.operators.quantiles import values_at_positions
from cartlens.sinks.results import open_results
from cartlens.sources.ad_log import (
    CLICK_FIELDS,
    is_click_line,
    read_clicks,
    received_ms,
    get_rejected_lines,
)
from cartlens.sources.tables import read_table
from cartlens.workspace import checkpoint

QUARANTINE_TABLE = "ads_log_quarantine"


class MalformedAdRecordError(ValueError):
    """Raised in strict mode when a record cannot be parsed as a click."""


def feed_health(records: DataFrame, late_threshold_ms: int = MINUTE_MS) -> DataFrame:
    """Compute record, reject and duplicate counts and the lag behind event time, per arrival hour."""

    def truncate_to_hour(epoch_ms: Column) -> Column:
        return round_down(epoch_ms, HOUR_MS).alias("hour")

    def count_records_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    lag, hour = col("lag"), col("hour")
    event_ms = when(
        is_click_line(), substring_index("log_line", ",", 1).try_cast("bigint")
    )
    lags = checkpoint(
        records.groupBy(
            truncate_to_hour(received_ms()), (received_ms() - event_ms).alias("lag")
        ).count()
    )
    totals = lags.groupBy(hour).agg(
        F.sum("count").alias("record_count"),
        count_records_if(lag.isNull()).alias("reject_count"),
        count_records_if(lag < 0).alias("early_count"),
        count_records_if(lag > late_threshold_ms).alias("late_count"),
        F.max(lag).alias("max_lag_ms"),
    )
    p95_lags = values_at_positions(
        lags.where(lag.isNotNull()),
        ["hour"],
        "lag",
        "count",
        {"p95_lag_ms": lambda n: ceil(n * 19 / 20)},
    )
    deduplicated_counts = (
        records.where(is_click_line())
        .groupBy("log_line")
        .agg(F.min(received_ms()).alias("first_ms"))
        .groupBy(truncate_to_hour(col("first_ms")))
        .agg(count("*").alias("originals"))
    )
    return (
        totals.join(p95_lags, "hour", "left")
        .join(deduplicated_counts, "hour", "left")
        .select(
            concat_ws(" ", day_of(hour), format_hour(hour)).alias("received_hour"),
            "record_count",
            "reject_count",
            expr("record_count - reject_count - coalesce(originals, 0)").alias(
                "resent_count"
            ),
            "early_count",
            "late_count",
            "p95_lag_ms",
            "max_lag_ms",
        )
    )


def ads_log_parse(spark: SparkSession, source: str) -> DataFrame:
    """Parse the stored ad log into typed click records, with each click's day and minute in UTC."""
    minute = hour_minute_of(col("ts_ms")).alias("hour_minute")
    return read_clicks(spark, source).select("record_id", *CLICK_FIELDS, "day", minute)


def ads_log_rejects(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine malformed lines with their rejection reasons. If ``strict``, fail afterwards if there are any."""
    quarantine = open_results(spark, output).recreate(
        QUARANTINE_TABLE, get_rejected_lines(read_table(spark, source, "ads_log"))
    )
    if strict and (rejected_row := quarantine.select("record_id", "reason").first()):
        raise MalformedAdRecordError(
            f"record {rejected_row.record_id} is not a click: {rejected_row.reason}"
        )
    return quarantine


def ads_arrival_lag(spark: SparkSession, source: str) -> DataFrame:
    """Compute hourly health metrics for the ad feed."""
    return feed_health(read_table(spark, source, "ads_log"))
