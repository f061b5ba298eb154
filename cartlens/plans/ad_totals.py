"""Ad-click totals by day, location and minute, computed from the stored log.

The streaming dashboard applies the same functions to its running totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    expr,
    when,
)

from cartlens.functions.text import counts_json
from cartlens.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    hour_minute_of,
    next_boundary,
    round_down,
)
from cartlens.operators.joins import lookup_join
from cartlens.operators.ranking import RANK_COLUMN, most_frequent, top_per_group
from cartlens.operators.sliding import with_sliding_sum
from cartlens.sinks.daily import DailyTable
from cartlens.sources.ad_log import (
    read_clicks,
    read_non_blacklisted_clicks,
    received_ms,
)
from cartlens.sources.tables import read_table
from cartlens.workspace import make_unique_path, create_sized_session

REFRESH_MS = 6 * SECOND_MS

CITY_GRAIN = ("day", "area", "city", "ads_id")
AREA_GRAIN = ("day", "area", "ads_id")
_GRAINS = {
    "city": CITY_GRAIN,
    "area": AREA_GRAIN,
    "ad": ("day", "ads_id"),
    "day": ("day",),
}


def count_clicks(clicks: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by ``keys`` and count the clicks as ``click_count``."""
    return clicks.groupBy(*keys).agg(expr("count(*) AS click_count"))


def rollup_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks and distinct users at city, area, ad and day grain in a single scan."""
    grain = coalesce(
        *(when(concat(*keys).isNotNull(), name) for name, keys in _GRAINS.items())
    )
    return (
        count_clicks(clicks, *CITY_GRAIN, "user_id")
        .groupingSets(list(_GRAINS.values()), *CITY_GRAIN)
        .agg(
            F.sum("click_count").alias("click_count"),
            count_distinct("user_id").alias("user_count"),
        )
        .select(grain.alias("grain"), "*")
    )


def get_top_ads(area_counts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` ads per day and area, given click counts per day, area and ad."""
    return top_per_group(
        area_counts, ["day", "area"], [desc("click_count"), "ads_id"], top_n
    )


def get_top_ads_json(area_counts: DataFrame, top_n: int = 3) -> DataFrame:
    """Encode the result of ``get_top_ads`` as one ``top_json`` per day and area, e.g. ``[{"9":41},{"10":30}]``."""
    json_array = counts_json(col(RANK_COLUMN), col("ads_id"), col("click_count"))
    return (
        get_top_ads(area_counts, top_n)
        .groupBy("day", "area")
        .agg(json_array.alias("top_json"))
    )


def click_minute() -> Column:
    """Truncate the click's event time to the minute, aliased as ``minute_ms``."""
    return round_down(col("ts_ms"), MINUTE_MS).alias("minute_ms")


def minutes_json(minute_counts: DataFrame, order: str = "hour_minute") -> DataFrame:
    """Encode counts per ad and ``hour_minute`` as one ``minutes_json`` per ad, with at most 1,440 entries."""
    json_array = counts_json(col(order), col("hour_minute"), col("click_count"))
    return minute_counts.groupBy("ads_id").agg(json_array.alias("minutes_json"))


def count_last_hour_clicks(clicks: DataFrame, as_of_ms: int) -> DataFrame:
    """Count clicks per ad and minute with an event time in the hour before ``as_of_ms``."""
    recent_clicks = clicks.where(col("ts_ms").between(as_of_ms - HOUR_MS, as_of_ms - 1))
    return count_clicks(
        recent_clicks,
        "ads_id",
        click_minute(),
        hour_minute_of(col("ts_ms")).alias("hour_minute"),
    )


def read_final_refresh_ms(spark: SparkSession, source: str) -> int:
    """Return the time of the first dashboard refresh after the stored log's latest arrival."""
    return (
        read_table(spark, source, "ads_log")
        .agg(next_boundary(F.max(received_ms()), REFRESH_MS))
        .first()[0]
        or 0
    )


def find_peak_hours(clicks: DataFrame) -> DataFrame:
    """Find each ad's peak click count over one-hour windows ending at a refresh, and the first refresh at that peak.

    The hourly count increases only at the refresh after a click, so only those refreshes are evaluated.
    """
    panes = count_clicks(
        clicks, "ads_id", next_boundary(col("ts_ms"), REFRESH_MS).alias("end_ms")
    )
    return (
        with_sliding_sum(
            panes,
            ["ads_id"],
            "end_ms",
            "click_count",
            REFRESH_MS - HOUR_MS,
            0,
            "hour_count",
        )
        .groupBy("ads_id")
        .agg(
            F.max("hour_count").alias("peak_count"),
            most_frequent("end_ms", col("hour_count")).alias("peak_end_ms"),
            F.sum("click_count").alias("click_count"),
        )
    )


def detect_minute_spikes(
    clicks: DataFrame, min_clicks: int = 10, factor: int = 5
) -> DataFrame:
    """Find minutes where an ad has at least ``min_clicks`` and over ``factor`` times its previous hour's mean."""
    minute_counts = clicks.groupBy("ads_id", click_minute()).agg(
        count("*").alias("click_count"), count_distinct("user_id").alias("user_count")
    )
    click_count = col("click_count")
    return (
        with_sliding_sum(
            minute_counts,
            ["ads_id"],
            "minute_ms",
            "click_count",
            -HOUR_MS,
            -MINUTE_MS,
            "previous_hour_count",
        )
        .where(
            (click_count >= min_clicks)
            & (60 * click_count > factor * col("previous_hour_count"))
        )
        .select("ads_id", "minute_ms", click_count, "previous_hour_count", "user_count")
    )


def day_area_city_ads(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks from non-blacklisted users per day, area, city and ad."""
    return count_clicks(read_non_blacklisted_clicks(spark, source), *CITY_GRAIN)


def day_area_ads_count(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks from non-blacklisted users per day, area and ad."""
    return count_clicks(read_non_blacklisted_clicks(spark, source), *AREA_GRAIN)


def day_area_ads_top3(spark: SparkSession, source: str) -> DataFrame:
    """Return the three most clicked ads per day and area, with their share of the area's clicks."""
    counts = day_area_ads_count(spark, source)
    totals = counts.groupBy("day", "area").agg(F.sum("click_count").alias("total"))
    return lookup_join(get_top_ads(counts), totals, ["day", "area"]).selectExpr(
        "day",
        "area",
        RANK_COLUMN,
        "ads_id",
        "click_count",
        "click_count / total AS share",
    )


def day_area_ads_top3_json(spark: SparkSession, source: str) -> DataFrame:
    """Return the three most clicked ads per day and area in the dashboard's JSON format, for backfills or audits."""
    return get_top_ads_json(day_area_ads_count(spark, source))


def last_hour_ads_click(
    spark: SparkSession, source: str, as_of_ms: int | None = None
) -> DataFrame:
    """Count clicks per ad and minute in the event-time hour before ``as_of_ms`` (default: the end of the log)."""
    return count_last_hour_clicks(
        read_clicks(spark, source),
        read_final_refresh_ms(spark, source) if as_of_ms is None else as_of_ms,
    )


def last_hour_ads_click_json(
    spark: SparkSession, source: str, as_of_ms: int | None = None
) -> DataFrame:
    """Return ``last_hour_ads_click`` in the dashboard's JSON format, in chronological order even across midnight."""
    return minutes_json(last_hour_ads_click(spark, source, as_of_ms), order="minute_ms")


def ads_click_rollup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Backfill the totals at every grain into a table partitioned by day; days absent from the log are unchanged."""
    sized_session = create_sized_session(read_table(spark, source, "ads_log"))
    totals = rollup_ad_clicks(read_non_blacklisted_clicks(sized_session, source))
    table = DailyTable(
        spark, output or make_unique_path(spark, "ad-rollup"), totals.schema
    )
    table.replace_days(totals)
    return table.read()


def ads_sliding_hour_peak(spark: SparkSession, source: str) -> DataFrame:
    """Find each ad's peak one-hour sliding window over the whole log."""
    return find_peak_hours(read_clicks(spark, source))


def ads_minute_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Detect per-minute spikes in each ad's clicks relative to its previous hour."""
    return detect_minute_spikes(read_clicks(spark, source))
