"""Batch jobs that backfill the dashboard store and decode its entries into typed rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    from_json,
    lit,
    map_keys,
    map_values,
    posexplode,
    regexp_extract,
    substr,
    when,
)

from cartlens.plans.ad_totals import CITY_GRAIN, count_clicks, last_hour_ads_click_json
from cartlens.sinks.store import (
    CITY_TOTALS_KEY,
    LAST_HOUR_KEY,
    TOP_ADS_KEY_PREFIX,
    DashboardStore,
    entries,
    build_composite_field,
)
from cartlens.sources.ad_log import read_clicks
from cartlens.sources.tables import read_table
from cartlens.workspace import make_unique_path

_COUNT_PATTERN = r"[0-9]{1,18}"
_TOTALS_FIELD_PATTERN = r"(?s)\A([^:]*+):([^:]*+):(.*):([^:]*+)\z"
_JSON_ELEMENT_PATTERN = (
    r'\s*+\{\s*+"(?:[^"\\]++|\\.)*+"\s*+:\s*+' + _COUNT_PATTERN + r"\s*+\}\s*+"
)
_JSON_COUNTS_PATTERN = (
    rf"\A\s*+\[{_JSON_ELEMENT_PATTERN}(?:,{_JSON_ELEMENT_PATTERN})*+\]\s*+\z"
)


def decode_entries(store_entries: DataFrame) -> DataFrame:
    """Return one typed row per total and per element of a top-ads or last-hour list, dropping malformed entries."""
    key = col("store_key")
    field = col("store_field")
    value = col("store_value")
    is_total = key == CITY_TOTALS_KEY
    is_top = key.startswith(TOP_ADS_KEY_PREFIX)
    is_last_hour = key == LAST_HOUR_KEY
    # Validate with a regex first, because from_json is more permissive than the store format.
    elements = when(
        is_total
        & field.rlike(_TOTALS_FIELD_PATTERN)
        & value.rlike(rf"\A{_COUNT_PATTERN}\z"),
        array(create_map(field, value.try_cast("bigint"))),
    ).when(
        (is_top | is_last_hour) & value.rlike(_JSON_COUNTS_PATTERN),
        from_json(value, "array<map<string,bigint>>"),
    )
    day, area, city, ad = (
        when(is_total, regexp_extract(field, _TOTALS_FIELD_PATTERN, idx))
        for idx in (1, 2, 3, 4)
    )
    element_key = map_keys("element")[0]
    return store_entries.select(
        key, field, posexplode(elements).alias("at", "element")
    ).select(
        key,
        field,
        (col("at") + 1).alias("entry_no"),
        day.when(is_top, substr(key, lit(len(TOP_ADS_KEY_PREFIX) + 1))).alias("day"),
        area.when(is_top, field).alias("area"),
        city.alias("city"),
        ad.when(is_top, element_key).otherwise(field).alias("ads_id"),
        when(is_last_hour, element_key).alias("hour_minute"),
        map_values("element")[0].alias("click_count"),
    )


def _open_store(spark: SparkSession, source: str, path: str | None) -> DashboardStore:
    """Open the store at ``path``, seeding it from the ``ads_result_store`` table if it is new."""
    store = DashboardStore(spark, path or make_unique_path(spark, "store"))
    if store.is_new():
        store.upsert("initial", read_table(spark, source, "ads_result_store"))
    return store


def ads_store_upsert(
    spark: SparkSession, source: str, store_path: str | None = None
) -> DataFrame:
    """Recompute and upsert the totals per day, area, city and ad, and return all entries with their ``old_value``."""
    store = _open_store(spark, source, store_path)
    totals = count_clicks(
        read_clicks(spark, source), build_composite_field(*CITY_GRAIN).alias("field")
    )
    store.upsert(
        f"recount-{uuid.uuid4()}",
        entries(totals, CITY_TOTALS_KEY, "field", "click_count"),
    )
    old_entries = read_table(spark, source, "ads_result_store").withColumnRenamed(
        "store_value", "old_value"
    )
    return store.read().join(old_entries, store.keys, "left")


def last_hour_ads_replace(
    spark: SparkSession,
    source: str,
    store_path: str | None = None,
    as_of_ms: int | None = None,
) -> DataFrame:
    """Rebuild the last-hour dashboard by event time and overwrite its entries, removing ads with no recent clicks."""
    store = _open_store(spark, source, store_path)
    new_entries = entries(
        last_hour_ads_click_json(spark, source, as_of_ms),
        LAST_HOUR_KEY,
        "ads_id",
        "minutes_json",
    )
    store.replace_key(f"last-hour-{uuid.uuid4()}", LAST_HOUR_KEY, new_entries)
    return store.read()


def ads_store_decode(spark: SparkSession, source: str) -> DataFrame:
    """Decode the stored dashboard entries into typed rows for analysis."""
    return decode_entries(read_table(spark, source, "ads_result_store"))
