"""Real-time ad dashboard: running totals, daily top ads per area and per-minute clicks for the last hour."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    from_json,
    lit,
    map_values,
    nullif,
)

from cartlens.functions.times import HOUR_MS, hour_minute_of, next_boundary
from cartlens.plans.ad_totals import (
    AREA_GRAIN,
    CITY_GRAIN,
    REFRESH_MS,
    count_clicks,
    minutes_json,
    get_top_ads_json,
)
from cartlens.plans.blacklist import CLICK_LIMIT
from cartlens.sinks.incremental import ExpiringTable, KeyedTable, SortLayout
from cartlens.sinks.store import (
    CITY_TOTALS_KEY,
    LAST_HOUR_KEY,
    TOP_ADS_KEY_PREFIX,
    DashboardStore,
    entries,
    build_composite_field,
    explode_json_counts,
)
from cartlens.sources.tables import read_table
from cartlens.streaming.ad_stream import AdStream, ClickBatch, StoreChanges, View
from cartlens.streaming.blacklist import (
    ExternalBlacklistFilter,
    create_click_limit_stream,
)
from cartlens.workspace import make_unique_path, run_concurrently

_DAY_OF_KEY = f"substr(store_key, {len(TOP_ADS_KEY_PREFIX) + 1}) AS day"


def _sum_click_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("click_count").alias("click_count"))


class CityTotals(View):
    """Maintains running click totals per day, area, city and ad. Late clicks always count toward their event date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        columns = (
            "day string, area string, city string, ads_id string, click_count bigint"
        )
        layout = SortLayout("area, city, ads_id", period="day")
        self.table = KeyedTable(
            spark, f"{folder}/city_totals", columns, CITY_GRAIN, layout
        )

    def update(self, batch: ClickBatch) -> StoreChanges:
        batch_counts = count_clicks(batch.passed(), *CITY_GRAIN)
        # Colons in names can map several table keys to one store field, so increment the store's fields separately.
        field = build_composite_field(*CITY_GRAIN).alias("field")
        _, stored = run_concurrently(
            self.table.spark,
            partial(self.table.add, batch.name, batch_counts),
            partial(batch.store.under, CITY_TOTALS_KEY, batch.clicks.select(field)),
        )
        stored = stored.selectExpr("store_field", "try_cast(store_value AS bigint)")
        totals = _sum_click_counts(
            batch_counts.select(field, "click_count").union(stored), "field"
        )
        return StoreChanges(entries(totals, CITY_TOTALS_KEY, "field", "click_count"))


class TopAds(View):
    """Maintains the three most clicked ads per day and area.

    Counts only increase, so only the previous top three and the ads clicked in this batch need to be ranked.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        columns = "day string, area string, ads_id string, click_count bigint"
        layout = SortLayout("area, ads_id", period="day")
        self.table = KeyedTable(
            spark, f"{folder}/area_totals", columns, AREA_GRAIN, layout
        )

    def update(self, batch: ClickBatch) -> StoreChanges:
        key = concat(lit(TOP_ADS_KEY_PREFIX), "day")
        _, stored = run_concurrently(
            self.table.spark,
            partial(
                self.table.add, batch.name, count_clicks(batch.passed(), *AREA_GRAIN)
            ),
            partial(
                batch.store.read,
                batch.clicks.select(key, "area").toDF(*batch.store.keys),
            ),
        )
        previous_top = explode_json_counts(stored, "ads_id").selectExpr(
            _DAY_OF_KEY, "store_field", "ads_id", "click_count"
        )
        candidates = (
            previous_top.union(self.table.last_set())
            .toDF(*self.table.columns)
            .groupBy(*AREA_GRAIN)
        )
        top_ads = get_top_ads_json(
            candidates.agg(F.max("click_count").alias("click_count"))
        )
        return StoreChanges(entries(top_ads, key, "area", "top_json"))


class LastHourClicks(View):
    """Counts clicks per ad and event-time minute, for clicks that arrived in the hour before the current refresh.

    Arrivals are counted in six-second panes because a sliding window would copy every click 600 times. A refresh adds
    new panes to the stored counts, subtracts expired panes and rewrites only the affected ads. The refresh time is
    the stream's clock time or the first refresh after the latest arrival, whichever is later.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        columns = (
            "pane_end_ms bigint, ads_id string, hour_minute string, click_count bigint"
        )
        self.panes = ExpiringTable(
            spark, f"{folder}/last_hour_panes", columns, time="pane_end_ms"
        )

    def update(self, batch: ClickBatch) -> StoreChanges:
        refresh_ms = self._refresh_ms(batch)
        last_refresh_ms = batch.store.notes.get(LAST_HOUR_KEY)
        pane_end = next_boundary(col("received_ms"), REFRESH_MS).alias("pane_end_ms")
        recent = batch.passed().where(col("received_ms") >= refresh_ms - HOUR_MS)
        batch_counts = count_clicks(
            recent,
            pane_end,
            "ads_id",
            hour_minute_of(col("ts_ms")).alias("hour_minute"),
        )
        if batch.latest_arrival_ms is not None:
            self.panes.append(
                batch.name,
                batch_counts,
                latest=refresh_ms,
                forget_until=(last_refresh_ms or 0) - HOUR_MS,
            )
        if last_refresh_ms is None:
            # Any stored counts did not come from these panes, so reset them and rebuild from the panes.
            deltas = self.panes.between(refresh_ms - HOUR_MS, refresh_ms)
            stored = explode_json_counts(
                batch.store.under(LAST_HOUR_KEY), "hour_minute"
            ).withColumn("click_count", lit(0))
        else:
            expired = self.panes.between(
                last_refresh_ms - HOUR_MS, refresh_ms - HOUR_MS
            )
            deltas = batch_counts.unionByName(
                expired.withColumn("click_count", -col("click_count"))
            )
            stored = explode_json_counts(
                batch.store.under(LAST_HOUR_KEY, touched=deltas.select("ads_id")),
                "hour_minute",
            )
        totals = _sum_click_counts(
            deltas.drop("pane_end_ms").union(stored.drop("store_key")),
            "ads_id",
            "hour_minute",
        )
        store_value = nullif("minutes_json", lit("[]"))
        updates = entries(minutes_json(totals), LAST_HOUR_KEY, "ads_id", store_value)
        return StoreChanges(updates, {LAST_HOUR_KEY: refresh_ms})

    def tick(self, batch: ClickBatch) -> StoreChanges | None:
        return (
            None
            if self._refresh_ms(batch) == batch.store.notes.get(LAST_HOUR_KEY)
            else self.update(batch)
        )

    @staticmethod
    def _refresh_ms(batch: ClickBatch) -> int:
        after_arrival_ms = (
            None
            if batch.latest_arrival_ms is None
            else batch.latest_arrival_ms + REFRESH_MS
        )
        candidate_times = (
            after_arrival_ms,
            batch.clock_ms,
            batch.store.notes.get(LAST_HOUR_KEY),
        )
        return (
            max(time for time in candidate_times if time is not None)
            // REFRESH_MS
            * REFRESH_MS
        )


def read_last_hour_clicks(store: DashboardStore) -> DataFrame:
    """Read each ad's ``click_count`` and ``minutes_json`` for the last hour from the store."""
    minute_counts = from_json("store_value", "array<map<string, bigint>>")
    total = aggregate(
        minute_counts, lit(0).cast("bigint"), lambda acc, x: acc + map_values(x)[0]
    )
    stored = store.under(LAST_HOUR_KEY).select("store_field", total, "store_value")
    return stored.toDF("ads_id", "click_count", "minutes_json")


def realtime_job(
    spark: SparkSession,
    folder: str,
    limit: int = CLICK_LIMIT,
    start_from: str | None = None,
) -> AdStream:
    """Create the real-time job, which enforces the click limit and updates all three dashboard views in the store."""
    views = (
        view_type(spark, folder) for view_type in (CityTotals, TopAds, LastHourClicks)
    )
    return create_click_limit_stream(spark, folder, limit, start_from, *views)


def realtime_ads_run(
    spark: SparkSession, source: str, limit: int = CLICK_LIMIT
) -> DataFrame:
    """Replay the stored log through the real-time job and return the contents of its store."""
    job = realtime_job(
        spark, make_unique_path(spark, "realtime"), limit, start_from=source
    )
    job.replay(source)
    return job.store.read()


def create_non_blacklisted_stream(
    spark: SparkSession, source: str, view_type: type[View]
) -> AdStream:
    """Create a single-view stream that excludes clicks from users on the source's stored blacklist."""
    folder = make_unique_path(spark, "dashboard")
    click_filter = ExternalBlacklistFilter(
        partial(read_table, spark, source, "ads_blacklist")
    )
    return AdStream(spark, folder, [view_type(spark, folder)], click_filter)


def _replay_stream(spark: SparkSession, source: str, view_type: type[View]) -> AdStream:
    job = create_non_blacklisted_stream(spark, source, view_type)
    job.replay(source)
    return job


def stream_day_area_city_ads(spark: SparkSession, source: str) -> DataFrame:
    """Return running click totals per day, area, city and ad."""
    (totals,) = _replay_stream(spark, source, CityTotals).views
    return totals.table.read()


def stream_day_area_ads_top3(spark: SparkSession, source: str) -> DataFrame:
    """Return the three most clicked ads per day and area, in the dashboard store's JSON format."""
    stored = _replay_stream(spark, source, TopAds).store.read()
    return stored.selectExpr(
        _DAY_OF_KEY, "store_field AS area", "store_value AS top_json"
    )


def stream_last_hour_ads_click(spark: SparkSession, source: str) -> DataFrame:
    """Return JSON of each ad's per-minute clicks over the last hour of arrivals, as of the final refresh."""
    return read_last_hour_clicks(
        _replay_stream(spark, source, LastHourClicks).store
    ).drop("click_count")
