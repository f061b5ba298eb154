"""Streaming filters that block abusive users by click limit or by an externally maintained blacklist."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from cartlens.operators.joins import lookup_join, with_group_totals
from cartlens.plans.blacklist import (
    BLOCK_INTERVAL_MS,
    CLICK_LIMIT,
    COUNTER_GRAIN,
    find_blocked_users,
    resolve_shared_counter_blocks,
    count_clicks_by_interval,
    with_blocked_flag,
)
from cartlens.sinks.incremental import KeyedTable, SortLayout, RowTable
from cartlens.sinks.store import (
    BLACKLIST_KEY,
    USER_COUNTERS_KEY,
    DashboardStore,
    entries,
    build_composite_field,
)
from cartlens.sources.ad_log import CLICK_COLUMNS
from cartlens.sources.tables import read_table
from cartlens.streaming.ad_stream import (
    AdStream,
    ClickBatch,
    ClickFilterResult,
    StoreChanges,
    View,
)
from cartlens.workspace import checkpoint, make_unique_path, run_concurrently


class ClickLimitFilter:
    """Applies the click limit from ``cartlens.plans.blacklist`` and maintains its counters.

    ``blocks`` records when each user's block takes effect. The store holds the counters and a copy of the blacklist.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limit: int = CLICK_LIMIT
    ) -> None:
        self.limit = limit
        columns = "user_id string, listed_from_ms bigint, listed_by string"
        self.blocks = RowTable(
            spark, f"{folder}/blocks", columns, SortLayout("user_id")
        )

    def start_from(
        self, store: DashboardStore, blacklist: DataFrame, counters: DataFrame
    ) -> None:
        """Seed the state from an existing blacklist and counters, unless the job has already run."""
        if store.is_new():
            initial_blocks = blacklist.selectExpr(
                "user_id", "NULL AS listed_from_ms", "'initial' AS listed_by"
            )
            self.blocks.append("initial", initial_blocks)
            counter_entries = entries(
                counters, USER_COUNTERS_KEY, "counter_field", "click_count"
            )
            store.upsert(
                "initial",
                counter_entries.unionByName(_build_blacklist_entries(blacklist)),
            )

    def screen(self, batch: ClickBatch) -> ClickFilterResult:
        counts = checkpoint(self.tally(batch))
        blocks = (
            counts.where("listed_by IS NOT NULL")
            .select("user_id", "listed_from_ms")
            .distinct()
        )
        counts = counts.drop("listed_from_ms")
        new_blocks = checkpoint(
            self._offenders(counts.where("listed_by IS NULL"), batch.has_colon_users)
        )
        if not new_blocks.coalesce(1).isEmpty():
            self.blocks.append(
                batch.name, new_blocks.withColumn("listed_by", lit(batch.name))
            )
            blocks = blocks.unionByName(new_blocks)
        passed = with_blocked_flag(counts, blocks).where("NOT blocked")
        counters = passed.groupBy("counter").agg(
            (F.max("earlier") + F.sum("click_count")).alias("total")
        )
        updates = entries(counters, USER_COUNTERS_KEY, "counter", "total").unionByName(
            _build_blacklist_entries(new_blocks)
        )
        return ClickFilterResult(
            with_blocked_flag(batch.clicks, blocks), StoreChanges(updates)
        )

    def tally(self, batch: ClickBatch) -> DataFrame:
        """Count the batch's clicks by interval, joined with prior counter values (``earlier``) and existing blocks."""
        clicks = batch.clicks.select(
            build_composite_field(*COUNTER_GRAIN).alias("counter"),
            "user_id",
            "received_ms",
        )
        counters, blocks = run_concurrently(
            clicks.sparkSession,
            lambda: batch.store.under(
                USER_COUNTERS_KEY, touched=clicks.select("counter")
            ),
            lambda: self.blocks.read(touched=clicks).where(
                col("listed_by") != batch.name
            ),
        )
        counters = counters.selectExpr(
            "store_field AS counter", "try_cast(store_value AS bigint) AS earlier"
        )
        interval_ms = lit(BLOCK_INTERVAL_MS)
        if batch.has_colon_users:
            # Click order within an interval only matters for shared counters.
            clicks, interval_ms = _with_shared_counter_flag(clicks), when(
                col("is_shared"), 1
            ).otherwise(interval_ms)
        counts = lookup_join(
            count_clicks_by_interval(clicks, col("counter"), interval_ms),
            counters,
            ["counter"],
            "left",
        )
        return lookup_join(counts.fillna(0, "earlier"), blocks, ["user_id"], "left")

    def _offenders(self, counts: DataFrame, may_share_counters: bool) -> DataFrame:
        if not may_share_counters:
            return find_blocked_users(counts, self.limit)
        colliding_users = (
            _with_shared_counter_flag(counts)
            .where("is_shared")
            .select("user_id")
            .distinct()
        )
        unshared, shared = (
            lookup_join(counts, colliding_users, ["user_id"], how)
            for how in ("left_anti", "left_semi")
        )
        return find_blocked_users(unshared, self.limit).unionByName(
            resolve_shared_counter_blocks(checkpoint(shared), self.limit)
        )


def _with_shared_counter_flag(df: DataFrame) -> DataFrame:
    """Add ``is_shared``, which flags counter keys that collide across users.

    This requires colons in IDs: user ``a:b`` on ad ``c`` and user ``a`` on ad ``b:c`` share a counter.
    """
    return with_group_totals(
        df, ["counter"], is_shared=F.min("user_id") != F.max("user_id")
    )


def _build_blacklist_entries(users: DataFrame) -> DataFrame:
    return entries(users, BLACKLIST_KEY, "user_id", lit(1))


class ExternalBlacklistFilter:
    """Applies an external blacklist. It is reloaded for every batch, so changes take effect without a restart."""

    def __init__(self, read_blacklist: Callable[[], DataFrame]) -> None:
        self.read_blacklist = read_blacklist

    def screen(self, batch: ClickBatch) -> ClickFilterResult:
        blocks = self.read_blacklist().selectExpr(
            "user_id", "bigint(NULL) AS listed_from_ms"
        )
        return ClickFilterResult(with_blocked_flag(batch.clicks, blocks))


class PassedClicks(View):
    """Appends the clicks that pass the filter to a table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = RowTable(spark, f"{folder}/passed", CLICK_COLUMNS)

    def update(self, batch: ClickBatch) -> None:
        self.table.append(batch.name, batch.passed())


class ClickFilterCounts(View):
    """Maintains counts of passed and dropped clicks per ad."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        columns = "ads_id string, passed_count bigint, dropped_count bigint"
        self.table = KeyedTable(spark, f"{folder}/screening", columns, keys=["ads_id"])

    def update(self, batch: ClickBatch) -> None:
        counts = batch.clicks.groupBy("ads_id").agg(
            count_if(~col("blocked")).alias("passed_count"),
            count_if("blocked").alias("dropped_count"),
        )
        self.table.add(batch.name, counts)


def open_editable_blacklist(spark: SparkSession, path: str) -> KeyedTable:
    """Open a blacklist table whose inserts and deletes become visible to a running stream atomically."""
    return KeyedTable(spark, path, "user_id string", keys=["user_id"])


def create_blacklist_stream(
    spark: SparkSession, folder: str, blacklist_path: str
) -> tuple[AdStream, KeyedTable]:
    """Return an ad stream filtered by an editable blacklist, and its ``ClickFilterCounts`` table.

    The blacklist is reloaded through ``open_editable_blacklist`` for every batch.
    """
    counts = ClickFilterCounts(spark, folder)
    click_filter = ExternalBlacklistFilter(
        lambda: open_editable_blacklist(spark, blacklist_path).read()
    )
    return AdStream(spark, folder, [counts], click_filter), counts.table


def create_click_limit_stream(
    spark: SparkSession, folder: str, limit: int, start_from: str | None, *views: View
) -> AdStream:
    """Create an ad stream with a ``ClickLimitFilter``.

    If ``start_from`` is given, the filter is seeded with that source's blacklist and counters.
    """
    click_filter = ClickLimitFilter(spark, folder, limit)
    stream = AdStream(spark, folder, views, click_filter)
    if start_from is not None:
        click_filter.start_from(
            stream.store,
            *(
                read_table(spark, start_from, name)
                for name in ("ads_blacklist", "ads_user_counters")
            ),
        )
    return stream


def stream_blacklist_users(
    spark: SparkSession, source: str, limit: int = CLICK_LIMIT
) -> DataFrame:
    """Replay the full log and return the permanent blacklist, with the time each new block takes effect."""
    stream = create_click_limit_stream(
        spark, make_unique_path(spark, "blacklist"), limit, source
    )
    stream.replay(source)
    return stream.gate.blocks.read().drop("listed_by")


def stream_blacklist_filter(
    spark: SparkSession, source: str, limit: int = CLICK_LIMIT
) -> DataFrame:
    """Return the clicks that remain after filtering the stream by the blacklist it builds."""
    folder = make_unique_path(spark, "blacklist")
    passed = PassedClicks(spark, folder)
    create_click_limit_stream(spark, folder, limit, source, passed).replay(source)
    return passed.table.read()


def stream_user_counters(
    spark: SparkSession, source: str, limit: int = CLICK_LIMIT
) -> DataFrame:
    """Return the stored counters per day, user and ad after adding all clicks that pass the filter."""
    stream = create_click_limit_stream(
        spark, make_unique_path(spark, "blacklist"), limit, source
    )
    stream.replay(source)
    return stream.store.under(USER_COUNTERS_KEY).selectExpr(
        "store_field AS counter_field", "try_cast(store_value AS bigint) AS click_count"
    )
