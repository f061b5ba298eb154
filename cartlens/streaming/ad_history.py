"""Historical tables for the ad stream: the click archive, final per-minute counts and click sessions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.types import StructType

from cartlens.functions.times import HOUR_MS, MINUTE_MS
from cartlens.operators.gaps import gap_bucket, with_runs
from cartlens.plans.ad_totals import click_minute
from cartlens.sinks.daily import DailyTable
from cartlens.sinks.incremental import KeyedTable, SortLayout, RowTable
from cartlens.sources.ad_log import CLICK_COLUMNS, parse_clicks
from cartlens.streaming.ad_stream import AdStream, ClickBatch, View
from cartlens.workspace import checkpoint, make_unique_path, run_concurrently


class ClickArchive(View):
    """Archives clicks partitioned by event date, keeping the earliest record for each distinct log line.

    A duplicate has the same event time as the original, so however late it arrives, it only has to be checked
    against the few stored lines around that time. This avoids keeping unbounded deduplication state.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = StructType.fromDDL(f"{CLICK_COLUMNS}, day string, log_line string")
        self.table = DailyTable(spark, f"{folder}/archive", schema)

    def update(self, batch: ClickBatch) -> None:
        earliest = (
            batch.passed()
            .groupBy("log_line")
            .agg(F.min(struct("received_at", "record_id")).alias("first"))
        )
        clicks = checkpoint(parse_clicks(earliest.select("log_line", "first.*")))
        self.table.append_new(clicks, "log_line", batch.days, order="ts_ms")


class MinuteCounts(View):
    """Counts clicks per ad and minute. A window closes ``grace_ms`` after its end; late clicks go to a side table.

    Lateness is based on each click's arrival time. With a watermark, one skewed client clock could close
    windows early for all other clients.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grace_ms: int = 10 * MINUTE_MS
    ) -> None:
        self.grace_ms = grace_ms
        columns = "day string, ads_id string, minute_ms bigint, on_time_count bigint, late_count bigint"
        layout = SortLayout("ads_id, minute_ms", period=f"minute_ms DIV {HOUR_MS}")
        self.table = KeyedTable(
            spark,
            f"{folder}/minute_counts",
            columns,
            ["day", "ads_id", "minute_ms"],
            layout,
        )
        self.late_clicks = RowTable(
            spark, f"{folder}/late_clicks", f"{CLICK_COLUMNS}, received_ms bigint"
        )

    def update(self, batch: ClickBatch) -> None:
        is_late = col("received_ms") >= col("minute_ms") + MINUTE_MS + self.grace_ms
        clicks = batch.passed().select("*", click_minute())
        counts = clicks.groupBy(*self.table.keys).agg(
            count_if(~is_late).alias("on_time_count"),
            count_if(is_late).alias("late_count"),
        )
        run_concurrently(
            self.table.spark,
            partial(self.table.add, batch.name, counts),
            partial(self.late_clicks.append, batch.name, clicks.where(is_late)),
        )


class ClickSessions(View):
    """Sessionizes each user's clicks, ending a session after more than ``gap_ms`` of inactivity.

    Clicks with clock skew above ``skew_ms`` are ignored, so a session is final, and moves to ``closed``,
    once the latest arrival is more than ``gap_ms + skew_ms`` past its end. Open sessions are stored as one
    row per ad, so a bot's never-ending session does not accumulate an unbounded set of ads in one row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_ms: int = 30 * MINUTE_MS,
        skew_ms: int = 10 * MINUTE_MS,
    ) -> None:
        self.gap_ms, self.skew_ms = gap_ms, skew_ms
        columns = "user_id string, start_ms bigint, end_ms bigint, click_count bigint"
        self.closed = RowTable(
            spark, f"{folder}/closed_sessions", f"{columns}, ad_count bigint"
        )
        self.open = RowTable(
            spark, f"{folder}/open_sessions", f"{columns}, ads_id string"
        )

    def update(self, batch: ClickBatch) -> None:
        new_intervals = (
            batch.passed()
            .where(F.abs(col("ts_ms") - col("received_ms")) <= self.skew_ms)
            .groupBy(
                "user_id", "ads_id", gap_bucket(col("ts_ms"), self.gap_ms).alias("cell")
            )
            .agg(
                F.min("ts_ms").alias("start_ms"),
                F.max("ts_ms").alias("end_ms"),
                count("*").alias("click_count"),
            )
        )
        intervals = checkpoint(self.open.read().unionByName(new_intervals.drop("cell")))
        merged = checkpoint(
            with_runs(intervals, ["user_id"], "start_ms", "end_ms", self.gap_ms)
            .groupBy(
                "user_id",
                col("run_start").alias("start_ms"),
                col("run_end").alias("end_ms"),
                "ads_id",
            )
            .agg(F.sum("click_count").alias("click_count"))
        )
        is_final = col("end_ms") + self.gap_ms + self.skew_ms < batch.latest_arrival_ms
        self.closed.append(batch.name, self._sessions(merged.where(is_final)))
        self.open.replace(batch.name, merged.where(~is_final))

    def read(self) -> DataFrame:
        """Return the closed sessions and the current state of the open ones."""
        return self.closed.read().unionByName(self._sessions(self.open.read()))

    @staticmethod
    def _sessions(per_ad_counts: DataFrame) -> DataFrame:
        sessions = per_ad_counts.groupBy("user_id", "start_ms", "end_ms")
        return sessions.agg(
            F.sum("click_count").alias("click_count"), count("*").alias("ad_count")
        )


def history_job(spark: SparkSession, folder: str) -> AdStream:
    """Create a job that updates the archive, per-minute counts and click sessions from one read of the ad stream."""
    return AdStream(
        spark,
        folder,
        [view(spark, folder) for view in (ClickArchive, MinuteCounts, ClickSessions)],
    )


def _replay_view(spark: SparkSession, source: str, view_type: type[View]) -> View:
    folder = make_unique_path(spark, "ad-history")
    view = view_type(spark, folder)
    AdStream(spark, folder, [view]).replay(source)
    return view


def stream_ads_archive(spark: SparkSession, source: str) -> DataFrame:
    """Write the ad stream to daily partitions exactly once, dropping duplicates and quarantining invalid lines."""
    return _replay_view(spark, source, ClickArchive).table.read().drop("log_line")


def stream_ads_minute_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the final per-minute click counts for each ad, with late clicks counted separately."""
    return _replay_view(spark, source, MinuteCounts).table.read().drop("day")


def stream_ad_click_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each user's streamed ad clicks with a 30-minute inactivity gap."""
    return _replay_view(spark, source, ClickSessions).read()
