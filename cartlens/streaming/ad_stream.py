"""Shared pipeline for ad-click jobs: quarantine invalid lines, filter clicks and update views.

One query feeds all views, so the log is read once and the dashboard store moves from one consistent state
to the next. The blacklist feeds back into the stream that builds it, and rankings depend on running totals.
Spark's stateful operators can express neither, so this state is stored in tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlens.files import glob_paths, write_text
from cartlens.sinks.incremental import CommitMetadata, RowTable
from cartlens.sinks.pruning import MOST_RANGES
from cartlens.sinks.store import DashboardStore
from cartlens.sources.ad_log import REJECT_COLUMNS, reject_reason, with_click_fields
from cartlens.sources.deliveries import split_ad_log
from cartlens.sources.tables import read_table
from cartlens.streaming.job import StreamJob
from cartlens.streaming.replay import replay
from cartlens.workspace import cached, bind_to_session, clone_session, run_concurrently

_IS_CLICK = "reason IS NULL"
_IS_REJECT = "reason IS NOT NULL AND record_id IS NOT NULL"

# For batches small enough to use point lookups, planning and scheduling overhead outweighs execution time.
_SMALL_BATCH_SETTINGS = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
}


@dataclass(frozen=True)
class ClickBatch:
    """One micro-batch of the ad log. After the filter step, ``clicks`` has a ``blocked`` column.

    ``latest_arrival_ms`` is None if the batch has only clock ticks, and ``clock_ms`` is None if it has no ticks.
    """

    name: str
    clicks: DataFrame
    store: DashboardStore
    days: Sequence[str]
    latest_arrival_ms: int | None
    clock_ms: int | None
    has_colon_users: bool

    def passed(self) -> DataFrame:
        """Return the clicks that the filter did not block."""
        return self.clicks.where("NOT blocked")


class StoreChanges(NamedTuple):
    """Entries to upsert into the dashboard store, with their commit metadata. A null value deletes the entry."""

    entries: DataFrame
    notes: CommitMetadata = {}


class ClickFilterResult(NamedTuple):
    """A batch's clicks with a ``blocked`` column, and any store changes produced by the filter."""

    clicks: DataFrame
    changes: StoreChanges | None = None


class ClickFilter(Protocol):
    def screen(self, batch: ClickBatch) -> ClickFilterResult:
        """Flag the blocked clicks in the batch."""


class View:
    """A materialized view that the stream updates incrementally."""

    def update(self, batch: ClickBatch) -> StoreChanges | None:
        """Update the view's tables and return any changes to apply to the store."""
        raise NotImplementedError

    def tick(self, batch: ClickBatch) -> StoreChanges | None:
        """Like ``update``, but for a batch that has only clock ticks. Does nothing by default."""
        return None


class AdStream(StreamJob):
    """Updates ``views`` from ad-log records delivered in arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        views: Sequence[View],
        click_filter: ClickFilter | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.views = views
        self.gate = click_filter
        self.store = DashboardStore(spark, f"{folder}/store")
        self.quarantine = RowTable(spark, f"{folder}/quarantine", REJECT_COLUMNS)
        self._small_batch_session = clone_session(spark, _SMALL_BATCH_SETTINGS)

    def prepare(self, records: DataFrame, clock: DataFrame | None = None) -> DataFrame:
        """Parse the records. ``clock`` is a stream of ``clock_ms`` ticks that trigger batches while the input is idle.

        Because ticks are rows in the stream, they are replayed deterministically after a crash.
        """
        if clock is None:
            records = records.withColumn("clock_ms", lit(None).cast("bigint"))
        else:
            records = records.unionByName(clock, allowMissingColumns=True)
        return with_click_fields(records).withColumn("reason", reject_reason())

    def process(self, records: DataFrame, batch_name: str) -> None:
        with cached(records):
            *batch_stats, has_rejects, row_count = records.selectExpr(
                f"collect_set(day) FILTER (WHERE {_IS_CLICK})",
                "max(received_ms)",
                "max(clock_ms)",
                f"count_if({_IS_CLICK} AND contains(user_id, ':')) > 0",
                f"count_if({_IS_REJECT}) > 0",
                "count(*)",
            ).first()
            coalesced_df = bind_to_session(self._small_batch_session, records).coalesce(
                1
            )
            batch_df = coalesced_df if row_count <= MOST_RANGES else records
            tasks = [
                partial(
                    self._update,
                    ClickBatch(
                        batch_name, batch_df.where(_IS_CLICK), self.store, *batch_stats
                    ),
                )
            ]
            if has_rejects:
                tasks.append(
                    partial(
                        self.quarantine.append, batch_name, batch_df.where(_IS_REJECT)
                    )
                )
            run_concurrently(self.spark, *tasks)

    def skip_backlog(self, *streams: DataFrame, progress: str | None = None) -> None:
        """Start a new consumer at the latest offset. A consumer that has already run keeps its offset.

        The ``progress`` checkpoint directory acts like a consumer group. The backlog is committed without being read.
        """
        progress = progress or f"{self.folder}/progress"
        if not glob_paths(self.spark, f"{progress}/{{joined,commits/[0-9]*}}"):
            noop_writer = self.prepare(*streams).writeStream.foreachBatch(
                lambda batch_df, batch_id: None
            )
            noop_writer.trigger(availableNow=True).start(
                checkpointLocation=progress
            ).awaitTermination()
            write_text(self.spark, f"{progress}/joined", "")

    def replay(self, source: str) -> None:
        """Replay the stored ad log of ``source`` through this job."""
        replay(self, split_ad_log(read_table(self.spark, source, "ads_log")))

    def _update(self, batch: ClickBatch) -> None:
        """Apply a batch. The store is written last, so a retry either finds it unchanged or is a no-op."""
        if self.store.has(batch.name):
            return
        unfiltered = ClickFilterResult(batch.clicks.withColumn("blocked", lit(False)))
        if batch.latest_arrival_ms is not None:
            filtered = self.gate.screen(batch) if self.gate else unfiltered
            with cached(filtered.clicks):
                updates = (
                    partial(view.update, replace(batch, clicks=filtered.clicks))
                    for view in self.views
                )
                self._publish(
                    batch.name,
                    [filtered.changes, *run_concurrently(self.spark, *updates)],
                )
        elif batch.clock_ms is not None:
            self._publish(
                batch.name,
                [
                    view.tick(replace(batch, clicks=unfiltered.clicks))
                    for view in self.views
                ],
            )

    def _publish(self, batch_name: str, changes: Sequence[StoreChanges | None]) -> None:
        if changes := list(filter(None, changes)):
            entries = reduce(
                DataFrame.unionByName, (change.entries for change in changes)
            )
            metadata = {
                name: value
                for change in changes
                for name, value in change.notes.items()
            }
            self.store.upsert(batch_name, entries, notes=metadata)
