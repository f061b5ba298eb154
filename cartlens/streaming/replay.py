"""Replay stored logs through a streaming job, for backfills or testing."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlens.files import make_directory, move
from cartlens.sources.topic import read_folder_stream
from cartlens.streaming.job import StreamJob
from cartlens.workspace import make_unique_path, run_concurrently

_MIN_ROWS_PER_FILE = 16_000


class Replay:
    """Replay each log as a separate file stream, one batch at a time.

    The executors stage every batch in the shared directory, using as many files as needed. A batch is released by
    moving its directory into the stream's input directory. Like Spark's checkpoints, this requires atomic renames.
    """

    def __init__(self, spark: SparkSession, *logs: Sequence[DataFrame]) -> None:
        self.spark = spark
        self._logs = {make_unique_path(spark, "replay"): batches for batches in logs}
        self._released = 0
        writes = (
            partial(_write_delivery, batch, f"{folder}/waiting/{index}")
            for folder, batches in self._logs.items()
            for index, batch in enumerate(batches)
        )
        run_concurrently(spark, *writes)
        self.inboxes = [f"{folder}/inbox" for folder in self._logs]
        for input_dir in self.inboxes:
            make_directory(spark, input_dir)

    def has_more(self) -> bool:
        """Return whether any log has unreleased batches."""
        return any(self._released < len(batches) for batches in self._logs.values())

    def release(self) -> None:
        """Move each log's next batch into its input directory."""
        for folder, batches in self._logs.items():
            if self._released < len(batches):
                move(
                    self.spark,
                    f"{folder}/waiting/{self._released}",
                    f"{folder}/inbox/{self._released}",
                )
        self._released += 1

    @contextmanager
    def running(self, job: StreamJob) -> Iterator[Callable[[], None]]:
        """Start ``job`` and yield a function that releases each log's next batch and blocks until it is processed."""
        schemas = (batches[0].schema for batches in self._logs.values())
        query = job.start(
            *map(partial(read_folder_stream, self.spark), self.inboxes, schemas)
        )

        def process_next_batch() -> None:
            self.release()
            query.processAllAvailable()

        try:
            yield process_next_batch
        finally:
            query.stop()

    def finish(self, job: StreamJob) -> None:
        """Run ``job`` over all remaining batches."""
        with self.running(job) as process_next_batch:
            while self.has_more():
                process_next_batch()


def _write_delivery(delivery: DataFrame, path: str) -> None:
    """Write a batch as Parquet files sized so that every core gets one, even if the source log is a single file."""
    parallelism = delivery.sparkSession.sparkContext.defaultParallelism
    rows_per_file = max(_MIN_ROWS_PER_FILE, math.ceil(delivery.count() / parallelism))
    delivery.write.option("maxRecordsPerFile", rows_per_file).parquet(path)


def replay(job: StreamJob, *logs: Sequence[DataFrame]) -> None:
    """Run ``job`` over all batches of ``logs``, with one log per input stream."""
    Replay(job.spark, *logs).finish(job)
