"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartlens.workspace import bind_to_session, scratch


class StreamJob(ABC):
    """A streaming query that incrementally updates the tables under ``folder``.

    Spark retries a micro-batch if the query stopped before committing it. Each batch therefore has a name that
    is stable across restarts, which the tables in ``cartlens.sinks.incremental`` use as an idempotency key.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``process``."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    def start(
        self, *streams: DataFrame, progress: str | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start or resume from the ``progress`` checkpoint; ``trigger`` is passed to ``DataStreamWriter.trigger``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch(self.spark):
                # The batch is bound to the streaming query's session, where adaptive query execution may be disabled.
                self.process(
                    bind_to_session(self.spark, batch_df), f"{query_id}-{batch_id}"
                )

        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", progress or f"{self.folder}/progress")
            .foreachBatch(process_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()
