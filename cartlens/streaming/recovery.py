"""Recovery drill that verifies on real data that restarting the ad-click job causes no data loss or duplicates."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from cartlens.plans.blacklist import CLICK_LIMIT
from cartlens.sources.deliveries import split_ad_log
from cartlens.sources.tables import read_table
from cartlens.streaming.ad_stream import AdStream
from cartlens.streaming.blacklist import create_click_limit_stream
from cartlens.streaming.dashboard import TopAds
from cartlens.streaming.job import StreamJob
from cartlens.streaming.replay import Replay
from cartlens.workspace import make_unique_path


class _FailAfterWriteJob(StreamJob):
    """Wrap a job to inject a failure after its output is written but before Spark commits the checkpoint."""

    def __init__(self, job: StreamJob) -> None:
        super().__init__(job.spark, job.folder)
        self.job = job
        self.output_mode = job.output_mode
        self.has_written = False

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return self.job.prepare(*streams)

    def process(self, batch: DataFrame, batch_id: str) -> None:
        self.job.process(batch, batch_id)
        self.has_written = True
        raise RuntimeError("recovery drill: planned stop before progress is saved")


def fail_before_checkpoint_commit(replay: Replay, job: StreamJob) -> None:
    """Run ``job`` on the next batch and fail before the commit, so that a restart must reprocess that batch."""
    failing_job = _FailAfterWriteJob(job)
    try:
        with replay.running(failing_job) as process_next_batch:
            process_next_batch()
    except StreamingQueryException:
        if not failing_job.has_written:
            raise


def realtime_restart_recovery(
    spark: SparkSession, source: str, limit: int = CLICK_LIMIT
) -> DataFrame:
    """Count accepted clicks per day, area and ad after a clean stop, a crash and two restarts from saved state."""
    folder = make_unique_path(spark, "recovery")

    def restore_job() -> AdStream:
        return create_click_limit_stream(
            spark, folder, limit, source, TopAds(spark, folder)
        )

    replay = Replay(
        spark, split_ad_log(read_table(spark, source, "ads_log"), deliveries=3)
    )
    with replay.running(restore_job()) as process_next_batch:
        process_next_batch()
    fail_before_checkpoint_commit(replay, restore_job())
    replay.finish(restore_job())
    return TopAds(spark, folder).table.read()
