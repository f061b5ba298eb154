"""Consumer groups that read the same live ad feed with independent offsets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlens.sources.deliveries import split_ad_log
from cartlens.sources.tables import read_table
from cartlens.sources.topic import read_ad_stream
from cartlens.streaming.dashboard import realtime_job
from cartlens.streaming.replay import Replay
from cartlens.workspace import make_unique_path, run_concurrently


def catch_up(
    spark: SparkSession,
    address: str,
    group: str,
    folder: str,
    start_from: str | None = None,
) -> DataFrame:
    """Run the real-time job as consumer ``group`` over all available records at ``address``, and return its store.

    The first call starts at the latest offset, and later calls resume from the checkpointed offset.
    """
    job = realtime_job(spark, f"{folder}/{group}", start_from=start_from)
    feed = read_ad_stream(spark, address, group)
    job.skip_backlog(feed)
    job.start(feed, availableNow=True).awaitTermination()
    return job.store.read().select(lit(group).alias("consumer_group"), "*")


def ads_topic_consume(spark: SparkSession, source: str) -> DataFrame:
    """Publish the stored log in three batches, and return the stores of two consumers that stop and resume.

    Group ``early`` subscribes to the empty feed and sees every record; ``late`` subscribes after the first batch.
    """
    feed = Replay(
        spark, split_ad_log(read_table(spark, source, "ads_log"), deliveries=3)
    )
    consume = partial(
        catch_up,
        spark,
        *feed.inboxes,
        folder=make_unique_path(spark, "consumers"),
        start_from=source,
    )
    consume("early")
    while feed.has_more():
        feed.release()
        early_df, late_df = run_concurrently(
            spark, partial(consume, "early"), partial(consume, "late")
        )
    return early_df.unionByName(late_df)
