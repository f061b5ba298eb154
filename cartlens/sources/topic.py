"""Streaming sources for the ad log: a Kafka topic or a landing folder of Parquet files.

Reading a topic requires Spark's Kafka connector (``spark-sql-kafka-0-10``) on the classpath.
"""

from __future__ import annotations

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, unix_millis
from pyspark.sql.types import StructType

from cartlens.sources.schemas import SCHEMAS

TOPIC_PREFIX = "kafka://"

_OFFSET_BITS = 48


def read_ad_stream(spark: SparkSession, address: str, group: str) -> DataFrame:
    """Stream the ad log from a folder, or consume ``kafka://host:port,host:port/topic?option=value`` as ``group``."""
    if address.startswith(TOPIC_PREFIX):
        return parse_kafka_messages(
            spark.readStream.format("kafka")
            .options(**build_kafka_options(address, group))
            .load()
        )
    return read_folder_stream(spark, address, SCHEMAS["ads_log"])


def read_folder_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream existing and new Parquet files recursively from ``folder``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def read_clock(spark: SparkSession) -> DataFrame:
    """Return a rate stream that emits the current time as ``clock_ms`` about once a second."""
    ticks_df = (
        spark.readStream.format("rate").options(rowsPerSecond=1, numPartitions=1).load()
    )
    return ticks_df.select(unix_millis("timestamp").alias("clock_ms"))


def build_kafka_options(address: str, group: str) -> dict[str, str]:
    """Build the Kafka source options for ``address``; its query parameters override the defaults.

    A new job starts at the latest offsets. A restarted job resumes from its checkpoint, which advances only after
    a batch's results are stored; the broker's consumer group offsets are not used. Concurrent jobs need different
    consumer groups, or each would receive only part of the topic.
    """
    url = urlsplit(address)
    if not url.netloc or not url.path.strip("/"):
        raise ValueError(f"expected {TOPIC_PREFIX}host:port/topic")
    return {
        "kafka.bootstrap.servers": url.netloc,
        "subscribe": url.path.strip("/"),
        "kafka.group.id": f"cartlens-{group}",
        "startingOffsets": "latest",
        **dict(parse_qsl(url.query)),
    }


def parse_kafka_messages(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka messages to ad-log records, deriving a unique ``record_id`` from partition and offset."""
    return messages_df.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("record_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("log_line"),
    )
