"""Spark session configuration for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting skewed join partitions is worthwhile even if it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prevent long-running streams from accumulating checkpoints of completed batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use RocksDB so streaming state that exceeds executor memory can be stored on local disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every micro-batch runs the same few dozen stages; these settings let it reuse their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM round trips per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "cartlens",
    settings: Mapping[str, str] | None = None,
    hive: bool = False,
) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.enableHiveSupport() if hive else builder).getOrCreate()
