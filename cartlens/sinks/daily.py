"""Parquet tables partitioned by ``day``."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cartlens.files import glob_paths
from cartlens.sinks.pruning import SHORT_PAGES, prune_to_matching_rows
from cartlens.sources.tables import conform_to_schema, create_empty_df

_BUCKET_BITS = 20


@dataclass(frozen=True)
class DailyTable:
    """A day-partitioned table whose writes access only the affected partitions."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or all partitions by default."""
        partition_paths = glob_paths(self.spark, f"{self.path}/day=*")
        partition_paths = [
            path
            for path in partition_paths
            if days is None or path.rpartition("day=")[2] in days
        ]
        if not partition_paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(*self.schema.names)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the day partitions present in ``df``."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).parquet(self.path)

    def append_new(
        self, df: DataFrame, key: str, days: Collection[str], order: str
    ) -> None:
        """Append the rows of ``df`` whose ``key`` isn't stored yet. ``days`` must list the days present in ``df``.

        The key must determine both the day and the integer column ``order``, which files are sorted by for pruning.
        Existing files are never rewritten. The call is idempotent: a retry adds only the missing rows.
        """
        existing_keys_df = prune_to_matching_rows(
            self.read(days), df, order, _BUCKET_BITS
        ).select(key)
        self._writer(df.join(existing_keys_df, key, "left_anti"), order).mode(
            "append"
        ).parquet(self.path)

    def _writer(self, df: DataFrame, *order: str) -> DataFrameWriter:
        # Rebalancing writes one file for each small partition and splits skewed partitions across tasks.
        sorted_df = (
            conform_to_schema(df, self.schema)
            .hint("rebalance", "day")
            .sortWithinPartitions("day", *order)
        )
        return sorted_df.write.options(**SHORT_PAGES).partitionBy("day")


def collect_distinct_days(df: DataFrame) -> set[str]:
    """Collect the distinct ``day`` values to the driver; the result is bounded by the number of calendar days."""
    return {row.day for row in df.select("day").distinct().collect()}
