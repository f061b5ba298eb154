"""Report tables in a relational database, written and read by the executors over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cartlens.workspace import checkpoint

SETTING_PREFIX = "spark.cartlens.jdbc."

# The JDBC options that may be set under SETTING_PREFIX, with their defaults. numPartitions caps the connections.
_OPTIONS = {
    "url": None,
    "driver": None,
    "user": None,
    "password": None,
    "batchsize": "10000",
    "numPartitions": "10",
}
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class DatabaseTables:
    """Result tables in one JDBC database. Both write methods return the stored table."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession, **overrides: str) -> DatabaseTables:
        """Create an instance from the ``spark.cartlens.jdbc.*`` settings, keeping credentials out of code."""
        settings = {
            name: spark.conf.get(SETTING_PREFIX + name, default)
            for name, default in _OPTIONS.items()
        }
        options = {
            name: value
            for name, value in {**settings, **overrides}.items()
            if value is not None
        }
        if "url" not in options:
            raise ValueError(f"set {SETTING_PREFIX}url to the database's JDBC address")
        return cls(spark, options)

    def recreate(self, name: str, df: DataFrame) -> DataFrame:
        """Drop the table and recreate it with the schema and rows of ``df``."""
        return self._replace(name, df, truncate=False)

    def refill(self, name: str, df: DataFrame) -> DataFrame:
        """Truncate the table and insert ``df``, preserving the table's types, indexes and grants."""
        return self._replace(name, df, truncate=True)

    def read(self, name: str, split_by: str | None = None) -> DataFrame:
        """Read the table, using parallel connections if ``split_by`` names an integer partition column."""
        options = {**self.options, "dbtable": name}
        if split_by:
            column = self._quoted(split_by)
            low, high = self._ask(
                f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {name}"
            )
            options.update(
                partitionColumn=split_by,
                lowerBound=str(low or 0),
                upperBound=str(high or 0),
            )
        return self.spark.read.format("jdbc").options(**options).load()

    def _replace(self, name: str, df: DataFrame, truncate: bool) -> DataFrame:
        """Overwrite the table, materializing ``df`` first so that the table is empty only during the load.

        Each task inserts in one transaction, but a task whose executor is lost right after committing
        is retried and inserts duplicates. A row count check detects this and retries the whole write.
        """
        df = checkpoint(df)
        expected_count = df.count()
        for _ in range(_MAX_ATTEMPTS):
            df.write.format("jdbc").options(
                **self.options, dbtable=name, truncate=truncate
            ).mode("overwrite").save()
            (actual_count,) = self._ask(f"SELECT COUNT(*) AS row_total FROM {name}")
            if actual_count == expected_count:
                return self.read(name)
        raise RuntimeError(
            f"{name} holds {actual_count} rows instead of {expected_count}; is something else writing to it?"
        )

    def _ask(self, query: str) -> tuple:
        return (
            self.spark.read.format("jdbc")
            .options(**self.options, query=query)
            .load()
            .first()
        )

    def _quoted(self, column: str) -> str:
        quote = (
            "`"
            if self.options["url"].startswith(("jdbc:mysql:", "jdbc:mariadb:"))
            else '"'
        )
        return f"{quote}{column}{quote}"
