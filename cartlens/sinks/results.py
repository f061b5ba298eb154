"""Report sinks: Parquet folders, catalog tables or a relational database.

An *output* specifies the destination: ``jdbc:...``, ``catalog:<database>`` or a folder. By default, a job
writes to a new folder under the cluster's shared folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cartlens.files import glob_paths, move, delete_owned_directory
from cartlens.sinks.database import DatabaseTables
from cartlens.sources.tables import CATALOG_PREFIX, conform_to_schema
from cartlens.workspace import checkpoint, make_unique_path


class ResultTables(Protocol):
    """Named tables that are overwritten in full. Both write methods return the stored table.

    The existing table is unchanged until all new rows have been materialized.
    """

    def recreate(self, name: str, df: DataFrame) -> DataFrame:
        """Drop the table and recreate it with the schema and rows of ``df``."""

    def refill(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's rows, preserving its definition; create it if it is missing."""

    def read(self, name: str) -> DataFrame:
        """Read the stored table."""


@dataclass(frozen=True)
class FolderTables:
    """One Parquet folder per table. Replaced versions are retained as hidden ``.<name>.replaced-*`` sibling folders."""

    spark: SparkSession
    folder: str

    def recreate(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        run_id = uuid.uuid4().hex
        staging_path = f"{self.folder}/.{name}.draft-{run_id}"
        try:
            df.write.parquet(staging_path)
        except Exception:
            delete_owned_directory(self.spark, staging_path)
            raise
        if glob_paths(self.spark, path):
            move(self.spark, path, f"{self.folder}/.{name}.replaced-{run_id}")
        move(self.spark, staging_path, path)
        self.spark.catalog.refreshByPath(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def refill(self, name: str, df: DataFrame) -> DataFrame:
        if glob_paths(self.spark, f"{self.folder}/{name}/*.parquet"):
            df = conform_to_schema(df, self.read(name).schema)
        return self.recreate(name, df)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


@dataclass(frozen=True)
class CatalogTables:
    """Managed tables of one catalog database, which is created at ``location`` if it is missing."""

    spark: SparkSession
    database: str
    location: str | None = None

    def create_database(self) -> None:
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)"
        if self.location:
            statement += " LOCATION :location"
        self.spark.sql(
            statement, {"database": self.database, "location": self.location}
        )

    def recreate(self, name: str, df: DataFrame) -> DataFrame:
        self.create_database()
        df = checkpoint(df) if self._exists(name) else df
        df.write.format("parquet").mode("overwrite").saveAsTable(
            f"{self.database}.{name}"
        )
        return self.read(name)

    def refill(self, name: str, df: DataFrame) -> DataFrame:
        if not self._exists(name):
            return self.recreate(name, df)
        checkpoint(conform_to_schema(df, self.read(name).schema)).write.insertInto(
            f"{self.database}.{name}", overwrite=True
        )
        return self.read(name)

    def define_view(self, name: str, query: str) -> None:
        """Create a view, or alter an existing one in place so that it stays available to readers."""
        self.spark.sql(
            f"{'ALTER' if self._exists(name) else 'CREATE'} VIEW {self.database}.{name} AS {query}"
        )

    def _exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")


def open_results(spark: SparkSession, output: str | None) -> ResultTables:
    """Return the ``ResultTables`` implementation for ``output``."""
    if output is None:
        return FolderTables(spark, make_unique_path(spark, "results"))
    if output.startswith("jdbc:"):
        return DatabaseTables.from_settings(spark, url=output)
    if output.startswith(CATALOG_PREFIX):
        return CatalogTables(spark, output.removeprefix(CATALOG_PREFIX))
    return FolderTables(spark, output)
