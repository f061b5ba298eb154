"""Readers for the input tables.

A *source* is either a folder that holds ``<table>.parquet`` for each table, or ``catalog:<database>``
for tables registered in the session's catalog, such as a Hive metastore.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from cartlens.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"


class SchemaMismatch(ValueError):
    """Raised when an input's columns or types do not match its declared schema."""


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``source`` with its declared schema."""
    schema = SCHEMAS[name]
    if source.startswith(CATALOG_PREFIX):
        return conform_to_schema(_read_raw_table(spark, source, name), schema)
    return spark.read.schema(schema).parquet(f"{source}/{name}.parquet")


def check_table(spark: SparkSession, source: str, name: str) -> None:
    """Raise ``SchemaMismatch`` unless the table is stored with exactly its declared columns and types."""
    actual = {
        field.simpleString() for field in _read_raw_table(spark, source, name).schema
    }
    expected = {field.simpleString() for field in SCHEMAS[name]}
    if actual != expected:
        raise SchemaMismatch(
            f"{name}: missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .selectExpr(
            *(
                f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`"
                for c in schema
            )
        )
        .limit(0)
    )


def create_parameter_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame of job parameters with the given DDL schema, without using a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    structs = [struct(*map(lit, row)).cast(schema) for row in rows]
    return (
        spark.range(1, numPartitions=1).select(inline(array(*structs)))
        if structs
        else create_empty_df(spark, schema)
    )


def _read_raw_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    if source.startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(f"{source}/{name}.parquet")
