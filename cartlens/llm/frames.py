"""DataFrame utilities shared by the operators: column passthrough, size-bounded batching and staging."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, col, struct, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlens.llm.arrays import changes, lengths_to_offsets
from cartlens.workspace import StagedTable, bind_to_session, clone_session

BATCH_BYTES = 1 << 20

_STAGING_CONFIG = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Once a result is materialised, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def store(rows: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Materialise ``rows`` as a staged table in shared storage and clean up its shuffle files on the executors."""
    return bind_to_session(
        rows.sparkSession,
        StagedTable(with_staging_session(rows), purpose, partition_by).rows,
    )


def with_staging_session(rows: DataFrame) -> DataFrame:
    """Bind ``rows`` to a cloned session with zstd compression and shuffle file cleanup enabled."""
    return bind_to_session(clone_session(rows.sparkSession, _STAGING_CONFIG), rows)


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(rows: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct and append the other columns. A column replaces any field with the same name."""
    added_cols = {name.lower(): col(name) for name in rows.columns if name != "row"}
    row_cols = [
        added_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(*row_cols, *added_cols.values())


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a lambda references it for each array element."""
    return transform(array(value), lambda x: func(x))[0]


def group_for_cogroup(rows: DataFrame, key: str) -> GroupedData:
    """Group ``rows`` by ``key`` with fresh column ids, so it can be cogrouped with a DataFrame derived from it."""
    return rows.toDF(*rows.columns).groupBy(key)


def result_schema(packed_df: DataFrame, columns_ddl: str) -> StructType:
    """Build an output schema from the ``row`` struct followed by the columns in ``columns_ddl``."""
    return StructType([packed_df.schema["row"], *StructType.fromDDL(columns_ddl)])


def to_arrow_table(schema: StructType, columns: Mapping[str, Any]) -> pa.Table:
    """Convert arrays or lists to an Arrow table whose types exactly match the Spark ``schema``."""
    return pa.table(dict(columns), schema=to_arrow_schema(schema))


def bounded_slices(values: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a string or binary column into slices of at most ``max_bytes`` bytes plus one value."""
    start_offsets = lengths_to_offsets(
        pc.binary_length(values).fill_null(0).to_numpy()
    )[:-1]
    boundaries = [
        *np.flatnonzero(changes(start_offsets // max_bytes)).tolist(),
        len(values),
    ]
    return map(slice, boundaries, boundaries[1:])


def annotate(
    packed_df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    columns_ddl: str,
) -> DataFrame:
    """Add the columns in ``columns_ddl`` to packed documents by applying ``func`` to about 1 MB of text at a time."""
    schema = result_schema(packed_df, columns_ddl)

    def annotate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch["row"].field("text")):
                yield from to_arrow_table(
                    schema, {"row": batch["row"][chunk], **func(batch[chunk])}
                ).to_batches()

    return packed_df.mapInArrow(annotate_batches, schema)
