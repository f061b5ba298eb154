"""Materialize intermediate results in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cartlens.files import delete_owned_directory
from cartlens.sources.tables import create_empty_df

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TASK_ROWS_SETTING = "spark.cartlens.taskRows"

# Spark sizes tasks by compressed bytes, but the data expands more than 10x in a sort or a hash table.
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

_staged_paths: ContextVar[list[str]] = ContextVar("staged")


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory set by ``spark.checkpoint.dir``, which may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cartlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/cartlens/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` and truncate the lineage."""
    if _staged_paths.get(None) is not None:
        # Inside ``scratch``, a staged table can be deleted on exit, whereas a checkpoint waits for garbage collection.
        return stage(rows, "checkpoint")
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, prefix: str, partition_by: str | None = None) -> DataFrame:
    """Like ``checkpoint``, but write Parquet, which is compact, supports pruning and gives the planner its size."""
    return StagedTable(rows, prefix, partition_by).rows


class StagedTable:
    """A DataFrame materialized as Parquet in its own directory, which can be deleted once it is no longer needed."""

    def __init__(self, rows: DataFrame, prefix: str, partition_by: str | None = None):
        self._folder = make_unique_path(rows.sparkSession, prefix)
        self._partition_by = partition_by
        _staged_paths.get([]).append(self._folder)
        self._write(rows, "error")

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, "append")

    def discard(self) -> None:
        """Delete the whole table."""
        delete_owned_directory(self.rows.sparkSession, self._folder)

    def discard_partition(self, partition_value: int) -> None:
        """Delete one partition of a table partitioned by an integer column. The other partitions remain readable."""
        delete_owned_directory(
            self.rows.sparkSession,
            f"{self._folder}/{self._partition_by}={partition_value:d}",
        )

    def _write(self, rows: DataFrame, mode: str) -> None:
        rows.write.parquet(self._folder, mode, self._partition_by)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(self._folder)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[..., Any]]:
    """Delete this block's ``checkpoint`` and ``stage`` output on exit, so that long runs don't accumulate files.

    Yields a function ``run_in_outer_context(func, *args)`` for steps whose tables must outlive the block.
    """
    paths: list[str] = []
    run_in_outer_context = copy_context().run
    token = _staged_paths.set(paths)
    try:
        yield run_in_outer_context
    finally:
        _staged_paths.reset(token)
        for path in paths:
            delete_owned_directory(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, so that small stages don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a step that is far more expensive than its input size suggests."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of input rows per task for steps that hold their input in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "250000"))


def create_sized_session(log_df: DataFrame) -> SparkSession:
    """Create a session for jobs that keep state for most rows of ``log_df``, scaling task count to bound task size."""
    spark = log_df.sparkSession
    num_partitions = max(
        get_task_count(spark), math.ceil(log_df.count() / get_rows_per_task(spark))
    )
    return clone_session(
        spark,
        {**_SMALL_TASK_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config ``overrides``, so that a job never modifies the caller's session."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - new_session.conf.getAll.items():
        if key.startswith("spark.cartlens.") or new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind ``rows`` to ``spark``, so that planning and execution use that session's config."""
    return create_empty_df(spark, rows.schema).union(rows)
