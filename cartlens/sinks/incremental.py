"""Incremental Parquet tables with exactly-once writes whose cost scales with the size of the delivery.

Each delivery (a micro-batch or a file drop) writes only its changes to a new folder and commits them with a small
manifest listing the table's active folders and the applied deliveries. Commits are therefore atomic: readers see only
complete deliveries, interrupted writes are ignored, and replayed deliveries are skipped. Rows are sorted by a
``SortLayout`` so that a batch reads only the Parquet pages containing its keys.

Writes periodically compact the most recent small folders into their output, up to ``_LARGEST_FOLD`` bytes. A table
supports one writer at a time. The writer deletes its own superseded folders after a retention period of
``KEEP_SETTING`` deliveries, giving readers time to finish; ``superseded`` lists the folders left by earlier runs.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from cartlens.files import (
    directory_size_bytes,
    glob_paths,
    read_text,
    delete_owned_directory,
    write_text,
)
from cartlens.sinks.pruning import SHORT_PAGES, prune_to_matching_rows
from cartlens.sources.tables import conform_to_schema, create_empty_df

KEEP_SETTING = "spark.cartlens.keepDeliveries"

_FOLD_EVERY = 8
_SMALL_FOLDER = 1 << 16
_LARGEST_FOLD = 1 << 28
_KEY_BITS = 40
_MANIFEST = "_manifest.json"
_DELIVERY_NAME = re.compile(r"(?=.)(?P<series>[\w.-]*?)(?P<number>0|[1-9][0-9]*)?")

CommitMetadata = Mapping[str, int | None]


class SortLayout(NamedTuple):
    """A table's sort order, defined by two SQL expression lists.

    Rows are clustered by ``period``, such as a day, and then by ``key``. A batch with few keys reads one page per key,
    while a large batch reads the affected periods.
    """

    key: str = "0"
    period: str = "0"

    def slot(self) -> str:
        return f"shiftleft(xxhash64({self.period}), {_KEY_BITS}) | xxhash64({self.key}) & {2**_KEY_BITS - 1} AS _slot"


class _Folder(NamedTuple):
    name: str
    size: int
    latest: int = 0


@dataclass(frozen=True)
class _Manifest:
    """A table snapshot after ``number`` deliveries. Numeric suffixes of applied delivery names are stored as ranges."""

    number: int = 0
    folders: Sequence[_Folder] = ()
    applied: Mapping[str, Sequence[Sequence[int]]] = field(default_factory=dict)
    notes: CommitMetadata = field(default_factory=dict)

    def has(self, delivery: str) -> bool:
        series, sequence_number = _parse_delivery_name(delivery)
        return any(
            low <= sequence_number <= high for low, high in self.applied.get(series, ())
        )

    def after(
        self, delivery: str, folders: Sequence[_Folder], notes: CommitMetadata
    ) -> _Manifest:
        series, sequence_number = _parse_delivery_name(delivery)
        ranges = {high: low for low, high in self.applied.get(series, ())}
        ranges[sequence_number] = ranges.pop(sequence_number - 1, sequence_number)
        applied = {
            **self.applied,
            series: [(low, high) for high, low in ranges.items()],
        }
        return _Manifest(self.number + 1, folders, applied, {**self.notes, **notes})


def _parse_delivery_name(delivery: str) -> tuple[str, int]:
    if not (match := _DELIVERY_NAME.fullmatch(delivery)):
        raise ValueError(
            f"a delivery name holds only letters, digits, '_', '.' and '-', unlike {delivery!r}"
        )
    return match["series"], int(match["number"] or -1)


class _DeliveryFolders:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        layout: SortLayout = SortLayout(),
    ) -> None:
        self.spark = spark
        self.path = path
        self._layout = layout
        self._schema = StructType.fromDDL(columns)
        self._stored_schema = StructType(list(self._schema)).add("_slot", "long")
        self._manifest = _Manifest()
        # Maps each folder written by this instance to the number of the last manifest that referenced it.
        self._written: dict[str, int] = {}
        if manifest_path := max(
            glob_paths(spark, f"{path}/*/{_MANIFEST}"), default=None
        ):
            payload = json.loads(read_text(spark, manifest_path))
            self._manifest = _Manifest(
                **{
                    **payload,
                    "folders": [_Folder(*folder) for folder in payload["folders"]],
                }
            )

    @property
    def notes(self) -> CommitMetadata:
        """Numeric metadata, such as a job's clock, committed atomically with a delivery."""
        return self._manifest.notes

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return self._manifest.number == 0

    def has(self, delivery: str) -> bool:
        """Return whether the delivery has ever been applied."""
        return self._manifest.has(delivery)

    def superseded(self) -> list[str]:
        """List the folders that the table no longer references and that are eligible for cleanup."""
        active_names = {folder.name for folder in self._manifest.folders}
        paths = {
            path.rpartition("/")[2]: path
            for path in glob_paths(self.spark, f"{self.path}/[0-9]*-*")
        }
        return [
            paths[name]
            for name in sorted(paths.keys() - active_names)
            if name < max(active_names, default="")
        ]

    def _scan(
        self, folders: Sequence[_Folder], spark: SparkSession | None = None
    ) -> DataFrame:
        spark = spark or self.spark
        if not folders:
            return create_empty_df(spark, self._stored_schema)
        return spark.read.schema(self._stored_schema).parquet(
            *(f"{self.path}/{name}" for name, *_ in folders)
        )

    def _stored(self, touched: DataFrame | None) -> DataFrame:
        """Read the stored changes. If ``touched`` is given, prune to its slots and plan with its session's settings."""
        if touched is None:
            return self._scan(self._manifest.folders)
        df = self._scan(self._manifest.folders, touched.sparkSession)
        batch_df = conform_to_schema(
            touched, StructType([c for c in self._schema if c.name in touched.columns])
        )
        return (
            df
            if self.is_new()
            else prune_to_matching_rows(
                df, batch_df.selectExpr(self._layout.slot()), "_slot", _KEY_BITS
            )
        )

    def _fold(self, rows: DataFrame, is_whole_table: bool) -> DataFrame:
        return rows.hint("rebalance")

    def _write(
        self,
        delivery: str,
        changes_df: DataFrame,
        kept: Sequence[_Folder],
        notes: CommitMetadata,
        latest: int = 0,
    ) -> None:
        """Commit ``changes_df`` on top of the ``kept`` folders."""
        if self.has(delivery):
            return
        df = conform_to_schema(changes_df, self._schema).selectExpr(
            "*", self._layout.slot()
        )
        is_large = not kept or kept[-1].size > _SMALL_FOLDER
        if to_compact := _select_folders_to_compact(kept):
            kept = kept[: -len(to_compact)]
            df = self._fold(
                self._scan(to_compact).unionByName(df), is_whole_table=not kept
            )
        name = f"{self._manifest.number + 1:012d}-{uuid.uuid4().hex[:12]}"
        if self._layout == SortLayout():
            df.write.parquet(f"{self.path}/{name}")
        else:
            # A global sort puts each key in one file. Skip it when the previous delivery suggests a small write.
            df = (
                df.orderBy("_slot")
                if is_large or to_compact
                else df.sortWithinPartitions("_slot")
            )
            df.write.options(**SHORT_PAGES).parquet(f"{self.path}/{name}")
        size_bytes = directory_size_bytes(self.spark, f"{self.path}/{name}")
        new_folder = _Folder(
            name, size_bytes, max([latest, *(folder.latest for folder in to_compact)])
        )
        manifest = self._manifest.after(delivery, [*kept, new_folder], notes)
        write_text(
            self.spark, f"{self.path}/{name}/{_MANIFEST}", json.dumps(asdict(manifest))
        )
        self._manifest, self._written[name] = manifest, manifest.number
        self._remove_superseded()

    def _remove_superseded(self) -> None:
        active_names = {folder.name for folder in self._manifest.folders}
        retention_deliveries = int(self.spark.conf.get(KEEP_SETTING, "30"))
        for name, last_referenced in list(self._written.items()):
            if name in active_names:
                self._written[name] = self._manifest.number
            elif self._manifest.number - last_referenced > max(retention_deliveries, 1):
                delete_owned_directory(self.spark, f"{self.path}/{name}")
                del self._written[name]


def _select_folders_to_compact(folders: Sequence[_Folder]) -> Sequence[_Folder]:
    """Select the most recent folders if there are enough and the oldest is small or no larger than the rest combined.

    This limits write amplification: except in small folders, a row is rewritten only when its folder roughly doubles.
    """
    for start in range(len(folders) - _FOLD_EVERY + 2):
        oldest_size = folders[start].size
        newer_size = sum(folder.size for folder in folders[start + 1 :])
        if (
            oldest_size <= max(newer_size, _SMALL_FOLDER)
            and oldest_size + newer_size <= _LARGEST_FOLD
        ):
            return folders[start:]
    return ()


class RowTable(_DeliveryFolders):
    """A table with the given DDL columns and no primary key."""

    def read(self, touched: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those that share a layout slot with a row of ``touched``."""
        return self._stored(touched).drop("_slot")

    def append(self, delivery: str, rows: DataFrame) -> None:
        """Append a delivery's rows."""
        self._write(delivery, rows, self._manifest.folders, {})

    def replace(self, delivery: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        self._write(delivery, rows, (), {})


class ExpiringTable(_DeliveryFolders):
    """A table with the given DDL columns whose rows expire in order of the integer column ``time``."""

    def __init__(self, spark: SparkSession, path: str, columns: str, time: str) -> None:
        super().__init__(spark, path, columns, SortLayout(period=time))
        self._time = time
        self._forgotten = 0

    def between(self, after: int, until: int) -> DataFrame:
        """Read the rows whose time is in the range ``(after, until]``."""
        folders = [
            folder
            for folder in self._manifest.folders
            if after < min(folder.latest, until)
        ]
        return (
            self._scan(folders)
            .where(col(self._time).between(after + 1, until))
            .drop("_slot")
        )

    def append(
        self, delivery: str, rows: DataFrame, latest: int, forget_until: int
    ) -> None:
        """Append ``rows``, whose times must not exceed ``latest``, and expire rows at or before ``forget_until``."""
        self._forgotten = forget_until
        self._write(
            delivery,
            rows,
            [f for f in self._manifest.folders if f.latest > forget_until],
            {},
            latest,
        )

    def _fold(self, rows: DataFrame, is_whole_table: bool) -> DataFrame:
        return rows.where(col(self._time) > self._forgotten).hint("rebalance")


class KeyedTable(_DeliveryFolders):
    """A table with the given DDL columns and one row per combination of ``keys``; null is a valid key value.

    Its ``layout`` may use only key columns, and by default uses them all.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        layout: SortLayout | None = None,
    ) -> None:
        stored_columns = f"{columns}, _delivery_no bigint, _present boolean"
        super().__init__(
            spark, path, stored_columns, layout or SortLayout(", ".join(keys))
        )
        self.keys = list(keys)
        self.columns = self._schema.names[:-2]
        self._values = [column for column in self.columns if column not in keys]
        self._latest_change = f"max(struct({', '.join(['_delivery_no', '_present', *self._values])})) AS _latest"

    def read(self, touched: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those that share a layout slot with a row of ``touched``.

        This pruning, like any filter on key columns, is applied before the stored changes are shuffled.
        """
        df = self._stored(touched)
        return (
            (self._latest(df) if len(self._manifest.folders) > 1 else df)
            .where("_present")
            .select(*self.columns)
        )

    def as_sql(self) -> str:
        """Build a query for the current rows that any Spark session can run. Requires at least one commit."""
        folder_names = ",".join(folder.name for folder in self._manifest.folders)
        keys = ", ".join(self.keys)
        columns = ", ".join(
            name if name in self.keys else f"_latest.{name}" for name in self.columns
        )
        source_sql = (
            f"parquet.`{glob_paths(self.spark, self.path)[0]}/{{{folder_names}}}`"
        )
        latest_sql = (
            f"SELECT {keys}, {self._latest_change} FROM {source_sql} GROUP BY {keys}"
        )
        return f"SELECT {columns} FROM ({latest_sql}) WHERE _latest._present"

    def last_set(self) -> DataFrame:
        """Read the rows upserted by the latest delivery, scanning only its folder."""
        last_folder_df = self._scan(self._manifest.folders[-1:])
        return last_folder_df.where(
            f"_present AND _delivery_no = {self._manifest.number}"
        ).select(*self.columns)

    def upsert(
        self,
        delivery: str,
        rows: DataFrame,
        remove: DataFrame | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Atomically delete the keys in ``remove``, upsert ``rows`` (keys must be unique) and save ``notes``."""
        changes_df = rows.withColumn("_present", self._is_present())
        if remove is not None and not self.is_new():
            tombstones_df = remove.select(*self.keys, lit(False).alias("_present"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        versioned_df = changes_df.withColumn(
            "_delivery_no", lit(self._manifest.number + 1)
        )
        self._write(delivery, versioned_df, self._manifest.folders, notes or {})

    def add(self, delivery: str, increments_df: DataFrame) -> None:
        """Add the values in ``increments_df`` to the stored totals for each key."""
        if not self.has(delivery):
            union_df = self.read(touched=increments_df).unionByName(
                increments_df.select(*self.columns)
            )
            self.upsert(
                delivery,
                union_df.groupBy(*self.keys).agg(
                    *(F.sum(name).alias(name) for name in self._values)
                ),
            )

    def _is_present(self) -> Column:
        return lit(True)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        latest_df = changes_df.groupBy("_slot", *self.keys).agg(
            expr(self._latest_change)
        )
        return latest_df.select("_slot", *self.keys, "_latest.*")

    def _fold(self, rows: DataFrame, is_whole_table: bool) -> DataFrame:
        latest_df = conform_to_schema(self._latest(rows), self._stored_schema)
        return latest_df.where("_present") if is_whole_table else latest_df
