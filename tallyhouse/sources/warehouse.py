"""Parquet tables with atomic multi-table commits.

A commit writes its rows to new folders and then publishes a versioned manifest that lists the
folders of every table. Readers use the latest manifest, so partial writes are never visible and a
failed job can simply be rerun. Nothing is overwritten or deleted; `retired_folders` lists the
unreferenced folders for a retention job to clean up.

An upsert writes only its own rows, as a delta that is merged on read. Once deltas accumulate,
size-tiered compaction merges them, so a row is rewritten a logarithmic number of times.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit
from pyspark.sql.types import StructType

from tallyhouse.errors import WarehouseError
from tallyhouse.runtime.files import Files, escape_glob
from tallyhouse.runtime.scratch import new_scratch_path
from tallyhouse.runtime.tuning import estimated_bytes, run_concurrently

_PARTITION_COLUMN = "table_part"
# The partition used for unpartitioned writes.
DEFAULT_PARTITION = "all"

MAX_DELTAS = 16
# Metadata columns that a delta stores in addition to the table's columns.
_COMMIT = "delta_commit"
_REMOVED = "delta_removed"


@dataclass(frozen=True, eq=False)
class TableWrite:
    """An append or overwrite for one table.

    `part` is a SQL partition expression yielding a low-cardinality number, date or simple string.
    Partitions are read and overwritten independently. `replaces` lists the partitions to overwrite;
    None means all. `absorbs` lists folders to retire because their data is included in `rows`.
    """

    table: str
    rows: DataFrame
    part: str | None = None
    replaces: Collection[str] | None = None
    absorbs: Collection[str] = ()

    @classmethod
    def append(
        cls, table: str, df: DataFrame, partition_expr: str | None = None
    ) -> TableWrite:
        """Create a write that appends rows to the table."""
        return cls(table, df, partition_expr, replaces=())


@dataclass(frozen=True, eq=False)
class Upsert:
    """An upsert with at most one row per `key`. The table is created if it does not exist.

    Each row replaces the existing row with the same key. `removed` optionally names a delete flag
    column, which is not stored in the table; rows where it is true delete the matching row instead.
    """

    table: str
    rows: DataFrame
    key: Sequence[str]
    removed: str | None = None


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry: its Spark schema and the locations of its partitions and deltas.

    `layout` is the partition expression, and `since` is the version of the last full overwrite.
    """

    columns: dict
    folders_by_part: dict[str, list[str]]
    layout: str | None = None
    since: int = 0
    key: list[str] | None = None
    deltas: list[str] | None = None


@dataclass(frozen=True)
class Warehouse:
    """A snapshot of the tables under `root` at one commit. Supports one writer at a time."""

    spark: SparkSession
    root: str
    version: int
    tables: Mapping[str, StoredTable]
    last_batch: int | None

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the latest snapshot or, without `root`, an empty application-scoped warehouse."""
        root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        fs = Files(spark)
        version = _find_latest_version(fs, root)
        if version == 0:
            return cls(spark, root, 0, {}, None)
        manifest = json.loads(fs.read_text(_manifest_path(root, version)))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return cls(spark, root, version, tables, manifest["last_batch"])

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def folders(
        self, table: str, partitions: Collection[str] | None = None, since: int = 0
    ) -> list[str]:
        """List a table's Parquet folders, optionally filtered by partition or minimum version."""
        if self._entry(table).deltas:
            raise WarehouseError(
                f"{table} has deltas, so compact it before reading its folders"
            )
        min_path = f"{self.root}/data/{since:08d}"
        return [
            path
            for path in self._part_folders(self.tables[table], partitions)
            if path >= min_path
        ]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        if partitions is not None and self._entry(table).deltas:
            raise WarehouseError(
                f"{table} has deltas, so compact it before reading its parts"
            )
        return self._scan(self._entry(table), partitions)

    def compact(self, table: str) -> Warehouse:
        """Compact a table and its deltas into plain Parquet folders that any tool can read."""
        return self._publish(
            {table: self._folded(self._entry(table), self._new_folder(table))}
        )

    def read_together(self, tables: Iterable[str], schema_ddl: str) -> DataFrame:
        """Read several tables as one DataFrame, using the shared columns in `schema_ddl`."""
        folders = (
            escape_glob(folder) for table in tables for folder in self.folders(table)
        )
        return self.spark.read.schema(schema_ddl).parquet(*folders)

    def commit(
        self, *writes: TableWrite | Upsert, batch: int | None = None
    ) -> Warehouse:
        """Commit all writes atomically, recording their micro-batch ID if given."""
        tasks = [
            partial(self._upsert if isinstance(w, Upsert) else self._store, w)
            for w in writes
        ]
        entries = run_concurrently(self.spark, *tasks)
        return self._publish(
            {write.table: table for write, table in zip(writes, entries)}, batch
        )

    def retired_folders(self) -> list[str]:
        """List unreferenced data folders up to this version, including those of failed commits."""
        if self.version == 0:
            return []
        referenced_folders = {
            folder.partition("/")[0]
            for table in self.tables.values()
            for folders in (*table.folders_by_part.values(), table.deltas or [])
            for folder in folders
        }
        return [
            f"{self.root}/data/{name}"
            for name in Files(self.spark).folder_names(f"{self.root}/data")
            if name not in referenced_folders
            and int(name.partition("-")[0]) <= self.version
        ]

    def _entry(self, table: str) -> StoredTable:
        if table not in self:
            raise WarehouseError(f"{self.root} has no table {table}")
        return self.tables[table]

    def _publish(
        self, updated_tables: Mapping[str, StoredTable], batch: int | None = None
    ) -> Warehouse:
        tables = {**self.tables, **updated_tables}
        last_batch = self.last_batch if batch is None else batch
        manifest = {
            "tables": {name: asdict(table) for name, table in tables.items()},
            "last_batch": last_batch,
        }
        try:
            path = _manifest_path(self.root, self.version + 1)
            Files(self.spark).write_text(path, json.dumps(manifest), replace=False)
        except FileExistsError as error:
            raise WarehouseError(
                f"another job changed {self.root}; run this one again"
            ) from error
        return Warehouse(self.spark, self.root, self.version + 1, tables, last_batch)

    def _store(self, write: TableWrite) -> StoredTable:
        """Write the rows to a new folder and return the table's updated manifest entry."""
        table = StoredTable(
            write.rows.schema.jsonValue(), {}, write.part, self.version + 1
        )
        if write.replaces is not None and write.table in self:
            table = self.tables[write.table]
            if table.layout != write.part or table.deltas:
                raise WarehouseError(
                    f"{write.table} is laid out differently; replace all of it"
                )
        partitions = {
            partition: [
                name
                for name in folders
                if f"{self.root}/data/{name}" not in write.absorbs
            ]
            for partition, folders in table.folders_by_part.items()
            if partition not in write.replaces
        }
        for partition, new_folders in self._write(
            write.rows, self._new_folder(write.table), write.part
        ).items():
            partitions[partition] = [*partitions.get(partition, []), *new_folders]
        return replace(table, folders_by_part=partitions)

    def _upsert(self, upsert: Upsert) -> StoredTable:
        is_deleted = col(upsert.removed) if upsert.removed else lit(False)
        # Sort by key so that lookups can skip most of each file.
        sorted_df = upsert.rows.sortWithinPartitions(*upsert.key)
        if upsert.table not in self:
            return self._store(
                TableWrite(upsert.table, sorted_df.where(~is_deleted).drop(is_deleted))
            )
        table, folder = self.tables[upsert.table], self._new_folder(upsert.table)
        data_columns = [
            sorted_df[f.name].cast(f.dataType)
            for f in StructType.fromJson(table.columns)
        ]
        metadata_columns = [
            lit(self.version + 1).alias(_COMMIT),
            is_deleted.alias(_REMOVED),
        ]
        self._write(sorted_df.select(*data_columns, *metadata_columns), folder)
        table = replace(
            table, key=list(upsert.key), deltas=[*(table.deltas or []), folder]
        )
        return (
            table
            if len(table.deltas) <= MAX_DELTAS
            else self._tidied(table, f"{folder}-merged")
        )

    def _tidied(self, table: StoredTable, folder: str) -> StoredTable:
        """Compact the latest deltas, adding older segments up to twice the accumulated size."""
        segments = [self._scan(replace(table, deltas=None))]
        segments += [self._scan_deltas(table, [delta]) for delta in table.deltas]
        sizes = list(map(estimated_bytes, segments))
        start = len(segments) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if start == 0:
            return self._folded(table, folder)
        deltas_to_keep = table.deltas[: start - 1]
        deltas_to_merge = table.deltas[start - 1 :]
        self._write(
            _get_latest_records(self._scan_deltas(table, deltas_to_merge), table.key),
            folder,
        )
        return replace(table, deltas=[*deltas_to_keep, folder])

    def _folded(self, table: StoredTable, folder: str) -> StoredTable:
        if not table.deltas:
            return table
        merged_df = self._scan(table).sortWithinPartitions(*table.key)
        return replace(
            table,
            folders_by_part=self._write(merged_df, folder, table.layout),
            deltas=None,
        )

    def _scan(
        self, table: StoredTable, partitions: Collection[str] | None = None
    ) -> DataFrame:
        folders = map(escape_glob, self._part_folders(table, partitions))
        base_df = self.spark.read.schema(StructType.fromJson(table.columns)).parquet(
            *folders
        )
        if not table.deltas:
            return base_df
        deltas_df = self._scan_deltas(table, table.deltas)
        unchanged_df = base_df.join(
            deltas_df,
            [base_df[k].eqNullSafe(deltas_df[k]) for k in table.key],
            "left_anti",
        )
        upserted_df = _get_latest_records(deltas_df, table.key).where(~col(_REMOVED))
        return unchanged_df.union(upserted_df.drop(_COMMIT, _REMOVED))

    def _scan_deltas(self, table: StoredTable, deltas: Iterable[str]) -> DataFrame:
        schema = (
            StructType.fromJson(table.columns)
            .add(_COMMIT, "integer")
            .add(_REMOVED, "boolean")
        )
        folders = (escape_glob(f"{self.root}/data/{delta}") for delta in deltas)
        return self.spark.read.schema(schema).parquet(*folders)

    def _part_folders(
        self, table: StoredTable, partitions: Collection[str] | None
    ) -> list[str]:
        return [
            f"{self.root}/data/{folder}"
            for partition, folders in table.folders_by_part.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def _new_folder(self, table: str) -> str:
        safe_name = re.sub("[^A-Za-z0-9_]", "_", table)
        return f"{self.version + 1:08d}-{uuid.uuid4().hex[:12]}-{safe_name}"

    def _write(
        self, df: DataFrame, folder: str, partition_expr: str | None = None
    ) -> dict[str, list[str]]:
        path = f"{self.root}/data/{folder}"
        if partition_expr is None:
            df.write.parquet(path)
            return {DEFAULT_PARTITION: [folder]}
        # Rebalance to avoid small files while still splitting skewed partitions.
        rebalanced_df = df.withColumn(
            _PARTITION_COLUMN, _partition_value(partition_expr)
        ).hint("rebalance", _PARTITION_COLUMN)
        rebalanced_df.write.parquet(path, partitionBy=_PARTITION_COLUMN)
        names = Files(self.spark).folder_names(path)
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): [f"{folder}/{name}"]
            for name in names
        }


def get_partition_values(df: DataFrame, partition_expr: str) -> set[str]:
    """Return the distinct partition values in `df`."""
    return {
        row[0]
        for row in df.select(_partition_value(partition_expr)).distinct().collect()
    }


def _get_latest_records(deltas_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(desc(_COMMIT))
    )
    return (
        deltas_df.withColumn("delta_age", row_number)
        .where("delta_age = 1")
        .drop("delta_age")
    )


def _partition_value(partition_expr: str) -> Column:
    return coalesce(expr(partition_expr).cast("string"), lit("none"))


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/commits/{version:08d}.json"


def _find_latest_version(fs: Files, root: str) -> int:
    """Find the latest version by exponential search. Versions are gapless, so no listing is needed."""
    version, step = 0, 1
    while step:
        if fs.exists(_manifest_path(root, version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version
