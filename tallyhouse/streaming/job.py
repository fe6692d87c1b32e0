"""Write a stream to a warehouse with exactly-once semantics.

These jobs must not drop late data, so they use no watermarks and keep their state in RocksDB rather
than in memory. Each micro-batch writes only the rows it changes and commits them together with its
batch ID, which makes replays idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import WarehouseError
from tallyhouse.runtime.files import escape_glob
from tallyhouse.runtime.scratch import new_scratch_path, scratch_scope
from tallyhouse.runtime.session import default_settings
from tallyhouse.sources.local import create_local_df
from tallyhouse.sources.warehouse import Upsert, Warehouse, TableWrite

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each state store preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Tracking the state row count for progress reports costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamTable:
    """A streaming job's output table: its name, DDL schema and optional upsert key."""

    name: str
    columns: str
    key: tuple[str, ...] = ()
    batches_per_folder: int = 32

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if self.name not in warehouse:
            return create_local_df(warehouse.spark, [], self.columns)
        return warehouse.read(self.name)

    def upsert(self, df: DataFrame) -> Upsert:
        return Upsert(self.name, df, self.key)

    def append(self, warehouse: Warehouse, df: DataFrame) -> TableWrite:
        """Build an append, compacting recent small folders every `batches_per_folder` commits."""
        if (
            self.name not in warehouse
            or (warehouse.version + 1) % self.batches_per_folder
        ):
            return TableWrite.append(self.name, df)
        recent_folders = warehouse.folders(
            self.name, since=warehouse.version + 2 - self.batches_per_folder
        )
        recent_df = warehouse.spark.read.schema(df.schema).parquet(
            *map(escape_glob, recent_folders)
        )
        return TableWrite(
            self.name,
            recent_df.union(df).hint("rebalance"),
            replaces=(),
            absorbs=recent_folders,
        )


@dataclass(frozen=True, eq=False)
class StreamJob:
    """A stream and a function that builds each micro-batch's writes from the current warehouse."""

    rows: DataFrame
    writes: Callable[[DataFrame, Warehouse], Iterable[TableWrite | Upsert]]
    output_mode: str = "append"

    def start(self, target: str, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as `1 minute`, or `availableNow` by default.

        The checkpoint is stored under `target`, so each target serves one job and restarts resume.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with default_settings(
            self.rows.sparkSession, _get_state_store_config(self.rows.sparkSession)
        ):
            return (
                self.rows.writeStream.outputMode(self.output_mode)
                .foreachBatch(
                    lambda batch_df, batch_id: self.apply(batch_df, batch_id, target)
                )
                .option("checkpointLocation", f"{target.rstrip('/')}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, target: str | None = None) -> Warehouse:
        """Process all input that has arrived since the last run and return the warehouse."""
        spark = self.rows.sparkSession
        target = target or new_scratch_path(spark, "stream")
        self.start(target).awaitTermination()
        return Warehouse.open(spark, target)

    def apply(self, batch_df: DataFrame, batch_id: int, target: str) -> None:
        """Commit a micro-batch, unless it is a replay of the last committed batch."""
        warehouse = Warehouse.open(batch_df.sparkSession, target)
        expected_id = 0 if warehouse.last_batch is None else warehouse.last_batch + 1
        if batch_id == expected_id:
            with scratch_scope(batch_df.sparkSession):
                warehouse.commit(*self.writes(batch_df, warehouse), batch=batch_id)
        elif batch_id == warehouse.last_batch:
            # Spark commits its state stores only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise WarehouseError(
                f"{target} expects batch {expected_id}, but its checkpoint {batch_id}"
            )


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the state store config, with one shuffle partition per core in local mode.

    Partitions are limited because each one opens its own state stores.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return _ROCKSDB_STATE_CONFIG
    return {
        **_ROCKSDB_STATE_CONFIG,
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism),
    }
