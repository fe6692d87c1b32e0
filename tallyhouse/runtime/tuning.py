"""Performance tuning helpers for cases where the optimizer lacks information about the data."""

from __future__ import annotations

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode, lit

from tallyhouse.runtime.scratch import materialize

Result = TypeVar("Result")

_SMALL_INPUT_BYTES_PER_CORE = 16 << 20
_MAX_CONCURRENT_JOBS = 8
_NUM_KEY_RANGES = 16


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast_threshold(*frames: DataFrame) -> bool:
    """Return whether the combined estimated size of the scans is within the broadcast threshold."""
    sql_conf = frames[0].sparkSession._jsparkSession.sessionState().conf()
    return sum(map(estimated_bytes, frames)) <= sql_conf.autoBroadcastJoinThreshold()


def broadcast_if_small(lookup_df: DataFrame, *source_dfs: DataFrame) -> DataFrame:
    """Broadcast a many-to-one join of `source_dfs` if they fit within the broadcast threshold.

    Spark estimates a join's size as the product of its inputs, so it would never broadcast one.
    Above the threshold, the lookup is returned unchanged for a shuffle join with skew handling.
    """
    return broadcast(lookup_df) if fits_broadcast_threshold(*source_dfs) else lookup_df


def prepare_selection_for_join(
    selection_df: DataFrame, *source_dfs: DataFrame
) -> DataFrame:
    """Broadcast or materialize a small subset of `source_dfs` before joining it to a large table.

    Spark estimates a filtered DataFrame's size from its source tables. If those are large, the
    subset is materialized so that its actual size determines whether the other side is shuffled.
    """
    if fits_broadcast_threshold(*source_dfs):
        return broadcast(selection_df)
    return materialize(selection_df, "selection")


def repartition_if_small(frame: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition an input with few file splits across all cores before expensive per-row work."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(frame) < num_cores * _SMALL_INPUT_BYTES_PER_CORE:
        return frame.repartition(num_cores, *keys)
    return frame


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fan_out(
    frame: DataFrame, *keys: str, at_least: int = 1
) -> DataFrame:
    """Repartition before a fan-out, using an explicit partition count that AQE will not coalesce.

    Uses the session's shuffle partition count, or `at_least` if the caller needs more tasks.
    """
    return frame.repartition(
        max(get_shuffle_partitions(frame.sparkSession), at_least), *keys
    )


def pin_partitions(frame: DataFrame) -> DataFrame:
    """Pin a scan's file splits so that every action sees the same partitions.

    Otherwise Spark recomputes splits for each action, based on the cores available at the time.
    No data is cached, and lost partitions are re-read from the source.
    """
    spark = frame.sparkSession
    pinned_jdf = spark._jsparkSession.createDataFrame(
        frame._jdf.rdd(), frame._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def build_key_range_filter(keys_df: DataFrame, key_col: str) -> Callable[[str], Column]:
    """Return a function that builds a range predicate covering every integer key in `keys_df`.

    The predicate can be pushed down to a Parquet scan. A few narrow ranges let a lookup for a small
    batch skip most of a table that is clustered by key.
    """
    min_key, max_key = keys_df.agg(F.min(key_col), F.max(key_col)).first()
    if min_key is None:
        return lambda _: lit(False)
    bucket = F.expr(f"{key_col} div {(max_key - min_key) // _NUM_KEY_RANGES + 1}")
    ranges = (
        keys_df.groupBy(bucket).agg(F.min(key_col), F.max(key_col)).dropna().collect()
    )
    return lambda name: F.expr(
        " or ".join(f"{name} between {lo}L and {hi}L" for _, lo, hi in ranges)
    )


def with_column_evaluated_once(frame: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Predicate pushdown normally copies a column's expression into the filter. Producing the column
    with a generator (`explode`) prevents filters on it from being pushed down.
    """
    return frame.withColumn(name, expr).withColumn(name, explode(array(name)))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that small Spark jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Each step needs its own copy of the caller's job group and scratch scope.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
