"""Shared DataFrame operations for unions, ranking and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyhouse.functions.literals import nested_literal
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.tuning import fits_broadcast_threshold


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, as a balanced tree to keep plan analysis cheap."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    left = union_all(dfs[:middle], fill_missing=fill_missing)
    right = union_all(dfs[middle:], fill_missing=fill_missing)
    return left.unionByName(right, allowMissingColumns=fill_missing)


def rank_all(df: DataFrame, *order_by: Column | str, one_per: DataFrame) -> DataFrame:
    """Prepend a global rank column to `df`, which has at most one row per row of `one_per`.

    Ranking runs in a single partition only if `one_per` is small enough to broadcast.
    """
    if fits_broadcast_threshold(one_per):
        return _rank_in_single_partition(df, *order_by)
    ranked = with_position(materialize(df, "unranked"), *order_by)
    return ranked.select(col("position").cast("int").alias("rank"), *df.columns)


def top(df: DataFrame, size: int, *order_by: Column | str) -> DataFrame:
    """Return the top `size` rows with a leading rank. Per-partition top-k avoids a full sort."""
    return _rank_in_single_partition(df.orderBy(*order_by).limit(size), *order_by)


def top_per_group(
    df: DataFrame, keys: Sequence[str], size: int, *order_by: Column | str
) -> DataFrame:
    """Return the top `size` rows of each group, with their rank.

    Spark applies the limit before and after the shuffle, so no task receives all of a huge group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= size)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Return the latest record for each key by `version_cols`, treating nulls as lowest."""
    return top_per_group(df, keys, 1, *map(desc, version_cols)).drop("rank")


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add `position`, a one-based global row number, without a single-partition sort.

    Rows are range-partitioned, sorted and materialized, which fixes the sampled range boundaries.
    Each partition's positions are then offset by the row count of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
    indexed_df = materialize(sorted_df.withColumns(id_cols), "ranges")
    partition_stats = indexed_df.groupBy("range").agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    offsets, cumulative_count = [], 0
    # Collects only one row per non-empty shuffle partition.
    for partition_id, row_count, max_row_id in sorted(partition_stats.collect()):
        cumulative_count += row_count
        offsets += [cumulative_count - max_row_id] * (partition_id + 1 - len(offsets))
    position = col("serial") + get(nested_literal(offsets, "array<bigint>"), "range")
    return indexed_df.select(*df.columns, position.alias("position"))


def _rank_in_single_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    return df.select(row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
