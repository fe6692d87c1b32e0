"""Globally sort wide rows while shuffling the full rows only once.

Range boundaries and totals are computed from a narrow projection of the keys. The full rows are
then shuffled directly to their range partition, whose cumulative offset is already known. Results
depend only on the sort order, never on the sampled boundaries.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    unhex,
    when,
)

from tallyhouse.functions.literals import nested_literal
from tallyhouse.llm.columns import hex64
from tallyhouse.runtime.tuning import estimated_bytes, get_shuffle_partitions

_RANGE_BYTES = 256 << 20


class KeyRange(NamedTuple):
    """A key range, described by its minimum key and the sum of a measure over its rows."""

    first: bytes
    total: int


def sortable(number: Column) -> Column:
    """Encode a 64-bit integer as nine order-preserving bytes, with nulls first."""
    unsigned = number.cast("bigint").bitwiseXOR(lit(-(1 << 63)))
    return unhex(coalesce(concat(lit("01"), hex64(unsigned)), lit("00" * 9)))


def sort_key(*parts: Column) -> Column:
    """Concatenate binary parts with a unique suffix that prevents skew from duplicate keys.

    The suffix is nondeterministic, so materialize the key before using it.
    """
    return concat(*parts, sortable(monotonically_increasing_id()))


def compute_key_ranges(df: DataFrame, measure: Column) -> list[KeyRange]:
    """Compute balanced ranges of a materialized DataFrame's binary `key` column, one per task."""
    num_ranges = max(
        get_shuffle_partitions(df.sparkSession), estimated_bytes(df) // _RANGE_BYTES
    )
    keys = df.select("key", measure.alias("measure")).repartitionByRange(
        num_ranges, "key"
    )
    totals = keys.groupBy(spark_partition_id()).agg(F.min("key"), F.sum("measure"))
    return sorted(
        KeyRange(bytes(min_key), total) for _, min_key, total in totals.collect()
    )


def find_range_index(key: Column, lower_bounds: Sequence[bytes]) -> Column:
    """Binary-search the ascending `lower_bounds` for the index of the last bound <= `key`."""
    bounds = nested_literal(
        [b64encode(bound).decode() for bound in lower_bounds], "array<binary>"
    )
    steps = [1 << bit for bit in range(len(lower_bounds).bit_length(), -1, -1)]
    return aggregate(
        lit(steps),
        lit(0),
        lambda index, step: when(
            get(bounds, index + step) <= key, index + step
        ).otherwise(index),
    )


def with_prefix_sum(df: DataFrame, measure: str) -> DataFrame:
    """Range-sort by `key` and add `before`, the exclusive prefix sum of `measure`.

    The input must be materialized and its keys must be unique.
    """
    ranges = compute_key_ranges(df, col(measure))
    offsets = nested_literal(
        [0, *accumulate(key_range.total for key_range in ranges)], "array<bigint>"
    )
    window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(
            "range",
            find_range_index(col("key"), [key_range.first for key_range in ranges]),
        )
        .repartitionById(max(len(ranges), 1), "range")
        .withColumn(
            "before", get(offsets, "range") + F.sum(measure).over(window) - col(measure)
        )
        .drop("range")
    )
