"""Exact order statistics for datasets of any size.

Spark's exact `percentile` collects all distinct values in one task. This module uses two passes
instead. The first builds a log-scale histogram, with buckets about 0.1% of their magnitude wide, to
find the bucket of each requested position. The second ranks distinct values in those buckets only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    explode,
    floor,
    log1p,
    shiftright,
    when,
)

_BUCKETS_PER_LOG_UNIT = 1000


@dataclass(frozen=True)
class OrderStatistics:
    """A column's non-null count and its values at selected zero-based positions in sort order."""

    count: int
    at: dict[int, Decimal]


def compute_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    positions_fn: Callable[[Column], Sequence[Column]],
) -> dict[str, OrderStatistics]:
    """Return the values at given positions among each numeric column's sorted non-null values.

    `positions_fn` maps the non-null count to the requested positions. Columns with no non-null
    values are omitted from the result.
    """
    magnitude = floor(log1p(F.abs(col("value").cast("double"))) * _BUCKETS_PER_LOG_UNIT)
    values = (
        df.unpivot([], list(columns), "name", "value")
        .where(col("value").isNotNull())
        .withColumn("band", when(col("value") < 0, -magnitude).otherwise(magnitude))
    )

    column_window = Window.partitionBy("name")
    target_buckets = (
        values.groupBy("name", "band")
        .agg(F.count("*").alias("size"))
        .withColumn("total", F.sum("size").over(column_window))
        .withColumn(
            "start", F.sum("size").over(column_window.orderBy("band")) - col("size")
        )
        .withColumn("position", explode(array(*positions_fn(col("total")))))
        .where("position >= start and position < start + size")
        .groupBy("name", "band", "total", "start")
        .agg(collect_set("position").alias("positions"))
    )

    bucket_window = Window.partitionBy("name", "band").orderBy("value")
    target_values = (
        # Safe to broadcast: at most one bucket remains per requested position.
        values.join(broadcast(target_buckets), ["name", "band"])
        .groupBy("name", "band", "total", "start", "positions", "value")
        .agg(F.count("*").alias("size"))
        .withColumn("stop", col("start") + F.sum("size").over(bucket_window))
        .withColumn("position", explode("positions"))
        .where("position >= stop - size and position < stop")
        .select("name", "total", "position", "value")
    )
    statistics: dict[str, OrderStatistics] = {}
    for name, total, position, value in target_values.collect():
        statistics.setdefault(name, OrderStatistics(total, {})).at[position] = Decimal(
            value
        )
    return statistics


def quartiles(df: DataFrame, column: str) -> tuple[Decimal, Decimal] | None:
    """Return the linearly interpolated first and third quartiles, or None if there are no values."""

    def get_quartile_positions(count: Column) -> list[Column]:
        lower_positions = [shiftright((count - 1) * quartile, 2) for quartile in (1, 3)]
        return [position + offset for position in lower_positions for offset in (0, 1)]

    statistics = compute_order_statistics(df, [column], get_quartile_positions).get(
        column
    )
    if statistics is None:
        return None

    def interpolate(quartile: int) -> Decimal:
        position, remainder = divmod((statistics.count - 1) * quartile, 4)
        low = statistics.at[position]
        return low + (statistics.at.get(position + 1, low) - low) * remainder / 4

    return interpolate(1), interpolate(3)
