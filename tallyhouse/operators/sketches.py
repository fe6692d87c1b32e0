"""Approximate sales metrics using mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    spark_partition_id,
    substring,
)

from tallyhouse.functions.dates import format_month, month_start
from tallyhouse.functions.text import quote_identifier
from tallyhouse.operators import lookups
from tallyhouse.sources.tables import ErpTables

# HyperLogLog with 2^13 registers has a standard error of about 1.2%.
_REGISTER_BITS = 13

# The error of a frequent-items sketch with m counters over n rows is below this factor times n / m.
_COUNTER_ERROR_FACTOR = 4
_MERGE_GROUPS = 256


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate a column into a HyperLogLog sketch of its distinct count."""
    return hll_sketch_agg(column, _REGISTER_BITS)


def distinct_estimate(sketch: Column, value_count: Column) -> Column:
    """Return the sketch's distinct count estimate, clamped between 1 and `value_count`."""
    return least(greatest(hll_sketch_estimate(sketch), lit(1)), value_count)


def estimate_distinct_buyers(erp: ErpTables) -> DataFrame:
    """Return line counts and estimated distinct buyers per category by month, year and `all`.

    Order lines are sketched once, by month; yearly and overall estimates merge those sketches.
    """
    orders = lookups.orders(erp, "customer_id", "placed_at").dropna()
    orders_with_month = orders.withColumn("month", month_start("placed_at"))
    monthly_sketches = (
        lookups.catalog_lines(erp, "category_id", of_orders=orders_with_month)
        .groupBy("category_id", "month")
        .agg(count("*").alias("lines"), distinct_sketch("customer_id").alias("sketch"))
    )
    month_label = format_month("month")
    periods = array(month_label, substring(month_label, 1, 4), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("category_id", "period")
        .agg(
            F.sum("lines").alias("line_count"),
            distinct_estimate(hll_union_agg("sketch"), F.sum("lines")).alias("buyers"),
        )
    )


def estimate_frequent_values(
    df: DataFrame, column: str, min_share: float, max_error: float
) -> DataFrame:
    """Return the values that occur in at least `min_share` of rows, with estimate and total_rows.

    Each estimate is off by at most `max_error` times the row count, and values more than
    `max_error` below `min_share` are never reported. Sketches are merged in two stages so that no
    single task receives a sketch from every partition.
    """
    if not 0 < max_error <= min_share:
        raise ValueError("the error must be positive and at most the share")
    num_counters = math.ceil(2 * _COUNTER_ERROR_FACTOR / max_error)
    threshold = min_share - max_error / 2
    partial_sketches = df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        expr(
            f"approx_top_k_accumulate({quote_identifier(column)}, {num_counters})"
        ).alias("sketch"),
        count("*").alias("row_count"),
    )
    # Without a grouping key, an empty partition would yield a sketch that Spark cannot serialise.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("row_count").alias("total_rows"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / threshold)})")
    candidates = merged.select(inline(top_k).alias(column, "estimate"), "total_rows")
    return candidates.where(col("estimate") >= col("total_rows") * threshold)
