"""Data quality profiling: row counts, value ranges, nulls and invalid dates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    to_date,
    try_divide,
    when,
)

from tallyhouse.functions.dates import date_literal, hours_interval, time_between
from tallyhouse.functions.money import round_money
from tallyhouse.operators.relational import union_all


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return table_name and row_count for each table."""
    return union_all(
        table.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, table in tables.items()
    )


def count_rows_wide(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with a count column per key of `tables`, and their sum as total_rows."""
    table_counts = [
        F.sum(when(col("table_name") == name, col("row_count"))).alias(name)
        for name in tables
    ]
    return count_rows(tables).agg(*table_counts, F.sum("row_count").alias("total_rows"))


def summarise_orders(orders: DataFrame) -> DataFrame:
    """Return the row count, the created_at range, and the min, max and mean order total."""
    return orders.agg(
        count("*").alias("row_count"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        round_money(F.min("total")).alias("min_total"),
        round_money(F.max("total")).alias("max_total"),
        try_divide(F.sum("total").cast("double"), count("total")).alias("mean_total"),
    )


def profile_column_quality(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Count nulls in `columns` and `amounts`, and zeros and negatives in `amounts`, per group."""

    def profile_column(name: str) -> Column:
        value = col(name)
        zero_count = negative_count = lit(None).cast("bigint")
        if name in amounts:
            zero_count = count_if(value == 0)
            negative_count = count_if(value < 0)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            try_divide(count_if(value.isNull()), count("*")).alias("null_rate"),
            zero_count.alias("zero_count"),
            negative_count.alias("negative_count"),
        )

    profiles = array(*map(profile_column, (*columns, *amounts))).alias("profiles")
    return df.groupBy(*by).agg(profiles).select(*by, inline("profiles"))


def count_date_anomalies(orders: DataFrame, as_of: date) -> DataFrame:
    """Count orders created after `as_of` and those with missing, late or inconsistent timestamps."""
    checks = {
        "future_orders": _is_after_day(as_of, "created_at"),
        "unplaced_orders": col("placed_at").isNull(),
        "created_before_placed": col("created_at") < col("placed_at"),
        "updated_before_created": col("updated_at") < col("created_at"),
        "stored_late": time_between("placed_at", "created_at") > hours_interval(24),
    }
    counts = [count_if(condition).alias(name) for name, condition in checks.items()]
    return orders.agg(count("*").alias("order_count"), *counts)


def order_validation_outcome(as_of: date) -> Column:
    """Return `accepted` if an order is valid for time series, else its first rejection reason."""
    return (
        when(col("placed_at").isNull(), "unplaced")
        .when(
            _is_after_day(as_of, "created_at") | _is_after_day(as_of, "placed_at"),
            "future",
        )
        .when(col("total").isNull() | (col("total") <= 0), "bad_total")
        .when(col("created_at") < col("placed_at"), "bad_dates")
        .otherwise("accepted")
    )


def find_duplicate_product_names(products: DataFrame) -> DataFrame:
    """Return each duplicated product name with its product ids in ascending order."""
    return (
        products.groupBy("name")
        .agg(
            count("*").alias("product_count"),
            sort_array(collect_list("id")).alias("product_ids"),
        )
        .where("product_count > 1")
    )


def _is_after_day(day: date, column: str) -> Column:
    return to_date(column) > date_literal(day)
