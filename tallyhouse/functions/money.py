"""Exact monetary arithmetic. Amounts stay decimal so results do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

MONEY_TYPE = "decimal(18,2)"
UNITS_TYPE = "decimal(18,3)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def round_money(amount: Column) -> Column:
    """Round to cents, with ties rounded away from zero."""
    return amount.cast(MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum exactly, then round to cents. Return 0 for empty or all-null input."""
    return round_money(zero_if_null(F.sum(amount)))


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """Return `total / count` to 22 decimal places (enough for ranking), or null if `count` is 0."""
    return try_divide(total, count)


def line_profit() -> Column:
    """Compute order line profit at current variant cost, before discounts, tax and returns."""
    return (col("unit_price") - col("cost_price")) * col("quantity")
