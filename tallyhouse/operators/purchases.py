"""Build the sparse customer-product interaction matrix used by the recommenders.

Status, quantity, variant and repeat purchases do not affect the matrix. Lines without a matching
order or variant are excluded, as are orders without a customer.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, to_date, try_divide

from tallyhouse.functions.dates import date_literal
from tallyhouse.functions.money import line_profit, round_money, money_sum
from tallyhouse.operators import lookups
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.tables import ErpTables

PAIR_KEYS = ["customer_id", "product_id"]


def get_purchase_pairs(erp: ErpTables) -> DataFrame:
    """Return the distinct (customer_id, product_id) pairs."""
    return _purchased_lines(erp).select(*PAIR_KEYS).distinct()


def materialize_purchase_pairs(erp: ErpTables) -> DataFrame:
    """Materialize `get_purchase_pairs` for operators that read the pairs several times."""
    return materialize(get_purchase_pairs(erp), "purchases")


def materialize_purchase_profits(erp: ErpTables) -> DataFrame:
    """Materialize the purchase pairs with their profit, for reuse across reports."""
    profit = money_sum(round_money(line_profit())).alias("profit")
    return materialize(
        _purchased_lines(erp).groupBy(*PAIR_KEYS).agg(profit), "purchases"
    )


def split_purchases(erp: ErpTables, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split the materialized pairs into train (first bought before `cutoff`) and test sets."""
    is_train = to_date("placed_at") < date_literal(cutoff)
    pairs = (
        _purchased_lines(erp, "placed_at")
        .groupBy(*PAIR_KEYS)
        .agg(F.max(is_train).alias("is_early"))
    )
    pairs = materialize(pairs, "purchases")
    return pairs.where("is_early").select(*PAIR_KEYS), pairs.where(
        "not is_early"
    ).select(*PAIR_KEYS)


def compute_matrix_density(pairs: DataFrame) -> DataFrame:
    """Return the customer, product and pair counts, and the fraction of non-zero matrix cells."""
    counts = pairs.agg(
        count_distinct("customer_id").alias("customer_count"),
        count_distinct("product_id").alias("product_count"),
        count("*").alias("pair_count"),
    )
    cell_count = col("customer_count").cast("double") * col("product_count")
    return counts.withColumn("density", try_divide("pair_count", cell_count))


def count_buyers(pairs: DataFrame) -> DataFrame:
    """Return buyer_count for each product_id."""
    return pairs.groupBy("product_id").agg(count("*").alias("buyer_count"))


def _purchased_lines(erp: ErpTables, *required_cols: str) -> DataFrame:
    orders = lookups.orders(erp, "customer_id", *required_cols).dropna()
    lines = lookups.lines(erp).join(orders, "order_id")
    return lines.join(lookups.variants(erp), "product_variant_id")
