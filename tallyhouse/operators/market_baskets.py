"""Market basket analysis. Order status, customer, quantity and duplicate products are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size

from tallyhouse.operators import lookups
from tallyhouse.operators.cooccurrence import Baskets, symmetrize_pairs
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.tables import ErpTables

MIN_ORDERS = 5


def build_order_baskets(erp: ErpTables) -> Baskets:
    """Build a basket of distinct products per order, ignoring orphaned order lines."""
    order_products = (
        lookups.lines(erp)
        .join(lookups.orders(erp), "order_id", "left_semi")
        .join(lookups.variants(erp), "product_variant_id")
        .select("order_id", "product_id")
    )
    return Baskets.of(
        materialize(order_products.distinct(), "baskets"), "order_id", "product_id"
    )


def mine_association_rules(baskets: Baskets, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Compute shared_orders, confidence and lift for both directions of each frequent pair."""
    support_product = col("support_a").cast("double") * col("support_b")
    return symmetrize_pairs(baskets.pairs(min_orders)).select(
        col("a").alias("product_id"),
        col("b").alias("other_id"),
        col("shared").alias("shared_orders"),
        (col("shared") / col("support_a")).alias("confidence"),
        (col("shared") / support_product * baskets.basket_count).alias("lift"),
    )


def mine_frequent_itemsets(
    baskets: Baskets, min_orders: int = MIN_ORDERS, max_size: int = 4
) -> DataFrame:
    """Return comma-separated product_ids, set_size and order_count for each frequent itemset."""
    return baskets.frequent_sets(min_orders, max_size).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("shared").alias("order_count"),
    )
