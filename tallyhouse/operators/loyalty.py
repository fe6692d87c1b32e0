"""Customer value and loyalty metrics, based on average order value and category diversity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc

from tallyhouse.functions.money import exact_mean, round_money, money_sum
from tallyhouse.operators import lookups
from tallyhouse.operators.relational import rank_all, top
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.tables import ErpTables

MIN_CATEGORIES = 13
COHORT_SIZE = 10


def exclude_order_statuses(erp: ErpTables, statuses: Sequence[str]) -> ErpTables:
    """Filter out orders with these exact statuses. Their lines remain but match no order."""
    return erp.replacing(
        orders=erp["orders"].where(~col("status").isin(list(statuses)))
    )


def customer_tallies(erp: ErpTables, purchases: DataFrame | None = None) -> DataFrame:
    """Build partial aggregates for `compute_metrics_from_aggregates`, additive across order batches.

    Each customer has one row per purchased category_id, plus one row with a null category_id that
    holds order_count and revenue. Revenue therefore comes only from orders, not from their lines.
    Pass `purchases` (customer_id, product_id) to avoid joining lines to orders again.
    """
    return merge_partial_aggregates(_build_aggregate_inputs(erp, purchases))


def merge_partial_aggregates(aggregates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial aggregates by customer and category, also computing any `extra_aggs`."""
    return aggregates.groupBy("customer_id", "category_id").agg(
        F.sum("order_count").alias("order_count"),
        round_money(F.sum("revenue")).alias("revenue"),
        *extra_aggs,
    )


def compute_metrics_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Compute revenue, order_count, avg_order_value and diversity per customer.

    `aggregates` must already be merged by customer and category.
    """
    totals = aggregates.groupBy("customer_id").agg(
        money_sum("revenue").alias("revenue"),
        F.sum("order_count").alias("order_count"),
        count("category_id").alias("diversity"),
    )
    avg_order_value = round_money(exact_mean("revenue", "order_count")).alias(
        "avg_order_value"
    )
    return totals.select(
        "customer_id", "revenue", "order_count", avg_order_value, "diversity"
    )


def compute_customer_metrics(
    erp: ErpTables, purchases: DataFrame | None = None
) -> DataFrame:
    """Compute metrics for every customer with an order, even if not in the customers table."""
    return compute_metrics_from_aggregates(customer_tallies(erp, purchases))


def select_loyal_cohort(
    erp: ErpTables,
    min_categories: int = MIN_CATEGORIES,
    size: int = COHORT_SIZE,
    *,
    purchases: DataFrame | None = None,
) -> DataFrame:
    """Return the top `size` customers by unrounded average order value.

    Only customers who bought from at least `min_categories` categories are eligible.
    """
    return _top_loyal_customers(
        compute_customer_metrics(erp, purchases), min_categories, size
    )


def rank_cohort_categories(
    erp: ErpTables, min_categories: int = MIN_CATEGORIES, size: int = COHORT_SIZE
) -> DataFrame:
    """Rank categories by the number of units the loyal cohort purchased.

    The aggregates used to select the cohort include quantity, so order lines are scanned only once.
    """
    total_quantity = F.sum("quantity").alias("quantity")
    aggregates = materialize(
        merge_partial_aggregates(
            _build_aggregate_inputs(erp, None, "quantity"), total_quantity
        ),
        "tallies",
    )
    cohort = _top_loyal_customers(
        compute_metrics_from_aggregates(aggregates), min_categories, size
    ).select("customer_id")
    category_units = (
        aggregates.join(broadcast(cohort), "customer_id", "left_semi")
        .join(lookups.categories(erp), "category_id")
        .groupBy("category_id", "category_name")
        .agg(F.sum("quantity").alias("units"))
    )
    return rank_all(
        category_units, desc("units"), "category_id", one_per=erp["categories"]
    )


def _build_aggregate_inputs(
    erp: ErpTables, purchases: DataFrame | None, *line_columns: str
) -> DataFrame:
    orders = lookups.orders(erp, "customer_id", "total").where(
        col("customer_id").isNotNull()
    )
    if purchases is None:
        lines = lookups.catalog_lines(erp, "category_id", of_orders=orders)
    else:
        lines = purchases.join(lookups.products(erp), "product_id")
    category_rows = lines.select("customer_id", "category_id", *line_columns)
    revenue_rows = orders.selectExpr(
        "customer_id", "1L as order_count", "total as revenue"
    )
    return category_rows.unionByName(revenue_rows, allowMissingColumns=True)


def _top_loyal_customers(
    metrics: DataFrame, min_categories: int, size: int
) -> DataFrame:
    qualified = metrics.where(col("diversity") >= min_categories)
    return top(
        qualified, size, exact_mean("revenue", "order_count").desc(), "customer_id"
    )
