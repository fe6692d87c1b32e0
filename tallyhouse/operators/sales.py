"""Revenue, profit and refunds by channel, category, product and customer.

Orders of every status are included, and null totals count as 0. When no order data is needed, lines
are aggregated by variant before the catalog join, so a best seller is shuffled as a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    to_date,
    when,
)

from tallyhouse.functions.dates import format_month, month_start
from tallyhouse.functions.money import (
    UNITS_TYPE,
    exact_mean,
    line_profit,
    round_money,
    money_sum,
    zero_if_null,
)
from tallyhouse.operators import lookups
from tallyhouse.operators.hierarchy import roll_up_hierarchy
from tallyhouse.operators.relational import rank_all, top
from tallyhouse.sources.erp_schema import STORE_CHANNEL, WEB_CHANNEL
from tallyhouse.sources.tables import ErpTables


def compute_sales_kpis(erp: ErpTables) -> DataFrame:
    """Return one row of sales KPIs. customer_count includes registered customers with no orders."""
    totals = erp["orders"].agg(
        money_sum("total").alias("revenue"),
        count("*").alias("order_count"),
        to_date(F.min("placed_at")).alias("first_day"),
        to_date(F.max("placed_at")).alias("last_day"),
        _channel_revenue(STORE_CHANNEL),
        _channel_order_count(STORE_CHANNEL),
        _channel_revenue(WEB_CHANNEL),
        _channel_order_count(WEB_CHANNEL),
    )
    return totals.select(
        "revenue",
        "order_count",
        erp["customers"].agg(count("*")).scalar().alias("customer_count"),
        round_money(exact_mean("revenue", "order_count")).alias("avg_order_value"),
        *totals.drop("revenue", "order_count").columns,
    )


def revenue_by_month_and_channel(orders: DataFrame) -> DataFrame:
    """Return store and web revenue columns for each month with an order in any channel."""
    return (
        orders.where(col("placed_at").isNotNull())
        .groupBy(month_start("placed_at").alias("month"))
        .agg(_channel_revenue(STORE_CHANNEL), _channel_revenue(WEB_CHANNEL))
        .withColumn("month", format_month("month"))
    )


def channel_totals(orders: DataFrame, period: Column) -> DataFrame:
    """Return order_count and revenue of placed orders by period and channel."""
    return (
        orders.where(col("placed_at").isNotNull())
        .groupBy(period, "channel")
        .agg(count("*").alias("order_count"), money_sum("total").alias("revenue"))
    )


def rank_categories(erp: ErpTables) -> DataFrame:
    """Rank categories, grouped by name, by revenue and include units. Orders are not joined."""
    totals = (
        _sales_by_variant(erp)
        .join(lookups.catalog(erp, "category_name"), "product_variant_id")
        .groupBy("category_name")
        .agg(money_sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    )
    return rank_all(totals, desc("revenue"), "category_name", one_per=erp["categories"])


def roll_up_categories(erp: ErpTables) -> DataFrame:
    """Compute each category's root, depth, direct revenue, subtree size and subtree revenue.

    Root and depth are null for a category whose ancestor chain contains a cycle.
    """
    category_revenue = (
        _sales_by_variant(erp)
        .join(lookups.catalog(erp, "category_id"), "product_variant_id")
        .groupBy(col("category_id").alias("id"))
        .agg(money_sum("revenue").alias("revenue"))
    )
    categories = erp["categories"].join(category_revenue, "id", "left")
    nodes = categories.select("id", "parent_category_id", zero_if_null("revenue"))
    return roll_up_hierarchy(nodes.toDF("node", "parent", "amount")).select(
        col("node").alias("category_id"),
        col("root").alias("root_id"),
        "depth",
        col("amount").alias("own_revenue"),
        "subtree_size",
        round_money(col("subtree_amount")).alias("subtree_revenue"),
    )


def rank_refund_losses(erp: ErpTables, size: int = 10) -> DataFrame:
    """Return the top product names by refund loss, counting all returned items, accepted or not."""
    losses = (
        _returns_by_variant(erp)
        .join(lookups.catalog(erp, "product_name"), "product_variant_id")
        .groupBy("product_name")
        .agg(F.sum("refund").alias("loss"))
    )
    ranked = top(losses, size, desc("loss"), "product_name")
    return ranked.withColumn("loss", round_money(col("loss")))


def rank_customer_profit(
    erp: ErpTables, size: int = 10, *, purchases: DataFrame | None = None
) -> DataFrame:
    """Return the top customers by profit. Unregistered customers are dropped, leaving rank gaps.

    Pass `purchases`, with customer_id and profit, to avoid joining lines to orders again.
    """
    if purchases is None:
        customer_orders = lookups.orders(erp, "customer_id").where(
            col("customer_id").isNotNull()
        )
        purchases = (
            lookups.lines(erp)
            .join(lookups.variants(erp), "product_variant_id")
            .select("order_id", round_money(line_profit()).alias("profit"))
            .join(customer_orders, "order_id")
        )
    profits = purchases.groupBy("customer_id").agg(money_sum("profit").alias("profit"))
    top_customers = top(profits, size, desc("profit"), "customer_id")
    customer_names = erp["customers"].selectExpr("id as customer_id", "legal_name")
    enriched = customer_names.join(broadcast(top_customers), "customer_id")
    return (
        enriched.select("rank", "customer_id", "legal_name", "profit")
        .orderBy("rank")
        .limit(size)
    )


def compute_product_margins(erp: ErpTables) -> DataFrame:
    """Compute units, revenue, profit, returns, refund loss and return rate per sold product."""
    totals = (
        _sales_by_variant(erp)
        .join(_returns_by_variant(erp), "product_variant_id", "left")
        .join(lookups.catalog(erp, "product_id", "cost_price"), "product_variant_id")
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("units"),
            money_sum("revenue").alias("revenue"),
            money_sum(expr("list_value - cost_price * units")).alias("profit"),
            zero_if_null(F.sum("returned_units"))
            .cast(UNITS_TYPE)
            .alias("returned_units"),
            money_sum("refund").alias("refund_loss"),
        )
    )
    rate = when(col("units") > 0, col("returned_units").cast("double") / col("units"))
    return totals.withColumn("return_rate", rate)


def sales_facts(erp: ErpTables) -> DataFrame:
    """Return one row, with profit, per line with a matching order, variant, product and category."""
    order_headers = lookups.orders(erp, "customer_id", "channel", "status", "placed_at")
    catalog_cols = ("product_id", "cost_price", "category_id", "category_name")
    return lookups.catalog_lines(erp, *catalog_cols, of_orders=order_headers).select(
        "order_item_id",
        "order_id",
        "customer_id",
        "channel",
        "status",
        month_start("placed_at").alias("month"),
        "product_id",
        "category_id",
        "category_name",
        "quantity",
        round_money(col("line_total")).alias("line_total"),
        round_money(line_profit()).alias("profit"),
    )


def _sales_by_variant(erp: ErpTables) -> DataFrame:
    """Sum units, revenue and list_value (line unit price times quantity) by variant."""
    by_variant = lookups.lines(erp).groupBy("product_variant_id")
    return by_variant.agg(
        F.sum("quantity").alias("units"),
        money_sum("line_total").alias("revenue"),
        money_sum(col("unit_price") * col("quantity")).alias("list_value"),
    )


def _returns_by_variant(erp: ErpTables) -> DataFrame:
    """Sum returned_units and unrounded refund by variant, for return items with a matching line."""
    items = erp["return_items"].selectExpr(
        "order_item_id",
        "quantity as returned_units",
        "quantity * unit_refund_amount as refund",
    )
    lines = lookups.lines(erp).select("order_item_id", "product_variant_id")
    by_variant = items.join(lines, "order_item_id").groupBy("product_variant_id")
    return by_variant.agg(
        *(F.sum(name).alias(name) for name in ("returned_units", "refund"))
    )


def _channel_revenue(channel: str) -> Column:
    total = when(col("channel") == channel, col("total"))
    return money_sum(total).alias(f"{channel}_revenue")


def _channel_order_count(channel: str) -> Column:
    return count_if(col("channel") == channel).alias(f"{channel}_orders")
