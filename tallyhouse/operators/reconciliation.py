"""Reconcile orders against their lines, payments and returns.

Each child table is aggregated to one row per order before it is joined to the orders. This avoids
double counting and lets map-side aggregation handle orders with very many child rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from tallyhouse.functions.money import UNITS_TYPE, round_money, zero_if_null
from tallyhouse.operators import lookups
from tallyhouse.sources.tables import ErpTables


def find_unbalanced_orders(erp: ErpTables) -> DataFrame:
    """Return orders with no lines, or whose lines, subtotal, discount and total do not reconcile."""
    line_totals = (
        lookups.lines(erp)
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("line_total").alias("line_sum"),
            count_if(expr("line_total != quantity * unit_price")).alias("bad_lines"),
        )
    )
    orders = lookups.orders(erp, "subtotal", "discount_amount", "total")
    discrepancies = orders.join(line_totals, "order_id", "left").select(
        "order_id",
        zero_if_null("line_count").alias("line_count"),
        round_money(zero_if_null("line_sum")).alias("line_sum"),
        zero_if_null("bad_lines").alias("bad_lines"),
        round_money(col("subtotal") - zero_if_null("line_sum")).alias("subtotal_gap"),
        round_money(expr("total - (subtotal - discount_amount)")).alias("total_gap"),
    )
    return discrepancies.where(
        "line_count = 0 or bad_lines > 0 or subtotal_gap != 0 or not total_gap <=> 0"
    )


def get_received_payments(payments: DataFrame) -> DataFrame:
    """Return payment_id, order_id, amount and paid_at of paid payments, without deduplicating."""
    paid = payments.where(col("status") == "paid")
    return paid.selectExpr("id as payment_id", "order_id", "amount", "paid_at")


def reconcile_payments(erp: ErpTables) -> DataFrame:
    """Compute each order's paid amount, outstanding balance and payment state."""
    payment_totals = (
        get_received_payments(erp["payments"])
        .distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("payment_count"),
            F.sum("amount").alias("paid_amount"),
            F.max("paid_at").alias("last_paid_at"),
        )
    )
    orders = lookups.orders(erp, "total")
    balances = orders.join(payment_totals, "order_id", "left").select(
        "order_id",
        zero_if_null("payment_count").alias("payment_count"),
        round_money(zero_if_null("paid_amount")).alias("paid_amount"),
        "last_paid_at",
        round_money(zero_if_null("total") - zero_if_null("paid_amount")).alias(
            "balance"
        ),
    )
    state = (
        when(col("balance") == 0, "settled")
        .when(col("payment_count") == 0, "unpaid")
        .when(col("balance") > 0, "underpaid")
        .otherwise("overpaid")
    )
    return balances.withColumn("payment_state", state)


def compute_net_of_returns(erp: ErpTables) -> DataFrame:
    """Compute each order's total net of refunds and its return state: none, partial or full."""
    units_per_return = (
        erp["return_items"].groupBy("return_id").agg(F.sum("quantity").alias("units"))
    )
    return_totals = (
        erp["returns"]
        .withColumnRenamed("id", "return_id")
        .join(units_per_return, "return_id", "left")
        .groupBy("order_id")
        .agg(
            count("*").alias("return_count"),
            F.sum("total_refund_amount").alias("refund"),
            F.sum("units").alias("returned_units"),
        )
    )
    units_per_order = (
        lookups.lines(erp)
        .groupBy("order_id")
        .agg(F.sum("quantity").alias("bought_units"))
    )
    state = (
        when(col("return_count").isNull(), "none")
        .when(zero_if_null("returned_units") >= zero_if_null("bought_units"), "full")
        .otherwise("partial")
    )
    return (
        lookups.orders(erp, "total")
        .join(units_per_order, "order_id", "left")
        .join(return_totals, "order_id", "left")
        .select(
            "order_id",
            round_money(zero_if_null("refund")).alias("refund"),
            round_money(zero_if_null("total") - zero_if_null("refund")).alias(
                "net_total"
            ),
            zero_if_null("bought_units").alias("bought_units"),
            zero_if_null("returned_units").cast(UNITS_TYPE).alias("returned_units"),
            state.alias("return_state"),
        )
    )
