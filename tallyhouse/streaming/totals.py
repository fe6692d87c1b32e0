"""Running totals per day, per product and per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tallyhouse.functions.money import money_sum
from tallyhouse.operators import loyalty
from tallyhouse.operators.demand import get_dated_order_lines
from tallyhouse.operators.sales import channel_totals
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.tuning import build_key_range_filter
from tallyhouse.sources.tables import ErpTables
from tallyhouse.sources.warehouse import Upsert, Warehouse
from tallyhouse.streaming.job import StreamJob, StreamTable

DAILY_REVENUE = StreamTable(
    "daily_revenue",
    "day date, channel string, order_count bigint, revenue decimal(18,2)",
    key=("day", "channel"),
)
PRODUCT_DEMAND = StreamTable(
    "product_demand",
    "product_name string, month date, line_count bigint, units bigint, revenue decimal(18,2)",
    key=("month", "product_name"),
)
CUSTOMER_CATEGORY_TOTALS = StreamTable(
    "customer_tallies",
    "customer_id bigint, category_id bigint, order_count bigint, revenue decimal(18,2)",
    key=("customer_id", "category_id"),
)
LOYAL_CUSTOMERS = StreamTable(
    "loyal_customers",
    "customer_id bigint, diversity bigint, order_count bigint, revenue decimal(18,2), "
    "avg_order_value decimal(18,2)",
    key=("customer_id",),
)


def daily_revenue_job(orders_df: DataFrame) -> StreamJob:
    """Build a job that maintains `DAILY_REVENUE`, with one state row per day and channel."""
    totals_df = channel_totals(orders_df, to_date("placed_at").alias("day"))
    return StreamJob(
        totals_df,
        lambda batch_df, _: [DAILY_REVENUE.upsert(batch_df)],
        output_mode="update",
    )


def product_demand_job(order_lines_df: DataFrame, erp: ErpTables) -> StreamJob:
    """Build a job that maintains `PRODUCT_DEMAND` from a stream of order lines.

    The static lookup tables in `erp` are joined per micro-batch rather than in the streaming query,
    so they can be filtered to the batch's order ID range.
    """

    def aggregate_demand(df: DataFrame) -> DataFrame:
        return df.groupBy("product_name", "month").agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            money_sum("revenue").alias("revenue"),
        )

    def build_writes(batch_df: DataFrame, warehouse: Warehouse) -> list[Upsert]:
        batch_orders_df = erp["orders"].where(
            build_key_range_filter(batch_df, "order_id")("id")
        )
        batch_lines_df = get_dated_order_lines(
            erp.replacing(order_items=batch_df, orders=batch_orders_df)
        ).selectExpr(
            "*", "1 as line_count", "quantity as units", "line_total as revenue"
        )
        batch_totals_df = materialize(aggregate_demand(batch_lines_df), "demand")
        months = [
            row.month for row in batch_totals_df.select("month").distinct().collect()
        ]
        stored_df = PRODUCT_DEMAND.read(warehouse).where(col("month").isin(months))
        previous_df = stored_df.join(
            batch_totals_df, list(PRODUCT_DEMAND.key), "left_semi"
        )
        return [
            PRODUCT_DEMAND.upsert(
                aggregate_demand(batch_totals_df.unionByName(previous_df))
            )
        ]

    return StreamJob(order_lines_df.drop("icms_rate", "ipi_rate"), build_writes)


def loyal_customers_job(
    orders_df: DataFrame, erp: ErpTables, min_categories: int = loyalty.MIN_CATEGORIES
) -> StreamJob:
    """Build a job that maintains `LOYAL_CUSTOMERS` from an order stream and static `erp` lookups.

    Totals are stored for all customers, so orders placed before a customer qualified also count.
    """

    def build_writes(batch_df: DataFrame, warehouse: Warehouse) -> list[Upsert]:
        batch_lines_df = erp["order_items"].where(
            build_key_range_filter(batch_df, "id")("order_id")
        )
        batch_totals_df = loyalty.customer_tallies(
            erp.replacing(orders=batch_df, order_items=batch_lines_df)
        )
        in_customer_range = build_key_range_filter(batch_df, "customer_id")(
            "customer_id"
        )
        stored_df = CUSTOMER_CATEGORY_TOTALS.read(warehouse).where(in_customer_range)
        previous_df = stored_df.join(batch_df, "customer_id", "left_semi")
        totals_df = materialize(
            loyalty.merge_partial_aggregates(batch_totals_df.unionByName(previous_df)),
            "tallies",
        )
        loyal_customers_df = (
            loyalty.compute_metrics_from_aggregates(totals_df)
            .where(col("diversity") >= min_categories)
            .select(
                "customer_id", "diversity", "order_count", "revenue", "avg_order_value"
            )
        )
        return [
            CUSTOMER_CATEGORY_TOTALS.upsert(totals_df),
            LOYAL_CUSTOMERS.upsert(loyal_customers_df),
        ]

    return StreamJob(orders_df.select("id", "customer_id", "total"), build_writes)
