"""Jobs that update tables incrementally from a change feed or a stream.

`data_dir` is a data directory. A streaming job processes the files that have arrived since its last
run against the same `target`, at most `files_per_batch` per micro-batch, and returns its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import changes
from tallyhouse.sources.erp_schema import ERP_SCHEMA
from tallyhouse.sources.parquet import read_table, stream_table
from tallyhouse.sources.tables import ErpTables
from tallyhouse.sources.warehouse import Warehouse, TableWrite
from tallyhouse.streaming import ingest, orders, totals


def orders_upsert(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Merge the change feed into the `orders` table.

    The first run copies the ERP orders. The latest version of each order is kept, regardless of
    arrival order. After a full load into the same `target`, changes apply to the loaded orders.
    """
    erp = ErpTables.open(spark, data_dir)
    warehouse = Warehouse.open(spark, target)
    if changes.APPLIED_CHANGES_TABLE not in warehouse:
        warehouse = changes.store_orders(warehouse, erp["orders"])
    return changes.merge_changes(warehouse, erp["order_changes"]).read(
        changes.ORDERS_TABLE
    )


def order_status_history(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write each order's states and their validity periods to `order_status_history` (SCD Type 2).

    Unlike the current snapshot, this table supports point-in-time queries.
    """
    erp = ErpTables.open(spark, data_dir)
    history_df = changes.build_status_history(erp["orders"], erp["order_changes"])
    warehouse = Warehouse.open(spark, target).commit(
        TableWrite("order_status_history", history_df)
    )
    return warehouse.read("order_status_history")


def monthly_revenue_refresh(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Refresh `monthly_revenue` from the change feed, restating only the affected months.

    The first run initializes the table from the ERP orders.
    """
    erp = ErpTables.open(spark, data_dir)
    warehouse = Warehouse.open(spark, target)
    if changes.COUNTED_CHANGES_TABLE not in warehouse:
        warehouse = changes.initialize_monthly_revenue(warehouse, erp["orders"])
    warehouse = changes.restate_monthly_revenue(
        warehouse, erp["orders"], erp["order_changes"]
    )
    return warehouse.read(changes.MONTHLY_REVENUE_TABLE)


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest a stream of export records into the typed tables.

    Invalid records go to `quarantine`. Returns valid and invalid counts per export and table.
    """
    files_df = read_table(spark, data_dir, "export_files")
    records_stream = stream_table(spark, data_dir, "export_records", files_per_batch)
    warehouse = ingest.export_ingest_job(files_df, records_stream, ERP_SCHEMA).catch_up(
        target
    )
    return ingest.get_ingest_progress(warehouse, ERP_SCHEMA)


def stream_order_state(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain `order_state`: one row per changed order, as of its latest change.

    Late or duplicate change events never overwrite newer state.
    """
    job = orders.order_state_job(
        stream_table(spark, data_dir, "order_changes", files_per_batch)
    )
    return orders.ORDER_STATE.read(job.catch_up(target))


def stream_order_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Add payments made within a week of their order to `confirmed_payments`.

    Orders and payments are matched regardless of which arrives first or how late the other arrives.
    """
    job = orders.payment_matching_job(
        stream_table(spark, data_dir, "orders", files_per_batch),
        stream_table(spark, data_dir, "payments", files_per_batch),
    )
    return orders.CONFIRMED_PAYMENTS.read(job.catch_up(target))


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain `daily_revenue` per channel from incoming orders.

    Orders are aggregated by event time (`placed_at`), even if they arrive months late.
    """
    job = totals.daily_revenue_job(
        stream_table(spark, data_dir, "orders", files_per_batch)
    )
    return totals.DAILY_REVENUE.read(job.catch_up(target))


def stream_product_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain `product_demand`, the monthly sales per product name, from incoming order lines."""
    order_items_stream = stream_table(spark, data_dir, "order_items", files_per_batch)
    job = totals.product_demand_job(order_items_stream, ErpTables.open(spark, data_dir))
    return totals.PRODUCT_DEMAND.read(job.catch_up(target))


def stream_loyal_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain `loyal_customers` from incoming orders.

    Customers qualify at the distinct-category threshold; their metrics include all earlier orders.
    """
    orders_stream = stream_table(spark, data_dir, "orders", files_per_batch)
    job = totals.loyal_customers_job(orders_stream, ErpTables.open(spark, data_dir))
    return totals.LOYAL_CUSTOMERS.read(job.catch_up(target))
