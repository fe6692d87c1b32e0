"""Data quality checks for the typed tables.

`data_dir` is a data directory, a loaded warehouse or a directory of CSV files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tallyhouse.operators import outliers, profiling, reconciliation
from tallyhouse.operators.constraints import audit_references
from tallyhouse.plans.defaults import AS_OF
from tallyhouse.runtime.scratch import new_scratch_path
from tallyhouse.sources.documents import publish_quoted_csv
from tallyhouse.sources.erp_schema import ANALYSIS_TABLES, CORE_TABLES, ERP_SCHEMA
from tallyhouse.sources.parquet import TABLE_PREFIX
from tallyhouse.sources.tables import ErpTables
from tallyhouse.sources.warehouse import Warehouse, TableWrite


def core_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four core tables' row counts and their total as one row, for load validation."""
    erp = ErpTables.open(spark, data_dir)
    return profiling.count_rows_wide(
        {f"{name.removesuffix('s')}_rows": erp[name] for name in CORE_TABLES}
    )


def table_row_counts(
    spark: SparkSession, data_dir: str, *, tables: tuple[str, ...] = CORE_TABLES
) -> DataFrame:
    """Return one row per table in `tables`, with its name and row count."""
    erp = ErpTables.open(spark, data_dir)
    return profiling.count_rows({name: erp[name] for name in tables})


def orders_summary_report(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Summarise the raw orders and write `orders_summary.csv` with quoted fields under `target`."""
    summary_df = profiling.summarise_orders(ErpTables.open(spark, data_dir)["orders"])
    output_dir = target or new_scratch_path(spark, "summary")
    return publish_quoted_csv(
        summary_df, f"{output_dir.rstrip('/')}/orders_summary.csv"
    )


def order_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, zero and negative values in the order columns by channel.

    Expectations differ by channel: a null salesperson is normal for web orders but not for store
    orders.
    """
    return profiling.profile_column_quality(
        ErpTables.open(spark, data_dir)["orders"],
        by=["channel"],
        columns=["customer_id", "salesperson_id", "placed_at", "created_at"],
        amounts=["subtotal", "discount_amount", "total"],
    )


def order_date_checks(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count orders with date anomalies that would distort a time series.

    Future dates are checked against `as_of` rather than the system clock, so runs are reproducible.
    """
    return profiling.count_date_anomalies(
        ErpTables.open(spark, data_dir)["orders"], as_of
    )


def order_total_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outliers in the order totals.

    Uses Tukey fences, 1.5 times the interquartile range (IQR) beyond the exact quartiles.
    """
    return outliers.summarise_outliers(
        ErpTables.open(spark, data_dir)["orders"], "total"
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier fences per location from approximate quartiles.

    Outlier counts are exact with respect to the reported quartiles.
    """
    orders_df = ErpTables.open(spark, data_dir)["orders"]
    return outliers.estimate_outliers_by_group(orders_df, "location_id", "total")


def outlier_order_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with an outlier total, flagging whether it reconciles with their line items.

    Orders that reconcile are legitimate bulk orders. The rest are likely data entry errors.
    """
    return outliers.review_outlier_orders(ErpTables.open(spark, data_dir))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute order totals from line items and return the orders that do not reconcile.

    The gap columns locate the discrepancy: line items vs. subtotal, or subtotal vs. total.
    """
    return reconciliation.find_unbalanced_orders(ErpTables.open(spark, data_dir))


def order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as settled, unpaid, underpaid or overpaid based on payments received.

    The order's own status does not capture this. Payments exported twice are deduplicated.
    """
    return reconciliation.reconcile_payments(ErpTables.open(spark, data_dir))


def order_net_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's total net of refunds.

    `return_state` compares returned units with purchased units.
    """
    return reconciliation.compute_net_of_returns(ErpTables.open(spark, data_dir))


def product_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate product names with their product IDs.

    The forecasts and the refund ranking group by name, so they treat these products as one.
    """
    return profiling.find_duplicate_product_names(
        ErpTables.open(spark, data_dir)["products"]
    )


def table_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key between the analysis tables.

    These rows are dropped from every report that joins on the foreign key.
    """
    audit_df = audit_references(
        ErpTables.open(spark, data_dir), ERP_SCHEMA.only(*ANALYSIS_TABLES)
    )
    return audit_df.withColumns(
        {name: concat(lit(TABLE_PREFIX), name) for name in ("table_name", "ref_table")}
    )


def clean_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Split orders into `accepted_orders` (valid for time series) and `quarantined_orders`."""
    orders_df = ErpTables.open(spark, data_dir)["orders"]
    classified_df = orders_df.withColumn(
        "outcome", profiling.order_validation_outcome(as_of)
    )
    warehouse = Warehouse.open(spark, target).commit(
        TableWrite(
            "accepted_orders",
            classified_df.where("outcome = 'accepted'").drop("outcome"),
        ),
        TableWrite("quarantined_orders", classified_df.where("outcome != 'accepted'")),
    )
    accepted_df = warehouse.read("accepted_orders").withColumn(
        "outcome", lit("accepted")
    )
    all_orders_df = accepted_df.unionByName(warehouse.read("quarantined_orders"))
    return all_orders_df.selectExpr("id as order_id", "outcome")
