"""Sales reporting and dashboard jobs.

`data_dir` is a data directory, a loaded warehouse or a directory of CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import dashboard, sales, sketches, store_calendar
from tallyhouse.operators.demand import Months
from tallyhouse.plans.defaults import ANCHOR_PRODUCT, FORECAST_PRODUCT, TEST_QUARTER
from tallyhouse.runtime.scratch import new_scratch_path
from tallyhouse.sources.documents import publish_json
from tallyhouse.sources.tables import ErpTables
from tallyhouse.sources.warehouse import Warehouse, TableWrite


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's headline sales KPIs as a single row.

    Channels other than POS and e-commerce are included only in the overall figures.
    """
    return sales.compute_sales_kpis(ErpTables.open(spark, data_dir))


def monthly_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate POS and e-commerce revenue by month.

    Months with no orders are omitted.
    """
    return sales.revenue_by_month_and_channel(ErpTables.open(spark, data_dir)["orders"])


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank category names by revenue and report their units sold.

    Order lines are included regardless of order status.
    """
    return sales.rank_categories(ErpTables.open(spark, data_dir))


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue to each category from all of its descendants.

    Supports any depth. Categories whose ancestors form a cycle are kept with null root and depth.
    """
    return sales.roll_up_categories(ErpTables.open(spark, data_dir))


def refund_loss_ranking(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """Rank product names by total refund amount.

    Includes every returned item, whether or not the return was accepted.
    """
    return sales.rank_refund_losses(ErpTables.open(spark, data_dir), size)


def product_margin_and_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit, refund loss and return rate for each product.

    Profit uses the current cost price because the ERP keeps no cost history.
    """
    return sales.compute_product_margins(ErpTables.open(spark, data_dir))


def sales_fact_table(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the `sales_facts` table, partitioned by month.

    Each row is an order line enriched with its order, product, category and profit.
    """
    facts = sales.sales_facts(ErpTables.open(spark, data_dir))
    warehouse = Warehouse.open(spark, target).commit(
        TableWrite("sales_facts", facts, part="month")
    )
    return warehouse.read("sales_facts")


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category by month, by year and overall.

    Distinct counts are not additive across months, but their sketches can be merged. The standard
    error is about 1%.
    """
    return sketches.estimate_distinct_buyers(ErpTables.open(spark, data_dir))


def approx_best_sellers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.001,
    error: float = 0.0002,
) -> DataFrame:
    """Find the variants on at least `min_share` of all order lines, using fixed memory.

    The count error is at most `error` times the number of lines.
    """
    order_items = ErpTables.open(spark, data_dir)["order_items"]
    frequent_variants = sketches.estimate_frequent_values(
        order_items, "product_variant_id", min_share, error
    )
    return frequent_variants.toDF("product_variant_id", "line_count", "total_lines")


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension, with weekdays, spanning the first to the last order date.

    Join sales to it to include days with no sales.
    """
    return store_calendar.build_sales_calendar(
        ErpTables.open(spark, data_dir)["orders"]
    )


def weekday_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weekdays by mean store revenue, lowest first.

    Uses the full calendar, since grouping orders alone would omit days with no sales and inflate
    the means of the weakest weekdays.
    """
    return store_calendar.rank_weekday_sales(ErpTables.open(spark, data_dir)["orders"])


def daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts and revenue per store, zero-filled for charts and averages.

    All stores share one calendar, so a store shows zeros before it opened.
    """
    return store_calendar.daily_sales_by_location(
        ErpTables.open(spark, data_dir)["orders"]
    )


def weekday_average_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's mean weekday revenue over all days and over days with sales only.

    The latter is biased upward, more so for smaller stores. `is_worst` flags each store's weekday
    with the lowest calendar mean.
    """
    return store_calendar.weekday_bias_by_location(
        ErpTables.open(spark, data_dir)["orders"]
    )


def dashboard_report(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    forecast_product: str = FORECAST_PRODUCT,
    anchor_product: str = ANCHOR_PRODUCT,
    test: Months = TEST_QUARTER,
) -> DataFrame:
    """Write the dashboard's nine datasets to the JSON file `target` and return its chart points."""
    erp = ErpTables.open(spark, data_dir)
    document = dashboard.build_dashboard_document(
        erp, forecast_product, anchor_product, test
    )
    path = target or f"{new_scratch_path(spark, 'dashboard')}.json"
    return dashboard.extract_chart_points(publish_json(document, path))
