"""Combine the dashboard's nine datasets into one document."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tallyhouse.functions.dates import WEEKDAY_NAMES, date_literal
from tallyhouse.operators import (
    forecast,
    lookups,
    loyalty,
    sales,
    similarity,
    store_calendar,
)
from tallyhouse.operators.demand import Months
from tallyhouse.operators.purchases import materialize_purchase_profits
from tallyhouse.operators.relational import union_all
from tallyhouse.runtime.tuning import run_concurrently
from tallyhouse.sources.local import create_local_df
from tallyhouse.sources.tables import ErpTables

HISTORY_MONTHS = 12


@dataclass(frozen=True)
class Section:
    """A dataset's layout and the SQL expressions for its chart labels and values.

    If `order` is set, the columns become parallel arrays sorted by that column. Otherwise the
    dataset has a single row, whose columns become scalars.
    """

    order: str | None
    label: str
    value: str


SECTIONS = {
    "sales_kpis": Section(None, "'revenue'", "revenue"),
    "monthly_channel_revenue": Section(
        "month", "month", "pos_revenue + ecommerce_revenue"
    ),
    "weekday_store_sales": Section("weekday", "weekday_name", "mean_revenue"),
    "category_revenue": Section("rank", "category_name", "revenue"),
    "refund_loss_ranking": Section("rank", "product_name", "loss"),
    "customer_profit_ranking": Section("rank", "legal_name", "profit"),
    "loyal_customers": Section("rank", "customer_id", "avg_order_value"),
    "product_demand_forecast": Section(
        "month", "left(string(month), 7)", "nvl(forecast, units)"
    ),
    "similar_products": Section("rank", "name", "similarity"),
}


def build_dashboard_document(
    erp: ErpTables, forecast_name: str, anchor_name: str, test_period: Months
) -> DataFrame:
    """Build one row with a struct per section. Product-specific sections include `for_product`.

    Every section is a top-N list or has a row per month, weekday or category, so the row stays
    small. Sections are computed concurrently, and the customer sections reuse a single join of
    order lines to orders.
    """
    spark = erp["orders"].sparkSession
    lookups.get_min_product_id(erp, forecast_name)
    anchor_id = lookups.get_min_product_id(erp, anchor_name)

    def build_recent_forecast() -> DataFrame:
        is_recent = col("month") >= date_literal(
            test_period.preceding(HISTORY_MONTHS).first
        )
        return forecast.forecast_product(erp, forecast_name, test_period).where(
            is_recent
        )

    def compute_customer_sections() -> dict[str, pa.ChunkedArray]:
        purchases = materialize_purchase_profits(erp)
        return _compute_sections(
            spark,
            similar_products=lambda: similarity.rank_similar_to_anchor(
                purchases, erp["products"], anchor_id
            ),
            loyal_customers=lambda: loyalty.select_loyal_cohort(
                erp, purchases=purchases
            ),
            customer_profit_ranking=lambda: sales.rank_customer_profit(
                erp, purchases=purchases
            ),
        )

    def compute_sales_sections() -> dict[str, pa.ChunkedArray]:
        return _compute_sections(
            spark,
            product_demand_forecast=build_recent_forecast,
            refund_loss_ranking=lambda: sales.rank_refund_losses(erp),
            category_revenue=lambda: sales.rank_categories(erp),
            weekday_store_sales=lambda: _zero_filled_weekday_sales(erp["orders"]),
            monthly_channel_revenue=lambda: sales.revenue_by_month_and_channel(
                erp["orders"]
            ),
            sales_kpis=lambda: sales.compute_sales_kpis(erp),
        )

    section_data = ChainMap(
        *run_concurrently(spark, compute_customer_sections, compute_sales_sections)
    )
    document = spark.createDataFrame(
        pa.table({name: section_data[name] for name in SECTIONS})
    )
    product_by_section = {
        "product_demand_forecast": forecast_name,
        "similar_products": anchor_name,
    }
    return document.withColumns(
        {
            key: col(key).withField("for_product", lit(name))
            for key, name in product_by_section.items()
        }
    )


def extract_chart_points(document: DataFrame) -> DataFrame:
    """Flatten a dashboard document into rows of section, position, label and value."""

    def explode_section(name: str, section: Section) -> DataFrame:
        section_df = document.select(f"{name}.*").drop("for_product")
        entries = (
            arrays_zip(*section_df.columns) if section.order else array(struct("*"))
        )
        points = section_df.select(posexplode(entries)).select("pos", "col.*")
        return points.selectExpr(
            f"'{name}' as section",
            "pos + 1 as position",
            f"cast({section.label} as string) as label",
            f"cast({section.value} as decimal(20,4)) as value",
        )

    return union_all(
        explode_section(name, section) for name, section in SECTIONS.items()
    )


def _compute_sections(
    spark: SparkSession, **builders: Callable[[], DataFrame]
) -> dict[str, pa.ChunkedArray]:
    def compute_section(name: str) -> tuple[str, pa.ChunkedArray]:
        return (
            name,
            _collect_as_struct(builders[name](), SECTIONS[name].order).toArrow()[0],
        )

    return dict(
        run_concurrently(spark, *(partial(compute_section, name) for name in builders))
    )


def _zero_filled_weekday_sales(orders: DataFrame) -> DataFrame:
    """Return sales by weekday, with zeros for weekdays missing from a short date range."""
    weekdays = create_local_df(
        orders.sparkSession,
        enumerate(WEEKDAY_NAMES, 1),
        "weekday int, weekday_name string",
    )
    weekday_sales = weekdays.join(
        store_calendar.rank_weekday_sales(orders), weekdays.columns, "left"
    )
    return weekday_sales.fillna(
        0, ["day_count", "revenue", "mean_revenue", "days_without_sales"]
    )


def _collect_as_struct(df: DataFrame, sort_col: str | None) -> DataFrame:
    if sort_col is None:
        return df.select(struct("*"))
    entry = struct(col(sort_col).alias("sort_key"), "*")
    entries = df.select(entry.alias("entry")).agg(sort_array(collect_list("entry")))
    array_cols = [col(f"entries.{name}").alias(name) for name in df.columns]
    return entries.toDF("entries").select(struct(*array_cols))
