"""Reports computed directly from a raw export, without loading it first."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, when

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import money_sum
from tallyhouse.functions.text import matches_type_pattern, strip
from tallyhouse.operators.relational import get_latest_records
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.tuning import run_concurrently
from tallyhouse.sources.erp_schema import ERP_SCHEMA
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.typed_records import (
    validate_records,
    parse_valid_records,
    select_typed_rows,
)

SALES_TABLES = ERP_SCHEMA.only(
    "orders", "order_items", "product_variants", "products", "categories"
)
ATTRIBUTE_TABLES = ERP_SCHEMA.only("attributes", "variant_attribute_values")


def scan_table(exports: Exports, table: str) -> DataFrame:
    """Read a table's valid records from all exports: record_id, export_name and typed columns."""
    validated = validate_records(
        exports.declared_in(ERP_SCHEMA.only(table)), ERP_SCHEMA
    )
    return select_typed_rows(
        parse_valid_records(validated), ERP_SCHEMA, table, "record_id", "export_name"
    )


def monthly_category_sales(exports: Exports) -> DataFrame:
    """Aggregate revenue, units and order_count by export, month and category name."""
    columns_by_table = {
        "order_items": ("order_id", "product_variant_id", "quantity", "line_total"),
        "orders": ("id as order_id", "placed_at"),
        "product_variants": ("id as product_variant_id", "product_id"),
        "products": ("id as product_id", "category_id"),
        "categories": ("id as category_id", "name as category_name"),
    }
    lines, orders, variants, products, categories = run_concurrently(
        exports.files.sparkSession,
        *(
            partial(_get_latest_records, exports, table, *columns)
            for table, columns in columns_by_table.items()
        ),
    )
    products_with_category = products.join(categories, ["export_name", "category_id"])
    catalog = variants.join(products_with_category, ["export_name", "product_id"])
    return (
        lines.join(catalog, ["export_name", "product_variant_id"])
        .join(orders.where(col("placed_at").isNotNull()), ["export_name", "order_id"])
        .groupBy(
            "export_name", month_start("placed_at").alias("month"), "category_name"
        )
        .agg(
            money_sum("line_total").alias("revenue"),
            F.sum("quantity").alias("units"),
            count_distinct("order_id").alias("order_count"),
        )
    )


def parse_attribute_values(exports: Exports) -> DataFrame:
    """Cast each attribute value to its declared data_type and flag whether it conforms."""
    values = scan_table(exports, "variant_attribute_values")
    attributes = _get_latest_records(
        exports,
        "attributes",
        "id as attribute_id",
        "name as attribute_name",
        "data_type",
    )
    text = strip(col("value"))
    data_type = col("data_type")
    is_number = (data_type == "number") & matches_type_pattern(text, "decimal")
    is_boolean = (data_type == "boolean") & matches_type_pattern(text, "boolean")
    typed_values = values.join(attributes, ["export_name", "attribute_id"]).select(
        "record_id",
        "product_variant_id",
        "attribute_name",
        when(is_number, text.cast("double")).alias("number_value"),
        when(is_boolean, text.cast("boolean")).alias("boolean_value"),
        when(~data_type.isin("number", "boolean"), text).alias("text_value"),
    )
    conforms_sql = "number_value is not null or boolean_value is not null or text_value is not null"
    return typed_values.withColumn("conforms", expr(conforms_sql))


def _get_latest_records(exports: Exports, table: str, *columns: str) -> DataFrame:
    """Return export_name and `columns` from the latest valid record per id and export.

    The result is materialized so that joins have accurate size statistics and can split hot keys.
    """
    latest_records = get_latest_records(
        scan_table(exports, table), ["id", "export_name"], "record_id"
    )
    return materialize(latest_records.selectExpr("export_name", *columns), table)
