"""ERP table lookups with standardized column names, so analyses can join them by name.

The catalog tables (variant, product, category) are joined first, so order lines are joined once to
the result instead of being shuffled at every step. Unused columns are pruned and never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.errors import ProductError
from tallyhouse.runtime.tuning import broadcast_if_small, prepare_selection_for_join
from tallyhouse.sources.tables import ErpTables


def orders(erp: ErpTables, *columns: str) -> DataFrame:
    """Select order_id and the given columns from the orders table."""
    return erp["orders"].selectExpr("id as order_id", *columns)


def lines(erp: ErpTables) -> DataFrame:
    """Return the order lines, with id renamed to order_item_id."""
    return erp["order_items"].selectExpr(
        "id as order_item_id",
        "order_id",
        "product_variant_id",
        "quantity",
        "unit_price",
        "line_total",
    )


def variants(erp: ErpTables) -> DataFrame:
    """product_variant_id with its product_id and cost_price."""
    return erp["product_variants"].selectExpr(
        "id as product_variant_id", "product_id", "cost_price"
    )


def products(erp: ErpTables) -> DataFrame:
    """product_id with its product_name and category_id."""
    return erp["products"].selectExpr(
        "id as product_id", "name as product_name", "category_id"
    )


def find_products_by_name(erp: ErpTables, name: str) -> DataFrame:
    """Return all products whose name matches exactly. Product names need not be unique."""
    return erp["products"].where(col("name") == name)


def filter_by_product_name(erp: ErpTables, name: str) -> ErpTables:
    """Filter the tables to products with the given name, their variants and their order lines."""
    matched_products = find_products_by_name(erp, name)
    all_variants = erp["product_variants"]
    all_lines = erp["order_items"]
    product_ids = matched_products.selectExpr("id as product_id")
    matched_variants = all_variants.join(product_ids, "product_id", "left_semi")
    matched_variants = prepare_selection_for_join(matched_variants, all_variants)
    variant_ids = matched_variants.selectExpr("id as product_variant_id")
    matched_lines = all_lines.join(variant_ids, "product_variant_id", "left_semi")
    return erp.replacing(
        products=matched_products,
        product_variants=matched_variants,
        order_items=prepare_selection_for_join(matched_lines, all_lines),
    )


def paginate_product_ids(
    erp: ErpTables, name: str, page_size: int = 10_000
) -> Iterator[list[int]]:
    """Yield pages of ascending product ids for a name. Raise `ProductError` if none match."""
    ids = find_products_by_name(erp, name).select("id")
    page = [row.id for row in ids.orderBy("id").take(page_size)]
    if not page:
        raise ProductError(f"no product is named {name!r}")
    yield page
    if len(page) == page_size:
        remaining_rows = ids.where(col("id") > page[-1]).orderBy("id").toLocalIterator()
        while page := [row.id for row in islice(remaining_rows, page_size)]:
            yield page


def get_min_product_id(erp: ErpTables, name: str) -> int:
    """Return the lowest product id for a name. Raise `ProductError` if none match."""
    return next(paginate_product_ids(erp, name, page_size=1))[0]


def categories(erp: ErpTables) -> DataFrame:
    """Return category_id and category_name for each category."""
    return erp["categories"].selectExpr("id as category_id", "name as category_name")


def catalog(erp: ErpTables, *columns: str) -> DataFrame:
    """product_variant_id and the named columns, for variants whose product exists.

    If category_name is among them, the category must exist as well.
    """

    def prune_columns(df: DataFrame, *join_keys: str) -> DataFrame:
        return df.select(
            *(name for name in df.columns if name in (*join_keys, *columns))
        )

    sources = [
        prune_columns(variants(erp), "product_variant_id", "product_id"),
        prune_columns(products(erp), "product_id", "category_id"),
    ]
    lookup = sources[0].join(sources[1], "product_id")
    if "category_name" in columns:
        sources.append(categories(erp))
        lookup = lookup.join(sources[2], "category_id")
    return broadcast_if_small(lookup.select("product_variant_id", *columns), *sources)


def catalog_lines(
    erp: ErpTables, *columns: str, of_orders: DataFrame | None = None
) -> DataFrame:
    """Enrich order lines with the given `catalog` columns, dropping unmatched lines.

    `of_orders` restricts the lines to those orders and adds their columns. That join runs first,
    while the lines are narrow and compress poorly, so compression cannot hide the skew of a very
    large order from Spark.
    """
    order_lines = (
        lines(erp) if of_orders is None else lines(erp).join(of_orders, "order_id")
    )
    return order_lines.join(catalog(erp, *columns), "product_variant_id")
