"""Schema definitions for the 24 tables in a full ERP export."""

from __future__ import annotations

from tallyhouse.sources.schema import Field, Schema, Table


def _varchar_field(name: str, length: int, nullable: bool = False) -> Field:
    return Field(name, f"VARCHAR({length})", nullable)


def _numeric_field(
    name: str, precision: int, scale: int, nullable: bool = False
) -> Field:
    return Field(name, f"NUMERIC({precision},{scale})", nullable)


def _foreign_key_field(name: str, parent_table: str, nullable: bool = False) -> Field:
    return Field(name, "BIGINT", nullable, references=parent_table)


def _entity_table(name: str, *fields: Field) -> Table:
    """Define a table with `id` as its first column and primary key."""
    return Table(name, (Field("id", "BIGINT"), *fields), key=("id",))


def _association_table(
    name: str, left_key: Field, right_key: Field, *fields: Field
) -> Table:
    """Define a table whose two leading foreign keys form its composite primary key."""
    return Table(
        name, (left_key, right_key, *fields), key=(left_key.name, right_key.name)
    )


_IS_ACTIVE_FIELD = Field("is_active", "BOOLEAN")
_CREATED_AT_FIELD = Field("created_at", "TIMESTAMP")
_AUDIT_FIELDS = (_CREATED_AT_FIELD, Field("updated_at", "TIMESTAMP"))
_TAX_RATE_FIELDS = (_numeric_field("icms_rate", 6, 2), _numeric_field("ipi_rate", 6, 2))

_CATALOG_TABLES = (
    _entity_table(
        "categories",
        _varchar_field("name", 20),
        _varchar_field("slug", 20),
        _foreign_key_field("parent_category_id", "categories", nullable=True),
        _IS_ACTIVE_FIELD,
        *_AUDIT_FIELDS,
    ),
    _entity_table(
        "brands",
        _varchar_field("name", 20),
        _varchar_field("country", 10, nullable=True),
        _IS_ACTIVE_FIELD,
        *_AUDIT_FIELDS,
    ),
    _entity_table(
        "products",
        _varchar_field("name", 50),
        Field("description", "TEXT", nullable=True),
        _foreign_key_field("brand_id", "brands"),
        _foreign_key_field("category_id", "categories"),
        _varchar_field("ncm_code", 10),
        _varchar_field("unit_of_measure", 10),
        _IS_ACTIVE_FIELD,
        *_AUDIT_FIELDS,
    ),
    _entity_table(
        "product_variants",
        _foreign_key_field("product_id", "products"),
        _varchar_field("sku", 10),
        _varchar_field("barcode_ean", 20, nullable=True),
        _numeric_field("sale_price", 8, 2),
        _numeric_field("cost_price", 8, 2),
        _numeric_field("weight_kg", 7, 3),
        *_TAX_RATE_FIELDS,
        _IS_ACTIVE_FIELD,
        *_AUDIT_FIELDS,
    ),
    _entity_table(
        "attributes",
        _varchar_field("name", 20),
        _varchar_field("data_type", 10),
    ),
    _association_table(
        "variant_attribute_values",
        _foreign_key_field("product_variant_id", "product_variants"),
        _foreign_key_field("attribute_id", "attributes"),
        _varchar_field("value", 20),
    ),
)

_PARTY_AND_LOCATION_TABLES = (
    _entity_table(
        "customers",
        _varchar_field("person_type", 10),
        _varchar_field("legal_name", 50),
        _varchar_field("trade_name", 30, nullable=True),
        _varchar_field("tax_id", 20),
        _varchar_field("state_registration", 10, nullable=True),
        _varchar_field("email", 50, nullable=True),
        _varchar_field("phone", 20, nullable=True),
        _IS_ACTIVE_FIELD,
        *_AUDIT_FIELDS,
    ),
    _entity_table(
        "addresses",
        _foreign_key_field("customer_id", "customers"),
        _varchar_field("address_type", 10),
        _varchar_field("postal_code", 10),
        _varchar_field("street", 50),
        Field("number", "INTEGER"),
        _varchar_field("complement", 10, nullable=True),
        _varchar_field("district", 50),
        _varchar_field("city", 30),
        _varchar_field("state", 10),
        _varchar_field("country", 10),
        Field("is_primary", "BOOLEAN"),
    ),
    _entity_table(
        "employees",
        _varchar_field("full_name", 30),
        _varchar_field("cpf", 20),
        _varchar_field("email", 50),
        _varchar_field("role", 20),
        _foreign_key_field("primary_location_id", "locations"),
        Field("hire_date", "DATE"),
        Field("termination_date", "DATE", nullable=True),
        _IS_ACTIVE_FIELD,
        *_AUDIT_FIELDS,
    ),
    _entity_table(
        "locations",
        _varchar_field("name", 20),
        _varchar_field("location_type", 10),
        _varchar_field("postal_code", 10),
        _varchar_field("street", 30),
        Field("number", "INTEGER"),
        _varchar_field("complement", 10, nullable=True),
        _varchar_field("district", 30),
        _varchar_field("city", 20),
        _varchar_field("state", 10),
        _varchar_field("country", 10),
        _IS_ACTIVE_FIELD,
        *_AUDIT_FIELDS,
    ),
)

_SALES_TABLES = (
    _entity_table(
        "orders",
        _varchar_field("order_number", 10),
        _varchar_field("channel", 10),
        _foreign_key_field("customer_id", "customers", nullable=True),
        _foreign_key_field("salesperson_id", "employees", nullable=True),
        _foreign_key_field("location_id", "locations"),
        _varchar_field("status", 10),
        _numeric_field("subtotal", 10, 2),
        _numeric_field("discount_amount", 9, 2),
        _numeric_field("total", 10, 2, nullable=True),
        Field("placed_at", "TIMESTAMP", nullable=True),
        *_AUDIT_FIELDS,
    ),
    _entity_table(
        "order_items",
        _foreign_key_field("order_id", "orders"),
        _foreign_key_field("product_variant_id", "product_variants"),
        Field("quantity", "INTEGER"),
        _numeric_field("unit_price", 8, 2),
        *_TAX_RATE_FIELDS,
        _numeric_field("line_total", 9, 2),
    ),
    _entity_table(
        "payments",
        _foreign_key_field("order_id", "orders"),
        _varchar_field("method", 20),
        Field("installments", "INTEGER"),
        _numeric_field("amount", 10, 2),
        _varchar_field("status", 10),
        Field("paid_at", "TIMESTAMP", nullable=True),
        *_AUDIT_FIELDS,
    ),
    _entity_table(
        "fiscal_invoices",
        _foreign_key_field("order_id", "orders"),
        _varchar_field("nfe_number", 20),
        _varchar_field("nfe_access_key", 50),
        Field("series", "INTEGER"),
        Field("issued_at", "TIMESTAMP"),
        _varchar_field("status", 10),
        _numeric_field("total_amount", 10, 2),
        _varchar_field("xml_storage_uri", 100),
        *_AUDIT_FIELDS,
    ),
    _entity_table(
        "returns",
        _varchar_field("return_number", 10),
        _foreign_key_field("order_id", "orders"),
        _foreign_key_field("customer_id", "customers"),
        _foreign_key_field("received_at_location_id", "locations"),
        _varchar_field("status", 10),
        Field("reason", "TEXT", nullable=True),
        _numeric_field("total_refund_amount", 9, 2),
        *_AUDIT_FIELDS,
    ),
    _entity_table(
        "return_items",
        _foreign_key_field("return_id", "returns"),
        _foreign_key_field("order_item_id", "order_items"),
        _numeric_field("quantity", 7, 3),
        _varchar_field("action", 10),
        _foreign_key_field("exchange_variant_id", "product_variants", nullable=True),
        _numeric_field("unit_refund_amount", 8, 2),
    ),
)

_SUPPLY_TABLES = (
    _entity_table(
        "suppliers",
        _varchar_field("legal_name", 30),
        _varchar_field("trade_name", 20, nullable=True),
        _varchar_field("country", 10),
        _varchar_field("tax_id", 20),
        _varchar_field("tax_id_type", 10),
        _varchar_field("email", 30),
        _varchar_field("phone", 20),
        _varchar_field("contact_name", 30),
        _IS_ACTIVE_FIELD,
        *_AUDIT_FIELDS,
    ),
    _association_table(
        "product_suppliers",
        _foreign_key_field("product_variant_id", "product_variants"),
        _foreign_key_field("supplier_id", "suppliers"),
        _varchar_field("supplier_sku", 20, nullable=True),
        _numeric_field("last_quoted_cost", 8, 2),
        Field("lead_time_days", "INTEGER"),
        Field("is_preferred", "BOOLEAN"),
        *_AUDIT_FIELDS,
    ),
    _entity_table(
        "purchase_orders",
        _varchar_field("po_number", 10),
        _foreign_key_field("supplier_id", "suppliers"),
        _foreign_key_field("buyer_id", "employees"),
        _foreign_key_field("destination_location_id", "locations"),
        _varchar_field("status", 20),
        _varchar_field("currency", 10),
        _numeric_field("subtotal", 10, 2),
        _numeric_field("total", 10, 2),
        Field("placed_at", "TIMESTAMP"),
        Field("expected_delivery_at", "DATE", nullable=True),
        *_AUDIT_FIELDS,
    ),
    _entity_table(
        "purchase_order_items",
        _foreign_key_field("purchase_order_id", "purchase_orders"),
        _foreign_key_field("product_variant_id", "product_variants"),
        Field("quantity_ordered", "INTEGER"),
        _numeric_field("unit_cost", 8, 2),
        _numeric_field("line_total", 10, 2),
    ),
    _entity_table(
        "goods_receipts",
        _foreign_key_field("purchase_order_id", "purchase_orders"),
        _foreign_key_field("received_by_employee_id", "employees"),
        Field("received_at", "TIMESTAMP"),
        _varchar_field("notes", 20, nullable=True),
        _CREATED_AT_FIELD,
    ),
    _entity_table(
        "goods_receipt_items",
        _foreign_key_field("goods_receipt_id", "goods_receipts"),
        _foreign_key_field("purchase_order_item_id", "purchase_order_items"),
        _numeric_field("quantity_received", 7, 3),
    ),
    _association_table(
        "stock_levels",
        _foreign_key_field("product_variant_id", "product_variants"),
        _foreign_key_field("location_id", "locations"),
        _numeric_field("quantity_on_hand", 7, 3),
        _numeric_field("reorder_point", 12, 2, nullable=True),
        Field("updated_at", "TIMESTAMP"),
    ),
    _entity_table(
        "stock_movements",
        _foreign_key_field("product_variant_id", "product_variants"),
        _foreign_key_field("location_id", "locations"),
        _varchar_field("movement_type", 20),
        _numeric_field("quantity", 8, 3),
        _varchar_field("reference_table", 20, nullable=True),
        Field("reference_id", "BIGINT", nullable=True),
        _foreign_key_field("employee_id", "employees", nullable=True),
        _varchar_field("notes", 50, nullable=True),
        Field("occurred_at", "TIMESTAMP"),
        _CREATED_AT_FIELD,
    ),
)

ERP_SCHEMA = Schema(
    (*_CATALOG_TABLES, *_PARTY_AND_LOCATION_TABLES, *_SALES_TABLES, *_SUPPLY_TABLES)
)

# Tables whose combined row count is used to validate a load.
CORE_TABLES = ("customers", "orders", "order_items", "payments")

# Input tables for the analysis jobs.
ANALYSIS_TABLES = (
    "categories",
    "customers",
    "products",
    "product_variants",
    "orders",
    "order_items",
    "payments",
    "returns",
    "return_items",
)

# The two `orders.channel` values that reports distinguish.
STORE_CHANNEL = "pos"
WEB_CHANNEL = "ecommerce"
