"""Validate CSV exports against the declared schema and read them as typed tables.

`data_dir` is a directory of CSV files, or a data directory containing the export tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import constraints, export_reports
from tallyhouse.plans.defaults import NEW_EXPORT, OLD_EXPORT
from tallyhouse.sources.erp_schema import ERP_SCHEMA
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.schema import Schema
from tallyhouse.sources.typed_records import validate_records


def column_violations(
    spark: SparkSession, data_dir: str, *, schema: Schema = ERP_SCHEMA
) -> DataFrame:
    """Count schema violations per column.

    Violations are classified as missing, malformed or oversize. Records with the wrong number of
    fields are counted separately, since their values cannot be mapped to columns.
    """
    exports = Exports.open(spark, data_dir)
    return constraints.count_violations_by_column(
        exports, schema, validate_records(exports, schema)
    )


def duplicate_keys(
    spark: SparkSession, data_dir: str, *, schema: Schema = ERP_SCHEMA
) -> DataFrame:
    """Find primary keys that appear in more than one valid record.

    A `version_count` of 1 means exact duplicates; a higher count means conflicting records.
    """
    return constraints.repeated_keys(
        validate_records(Exports.open(spark, data_dir), schema), schema
    )


def orphan_keys(
    spark: SparkSession, data_dir: str, *, schema: Schema = ERP_SCHEMA
) -> DataFrame:
    """Count orphaned records for each declared foreign key in each export.

    Only valid parent and child records are considered. A null foreign key is not a violation.
    """
    exports = Exports.open(spark, data_dir)
    return constraints.count_orphans_by_foreign_key(
        exports, schema, validate_records(exports, schema)
    )


def cascading_orphans(
    spark: SparkSession,
    data_dir: str,
    *,
    export: str = NEW_EXPORT,
    schema: Schema = ERP_SCHEMA,
) -> DataFrame:
    """List the records a cascading delete would remove to restore referential integrity.

    Deleting an orphan also orphans its children. `removal_round` is the number of foreign key
    hops from the record to the missing parent that started the cascade.
    """
    validated_records = validate_records(
        Exports.open(spark, data_dir, export, schema=schema), schema
    )
    return constraints.find_cascading_deletes(
        validated_records, schema
    ).withColumnRenamed("wave", "removal_round")


def polymorphic_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stock movement references an existing source document.

    The referenced table varies by row, which a foreign key constraint cannot express.
    """
    reference_counts = constraints.check_polymorphic_references(
        Exports.open(spark, data_dir),
        ERP_SCHEMA,
        table="stock_movements",
        table_column="reference_table",
        id_column="reference_id",
    )
    return reference_counts.withColumnRenamed("records", "movements")


def typed_orders_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported orders as a typed table without loading them into the warehouse.

    Records that violate the schema are dropped; invalid values are never coerced to null.
    """
    exports = Exports.open(spark, data_dir, schema=ERP_SCHEMA.only("orders"))
    return export_reports.scan_table(exports, "orders")


def variant_attribute_typing(
    spark: SparkSession, data_dir: str, *, export: str = OLD_EXPORT
) -> DataFrame:
    """Parse variant attribute values as numbers, booleans or text.

    The ERP stores them all as text, with the intended type in a lookup table. `conforms` is false
    when a value cannot be parsed as that type.
    """
    exports = Exports.open(
        spark, data_dir, export, schema=export_reports.ATTRIBUTE_TABLES
    )
    return export_reports.parse_attribute_values(exports)


def export_to_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month and category directly from an export, even if it cannot be loaded.

    Keeps the last valid record per id, then drops order lines with a missing parent record.
    """
    exports = Exports.open(spark, data_dir, schema=export_reports.SALES_TABLES)
    return export_reports.monthly_category_sales(exports)
