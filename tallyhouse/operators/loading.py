"""Load one CSV export into typed tables without cleaning the data.

Records are validated once and written to a staging table partitioned by declared table. Constraint
checks and typed writes all read from staging, and the new tables are committed atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from tallyhouse.errors import LoadRejectedError, WarehouseError
from tallyhouse.functions.literals import string_array_literal
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.constraints import (
    find_key_violations,
    count_violations_by_column,
    extract_record_keys,
)
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.schema import Schema
from tallyhouse.sources.typed_records import (
    ERROR_TYPES,
    validate_records,
    get_declared_files,
    parse_valid_records,
    stage_records,
    select_typed_rows,
)
from tallyhouse.sources.warehouse import Warehouse, TableWrite

QUARANTINE_TABLE = "quarantine"
REJECTION_REASONS = ("wrong_width", "bad_value", "superseded")


def plan_load(exports: Exports, schema: Schema) -> DataFrame:
    """Return file_found, record_count and export_total for each export and declared table."""
    files = exports.with_record_count(get_declared_files(exports, schema))
    table_name = explode(string_array_literal(schema.table_names)).alias("table_name")
    expected = exports.files.select("export_name").distinct().select("*", table_name)
    export_window = Window.partitionBy("export_name")
    return expected.join(files, expected.columns, "left").select(
        *expected.columns,
        col("file_id").isNotNull().alias("file_found"),
        zero_if_null("record_count").alias("record_count"),
        F.sum(zero_if_null("record_count")).over(export_window).alias("export_total"),
    )


def require_files(export: Exports, schema: Schema) -> None:
    """Raise `LoadRejectedError` if the export is missing the file for any declared table."""
    found_tables = {
        row.table_name for row in get_declared_files(export, schema).collect()
    }
    if missing := [
        table.file_name for table in schema if table.name not in found_tables
    ]:
        raise LoadRejectedError([f"{name} is missing" for name in missing])


def load_strict(
    export: Exports, schema: Schema, warehouse: Warehouse, *, reset: bool = True
) -> Warehouse:
    """Overwrite the declared tables with an export, or raise `LoadRejectedError` and change nothing.

    Files, records and keys are validated in that order, cheapest first, stopping at the first step
    that fails. Other tables are unaffected. If `reset` is false and a declared table already
    exists, `WarehouseError` is raised.
    """
    if not reset and (
        existing := [name for name in schema.table_names if name in warehouse]
    ):
        raise WarehouseError(f"tables exist and reset is off: {', '.join(existing)}")
    require_files(export, schema)
    staged = stage_records(validate_records(export, schema))
    if violations := _find_record_violations(
        export, schema, staged
    ) or _find_key_violations(schema, staged):
        raise LoadRejectedError(violations)
    return warehouse.commit(*_build_table_writes(staged, schema))


def load_lenient(export: Exports, schema: Schema, warehouse: Warehouse) -> Warehouse:
    """Load the last valid record per key and quarantine the rest with a rejection reason.

    Foreign keys are not validated, and a missing file produces an empty table.
    """
    if QUARANTINE_TABLE in schema.table_names:
        raise WarehouseError(
            f"the table name {QUARANTINE_TABLE} is reserved for rejected records"
        )
    staged = stage_records(validate_records(export, schema))
    dedup_key = ["table_number", "key"]
    keyed = extract_record_keys(staged, schema)
    duplicate_keys = (
        keyed.groupBy(*dedup_key)
        .agg(F.max("record_id").alias("winner"), count("key").alias("holders"))
        .where("holders > 1")
    )
    record_columns = ["record_id", "table_name", "record_text"]
    duplicates = keyed.join(materialize(duplicate_keys, "contested"), dedup_key).where(
        "record_id < winner"
    )
    superseded = materialize(
        duplicates.selectExpr(*record_columns, "'superseded' as outcome"), "superseded"
    )
    invalid = staged.where("not valid").selectExpr(
        *record_columns, "if(faults is null, 'wrong_width', 'bad_value') as outcome"
    )
    writes = _build_table_writes(
        staged.join(superseded, "record_id", "left_anti"), schema
    )
    return warehouse.commit(
        *writes, TableWrite(QUARANTINE_TABLE, invalid.union(superseded))
    )


def _build_table_writes(staged: DataFrame, schema: Schema) -> list[TableWrite]:
    parsed = parse_valid_records(staged)
    return [
        TableWrite(name, select_typed_rows(parsed, schema, name))
        for name in schema.table_names
    ]


def _find_record_violations(
    export: Exports, schema: Schema, staged: DataFrame
) -> list[str]:
    """Return error messages for the tables and columns that have invalid records."""
    invalid = staged.where("not valid")
    if invalid.isEmpty():
        return []
    messages = set()
    for row in count_violations_by_column(export, schema, invalid).collect():
        if row.wrong_width:
            messages.add(
                f"{row.table_name}: {row.wrong_width} record(s) of the wrong width"
            )
        for error_type in ERROR_TYPES:
            if row[error_type]:
                messages.add(
                    f"{row.table_name}.{row.column_name}: {row[error_type]} {error_type} value(s)"
                )
    return sorted(messages)


def _find_key_violations(schema: Schema, staged: DataFrame) -> list[str]:
    """Return an error message for each violated primary or foreign key constraint."""
    messages = []
    for row in find_key_violations(staged, schema).collect():
        table = schema.table_names[row.ref_number]
        if row.repeated_keys:
            messages.append(
                f"{table}: {row.repeated_keys} repeated key(s), such as {row.example}"
            )
        messages += [
            f"{key.table_name}.{key.column_name}: {row.orphans[key.slot]} not in {table}"
            for key in schema.foreign_keys
            if key.ref_table == table and row.orphans[key.slot]
        ]
    return sorted(messages)
