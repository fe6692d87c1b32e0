"""Derive inserts, updates and deletes by diffing two full export snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    array_position,
    col,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyhouse.functions.csv import split_record, get_stripped_field
from tallyhouse.functions.literals import nested_literal
from tallyhouse.runtime.tuning import broadcast_if_small, with_column_evaluated_once
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.schema import Schema


def diff_snapshots(
    exports: Exports, schema: Schema, old_export: str, new_export: str
) -> DataFrame:
    """Return one row per changed key in each declared table, with the new record if there is one.

    Fields are matched by header name and compared as stripped text, so columns present in only one
    export are ignored. Duplicate keys keep their last record, and incomplete keys are skipped.
    Only the key is parsed before the shuffle; the other fields are parsed only where the record
    text or headers differ.
    """
    files = _get_comparable_files(exports, schema, old_export, new_export)
    key = transform(
        "key_positions", lambda position: get_stripped_field(col("tokens"), position)
    )
    records = with_column_evaluated_once(exports.tokens_of(files), "key", key).where(
        ~array_contains("key", "")
    )

    def latest_record(export_name: str) -> Column:
        record = struct("record_id", "record_text")
        return F.max(when(col("export_name") == export_name, record))

    versions = records.groupBy("key", "table_name").agg(
        latest_record(old_export).alias("old"), latest_record(new_export).alias("new")
    )
    headers = files.select("table_name", "old_header", "new_header").distinct()
    candidates = versions.join(
        broadcast_if_small(headers, exports.files), "table_name"
    ).where("not (old.record_text <=> new.record_text and old_header <=> new_header)")
    for side in ("old", "new"):
        tokens = split_record(col(f"{side}.record_text"))
        candidates = with_column_evaluated_once(candidates, f"{side}_tokens", tokens)
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(size("changed") > 0, "update")
    )
    changes = with_column_evaluated_once(
        candidates, "changed", _changed_columns()
    ).select(
        "table_name",
        array_join("key", "|").alias("key_text"),
        change_type.alias("change_type"),
        when(change_type == "update", array_join("changed", ",")).alias(
            "changed_columns"
        ),
        col("new.record_text").alias("new_record"),
    )
    return changes.where(col("change_type").isNotNull())


def _get_comparable_files(
    exports: Exports, schema: Schema, old_export: str, new_export: str
) -> DataFrame:
    """Return the declared files that contain all their key columns, with both exports' headers."""
    tables_by_file = nested_literal(
        {
            table.file_name: {"name": table.name, "key": table.key}
            for table in schema
            if table.key
        },
        "map<string, struct<name: string, key: array<string>>>",
    )
    table = try_element_at(tables_by_file, col("file_name"))

    def export_header(export_name: str) -> Column:
        header = when(col("export_name") == export_name, col("header"))
        return F.max(header).over(Window.partitionBy("file_name"))

    files = exports.table_files().where(
        col("export_name").isin(old_export, new_export) & table.isNotNull()
    )
    files = files.select(
        "file_id",
        "export_name",
        table["name"].alias("table_name"),
        transform(table["key"], lambda name: _header_position("header", name)).alias(
            "key_positions"
        ),
        export_header(old_export).alias("old_header"),
        export_header(new_export).alias("new_header"),
    )
    return files.where(~array_contains("key_positions", 0))


def _changed_columns() -> Column:
    def field_value(side: str, name: Column) -> Column:
        return get_stripped_field(
            col(f"{side}_tokens"), _header_position(f"{side}_header", name)
        )

    common_columns = array_intersect("new_header", "old_header")
    changed = F.filter(
        common_columns,
        lambda name: field_value("old", name) != field_value("new", name),
    )
    return when(col("old").isNotNull() & col("new").isNotNull(), changed)


def _header_position(header_col: str, name: Column) -> Column:
    return array_position(header_col, name).cast("int")
