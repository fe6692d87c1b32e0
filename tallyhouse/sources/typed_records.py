"""Validate and parse raw records against a declared schema.

Fields map to columns by position. An unquoted empty field is null, text is preserved as is, and
whitespace around any other value is ignored. The schema is embedded as a literal indexed by
table_number (the table's position in it), so one expression handles all tables in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    get,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tallyhouse.functions.csv import split_record, unquote
from tallyhouse.functions.literals import nested_literal, case_when
from tallyhouse.functions.text import (
    TYPE_PATTERNS,
    matches_type_pattern,
    full_match,
    quote_identifier,
    strip,
)
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.tuning import with_column_evaluated_once
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.schema import Field, Schema, Table

ERROR_TYPES = ("missing", "malformed", "oversize")

_SPECS_BY_TABLE = (
    "array<array<struct<at: int, family: string, sql_type: string, max_length: int, "
    "nullable: boolean, ref_number: int, slot: int>>>"
)

# Match valid calendar dates except 29 February, and valid times of day.
_STRICT_DATE_PATTERN = (
    r"[1-9][0-9]{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)
_STRICT_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Fast-path (is_plain) records are only split on commas, so their nulls appear as empty strings.
_CELL_VALUE_SQL = "if(is_plain and cells[{0}] = '', null, cells[{0}])"


def get_declared_files(exports: Exports, schema: Schema) -> DataFrame:
    """Return file_id, export_name, table_number and table_name for the files of declared tables."""
    tables_by_file = nested_literal(
        {
            table.file_name: {"number": i, "name": table.name}
            for i, table in enumerate(schema)
        },
        "map<string, struct<number: int, name: string>>",
    )
    files_df = exports.files.withColumn(
        "table", try_element_at(tables_by_file, "file_name")
    )
    return files_df.where("table is not null").selectExpr(
        "file_id",
        "export_name",
        "table.number as table_number",
        "table.name as table_name",
    )


def validate_records(exports: Exports, schema: Schema) -> DataFrame:
    """Validate every record of the declared tables.

    The result has record_id, export_name, table_number, table_name and record_text, plus:

    - faults: null if the field count is wrong, otherwise an array with one of `ERROR_TYPES` or null
      per field (empty for fast-path records);
    - valid: whether the field count is correct and no field has an error;
    - cleaned: the unquoted, trimmed fields of a valid record, or null if a comma split is enough.
    """
    records_df = exports.records_of(get_declared_files(exports, schema)).drop("file_id")
    is_valid = expr("faults is not null and array_max(faults) is null")
    cleaned_cells = when(is_valid & (size("faults") > 0), _parse_cells(schema))
    validated_df = with_column_evaluated_once(
        records_df, "faults", _record_errors(schema)
    )
    return validated_df.withColumns({"valid": is_valid, "cleaned": cleaned_cells})


def stage_records(validated_df: DataFrame) -> DataFrame:
    """Materialize validated records partitioned by table, for per-table processing."""
    return materialize(validated_df, "staging", partition_by="table_number")


def parse_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid records, split into cells for `select_typed_rows` and `with_keys`."""
    valid_df = validated_df.where("valid").withColumn(
        "is_plain", col("cleaned").isNull()
    )
    return with_column_evaluated_once(
        valid_df, "cells", expr("coalesce(cleaned, split(record_text, ','))")
    )


def select_typed_rows(
    parsed_df: DataFrame, schema: Schema, table: str, *extra_columns: str
) -> DataFrame:
    """Select one table's parsed records as typed columns, preceded by `extra_columns`."""
    casts = [
        f"cast({_CELL_VALUE_SQL.format(i)} as {field.spark_type}) as {quote_identifier(field.name)}"
        for i, field in enumerate(schema[table].fields)
    ]
    return parsed_df.where(f"table_number = {schema.number_of(table)}").selectExpr(
        *extra_columns, *casts
    )


def with_keys(parsed_df: DataFrame, schema: Schema) -> DataFrame:
    """Add each record's keys as normalised strings that match exactly when the typed values do.

    `key` is the primary key, or null if the table has none. `links` is an array of foreign keys,
    each with the parent table's ref_number, its slot among references to that table, and the key.
    """
    return parsed_df.withColumns(
        {"key": _primary_key(schema), "links": _foreign_keys(schema)}
    )


@cache
def _record_errors(schema: Schema) -> Column:
    """Return a record's errors. Most match a strict fast-path regex and skip per-field checks."""
    text = col("record_text")
    specs = _all_field_specs(schema)
    strict_matches = {
        i: full_match(text, _strict_record_pattern(table))
        for i, table in enumerate(schema)
    }
    return when(case_when(col("table_number"), strict_matches, False), array()).when(
        size(split_record(text)) == size(specs),
        zip_with(
            _parse_cells(schema),
            specs,
            lambda cell, spec: _cell_error(cell, spec, schema),
        ),
    )


@cache
def _parse_cells(schema: Schema) -> Column:
    def parse_cell(token: Column, spec: Column) -> Column:
        text = unquote(token)
        return (
            when(token == "", None)
            .when(spec["family"] == "text", text)
            .otherwise(strip(text))
        )

    return zip_with(
        split_record(col("record_text")), _all_field_specs(schema), parse_cell
    )


@cache
def _primary_key(schema: Schema) -> Column:
    specs = _field_specs(schema, lambda table: table.key)
    key_parts = transform(specs, lambda spec: _normalise_key(spec, schema))
    return when(size(specs) > 0, concat_ws("|", key_parts))


@cache
def _foreign_keys(schema: Schema) -> Column:
    def get_foreign_key_columns(table: Table) -> list[str]:
        return [
            fk.column_name for fk in schema.foreign_keys if fk.table_name == table.name
        ]

    def build_foreign_key(spec: Column) -> Column:
        key = _normalise_key(spec, schema).alias("key")
        return struct(
            spec["ref_number"].alias("ref_number"), spec["slot"].alias("slot"), key
        )

    return transform(_field_specs(schema, get_foreign_key_columns), build_foreign_key)


def _all_field_specs(schema: Schema) -> Column:
    return _field_specs(schema, lambda table: table.column_names)


def _field_specs(
    schema: Schema, get_columns: Callable[[Table], Iterable[str]]
) -> Column:
    """Return the field specs for the selected columns of each record's table."""
    fk_specs = {
        (fk.table_name, fk.column_name): {
            "ref_number": schema.number_of(fk.ref_table),
            "slot": fk.slot,
        }
        for fk in schema.foreign_keys
    }

    def build_spec(table: Table, name: str) -> dict:
        index = table.column_names.index(name)
        field = table.fields[index]
        return {
            "at": index,
            "family": field.family,
            "sql_type": field.sql_type,
            "max_length": (
                field.limits[0] if field.family == "text" and field.limits else None
            ),
            "nullable": table.allows_null(field),
            **fk_specs.get((table.name, name), {}),
        }

    specs_by_table = [
        [build_spec(table, name) for name in get_columns(table)] for table in schema
    ]
    return get(nested_literal(specs_by_table, _SPECS_BY_TABLE), "table_number")


def _normalise_key(spec: Column, schema: Schema) -> Column:
    """Return a canonical key string (`007` becomes `7`), escaping composite key delimiters."""
    cell = get("cells", spec["at"])
    value = when(~col("is_plain") | (cell != ""), cell)
    spark_types = {
        field.sql_type: field.spark_type
        for table in schema
        for field in table.fields
        if (field.references or field.name in table.key)
        and field.spark_type != "string"
    }
    casts = {
        sql_type: value.cast(dtype).cast("string")
        for sql_type, dtype in spark_types.items()
    }
    # Most keys are integers without a sign or leading zero, so they need no normalisation.
    is_canonical = col("is_plain") & (spec["family"] == "integer") & (cell >= "1")
    escaped = regexp_replace(value, r"[\\|]", r"\\$0")
    return when(is_canonical, cell).otherwise(
        case_when(spec["sql_type"], casts, escaped)
    )


def _cell_error(cell: Column, spec: Column, schema: Schema) -> Column:
    fields_by_type = {
        f.sql_type: f for table in schema for f in table.fields if f.family != "text"
    }
    fields_by_family = {field.family: field for field in fields_by_type.values()}
    malformed_checks = {
        family: ~_is_well_formed(cell, field)
        for family, field in fields_by_family.items()
    }
    overflow_checks = {
        sql_type: _exceeds_precision(cell, field)
        for sql_type, field in fields_by_type.items()
        if field.family in ("integer", "decimal")
    }
    return (
        when(cell.isNull(), when(~spec["nullable"], "missing"))
        .when(case_when(spec["family"], malformed_checks, False), "malformed")
        .when(F.length(cell) > spec["max_length"], "oversize")
        .when(case_when(spec["sql_type"], overflow_checks, False), "oversize")
    )


def _is_well_formed(cell: Column, field: Field) -> Column:
    matches_pattern = matches_type_pattern(cell, field.family)
    if field.family not in ("date", "timestamp"):
        return matches_pattern
    return (
        matches_pattern
        & ~cell.startswith("0000")
        & cell.try_cast(field.spark_type).isNotNull()
    )


def _exceeds_precision(cell: Column, field: Field) -> Column:
    if field.spark_type != "string":
        return cell.try_cast(field.spark_type).isNull()
    precision, scale = field.limits
    return F.length(regexp_extract(cell, "^-?0*([0-9]*)", 1)) > precision - scale


def _strict_record_pattern(table: Table) -> str:
    """Build the fast-path regex for valid, unquoted, unpadded records. Non-matches may be valid."""
    return ",".join(
        (
            f"(?:{_strict_field_pattern(field)})?+"
            if table.allows_null(field)
            else _strict_field_pattern(field)
        )
        for field in table.fields
    )


def _strict_field_pattern(field: Field) -> str:
    def repeat_up_to(max_count: int, char_class: str) -> str:
        return f"{char_class}{{1,{max_count}}}+" if max_count > 0 else "(?!)"

    match field.family, field.limits:
        case "text", (length,):
            return repeat_up_to(length, '[^,"]')
        case "text", _:
            return '[^,"]++'
        case "integer", _:
            return "-?" + repeat_up_to(9 if field.spark_type == "int" else 18, "[0-9]")
        case "decimal", (precision, scale):
            return rf"-?{repeat_up_to(precision - scale, '[0-9]')}(?:\.{repeat_up_to(scale, '[0-9]')})?+"
        case "date", _:
            return _STRICT_DATE_PATTERN
        case "timestamp", _:
            return f"{_STRICT_DATE_PATTERN}[ T]{_STRICT_TIME_PATTERN}"
    return TYPE_PATTERNS["boolean"]
