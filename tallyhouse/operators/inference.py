"""Infer the schema of CSV exports from their data.

Records are padded or truncated to the header width, values are stripped, and blanks are ignored.
All files are profiled in a single aggregation keyed by file and column position, so only a few
statistics per column are shuffled regardless of file size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    expr,
    instr,
    lit,
    lower,
    nullif,
    posexplode,
    struct,
    upper,
    when,
    xxhash64,
)

from tallyhouse.functions.csv import parse_record_fields, split_record, stripped_text
from tallyhouse.functions.literals import string_array_literal
from tallyhouse.functions.text import TYPE_PATTERNS, type_pattern_index
from tallyhouse.operators.key_discovery import is_key_column
from tallyhouse.operators.relational import top_per_group
from tallyhouse.operators.sketches import distinct_estimate, distinct_sketch
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.tuning import broadcast_if_small
from tallyhouse.sources.exports import Exports

COLUMN_KEYS = ["export_name", "file_name", "position", "column_name"]


@dataclass(frozen=True)
class TypeRules:
    """Column name hints and sizing conventions that supplement data-driven type inference."""

    # A column with no values is inferred as numeric if its name contains one of these.
    numeric_hints: Sequence[str] = (
        "amount",
        "price",
        "cost",
        "rate",
        "total",
        "quantity",
        "point",
        "weight",
    )
    # Name substrings that identify code columns, which stay text to preserve leading zeros.
    code_hints: Sequence[str] = (
        "cpf",
        "cnpj",
        "tax_id",
        "phone",
        "cep",
        "postal_code",
        "zip",
        "barcode",
        "access_key",
        "ncm_code",
        "sku",
    )
    # Allowed VARCHAR lengths, and the extra precision added to decimal types.
    text_lengths: Sequence[int] = (10, 20, 30, 50, 100, 150, 255, 500)
    spare_digits: int = 2


def parse_raw_fields(exports: Exports) -> DataFrame:
    """Return each record's original field_count and fields, padded or truncated to header width."""
    records = _table_records(exports).withColumn(
        "found", parse_record_fields(col("record_text"))
    )
    padding = array_repeat(lit(""), col("width") - F.size("found"))
    return records.select(
        "record_id",
        "export_name",
        "file_name",
        F.size("found").alias("field_count"),
        concat(F.slice("found", 1, col("width")), padding).alias("fields"),
    )


def profile_columns(exports: Exports) -> DataFrame:
    """Compute record_count, value_count, type pattern counts and max widths per header column."""
    value = col("value")
    pattern_index = col("shape")
    cells = _explode_fields(exports).withColumns(
        {"shape": type_pattern_index(value), "length": F.length(value)}
    )
    is_type = {family: pattern_index == i for i, family in enumerate(TYPE_PATTERNS)}
    length = col("length")
    dot_position = instr(value, ".")
    integer_length = when(is_type["integer"], length).when(
        is_type["decimal"], dot_position - 1
    )
    profiles = cells.groupBy("file_id", "position").agg(
        count_if(length > 0).alias("value_count"),
        *(
            count_if(is_type[family]).alias(f"{family}_count")
            for family in TYPE_PATTERNS
        ),
        F.max(length).alias("max_length"),
        F.max(integer_length - value.startswith("-").cast("int")).alias("whole_digits"),
        F.max(when(is_type["decimal"], length - dot_position)).alias("fraction_digits"),
        F.max(when(is_type["integer"], _integer_bits(value))).alias("integer_bits"),
    )
    columns = exports.with_record_count(exports.header_columns())
    return columns.join(profiles, ["file_id", "position"], "left").fillna(0)


def infer_columns(exports: Exports, rules: TypeRules = TypeRules()) -> DataFrame:
    """Infer each header column's sql_type, nullability and primary key membership."""
    is_key = is_key_column(col("column_name"), col("header"))
    may_be_null = expr("value_count < record_count or record_count = 0")
    return profile_columns(exports).select(
        *COLUMN_KEYS,
        _infer_sql_type(rules).alias("sql_type"),
        (may_be_null & ~is_key).alias("nullable"),
        is_key.alias("is_key"),
    )


def detect_schema_drift(
    columns: DataFrame, old_export: str, new_export: str
) -> DataFrame:
    """Diff the `infer_columns` output of two exports to find added, removed and changed columns."""

    def first_definition(export_name: str) -> Column:
        definition = struct("position", col("sql_type").alias("type"), "nullable")
        return F.min(when(col("export_name") == export_name, definition))

    definitions = columns.groupBy("file_name", "column_name").agg(
        first_definition(old_export).alias("old"),
        first_definition(new_export).alias("new"),
    )
    return definitions.where("not old <=> new").selectExpr(
        "file_name",
        "column_name",
        "case when old is null then 'added' when new is null then 'removed' else 'changed' end"
        " as change",
        *(
            f"{version}.{attribute} as {version}_{attribute}"
            for attribute in ("position", "type", "nullable")
            for version in ("old", "new")
        ),
    )


def find_mixed_number_formats(exports: Exports) -> DataFrame:
    """Find columns that mix integer and decimal formats, with a count of each format."""
    mixed = profile_columns(exports).where("integer_count > 0 and decimal_count > 0")
    other_count_expr = "value_count - integer_count - decimal_count as other_count"
    return mixed.selectExpr(
        *COLUMN_KEYS, "integer_count", "decimal_count", other_count_expr
    )


def estimate_cardinalities(exports: Exports) -> DataFrame:
    """Return the exact value_count and approximate distinct_values for each header column."""
    value_count = count_if(col("value") != "")
    sketch = distinct_sketch(nullif("value", lit("")))
    counts = (
        _explode_fields(exports)
        .groupBy("file_id", "position")
        .agg(
            value_count.alias("value_count"),
            distinct_estimate(sketch, value_count).alias("distinct_values"),
        )
    )
    columns = exports.header_columns().join(counts, ["file_id", "position"], "left")
    return columns.select(*COLUMN_KEYS, "value_count", "distinct_values").fillna(0)


def sample_records(exports: Exports, size: int, seed: int) -> Exports:
    """Uniformly sample `size` records per file, keeping all records of smaller files.

    The records with the lowest hashes are selected. A prefilter ten standard deviations above the
    expected cutoff drops nearly all other records before the shuffle.
    """
    oversample_size = size + 10 * math.sqrt(size) + 50
    files = exports.table_files().select("file_id")
    record_counts = broadcast_if_small(exports.with_record_count(files), files)
    normalized_hash = xxhash64("record_id", lit(seed)) / 2.0**64 + 0.5
    hashed = exports.records.join(record_counts, "file_id").withColumn(
        "draw", normalized_hash
    )
    candidates = hashed.where(col("draw") * col("record_count") <= oversample_size)
    sampled = top_per_group(candidates, ["file_id"], size, "draw", "record_id")
    return Exports(
        exports.files, materialize(sampled.select(*exports.records.columns), "sample")
    )


def infer_type_families_from_sample(
    exports: Exports, size: int = 2000, seed: int = 0
) -> DataFrame:
    """Return each header column's sample_size and the type_family that fits all sampled values."""
    profiles = profile_columns(sample_records(exports, size, seed))
    return profiles.select(
        *COLUMN_KEYS,
        col("record_count").alias("sample_size"),
        _infer_type_family().alias("type_family"),
    )


def _table_records(exports: Exports) -> DataFrame:
    return exports.records_of(
        exports.table_files().withColumn("width", F.size("header"))
    )


def _explode_fields(exports: Exports) -> DataFrame:
    """Explode records into file_id, position and stripped value, dropping fields past the header."""
    tokens = posexplode(split_record(col("record_text"))).alias("at", "token")
    fields = (
        _table_records(exports).select("file_id", "width", tokens).where("at < width")
    )
    value = stripped_text(col("token"))
    return fields.select(
        "file_id", (col("at") + 1).alias("position"), value.alias("value")
    )


def _integer_bits(value: Column) -> Column:
    """Return the bit width an integer string needs: 32, 64, or 65 if it overflows bigint.

    Failed casts are slow, so the bigint cast is skipped for values that are clearly out of range.
    """
    as_double = value.cast("double")
    return (
        when((F.length(value) <= 9) | as_double.between(-(2**31), 2**31 - 1), 32)
        .when((F.abs(as_double) <= 2.0**63) & value.try_cast("bigint").isNotNull(), 64)
        .otherwise(65)
    )


def _infer_type_family() -> Column:
    """Return the narrowest type family that fits all values of a profiled column."""
    family = when(col("value_count") == 0, "empty")
    for name in TYPE_PATTERNS:
        count_expr = (
            "integer_count + decimal_count" if name == "decimal" else f"{name}_count"
        )
        family = family.when(expr(f"{count_expr} = value_count"), name)
    return family.otherwise("text")


def _infer_sql_type(rules: TypeRules) -> Column:
    def name_matches(hints: Sequence[str]) -> Column:
        return exists(
            string_array_literal(hints),
            lambda hint: lower("column_name").contains(hint),
        )

    def numeric_type(precision: Column, scale: Column) -> Column:
        return concat(lit("NUMERIC("), precision, lit(","), scale, lit(")"))

    lengths = F.filter(lit(list(rules.text_lengths)), lambda n: n >= col("max_length"))
    text_type = coalesce(
        concat(lit("VARCHAR("), array_min(lengths), lit(")")), lit("TEXT")
    )
    int_digits = col("whole_digits")
    scale = col("fraction_digits")
    bits = col("integer_bits")
    integer_type = when(bits == 32, "INTEGER").when(bits == 64, "BIGINT")
    fallback_type = when(name_matches(rules.numeric_hints), "NUMERIC(12,2)").otherwise(
        "TEXT"
    )
    family = _infer_type_family()
    return (
        when(family == "empty", fallback_type)
        .when((family == "text") | name_matches(rules.code_hints), text_type)
        .when(
            family == "integer",
            integer_type.otherwise(numeric_type(int_digits, lit(0))),
        )
        .when(
            family == "decimal",
            numeric_type(int_digits + scale + rules.spare_digits, scale),
        )
        .otherwise(upper(family))
    )
