"""Convert inferred columns and keys into schema documents that the loader accepts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import count, groupby
from operator import attrgetter
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, regexp_substr, replace, when

from tallyhouse.functions.literals import case_when
from tallyhouse.operators.inference import COLUMN_KEYS, TypeRules, infer_columns
from tallyhouse.operators.key_discovery import TABLE_ALIASES, resolve_foreign_keys
from tallyhouse.runtime.files import Files
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.schema import MAX_DECIMAL_DIGITS, Field, Schema, Table


def infer_catalog(
    exports: Exports,
    rules: TypeRules = TypeRules(),
    aliases: Mapping[str, str] = TABLE_ALIASES,
) -> DataFrame:
    """Return one row per header column with its type, nullability, key flag and ref_table."""
    foreign_keys = resolve_foreign_keys(exports, aliases).select(
        *COLUMN_KEYS, "ref_table"
    )
    return infer_columns(exports, rules).join(foreign_keys, COLUMN_KEYS, "left")


def annotate_catalog(catalog: DataFrame) -> DataFrame:
    """Add the spark_type each column would be loaded as, and flag unresolved foreign keys."""
    is_unresolved = col("column_name").endswith("_id") & col("ref_table").isNull()
    return catalog.withColumns(
        {"is_unresolved": is_unresolved, "spark_type": _to_spark_type(col("sql_type"))}
    )


def write_schemas(catalog: DataFrame, output_dir: str) -> dict[str, list[str]]:
    """Write `<export name>.schema.json` for each export and return unresolved columns by path."""
    files = Files(catalog.sparkSession)
    unresolved_by_path = {}
    columns = sorted(catalog.collect(), key=attrgetter(*COLUMN_KEYS))
    for export_name, group in groupby(columns, attrgetter("export_name")):
        schema = _build_schema(list(group))
        unresolved = [
            f"{table.name}.{field.name}"
            for table in schema
            for field in table.fields
            if field.name.endswith("_id") and field.references is None
        ]
        path = f"{output_dir.rstrip('/')}/{quote(export_name, safe='')}.schema.json"
        files.write_text(
            path, schema.to_json(unresolved_columns=unresolved) + "\n", replace=True
        )
        unresolved_by_path[path] = unresolved
    return unresolved_by_path


def _to_spark_type(sql_type: Column) -> Column:
    precision = regexp_substr(sql_type, lit(r"(?<=NUMERIC\()[0-9]+")).cast("bigint")
    decimal_type = replace(sql_type, lit("NUMERIC"), lit("decimal"))
    simple_types = ("BOOLEAN", "DATE", "TIMESTAMP", "INTEGER", "BIGINT")
    fallback_type = case_when(
        sql_type,
        {name: Field("any", name).spark_type for name in simple_types},
        "string",
    )
    return when(precision <= MAX_DECIMAL_DIGITS, decimal_type).otherwise(fallback_type)


def _build_schema(columns: Sequence[Row]) -> Schema:
    """Build one export's schema, declaring foreign keys only to tables with an id column."""
    columns_by_file = {
        name: list(rows) for name, rows in groupby(columns, attrgetter("file_name"))
    }
    table_names = dict(
        zip(
            columns_by_file,
            _deduplicate_names(name[: -len(".csv")] for name in columns_by_file),
        )
    )
    tables_with_id = {
        table_names[row.file_name] for row in columns if row.column_name == "id"
    }

    def build_table(file_name: str, rows: list[Row]) -> Table:
        named_rows = list(
            zip(_deduplicate_names(row.column_name for row in rows), rows)
        )
        fields = tuple(
            Field(
                name,
                r.sql_type,
                r.nullable,
                r.ref_table if r.ref_table in tables_with_id else None,
            )
            for name, r in named_rows
        )
        key_columns = tuple(name for name, row in named_rows if row.is_key)
        name = table_names[file_name]
        return Table(
            name,
            fields,
            key_columns[:1] if name in tables_with_id else key_columns,
            file_name,
        )

    return Schema(
        tuple(
            build_table(file_name, rows) for file_name, rows in columns_by_file.items()
        )
    )


def _deduplicate_names(names: Iterable[str]) -> Iterator[str]:
    """Add a numeric suffix to duplicate names, ignoring case because Spark is case-insensitive."""
    seen: set[str] = set()
    for name in names:
        base = name or "unnamed"
        candidates = (
            base if suffix == 1 else f"{base}_{suffix}" for suffix in count(1)
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen.add(unique_name.lower())
        yield unique_name
