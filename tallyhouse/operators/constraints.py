"""Check database-style constraints on loaded data and report violations.

`validated` must be the output of `validate_records` for the same schema, or a materialized copy.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import asdict
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    sha2,
    unhex,
    when,
)

from tallyhouse.functions.literals import nested_literal, string_array_literal
from tallyhouse.operators.relational import get_latest_records, union_all
from tallyhouse.runtime.scratch import materialize, new_scratch_path
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.schema import Schema
from tallyhouse.sources.tables import ErpTables
from tallyhouse.sources.typed_records import (
    ERROR_TYPES,
    validate_records,
    get_declared_files,
    parse_valid_records,
    select_typed_rows,
    with_keys,
)

# Sentinel slot that marks a key occurrence as the row's own primary key.
_PRIMARY_KEY_SLOT = -1


def extract_record_keys(validated: DataFrame, schema: Schema) -> DataFrame:
    """Return valid records with their primary key (`key`) and foreign keys (`links`)."""
    return with_keys(parse_valid_records(validated), schema)


def deduplicate_by_key(records: DataFrame) -> DataFrame:
    """Keep the record with the highest record_id per key, plus all records with a null key."""
    fallback_key = when(col("key").isNull(), col("record_id"))
    dedup_columns = ["key", "keyless", "table_number", "export_name"]
    return get_latest_records(
        records.withColumn("keyless", fallback_key), dedup_columns, "record_id"
    ).drop("keyless")


def count_violations_by_column(
    exports: Exports, schema: Schema, validated: DataFrame
) -> DataFrame:
    """Count wrong_width and checked records, and each error type, per file and declared column."""
    file_key = ["export_name", "table_name"]
    # There are few distinct error patterns, so aggregate before exploding to one row per column.
    error_counts = validated.groupBy(*file_key, "faults").count()
    declared_files = get_declared_files(exports, schema).selectExpr(
        *file_key, "0L as count"
    )
    columns_by_table = nested_literal(
        {t.name: t.column_names for t in schema}, "map<string, array<string>>"
    )
    exploded = error_counts.unionByName(
        declared_files, allowMissingColumns=True
    ).select(
        "*", posexplode(columns_by_table[col("table_name")]).alias("at", "column_name")
    )
    conditions = {
        "wrong_width": "faults is null",
        "checked": "faults is not null",
        **{
            error_type: f"get(faults, at) = '{error_type}'"
            for error_type in ERROR_TYPES
        },
    }
    totals = (
        _sum_counts_where(condition).alias(name)
        for name, condition in conditions.items()
    )
    return exploded.groupBy(*file_key, "column_name").agg(*totals)


def repeated_keys(validated: DataFrame, schema: Schema) -> DataFrame:
    """Return duplicate keys among valid records, with counts of records and distinct record texts.

    Texts are compared by SHA-256 digest to avoid shuffling full records.
    """
    key_columns = ["export_name", "table_name", "key"]
    versions = (
        extract_record_keys(validated, schema)
        .where("key is not null")
        .groupBy(*key_columns, unhex(sha2("record_text", 256)))
        .agg(F.count("*").alias("records"), F.min("record_id").alias("record_id"))
    )
    key_counts = versions.groupBy(*key_columns).agg(
        F.sum("records").alias("record_count"),
        F.count("*").alias("version_count"),
        F.min("record_id").alias("first_record_id"),
    )
    return key_counts.where("record_count > 1").withColumnRenamed("key", "key_text")


def count_orphans_by_foreign_key(
    exports: Exports, schema: Schema, validated: DataFrame
) -> DataFrame:
    """Count checked references, orphans and missing_ids per export and foreign key."""
    export_names = exports.files.select("export_name").distinct()
    counts = _count_orphans(
        _extract_key_occurrences(validated, schema), schema, export_names
    )
    return counts.selectExpr(
        "export_name",
        "table_name",
        "column_name",
        "ref_table",
        "row_count - null_refs as checked",
        "orphans",
        "missing_ids",
    )


def find_key_violations(validated: DataFrame, schema: Schema) -> DataFrame:
    """Check all primary and foreign keys of one export in a single pass.

    Returns one row per table (ref_number) with duplicate or missing keys. Each row has the number
    of duplicate keys (repeated_keys), an example duplicate, and the count of orphaned references
    to the table for each foreign key slot.
    """
    key_counts = _count_key_occurrences(
        _extract_key_occurrences(validated, schema), schema
    )
    orphan_counts_sql = ", ".join(
        f"sum(if(holders = 0, counts[{slot}], 0))"
        for slot in _foreign_key_slots(schema)
    )
    return (
        key_counts.where("key is not null and holders != 1")
        .groupBy("ref_number")
        .agg(
            expr("count_if(holders > 1)").alias("repeated_keys"),
            expr("min(key) filter (where holders > 1)").alias("example"),
            expr(f"array({orphan_counts_sql})").alias("orphans"),
        )
    )


def audit_references(erp: ErpTables, schema: Schema) -> DataFrame:
    """Return row_count, null_refs, orphans and missing_ids per foreign key of the typed tables."""
    keys_by_table: dict[str, set[tuple[int, int, str]]] = defaultdict(set)
    for fk in schema.foreign_keys:
        ref_number = schema.number_of(fk.ref_table)
        keys_by_table[fk.table_name].add((ref_number, fk.slot, fk.column_name))
        keys_by_table[fk.ref_table].add(
            (ref_number, _PRIMARY_KEY_SLOT, *schema[fk.ref_table].key)
        )

    def unpivot_keys(table: str) -> DataFrame:
        rows = [
            f"{ref_number}, {slot}, bigint({name})"
            for ref_number, slot, name in sorted(keys_by_table[table])
        ]
        stack_sql = f"stack({len(rows)}, {', '.join(rows)}) as (ref_number, slot, key)"
        return erp[table].selectExpr(stack_sql)

    occurrences = union_all(map(unpivot_keys, keys_by_table))
    return _count_orphans(
        occurrences, schema, scopes=occurrences.sparkSession.range(1).select()
    )


def check_polymorphic_references(
    exports: Exports, schema: Schema, table: str, table_column: str, id_column: str
) -> DataFrame:
    """Check references whose target table is named in the row itself.

    Returns the record count per export and `table_column` value, broken down into without_id,
    resolved and dangling.
    """

    def validate_tables(*tables: str) -> DataFrame:
        return validate_records(exports.declared_in(schema.only(*tables)), schema)

    key_columns = ["export_name", "table_name", "key"]
    rows = select_typed_rows(
        parse_valid_records(validate_tables(table)), schema, table, "export_name"
    )
    references = rows.select("export_name", table_column, col(id_column).cast("string"))
    references = materialize(
        references.toDF(*key_columns).groupBy(*key_columns).count(), "references"
    )

    # Only the referenced tables need to be parsed.
    tables_with_id = string_array_literal(t.name for t in schema if t.key == ("id",))
    referenced_tables = references.where(
        array_contains(tables_with_id, col("table_name"))
    ).select("table_name")
    parent_keys = extract_record_keys(
        validate_tables(
            *(row.table_name for row in referenced_tables.distinct().collect())
        ),
        schema,
    )
    key_counts = (
        references.unionByName(
            parent_keys.selectExpr(*key_columns, "1 as holders"),
            allowMissingColumns=True,
        )
        .groupBy(*key_columns)
        .agg(F.sum("count").alias("count"), F.count("holders").alias("holders"))
        .where("count > 0")
    )
    label = coalesce("table_name", lit("(none)")).alias(table_column)
    return key_counts.groupBy("export_name", label).agg(
        F.sum("count").alias("records"),
        _sum_counts_where("key is null").alias("without_id"),
        _sum_counts_where("holders > 0").alias("resolved"),
        _sum_counts_where("key is not null and holders = 0").alias("dangling"),
    )


def find_cascading_deletes(validated: DataFrame, schema: Schema) -> DataFrame:
    """Iteratively find the records to delete from one export to restore referential integrity.

    Only the latest valid record per key is considered. The first iteration (`wave` in the output)
    deletes records whose parent is missing. Each later iteration reads only the references to
    tables affected by the previous one, and writes only its own deletes.
    """
    spark = validated.sparkSession
    scratch_dir = new_scratch_path(validated.sparkSession, "waves")
    record_columns = ["record_id", "table_name", "table_number", "key"]
    deduplicated = deduplicate_by_key(extract_record_keys(validated, schema)).select(
        *record_columns, "links"
    )
    deduplicated = materialize(deduplicated, "kept")
    references = deduplicated.selectExpr(
        *record_columns, "inline(links) as (ref_number, slot, ref_key)"
    )
    references = references.where("ref_key is not null").hint("rebalance", "ref_number")
    references = materialize(references, "links", partition_by="ref_number")

    def find_child_records(
        child_refs: DataFrame, parents: DataFrame, how: str
    ) -> DataFrame:
        parent_keys = parents.selectExpr("table_number as ref_number", "key as ref_key")
        return (
            child_refs.join(parent_keys, parent_keys.columns, how)
            .select(*record_columns)
            .distinct()
        )

    orphans = find_child_records(references, deduplicated, "left_anti")
    reader = spark.read.schema(orphans.withColumn("wave", lit(0)).schema)
    for iteration in count(1):
        orphans.withColumn("wave", lit(iteration)).write.parquet(
            f"{scratch_dir}/{iteration}"
        )
        frontier, deleted = reader.parquet(
            f"{scratch_dir}/{iteration}"
        ), reader.parquet(f"{scratch_dir}/*")
        if not (
            affected_tables := [
                row[0] for row in frontier.select("table_number").distinct().collect()
            ]
        ):
            return deleted.select("record_id", "table_name", "wave")
        orphans = find_child_records(
            references.where(col("ref_number").isin(affected_tables)),
            frontier,
            "left_semi",
        )
        orphans = orphans.join(deleted, "record_id", "left_anti")


def _extract_key_occurrences(validated: DataFrame, schema: Schema) -> DataFrame:
    primary_key_sql = (
        f"struct(table_number as ref_number, {_PRIMARY_KEY_SLOT} as slot, key as key)"
    )
    occurrences_sql = f"inline(array_append(links, {primary_key_sql}))"
    return extract_record_keys(validated, schema).selectExpr(
        "export_name", occurrences_sql
    )


def _foreign_key_slots(schema: Schema) -> list[int]:
    return sorted({0, *(fk.slot for fk in schema.foreign_keys)})


def _count_key_occurrences(
    occurrences: DataFrame, schema: Schema, *scope_columns: str
) -> DataFrame:
    """Count each key's uses as a primary key (`holders`) and as a foreign key by slot (`counts`).

    An occurrence is a key of table ref_number, taken from either a foreign key slot or the row's
    own primary key. Aggregating them together processes child and parent rows in one pass and one
    shuffle, and map-side partial aggregation avoids skew from hot keys.
    """
    counts_sql = ", ".join(
        f"count_if(slot = {slot})" for slot in _foreign_key_slots(schema)
    )
    return occurrences.groupBy(*scope_columns, "ref_number", "key").agg(
        expr(f"count_if(slot = {_PRIMARY_KEY_SLOT})").alias("holders"),
        expr(f"array({counts_sql})").alias("counts"),
    )


def _count_orphans(
    occurrences: DataFrame, schema: Schema, scopes: DataFrame
) -> DataFrame:
    """Return row_count, null_refs, orphans and missing_ids per `scopes` row and foreign key."""
    group_columns = [*scopes.columns, "ref_number"]
    observed_counts = (
        _count_key_occurrences(occurrences, schema, *scopes.columns)
        .withColumn("is_missing", expr("key is not null and holders = 0"))
        .selectExpr("*", "posexplode(counts) as (slot, count)")
        .where("count > 0")
        .groupBy(*group_columns, "slot")
        .agg(
            F.sum("count").alias("row_count"),
            _sum_counts_where("key is null").alias("null_refs"),
            _sum_counts_where("is_missing").alias("orphans"),
            count_if("is_missing").alias("missing_ids"),
        )
    )
    foreign_keys = schema.foreign_keys
    declared_keys = nested_literal(
        [
            asdict(fk) | {"ref_number": schema.number_of(fk.ref_table)}
            for fk in foreign_keys
        ],
        "array<struct<table_name string, column_name string, ref_table string, "
        "ref_number int, slot int>>",
    )
    expected = scopes.select("*", inline(declared_keys))
    return (
        expected.join(observed_counts, [*group_columns, "slot"], "left")
        .drop("ref_number", "slot")
        .fillna(0)
    )


def _sum_counts_where(condition: str) -> Column:
    """Sum `count` over the rows that match a SQL condition."""
    return expr(f"sum(if({condition}, count, 0))")
