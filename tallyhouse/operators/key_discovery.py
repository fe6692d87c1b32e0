"""Infer primary and foreign keys from export headers and validate them against the data.

Values are stripped and compared as strings, so `007` and `7` are different keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    array_position,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tallyhouse.functions.csv import get_stripped_field
from tallyhouse.functions.literals import nested_literal
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.relational import get_latest_records
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.tuning import broadcast_if_small
from tallyhouse.sources.exports import Exports

# Maps role names and short names used in column names to the tables they reference.
TABLE_ALIASES = {
    "salesperson": "employees",
    "buyer": "employees",
    "variant": "product_variants",
}


def is_key_column(name: Column, header: Column) -> Column:
    """Check if a column is in the primary key: `id` if present, otherwise all `*_id` columns."""
    return when(array_contains(header, "id"), name == "id").otherwise(
        name.endswith("_id")
    )


def profile_primary_keys(exports: Exports) -> DataFrame:
    """Return inferred key_columns, blank and distinct key counts, and key validity per table file."""
    header = col("header")
    positions = transform(
        header, lambda name, i: when(is_key_column(name, header), i + 1)
    )
    files = exports.table_files().withColumn("positions", array_compact(positions))
    has_key = size("positions") > 0

    key = transform("positions", lambda pos: get_stripped_field(col("tokens"), pos))
    keys = exports.tokens_of(files.where(has_key)).select("file_id", key.alias("key"))
    is_blank = array_contains("key", "")
    counts = (
        keys.groupBy("file_id", "key")
        .count()
        .groupBy("file_id")
        .agg(
            F.sum(when(is_blank, col("count"))).alias("blank_keys"),
            count_if(~is_blank).alias("distinct_keys"),
        )
    )
    metrics = {
        "key_columns": array_join(
            transform("positions", lambda pos: header[pos - 1]), ","
        ),
        "blank_keys": zero_if_null("blank_keys"),
        "distinct_keys": zero_if_null("distinct_keys"),
        "holds": zero_if_null("distinct_keys") == col("record_count"),
    }
    profiles = exports.with_record_count(files).join(counts, "file_id", "left")
    return profiles.withColumns(
        {name: when(has_key, x) for name, x in metrics.items()}
    ).select(
        "export_name",
        "file_name",
        "key_columns",
        "record_count",
        "blank_keys",
        "distinct_keys",
        "holds",
    )


def resolve_foreign_keys(
    exports: Exports, aliases: Mapping[str, str] = TABLE_ALIASES
) -> DataFrame:
    """Resolve each `<base>_id` header column to a ref_table by name, or null if none matches.

    The base and each of its underscore-delimited suffixes are matched against the export's
    singularized table names and the aliases. Matches are ranked by full base over suffix, then
    table name over alias, then longest suffix, then last file name. ref_file_id is null when an
    alias refers to a table that is missing from the export.
    """
    columns = exports.header_columns().where(col("column_name").endswith("_id"))
    words = split(regexp_replace("column_name", r"_id\z", ""), "_")
    suffixes = transform(
        words, lambda _, i: array_join(F.slice(words, i + 1, size(words)), "_")
    )
    candidates = columns.select(
        "file_id",
        "export_name",
        "file_name",
        "position",
        "column_name",
        posexplode(suffixes).alias("skipped_words", "term"),
    )
    priority = struct(
        col("ref_table").isNotNull(),
        col("skipped_words") == 0,
        ~col("is_alias"),
        length("term"),
        "ref_file_name",
    )
    matches = candidates.join(
        _table_name_variants(exports, aliases), ["export_name", "term"], "left"
    )
    best_matches = get_latest_records(
        matches.withColumn("merit", priority), ["file_id", "position"], "merit"
    )
    return best_matches.select(
        *candidates.drop("skipped_words", "term").columns, "ref_table", "ref_file_id"
    )


def profile_foreign_keys(
    exports: Exports, aliases: Mapping[str, str] = TABLE_ALIASES
) -> DataFrame:
    """Compute the fraction of each foreign key's distinct values found among the referenced ids."""
    foreign_keys = materialize(resolve_foreign_keys(exports, aliases), "links")
    id_columns = exports.table_files().select(
        "file_id", array_position("header", "id").cast("int").alias("position")
    )
    # Match foreign key values to the ids they reference by grouping both on target file and value.
    key_columns = foreign_keys.selectExpr(
        "file_id", "position", "ref_file_id", "false as is_id"
    ).union(
        id_columns.where("position > 0").selectExpr(
            "file_id", "position", "file_id", "true"
        )
    )
    key_columns = key_columns.groupBy("file_id").agg(
        collect_list(struct("position", "ref_file_id", "is_id")).alias("roles")
    )
    records = exports.tokens_of(
        broadcast_if_small(key_columns, foreign_keys, exports.files)
    )
    cells = records.select("file_id", "tokens", inline("roles"))
    value = get_stripped_field(col("tokens"), col("position")).alias("value")
    values = cells.groupBy(value, "ref_file_id").agg(
        F.max("is_id").alias("is_contained"),
        collect_set(when(~col("is_id"), struct("file_id", "position"))).alias("users"),
    )
    counts = (
        values.select("value", "is_contained", inline("users"))
        .groupBy("file_id", "position")
        .agg(
            expr("count_if(value != '')").alias("distinct"),
            expr("count_if(value != '' and is_contained)").alias("contained"),
        )
    )
    contained_count = when(col("ref_table").isNotNull(), zero_if_null("contained"))
    return foreign_keys.join(counts, ["file_id", "position"], "left").select(
        "export_name",
        "file_name",
        "position",
        "column_name",
        "ref_table",
        zero_if_null("distinct").alias("distinct_values"),
        contained_count.alias("contained_values"),
        try_divide(contained_count, "distinct").alias("containment"),
    )


def _table_name_variants(exports: Exports, aliases: Mapping[str, str]) -> DataFrame:
    """Return the singular names and aliases that columns may use to reference an export's tables."""
    tables = exports.table_files().selectExpr(
        "export_name",
        "table_name as ref_table",
        "file_id as ref_file_id",
        "file_name as ref_file_name",
    )
    name = col("ref_table")
    singular = when(
        name.endswith("ies"), regexp_replace(name, r"ies\z", "y")
    ).otherwise(regexp_replace(name, r"(?:(?<=ss|ch|sh|x)es|s)\z", ""))
    alias_entries = explode(nested_literal(dict(aliases), "map<string, string>"))
    by_alias = (
        tables.select("export_name")
        .distinct()
        .select("export_name", alias_entries.alias("term", "ref_table"))
        .join(tables, ["export_name", "ref_table"], "left")
    )
    by_name = tables.withColumns({"term": singular, "is_alias": lit(False)})
    return by_name.unionByName(by_alias.withColumn("is_alias", lit(True)))
