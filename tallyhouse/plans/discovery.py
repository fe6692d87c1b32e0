"""Profiling and schema inference jobs for CSV exports that have no declared schema.

`data_dir` is a directory of CSV files, or a data directory with the export tables. `rules` defines
type hints based on column names, and `aliases` maps terms such as `buyer` to table names.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import inference, key_discovery, schema_catalog
from tallyhouse.operators.inference import TypeRules
from tallyhouse.operators.key_discovery import TABLE_ALIASES
from tallyhouse.plans.defaults import NEW_EXPORT, OLD_EXPORT
from tallyhouse.runtime.scratch import materialize, new_scratch_path
from tallyhouse.sources.exports import Exports

log = logging.getLogger(__name__)


def raw_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of all table files into string fields without applying a schema.

    Records are padded or truncated to the header length; field_count holds the original count.
    """
    return inference.parse_raw_fields(Exports.open(spark, data_dir))


def infer_export_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    rules: TypeRules = TypeRules(),
    aliases: Mapping[str, str] = TABLE_ALIASES,
) -> DataFrame:
    """Infer each column's type, nullability and primary key membership from a full scan.

    Each export's schema, including foreign keys inferred from column names, is written to the
    `target` directory in the format that `load_export` accepts.
    """
    catalog = schema_catalog.infer_catalog(
        Exports.open(spark, data_dir), rules, aliases
    )
    catalog = materialize(catalog, "catalog")
    unresolved_by_path = schema_catalog.write_schemas(
        catalog, target or new_scratch_path(spark, "schemas")
    )
    for path, unresolved in unresolved_by_path.items():
        log.info(
            "wrote %s; unresolved references: %s", path, ", ".join(unresolved) or "none"
        )
    return catalog.drop("ref_table")


def export_data_dictionary(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: TypeRules = TypeRules(),
    aliases: Mapping[str, str] = TABLE_ALIASES,
) -> DataFrame:
    """Build a data dictionary from the inferred schema, for review before the first load.

    It lists each column's type, key membership, referenced table and Spark type.
    is_unresolved flags the `*_id` columns whose parent table must be specified manually.
    """
    catalog = schema_catalog.infer_catalog(
        Exports.open(spark, data_dir), rules, aliases
    )
    return schema_catalog.annotate_catalog(catalog)


def sampled_type_inference(
    spark: SparkSession, data_dir: str, *, sample_size: int = 2000, seed: int = 0
) -> DataFrame:
    """Quickly infer each column's type family from a sample of each file.

    Only the sample is parsed, so rare outliers can be missed. Small files are parsed in full.
    """
    return inference.infer_type_families_from_sample(
        Exports.open(spark, data_dir), sample_size, seed
    )


def mixed_number_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that mix integer and decimal formats, such as `107` and `107.000`.

    These columns must be loaded as decimals, even if their first records look like integers.
    """
    return inference.find_mixed_number_formats(Exports.open(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column.

    Cardinality near the value count suggests a key; low cardinality suggests a categorical column.
    """
    return inference.estimate_cardinalities(Exports.open(spark, data_dir))


def discover_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a candidate primary key for each table file, with supporting statistics.

    The candidate is `id`, or else all `*_id` columns. It is valid if unique and never missing.
    """
    return key_discovery.profile_primary_keys(Exports.open(spark, data_dir))


def discover_foreign_keys(
    spark: SparkSession, data_dir: str, *, aliases: Mapping[str, str] = TABLE_ALIASES
) -> DataFrame:
    """Propose a parent table for each `*_id` column, with supporting statistics.

    Containment far below 1 reveals an incorrect match before it fails a load. Columns with no
    matching table are kept in the output for manual review.
    """
    return key_discovery.profile_foreign_keys(Exports.open(spark, data_dir), aliases)


def export_schema_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    old: str = OLD_EXPORT,
    new: str = NEW_EXPORT,
    rules: TypeRules = TypeRules(),
) -> DataFrame:
    """Report columns that were added, removed, reordered or changed type between two exports.

    Loads read fields by position, so any of these changes can break the next load.
    """
    exports = Exports.open(spark, data_dir, old, new)
    return inference.detect_schema_drift(
        inference.infer_columns(exports, rules), old, new
    )
