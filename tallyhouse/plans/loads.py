"""Jobs that load CSV exports into a warehouse.

`data_dir` is a directory of CSV files, or a data directory containing the export tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.errors import LoadRejectedError
from tallyhouse.operators import load_totals, loading
from tallyhouse.operators.relational import union_all
from tallyhouse.operators.snapshots import diff_snapshots
from tallyhouse.plans.defaults import NEW_EXPORT, OLD_EXPORT
from tallyhouse.sources.erp_schema import CORE_TABLES, ERP_SCHEMA
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.local import create_local_df
from tallyhouse.sources.schema import Schema
from tallyhouse.sources.warehouse import Warehouse, TableWrite

log = logging.getLogger(__name__)

_CONTROL_TOTALS = (
    "table_name string, row_count bigint, null_count bigint, text_length bigint, "
    "decimal_sum decimal(28,3)"
)


def load(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    schema: Schema = ERP_SCHEMA,
    export: str = OLD_EXPORT,
    reset: bool = True,
    dry_run: bool = False,
) -> DataFrame:
    """Atomically load an export as is, or raise an error describing the validation failures.

    Returns control totals for the written tables. A dry run only checks that all declared files
    exist and returns their record counts. With `reset=False`, an existing table raises an error.
    """
    source = Exports.open(spark, data_dir, export, schema=schema)
    if dry_run:
        loading.require_files(source, schema)
        return loading.plan_load(source, schema)
    warehouse = loading.load_strict(
        source, schema, Warehouse.open(spark, target), reset=reset
    )
    totals = load_totals.compute_control_totals(warehouse, schema).collect()
    core_row_count = sum(
        row.row_count for row in totals if row.table_name in CORE_TABLES
    )
    log.info(
        "loaded %d tables; %s hold %d rows",
        len(totals),
        " + ".join(CORE_TABLES),
        core_row_count,
    )
    return create_local_df(spark, sorted(totals), _CONTROL_TOTALS)


def load_export(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    schema: Schema = ERP_SCHEMA,
    export: str = OLD_EXPORT,
) -> DataFrame:
    """Run `load` and return its control totals. On rejection, log the error and return no rows."""
    try:
        return load(spark, data_dir, target=target, schema=schema, export=export)
    except LoadRejectedError as exc:
        log.error("%s", exc)
        return create_local_df(spark, [], _CONTROL_TOTALS)


def load_dry_run(
    spark: SparkSession, data_dir: str, *, schema: Schema = ERP_SCHEMA
) -> DataFrame:
    """Preview a load by reporting which declared files each export has and their record counts.

    No records are parsed and nothing is written.
    """
    return loading.plan_load(Exports.open(spark, data_dir), schema)


def load_export_rollback(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    schema: Schema = ERP_SCHEMA,
    exports: tuple[str, ...] = (OLD_EXPORT, NEW_EXPORT),
) -> DataFrame:
    """Load exports sequentially into one target and return table row counts after each attempt.

    Rejected exports are logged with their reasons, and readers still see the last accepted export.
    """
    warehouse = Warehouse.open(spark, target)
    attempt_dfs = []
    for export_name in exports:
        source = Exports.open(spark, data_dir, export_name, schema=schema)
        version_before = warehouse.version
        try:
            warehouse = loading.load_strict(source, schema, warehouse)
        except LoadRejectedError as exc:
            log.warning("%s: %s", export_name, exc)
        record_counts_df = loading.plan_load(source, schema).select(
            "table_name", "record_count"
        )
        attempt_dfs.append(
            load_totals.count_rows(warehouse, schema)
            .join(record_counts_df, "table_name", "left")
            .select(
                lit(export_name).alias("export_name"),
                "table_name",
                coalesce("record_count", lit(0)).alias("record_count"),
                lit(warehouse.version > version_before).alias("accepted"),
                col("row_count").alias("rows_after"),
            )
        )
    return union_all(attempt_dfs)


def load_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    schema: Schema = ERP_SCHEMA,
    export: str = NEW_EXPORT,
) -> DataFrame:
    """Load an export, quarantining invalid and duplicate records instead of failing.

    The last valid record per key is loaded. All other records are written unchanged to the
    `quarantine` table with a rejection reason, so the counts reconcile with the source.
    """
    source = Exports.open(spark, data_dir, export, schema=schema)
    warehouse = loading.load_lenient(source, schema, Warehouse.open(spark, target))
    return load_totals.count_load_outcomes(warehouse, schema)


def export_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    schema: Schema = ERP_SCHEMA,
    old: str = OLD_EXPORT,
    new: str = NEW_EXPORT,
) -> DataFrame:
    """Diff two full exports to produce a change feed, so consumers can avoid a full reload.

    The `export_changes` table in `target` also stores the new record for each insert and update.
    """
    exports = Exports.open(spark, data_dir, old, new, schema=schema)
    changes_df = diff_snapshots(exports, schema, old, new)
    warehouse = Warehouse.open(spark, target).commit(
        TableWrite("export_changes", changes_df)
    )
    return warehouse.read("export_changes").drop("new_record")
