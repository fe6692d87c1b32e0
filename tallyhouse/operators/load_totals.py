"""Control totals and row counts for reconciling a load, computed from the tables it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, try_sum, when

from tallyhouse.functions.text import quote_identifier
from tallyhouse.operators.loading import QUARANTINE_TABLE, REJECTION_REASONS
from tallyhouse.operators.relational import union_all
from tallyhouse.sources.local import create_local_df
from tallyhouse.sources.schema import Schema, Table
from tallyhouse.sources.warehouse import Warehouse


def compute_control_totals(warehouse: Warehouse, schema: Schema) -> DataFrame:
    """Compute each table's row_count and its null_count, text_length and decimal_sum across columns.

    decimal_sum is null on overflow, which long numeric codes can cause.
    """
    totals = (
        union_all(
            _row_control_totals(warehouse.read(table.name), table) for table in schema
        )
        .groupBy("table_name")
        .agg(
            count("*").alias("row_count"),
            F.sum("null_count").alias("null_count"),
            F.sum("text_length").alias("text_length"),
            try_sum("decimal_sum").try_cast("decimal(28,3)").alias("decimal_sum"),
        )
    )
    return _fill_missing_tables(totals, schema)


def count_rows(warehouse: Warehouse, schema: Schema) -> DataFrame:
    """Return table_name and row_count for every declared table, with 0 for missing tables."""
    rows = _stored_rows(warehouse, schema)
    return _fill_missing_tables(
        rows.groupBy("table_name").agg(count("*").alias("row_count")), schema
    )


def count_load_outcomes(warehouse: Warehouse, schema: Schema) -> DataFrame:
    """Count each table's records by outcome (loaded or rejection reason) after a lenient load."""
    loaded = _stored_rows(warehouse, schema).withColumn("outcome", lit("loaded"))
    records = loaded.union(
        warehouse.read(QUARANTINE_TABLE).select("table_name", "outcome")
    )
    counts = records.groupBy("table_name").agg(
        count("*").alias("record_count"),
        *(
            count_if(col("outcome") == name).alias(name)
            for name in (*REJECTION_REASONS, "loaded")
        ),
    )
    return _fill_missing_tables(counts, schema)


def _row_control_totals(df: DataFrame, table: Table) -> DataFrame:
    def build_sum_expr(template: str, type_prefix: str = "") -> str:
        columns = [
            quote_identifier(f.name)
            for f in table.fields
            if f.spark_type.startswith(type_prefix)
        ]
        return " + ".join(["0L", *map(template.format, columns)])

    return df.select(
        lit(table.name).alias("table_name"),
        expr(build_sum_expr("int({} is null)")).alias("null_count"),
        expr(build_sum_expr("coalesce(length({}), 0)", "string")).alias("text_length"),
        expr(build_sum_expr("coalesce({}, 0)", "decimal")).alias("decimal_sum"),
    )


def _stored_rows(warehouse: Warehouse, schema: Schema) -> DataFrame:
    """Return the table_name of every row in the declared tables, skipping missing tables."""
    table_dfs = [
        warehouse.read(name).select(lit(name).alias("table_name"))
        for name in schema.table_names
        if name in warehouse
    ]
    return union_all(
        table_dfs or [create_local_df(warehouse.spark, [], "table_name string")]
    )


def _fill_missing_tables(metrics: DataFrame, schema: Schema) -> DataFrame:
    """Return metrics for every declared table, filling in zeros for tables absent from `metrics`."""
    tables = create_local_df(
        metrics.sparkSession, zip(schema.table_names), "table_name string"
    )
    joined = tables.join(
        metrics.withColumn("has_rows", lit(True)), "table_name", "left"
    )
    filled_columns = {
        name: when(col("has_rows"), col(name)).otherwise(0)
        for name in metrics.drop("table_name").columns
    }
    return joined.withColumns(filled_columns).drop("has_rows")
