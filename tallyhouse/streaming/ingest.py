"""Ingest a stream of export records into typed tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tallyhouse.operators import loading
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.schema import Schema
from tallyhouse.sources.typed_records import (
    validate_records,
    parse_valid_records,
    stage_records,
    select_typed_rows,
)
from tallyhouse.sources.warehouse import Warehouse, TableWrite, get_partition_values
from tallyhouse.streaming.job import StreamJob, StreamTable

_LINEAGE_COLUMNS = ("export_name", "table_name", "record_id")
_LINEAGE_DDL = "export_name string, table_name string, record_id bigint"

QUARANTINE = StreamTable(
    loading.QUARANTINE_TABLE, f"{_LINEAGE_DDL}, record_text string"
)


def export_ingest_job(
    files_df: DataFrame, records_df: DataFrame, schema: Schema
) -> StreamJob:
    """Build a job that appends valid records to typed tables and raw invalid ones to `QUARANTINE`.

    `files_df` is the static file listing. Keys are not checked because the stream is unbounded.
    """
    tables = {t.name: StreamTable(t.name, f"{_LINEAGE_DDL}, {t.ddl}") for t in schema}

    def build_writes(batch_df: DataFrame, warehouse: Warehouse) -> list[TableWrite]:
        staged_df = stage_records(validate_records(Exports(files_df, batch_df), schema))
        parsed_df = parse_valid_records(staged_df)
        valid_writes = [
            tables[name].append(
                warehouse, select_typed_rows(parsed_df, schema, name, *_LINEAGE_COLUMNS)
            )
            for name in sorted(
                get_partition_values(staged_df.where("valid"), "table_name")
            )
        ]
        invalid_df = staged_df.where("not valid").select(
            *_LINEAGE_COLUMNS, "record_text"
        )
        return [*valid_writes, QUARANTINE.append(warehouse, invalid_df)]

    return StreamJob(records_df, build_writes)


def get_ingest_progress(warehouse: Warehouse, schema: Schema) -> DataFrame:
    """Return the ingested valid_records, invalid_records and last_record_id per export and table."""
    invalid_df = QUARANTINE.read(warehouse).selectExpr(
        *_LINEAGE_COLUMNS, "false as valid"
    )
    existing_tables = [name for name in schema.table_names if name in warehouse]
    valid_df = warehouse.read_together(existing_tables, _LINEAGE_DDL).withColumn(
        "valid", lit(True)
    )
    return (
        invalid_df.union(valid_df)
        .groupBy("export_name", "table_name")
        .agg(
            count_if("valid").alias("valid_records"),
            count_if(~col("valid")).alias("invalid_records"),
            F.max("record_id").alias("last_record_id"),
        )
    )
