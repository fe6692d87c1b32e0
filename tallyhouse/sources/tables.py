"""Typed ERP tables for the analyses, independent of the storage format."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.errors import ExportError
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources import parquet
from tallyhouse.sources.erp_schema import ERP_SCHEMA
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.typed_records import (
    validate_records,
    parse_valid_records,
    select_typed_rows,
)
from tallyhouse.sources.warehouse import Warehouse


class ErpTables:
    """Typed tables accessed by name, e.g. `erp["orders"]`. Each is opened lazily and only once."""

    def __init__(self, reader: Callable[[str], DataFrame]) -> None:
        self._read = cache(reader)

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> ErpTables:
        """Open a loaded warehouse, a folder of CSV files, or a folder of Parquet tables."""
        if parquet.has_table(spark, location, "*"):
            return cls(partial(parquet.read_table, spark, location))
        warehouse = Warehouse.open(spark, location)
        if warehouse.version:
            return cls(warehouse.read)
        return cls(partial(_read_csv_table, spark, location))

    @classmethod
    def of(cls, **tables: DataFrame) -> ErpTables:
        """Create an instance from existing DataFrames."""
        return cls(tables.__getitem__)

    def create_views(self, *tables: str) -> None:
        """Create or replace a temporary view for each named table, for use in `spark.sql`."""
        for table in tables:
            self[table].createOrReplaceTempView(table)

    def replacing(self, **overrides: DataFrame) -> ErpTables:
        """Return a copy with the given tables overridden, e.g. by filtered versions."""
        return ErpTables(
            lambda name: overrides[name] if name in overrides else self[name]
        )


def _read_csv_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a CSV file as a typed table, failing on invalid records instead of dropping them."""
    table = ERP_SCHEMA[name]
    schema = ERP_SCHEMA.only(name)
    export = Exports.open(spark, folder, schema=schema)
    if export.files.isEmpty():
        raise ExportError(f"{folder} lacks {table.file_name}")
    validated_df = validate_records(export, schema)
    invalid_row = validated_df.where(~col("valid")).select("record_text").first()
    if invalid_row:
        raise ExportError(
            f"{table.file_name} has an invalid record: {invalid_row.record_text!r}"
        )
    return materialize(
        select_typed_rows(parse_valid_records(validated_df), schema, name), name
    )
