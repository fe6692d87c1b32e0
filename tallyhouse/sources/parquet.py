"""Read an ERP data folder, where each table is a file or folder named `erp_<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.files import Files, escape_glob
from tallyhouse.sources.erp_schema import ERP_SCHEMA
from tallyhouse.sources.schema import Table

TABLE_PREFIX = "erp_"

_ORDER_BODY_DDL = Table("order_body", ERP_SCHEMA["orders"].fields[1:]).ddl

_DDL_BY_TABLE = {
    **{table.name: table.ddl for table in ERP_SCHEMA},
    "order_changes": "change_id bigint, change_type string, received_at timestamp_ntz, "
    f"order_id bigint, {_ORDER_BODY_DDL}",
    "export_files": "file_id bigint, export_name string, file_name string, header_text string",
    "export_records": "record_id bigint, file_id bigint, record_text string",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{TABLE_PREFIX}{table}.parquet"


def get_table_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return _DDL_BY_TABLE[table]


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether a table exists in `data_dir`. Pass `*` to match any table."""
    return Files(spark).any_match(table_path(escape_glob(data_dir), table))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table using its declared schema."""
    path = escape_glob(table_path(data_dir, table))
    return spark.read.schema(get_table_ddl(table)).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a file stream using its declared schema."""
    reader = spark.readStream.schema(get_table_ddl(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # By default, the file source ignores files more than a week older than the latest file.
    reader = reader.option("maxFileAge", "36500d")
    # The file source accepts a single file only if its path is a glob pattern.
    pattern = (
        escape_glob(table_path(data_dir, table)).removesuffix(".parquet") + ".{parquet}"
    )
    return reader.parquet(pattern)
