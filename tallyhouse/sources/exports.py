"""CSV exports represented as two DataFrames: a file listing and the raw records."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    left,
    length,
    posexplode,
    shiftright,
)

from tallyhouse.functions.csv import parse_record_fields, split_record
from tallyhouse.functions.literals import string_array_literal
from tallyhouse.functions.text import full_match
from tallyhouse.runtime.tuning import repartition_if_small, with_column_evaluated_once
from tallyhouse.sources import parquet
from tallyhouse.sources.csv_folder import resolve_export_folders, read_csv_exports
from tallyhouse.sources.schema import Schema

_MAX_PUSHED_FILE_IDS = 1000
_RUN_LENGTH_BITS = 12


@dataclass(frozen=True, eq=False)
class Exports:
    """The file listing and raw records of one or more exports.

    `files` has file_id, export_name, file_name and header_text. `records` has record_id, file_id
    and record_text. Within a file, record_id increases monotonically in record order.
    """

    files: DataFrame
    records: DataFrame

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        base_path: str,
        *export_names: str,
        schema: Schema | None = None,
    ) -> Exports:
        """Load exports from a data folder's Parquet export tables, or from CSV files.

        For Parquet input, `export_names` filters the exports. For CSV input, each name is a
        subfolder, unless only one is given and `base_path` is that export itself. If `schema` is
        given, only the files for its tables are read.
        """
        if not parquet.has_table(spark, base_path, "export_files"):
            folders = resolve_export_folders(spark, base_path, export_names)
            return cls(*read_csv_exports(spark, folders, schema))

        exports = cls(
            parquet.read_table(spark, base_path, "export_files"),
            parquet.read_table(spark, base_path, "export_records"),
        )
        conditions = [col("export_name").isin(*export_names)] if export_names else []
        if schema is not None:
            conditions.append(_is_declared_file(schema))
        return exports.where(reduce(and_, conditions)) if conditions else exports

    def declared_in(self, schema: Schema) -> Exports:
        """Filter to the files for tables declared in `schema`."""
        return self.where(_is_declared_file(schema))

    def where(self, condition: Column) -> Exports:
        """Filter the file listing. If few files match, push their ids down to the record scan."""
        files_df = self.files.where(condition)
        file_ids = [
            row.file_id
            for row in files_df.select("file_id").take(_MAX_PUSHED_FILE_IDS + 1)
        ]
        if not 0 < len(file_ids) <= _MAX_PUSHED_FILE_IDS:
            return Exports(files_df, self.records)
        return Exports(
            files_df,
            self.records.where(f"file_id in ({', '.join(map(str, file_ids))})"),
        )

    def table_files(self) -> DataFrame:
        """Return the top-level CSV files, with table_name and the parsed header."""
        file_name = col("file_name")
        return self.files.where(full_match(file_name, r"[^/]*\.(?i:csv)")).select(
            "file_id",
            "export_name",
            "file_name",
            left(file_name, length(file_name) - len(".csv")).alias("table_name"),
            parse_record_fields(col("header_text")).alias("header"),
        )

    def header_columns(self) -> DataFrame:
        """Explode `table_files` by header column, adding column_name and a 1-based position."""
        columns_df = self.table_files().select(
            "*", posexplode("header").alias("at", "column_name")
        )
        return columns_df.withColumn("position", col("at") + 1).drop("at")

    def records_of(self, files_df: DataFrame) -> DataFrame:
        """Join the records to `files_df`, repartitioning small inputs for parallel parsing."""
        # Keep blocks of consecutive records together to avoid writing many small files per table.
        block_id = shiftright("record_id", _RUN_LENGTH_BITS)
        return repartition_if_small(self.records, "file_id", block_id).join(
            files_df, "file_id"
        )

    def tokens_of(self, files_df: DataFrame) -> DataFrame:
        """Return `records_of` with each record split into a `tokens` column."""
        return with_column_evaluated_once(
            self.records_of(files_df), "tokens", split_record(col("record_text"))
        )

    def with_record_count(self, files_df: DataFrame) -> DataFrame:
        """Add the record_count for each file_id, without reading record_text."""
        counts_df = self.records.groupBy("file_id").agg(
            count("*").alias("record_count")
        )
        return files_df.join(counts_df, "file_id", "left").fillna(0, "record_count")


def _is_declared_file(schema: Schema) -> Column:
    return array_contains(
        string_array_literal(table.file_name for table in schema), col("file_name")
    )
