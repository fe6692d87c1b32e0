"""Write results as quoted CSV or pretty-printed JSON for consumers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from tallyhouse.runtime.files import Files, escape_glob
from tallyhouse.runtime.scratch import new_scratch_path

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def publish_quoted_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a small DataFrame as one fully quoted CSV file with a header, and read it back.

    Any existing file is replaced atomically.
    """
    spark = df.sparkSession
    fs = Files(df.sparkSession)
    staging_dir = new_scratch_path(spark, "report")
    df.coalesce(1).write.options(**_CSV_DIALECT).csv(
        staging_dir,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    (part_file,) = (
        name for name in fs.file_names(staging_dir) if name.endswith(".csv")
    )
    fs.write_text(path, fs.read_text(f"{staging_dir}/{part_file}"), replace=True)
    reader = spark.read.schema(df.schema).options(**_CSV_DIALECT)
    return reader.csv(escape_glob(path), multiLine=True)


def publish_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with a single-row DataFrame as indented UTF-8 JSON, and read it back."""
    spark = df.sparkSession
    json_col = to_json(struct("*"), {"pretty": "true", "ignoreNullFields": "false"})
    (row,) = df.select(json_col).take(2)
    Files(spark).write_text(path, row[0] + "\n", replace=True)
    reader = spark.read.schema(df.schema)
    return reader.json(escape_glob(path), multiLine=True, mode="FAILFAST")
