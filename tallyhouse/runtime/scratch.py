"""Intermediate tables in the cluster's shared checkpoint folder.

Intermediate results that are reused, or that end an iteration step, are written as Parquet. This
truncates lineage, tolerates executor loss, and gives the optimizer accurate size statistics. Each
application has one scratch folder, which is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.runtime.files import Files

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so that it does not accumulate in long jobs."""
    with Files(spark).temporary_folder(
        _get_application_folder(spark), "scope"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    df: DataFrame, prefix: str, *, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch path as Parquet and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the system temp folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise TallyhouseError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = Files(spark).make_application_folder(
                checkpoint_dir, "tallyhouse"
            )
        return _application_folders[key]
