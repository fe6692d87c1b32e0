"""Checkpoint, shuffle cleanup and broadcast helpers for multi-step jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def checkpoint_step(df: DataFrame, label: str) -> DataFrame:
    """Write a step's result to the shared checkpoint directory and clean up its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df, label)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors don't need to import it."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
