"""Warehouse commits, partitions and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, raise_error

from tallyhouse.errors import TallyhouseError, WarehouseError
from tallyhouse.runtime.scratch import materialize, scratch_scope, get_checkpoint_folder
from tallyhouse.sources.warehouse import Upsert, Warehouse, TableWrite


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.open(spark, str(tmp_path / "a [new] place"))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_partitions_are_overwritten_and_appended_independently(spark, warehouse):
    first = warehouse.commit(TableWrite("t", spark.range(6), "id % 3"))
    second = first.commit(
        TableWrite("t", spark.range(9, 10), "id % 3", replaces={"0", "1"})
    )
    third = second.commit(TableWrite.append("t", spark.range(11, 12), "id % 3"))
    assert ids(third.read("t")) == [2, 5, 9, 11]
    assert ids(third.read("t", ["1"])) == []
    assert second.folders("t", ["2"]) == first.folders("t", ["2"])
    assert ids(first.read("t")) == list(range(6))


def test_failed_write_aborts_entire_commit(spark, warehouse):
    failing_df = spark.range(1).select(raise_error("disk full").cast("int").alias("id"))
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.commit(
            TableWrite("good", spark.range(1)), TableWrite("bad", failing_df)
        )
    with pytest.raises(WarehouseError, match="no table good"):
        Warehouse.open(spark, warehouse.root).read("good")


def test_commit_on_stale_snapshot_raises(spark, warehouse):
    warehouse.commit(TableWrite("t", spark.range(1)))
    with pytest.raises(WarehouseError, match="another job"):
        warehouse.commit(TableWrite("t", spark.range(2)))
    assert ids(Warehouse.open(spark, warehouse.root).read("t")) == [0]


def test_open_loads_latest_commit(spark, warehouse):
    for batch_id in range(12):
        warehouse = warehouse.commit(batch=batch_id)
        assert Warehouse.open(spark, warehouse.root).last_batch == batch_id


def test_replaced_folders_are_reported_but_not_deleted(spark, warehouse):
    first = warehouse.commit(
        TableWrite("t", spark.range(1)), TableWrite("../u", spark.range(1))
    )
    second = first.commit(TableWrite("t", spark.range(2)))
    assert second.retired_folders() == first.folders("t")
    assert ids(first.read("t")) == ids(second.read("../u")) == [0]


def test_partial_overwrite_with_different_partitioning_raises(spark, warehouse):
    unpartitioned = warehouse.commit(TableWrite("t", spark.range(6)))
    with pytest.raises(WarehouseError, match="laid out differently"):
        unpartitioned.commit(TableWrite("t", spark.range(1), "id % 3", replaces={"0"}))


def test_upserts_preserve_base_files_and_limit_delta_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.warehouse.MAX_DELTAS", 2)

    def make_df(start: int, stop: int, value_expr: str):
        return spark.range(start, stop).selectExpr(
            "nullif(id, 0) as id", f"{value_expr} as value"
        )

    first = latest = warehouse.commit(TableWrite("t", make_df(0, 9000, "xxhash64(id)")))
    for step in range(4):
        changed_df = make_df(step, 5, f"{step}L").withColumn("gone", expr("id <=> 1"))
        latest = latest.commit(Upsert("t", changed_df, ["id"], removed="gone"))
        assert 1 <= len(latest.tables["t"].deltas) <= 2
    assert set(first.read("t").inputFiles()) < set(latest.read("t").inputFiles())
    with pytest.raises(WarehouseError, match="compact"):
        latest.folders("t")

    compacted = latest.compact("t")
    assert len(compacted.folders("t")) == 1
    for snapshot in (latest, compacted):
        changed_df = snapshot.read("t").where("nvl(id, 0) < 5")
        assert dict(changed_df.collect()) == {None: 0, 2: 2, 3: 3, 4: 3}
        assert snapshot.read("t").count() == 8999


def test_deltas_as_large_as_base_table_trigger_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.warehouse.MAX_DELTAS", 1)
    for step in range(3):
        warehouse = warehouse.commit(Upsert("t", spark.range(step, step + 2), ["id"]))
    assert len(warehouse.folders("t")) == 1 and ids(warehouse.read("t")) == [0, 1, 2, 3]


def test_intermediates_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        path = Path(urlparse(materialize(spark.range(3), "brief").inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(
            urlparse(get_checkpoint_folder(spark)).path
        )
    assert not path.exists()
    assert ids(outer_scope_df) == [0, 1, 2]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(TallyhouseError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
