"""Streaming results match a full recompute, regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from tallyhouse.errors import WarehouseError
from tallyhouse.plans import incremental, incremental_sql
from tallyhouse.sources.parquet import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.job import StreamTable
from tallyhouse.streaming.totals import daily_revenue_job
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.datasets import (
    add_file,
    make_edge_case_tables,
    count_written_rows,
    write_data,
)

STREAMED_TABLES = {
    "stream_daily_revenue": ["orders"],
    "stream_export_ingest": ["export_records"],
    "stream_loyal_customers": ["orders"],
    "stream_order_payments": ["orders", "payments"],
    "stream_order_state": ["order_changes"],
    "stream_product_demand": ["order_items"],
}


def simulate_crash_before_checkpoint(target_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the table writes."""
    commits_dir = target_dir / "checkpoint" / "commits"
    latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    latest_commit.unlink()
    (commits_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_input_and_batch_replay_do_not_change_results(
    spark, tmp_path, name
):
    tables = make_edge_case_tables()
    tables["export_files"] = [
        f for f in tables["export_files"] if "order" in f["file_name"][:9]
    ]
    stream_inputs = {
        table_name: tables.pop(table_name) for table_name in STREAMED_TABLES[name]
    }
    for rows in stream_inputs.values():
        random.Random(4).shuffle(rows)
    data_dir = write_data(tmp_path / "data", **tables)
    target_dir = tmp_path / "tables"
    job = getattr(incremental, name)

    for table_name, rows in stream_inputs.items():
        add_file(data_dir, table_name, rows[0::3])
    job(spark, data_dir, target=str(target_dir))
    simulate_crash_before_checkpoint(target_dir)
    for table_name, rows in stream_inputs.items():
        add_file(data_dir, table_name, rows[1::3])
        add_file(data_dir, table_name, rows[2::3])
    result_df = job(spark, data_dir, target=str(target_dir), files_per_batch=1)

    assert_matches_sql(result_df, data_dir, getattr(incremental_sql, name.upper()))
    assert job(spark, data_dir, target=str(target_dir)).count() == result_df.count()


def test_checkpoint_out_of_sync_with_tables_raises(spark, empty_dir, tmp_path):
    orders_df = read_table(spark, empty_dir, "orders")
    with pytest.raises(WarehouseError, match="expects batch 0"):
        daily_revenue_job(orders_df).apply(orders_df, 7, str(tmp_path))


def test_append_only_table_compacts_small_folders_only_once(spark):
    log_table = StreamTable("log", "id bigint", batches_per_folder=3)
    snapshots = [Warehouse.open(spark)]
    for n in range(9):
        snapshots.append(
            snapshots[-1].commit(log_table.append(snapshots[-1], spark.range(n, n + 1)))
        )
    assert [len(snapshot.folders("log")) for snapshot in snapshots[1:]] == [
        1,
        2,
        1,
        2,
        3,
        2,
        3,
        4,
        3,
    ]
    assert set(snapshots[6].folders("log")) < set(snapshots[9].folders("log"))
    assert collect_sorted_rows(log_table.read(snapshots[9])) == list(zip(range(9)))


@pytest.mark.parametrize(
    "name", sorted(set(STREAMED_TABLES) - {"stream_export_ingest"})
)
def test_single_row_batch_on_large_table_has_low_write_amplification(
    spark, tmp_path, name
):
    def make_tables(ids: range) -> dict[str, list[dict]]:
        timestamp = datetime(2024, 1, 1)
        paid_fields = {"status": "paid", "paid_at": timestamp}
        return {
            "orders": [
                {"id": n, "customer_id": n, "placed_at": timestamp} for n in ids
            ],
            "order_items": [{"order_id": n, "product_variant_id": n} for n in ids],
            "product_variants": [{"id": n, "product_id": n} for n in ids],
            "products": [{"id": n, "name": str(n)} for n in ids],
            "payments": [paid_fields | {"id": n, "order_id": n} for n in ids],
            "order_changes": [{"change_id": n, "order_id": n} for n in ids],
        }

    data_dir = write_data(tmp_path / "data", **make_tables(range(50_000)))
    target_dir = tmp_path / "tables"
    job = getattr(incremental, name)
    job(spark, data_dir, target=str(target_dir))
    initial_row_count = count_written_rows(target_dir)
    for table_name, rows in make_tables(range(50_000, 50_001)).items():
        add_file(data_dir, table_name, rows)
    job(spark, data_dir, target=str(target_dir))
    assert 1 <= count_written_rows(target_dir) - initial_row_count <= 2
