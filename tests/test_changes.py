"""Test change feed merges with batched, duplicate and out-of-order changes."""

from __future__ import annotations

from datetime import date, datetime

from tallyhouse.operators import changes
from tallyhouse.plans import incremental, incremental_sql, loads
from tallyhouse.sources.tables import ErpTables
from tallyhouse.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.datasets import (
    add_file,
    make_valid_export,
    count_written_rows,
    table,
    write_csv_folder,
    write_data,
)

LATER_TIMESTAMP = datetime(2030, 6, 1)
CHANGE_FEED_COLUMNS = "change_id change_type order_id status updated_at"


def test_incremental_merges_match_single_merge(spark, awkward_dir):
    erp = ErpTables.open(spark, awkward_dir)
    warehouse = changes.store_orders(Warehouse.open(spark), erp["orders"])
    for batch_filter in ("change_type = 'delete'", "change_id % 2 = 0", "true"):
        warehouse = changes.merge_changes(
            warehouse, erp["order_changes"].where(batch_filter)
        )
    assert_matches_sql(
        warehouse.read("orders"), awkward_dir, incremental_sql.ORDERS_UPSERT
    )
    assert changes.merge_changes(warehouse, erp["order_changes"]) == warehouse


def test_merge_writes_only_changed_orders(spark, tmp_path):
    orders = [{"id": order_id} for order_id in range(50_000)]
    data_dir = write_data(tmp_path / "data", orders=orders)
    target = tmp_path / "tables"
    incremental.orders_upsert(spark, data_dir, target=str(target))
    stale_change = (2, "update", 1, "stale", datetime(2020, 1, 1))
    add_file(
        data_dir,
        "order_changes",
        table(
            CHANGE_FEED_COLUMNS, (1, "update", 7, "paid", LATER_TIMESTAMP), stale_change
        ),
    )

    merged_df = incremental.orders_upsert(spark, data_dir, target=str(target))

    assert collect_sorted_rows(merged_df.groupBy("status").count()) == [
        ("paid", 1),
        ("x", 49_999),
    ]
    assert count_written_rows(target) == 50_000 + 2


def test_change_feed_is_replayed_after_reload(spark, tmp_path):
    change_feed = table(CHANGE_FEED_COLUMNS, (1, "update", 1, "paid", LATER_TIMESTAMP))
    orders = [{"id": order_id} for order_id in (1, 2, 3)]
    data_dir = write_data(tmp_path / "data", orders=orders, order_changes=change_feed)
    target = str(tmp_path / "tables")
    incremental.orders_upsert(spark, data_dir, target=target)
    loads.load(
        spark,
        write_csv_folder(tmp_path / "export", make_valid_export(rows=4)),
        target=target,
    )
    new_changes = table(
        CHANGE_FEED_COLUMNS,
        (2, "update", 2, "sent", LATER_TIMESTAMP),
        (3, "delete", 3, "x", LATER_TIMESTAMP),
    )
    add_file(data_dir, "order_changes", new_changes)

    merged_df = incremental.orders_upsert(spark, data_dir, target=target)

    merged_rows = collect_sorted_rows(merged_df.select("id", "status"))
    assert [row[0] for row in merged_rows] == [1, 2, 4] and merged_rows[:2] == [
        (1, "paid"),
        (2, "sent"),
    ]


def test_refresh_rewrites_only_affected_month_partitions(spark, tmp_path):
    orders = table(
        "id total placed_at",
        (1, 10, datetime(2024, 1, 5)),
        (2, 20, datetime(2024, 2, 5)),
    )
    data_dir = write_data(tmp_path / "data", orders=orders)
    target = str(tmp_path / "tables")
    incremental.monthly_revenue_refresh(spark, data_dir, target=target)
    january_dirs = Warehouse.open(spark, target).folders(
        "monthly_revenue", ["2024-01-01"]
    )

    for month in (3, 4):
        change = (month, "update", 2, 25, datetime(2024, month, 1), LATER_TIMESTAMP)
        columns = "change_id change_type order_id total placed_at updated_at"
        add_file(data_dir, "order_changes", table(columns, change, change))
        expected = [(date(2024, 1, 1), "x", 1, 10), (date(2024, month, 1), "x", 1, 25)]
        for _ in range(2):
            refreshed_df = incremental.monthly_revenue_refresh(
                spark, data_dir, target=target
            )
            assert collect_sorted_rows(refreshed_df) == expected
    # One initial commit plus one per update; a refresh with no new changes writes nothing.
    assert Warehouse.open(spark, target).version == 3
    assert (
        Warehouse.open(spark, target).folders("monthly_revenue", ["2024-01-01"])
        == january_dirs
    )
