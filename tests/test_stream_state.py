"""State store usage, null handling and deduplication in the payment matching stream."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

from tallyhouse.plans.incremental import stream_order_payments
from tallyhouse.sources.parquet import stream_table
from tallyhouse.streaming.orders import payment_matching_job
from tests.comparison import collect_sorted_rows
from tests.datasets import table, write_data

PLACED_AT = datetime(2024, 1, 1)


def match_payments(spark, base_dir: Path, order_count: int):
    """Run the payment matching stream to completion on orders with one payment each."""
    paid_fields = {"status": "paid", "paid_at": PLACED_AT}
    data_dir = write_data(
        base_dir / "data",
        orders=[{"id": n, "placed_at": PLACED_AT} for n in range(order_count)],
        payments=[paid_fields | {"id": n, "order_id": n} for n in range(order_count)],
    )
    streams = (stream_table(spark, data_dir, name) for name in ("orders", "payments"))
    query = payment_matching_job(*streams).start(str(base_dir / "tables"))
    query.awaitTermination()
    return query


def test_small_state_store_does_not_preallocate_disk_space(spark, tmp_path):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.getConf())
    )
    manifest_glob = "StateStoreId*/workingDir*/MANIFEST-*"
    existing_paths = set(local_dir.glob(manifest_glob))
    match_payments(spark, tmp_path, 10)
    allocated_bytes = [
        path.stat().st_blocks * 512
        for path in set(local_dir.glob(manifest_glob)) - existing_paths
    ]
    assert allocated_bytes and max(allocated_bytes) < 1 << 20


def test_state_store_writes_do_not_trigger_extra_lookups(spark, tmp_path):
    order_count = 500
    operators = match_payments(spark, tmp_path, order_count).lastProgress.stateOperators
    lookup_counts = {
        op.operatorName: op.customMetrics["rocksdbGetCount"] for op in operators
    }
    assert order_count <= lookup_counts["dedupe"] < 1.1 * order_count
    # The join's metrics cover its row stores, where each match looks up the row that arrived first.
    assert order_count <= lookup_counts["symmetricHashJoin"] < 1.1 * order_count


def test_nulls_never_match_and_only_payments_are_deduplicated(spark, tmp_path):
    deadline = PLACED_AT + timedelta(hours=168)
    orders = [
        (1, None, PLACED_AT),
        (2, "pos", None),
        (None, "pos", PLACED_AT),
        *[(3, "pos", PLACED_AT)] * 2,
    ]
    payments = [
        *[(1, 1, "paid", deadline), (None, 1, "paid", PLACED_AT)] * 2,
        (2, 1, "paid", deadline + timedelta(microseconds=1)),
        (3, 1, "paid", None),
        (4, 1, None, PLACED_AT),
        (5, 2, "paid", PLACED_AT),
        (6, None, "paid", PLACED_AT),
        (7, 3, "paid", PLACED_AT),
    ]
    data_dir = write_data(
        tmp_path,
        orders=table("id channel placed_at", *orders),
        payments=table("id order_id status paid_at", *payments),
    )
    assert collect_sorted_rows(
        stream_order_payments(spark, data_dir).drop("amount")
    ) == [
        (None, 1, None, 0),
        (1, 1, None, 168 * 3600),
        *[(7, 3, "pos", 0)] * 2,
    ]
