"""Jobs return correct results after losing running tasks and completed shuffle output."""

from __future__ import annotations

import pytest

from tallyhouse.cli import discover_jobs
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    get_reference_sql,
)
from tests.losses import run_with_executor_loss

# Covers a table commit, stateful streaming, an iterative algorithm and blockwise counting.
JOBS = (
    "orders_upsert",
    "stream_order_state",
    "duplicate_customer_groups",
    "product_neighbours",
)


@pytest.mark.parametrize("name", JOBS)
def test_executor_loss_does_not_change_results(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    actual_rows, killed = run_with_executor_loss(
        spark, lambda: collect_sorted_rows(discover_jobs()[name](spark, data_dir))
    )
    assert killed
    assert_same_rows(actual_rows, fetch_sql_rows(data_dir, get_reference_sql(name)))
