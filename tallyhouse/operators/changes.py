"""Apply an order change data capture (CDC) feed with late, duplicate or out-of-order events.

An order's versions consist of its stored row and its changes. The latest updated_at takes
precedence. Ties prefer a change over the stored row, then the highest change_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.relational import get_latest_records
from tallyhouse.operators.sales import channel_totals
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.tuning import build_key_range_filter
from tallyhouse.sources.erp_schema import ERP_SCHEMA
from tallyhouse.sources.warehouse import (
    Upsert,
    Warehouse,
    TableWrite,
    get_partition_values,
)

ORDERS_TABLE = "orders"
APPLIED_CHANGES_TABLE = "applied_order_changes"
MONTHLY_REVENUE_TABLE = "monthly_revenue"
COUNTED_CHANGES_TABLE = "counted_order_changes"

_ORDER_COLUMNS = ERP_SCHEMA["orders"].column_names
_REVENUE_INPUT_COLUMNS = ("id", "channel", "placed_at", "total")


def is_delete() -> Column:
    return col("change_type").eqNullSafe("delete")


def store_orders(warehouse: Warehouse, orders: DataFrame) -> Warehouse:
    """Initialize the orders table maintained by `merge_changes`."""
    return warehouse.commit(
        TableWrite(ORDERS_TABLE, orders),
        _init_change_tracking_table(APPLIED_CHANGES_TABLE, orders),
    )


def merge_changes(warehouse: Warehouse, changes: DataFrame) -> Warehouse:
    """Merge changes into the orders table, writing only orders that have a newer version.

    A tracking table stores the last change applied to each order, including deletes. The feed can
    therefore arrive in any number of batches, and a stale change never overwrites an order or
    restores a deleted one. If a full load has since replaced the orders, the tracking table is
    reset and changes are compared against the reloaded rows.
    """
    orders = warehouse.read(ORDERS_TABLE)
    if (
        warehouse.tables[ORDERS_TABLE].since
        > warehouse.tables[APPLIED_CHANGES_TABLE].since
    ):
        warehouse = warehouse.commit(
            _init_change_tracking_table(APPLIED_CHANGES_TABLE, orders)
        )
    updates = _get_latest_unapplied_changes(
        changes, orders, warehouse.read(APPLIED_CHANGES_TABLE)
    )
    if updates.isEmpty():
        return warehouse
    return warehouse.commit(
        Upsert(ORDERS_TABLE, updates, ["id"], removed="is_deleted"),
        Upsert(APPLIED_CHANGES_TABLE, updates, ["id"]),
    )


def initialize_monthly_revenue(warehouse: Warehouse, orders: DataFrame) -> Warehouse:
    """Initialize the month-partitioned table maintained by `restate_monthly_revenue`."""
    totals_write = TableWrite(MONTHLY_REVENUE_TABLE, _monthly_totals(orders), "month")
    return warehouse.commit(
        totals_write, _init_change_tracking_table(COUNTED_CHANGES_TABLE, orders)
    )


def restate_monthly_revenue(
    warehouse: Warehouse, orders: DataFrame, changes: DataFrame
) -> Warehouse:
    """Recompute revenue for only the old and new month partitions of newly changed orders.

    `orders` must be the snapshot used to initialize the table. A tracking table stores the changes
    already applied, so a refresh with no new changes is a no-op.
    """
    applied = warehouse.read(COUNTED_CHANGES_TABLE)
    updates = _get_latest_unapplied_changes(changes, orders, applied)
    if updates.isEmpty():
        return warehouse
    month = month_start("placed_at")
    timestamps = updates.selectExpr(
        "explode(array(placed_at, was_placed_at)) as placed_at"
    ).dropna()
    affected_months = get_partition_values(
        timestamps.withColumn("month", month), "month"
    )

    # The lower bound on the raw column can be pushed down to skip files from older months.
    in_affected_month = month.cast("string").isin(affected_months) & (
        col("placed_at")
        >= lit(min(affected_months, default=None)).cast("timestamp_ntz")
    )
    changed = applied.join(updates, "id", "left_anti").unionByName(
        updates.select(applied.columns)
    )
    unchanged = orders.select(*_REVENUE_INPUT_COLUMNS).join(changed, "id", "left_anti")
    current_orders = unchanged.unionByName(
        changed.where("not is_deleted").select(*_REVENUE_INPUT_COLUMNS)
    )
    restated = _monthly_totals(current_orders.where(in_affected_month))
    return warehouse.commit(
        TableWrite(MONTHLY_REVENUE_TABLE, restated, "month", affected_months),
        Upsert(COUNTED_CHANGES_TABLE, updates, ["id"]),
    )


def build_status_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 order status history with contiguous valid_from/valid_to periods.

    Periods are computed per day, then only each day's first and last periods are merged across
    days. This limits skew, as no task processes the full history of a frequently updated order.
    """
    daily_window = Window.partitionBy("order_id", "day").orderBy("valid_from")
    daily_periods = (
        _get_order_states(orders, changes)
        .withColumn("day", to_date("valid_from"))
        .withColumn("previous", lag("state").over(daily_window))
        .where("not state <=> previous")
        .withColumn("valid_to", lead("valid_from").over(daily_window))
    )

    is_interior_period = col("previous").isNotNull() & col("valid_to").isNotNull()
    merge_window = Window.partitionBy("order_id", "lane").orderBy("valid_from")
    is_continuation = col("previous").isNull() & col("state").eqNullSafe(
        lag("state").over(merge_window)
    )
    merged_periods = (
        daily_periods.withColumn("lane", when(is_interior_period, col("day")))
        .withColumns(
            {
                "starts_period": ~is_continuation,
                "valid_to": coalesce("valid_to", lead("valid_from").over(merge_window)),
            }
        )
        .withColumn("period", count_if("starts_period").over(merge_window))
        .groupBy("order_id", "lane", "period", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )
    return merged_periods.selectExpr(
        "order_id", "valid_from", "valid_to", "state", "valid_to is null as is_current"
    )


def _get_order_states(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each order's state at each of its version timestamps."""
    stored = orders.selectExpr(
        "id as order_id", "updated_at as valid_from", "status as state"
    )
    changed = changes.select(
        "order_id",
        col("updated_at").alias("valid_from"),
        when(is_delete(), "deleted").otherwise(col("status")).alias("state"),
        "change_id",
    )
    versions = changed.unionByName(stored, allowMissingColumns=True)
    return get_latest_records(versions, ["order_id", "valid_from"], "change_id").drop(
        "change_id"
    )


def _init_change_tracking_table(table: str, orders: DataFrame) -> TableWrite:
    """Return a write that creates an empty table for tracking each order's last applied change."""
    cdc_columns = ("updated_at", "bigint(null) as change_id", "false as is_deleted")
    return TableWrite(
        table, orders.selectExpr(*_REVENUE_INPUT_COLUMNS, *cdc_columns).limit(0)
    )


def _get_latest_unapplied_changes(
    changes: DataFrame, orders: DataFrame, applied: DataFrame
) -> DataFrame:
    """Materialize each order's latest change if newer than its stored row and last applied change.

    `was_placed_at` comes from the superseded version. Only the id ranges of the changes are read.
    """
    incoming = changes.withColumnRenamed("order_id", "id").select(
        *_ORDER_COLUMNS, "change_id", is_delete().alias("is_deleted")
    )
    # A stored row has a null change_id, which sorts first.
    version = struct("updated_at", "change_id")
    current_versions = (
        applied.unionByName(orders, allowMissingColumns=True)
        .where(build_key_range_filter(incoming, "id")("id"))
        .join(incoming, "id", "left_semi")
        .groupBy("id")
        .agg(F.max(struct(version.alias("version"), "placed_at")).alias("held"))
    )
    updates = (
        get_latest_records(incoming, ["id"], "updated_at", "change_id")
        .join(current_versions, "id", "left")
        .where(col("held").isNull() | (version > col("held.version")))
        .withColumn("was_placed_at", col("held.placed_at"))
    )
    return materialize(updates.drop("held"), "changes")


def _monthly_totals(orders: DataFrame) -> DataFrame:
    return channel_totals(orders, month_start("placed_at").alias("month"))
