"""Streaming jobs that track order state and match payments to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tallyhouse.functions.dates import hours_interval, time_between
from tallyhouse.operators.changes import is_delete
from tallyhouse.operators.reconciliation import get_received_payments
from tallyhouse.streaming.job import StreamJob, StreamTable

PAYMENT_DEADLINE_HOURS = 168

ORDER_STATE = StreamTable(
    "order_state",
    "order_id bigint, last_change_id bigint, status string, total decimal(10,2), "
    "updated_at timestamp_ntz, is_deleted boolean, change_count bigint",
    key=("order_id",),
)
CONFIRMED_PAYMENTS = StreamTable(
    "confirmed_payments",
    "payment_id bigint, order_id bigint, channel string, amount decimal(10,2), "
    "seconds_to_pay bigint",
)


def order_state_job(changes_df: DataFrame) -> StreamJob:
    """Build a job that upserts each order's latest change and change count into `ORDER_STATE`.

    Changes are deduplicated on (order_id, change_id) and partially aggregated before updating the
    order's state, so a frequently changing order does not cause task skew.
    """
    version_columns = ["updated_at", col("change_id").alias("last_change_id")]
    latest_change = F.max(
        struct(*version_columns, "status", "total", is_delete().alias("is_deleted"))
    )
    fields = ("last_change_id", "status", "total", "updated_at", "is_deleted")
    state_df = (
        changes_df.dropDuplicates(["order_id", "change_id"])
        .groupBy("order_id")
        .agg(latest_change.alias("newest"), count("*").alias("change_count"))
        .select("order_id", *(f"newest.{name}" for name in fields), "change_count")
    )
    return StreamJob(
        state_df,
        lambda batch_df, _: [ORDER_STATE.upsert(batch_df)],
        output_mode="update",
    )


def payment_matching_job(
    orders_df: DataFrame,
    payments_df: DataFrame,
    deadline_hours: int = PAYMENT_DEADLINE_HOURS,
) -> StreamJob:
    """Build a job that appends payments made within the deadline to `CONFIRMED_PAYMENTS`.

    The stream-stream join matches a payment to its order regardless of which arrives first.
    """
    placed_df = orders_df.selectExpr("id as order_id", "channel", "placed_at").dropna(
        subset="placed_at"
    )
    paid_df = (
        get_received_payments(payments_df)
        .dropna(subset="paid_at")
        .dropDuplicates(["payment_id"])
    )
    delay = time_between("placed_at", "paid_at")
    seconds_to_pay = delay.cast("bigint").alias("seconds_to_pay")
    matched_df = (
        paid_df.join(placed_df, "order_id")
        .where(delay.between(hours_interval(0), hours_interval(deadline_hours)))
        .select("payment_id", "order_id", "channel", "amount", seconds_to_pay)
    )
    return StreamJob(
        matched_df,
        lambda batch_df, warehouse: [CONFIRMED_PAYMENTS.append(warehouse, batch_df)],
    )
