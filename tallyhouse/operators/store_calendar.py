"""Store sales over a gap-free date spine, so that days without sales count as zero in averages.

The calendar spans the order dates of all channels, while sales are limited to the store channel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    inline,
    map_from_entries,
    row_number,
    sequence,
    struct,
    to_date,
    transform,
    try_divide,
    unix_date,
)

from tallyhouse.functions.dates import WEEKDAY_NAMES, weekday_name, iso_weekday
from tallyhouse.functions.money import exact_mean, round_money, money_sum, zero_if_null
from tallyhouse.runtime.tuning import repartition_for_fan_out
from tallyhouse.sources.erp_schema import STORE_CHANNEL


def build_sales_calendar(
    orders: DataFrame, weekday_names: Sequence[str] = WEEKDAY_NAMES
) -> DataFrame:
    """Return one row per day from the first to the last order, with weekday and weekday_name."""
    days = _calendar_days(orders).select(explode("days").alias("day"))
    with_weekday = days.withColumn("weekday", iso_weekday("day"))
    return with_weekday.withColumn(
        "weekday_name", weekday_name(col("weekday"), weekday_names)
    )


def rank_weekday_sales(
    orders: DataFrame,
    channel: str = STORE_CHANNEL,
    weekday_names: Sequence[str] = WEEKDAY_NAMES,
) -> DataFrame:
    """Rank weekdays by a channel's mean daily revenue, lowest first."""
    revenue = zero_if_null("revenue")
    weekday_sales = (
        build_sales_calendar(orders, weekday_names)
        .join(_daily_totals(orders, channel), "day", "left")
        .groupBy("weekday", "weekday_name")
        .agg(
            count("*").alias("day_count"),
            money_sum(revenue).alias("revenue"),
            round_money(exact_mean(money_sum(revenue), count("*"))).alias(
                "mean_revenue"
            ),
            count_if(revenue == 0).alias("days_without_sales"),
        )
    )
    rank_window = Window.orderBy("mean_revenue", "weekday")
    return weekday_sales.withColumn("rank", row_number().over(rank_window))


def daily_sales_by_location(
    orders: DataFrame, channel: str = STORE_CHANNEL
) -> DataFrame:
    """Return zero-filled daily order_count and revenue for each location with sales in a channel."""
    sales = _daily_totals(orders, channel, "location_id")
    locations = _filter_channel_orders(orders, channel).select("location_id").distinct()
    location_calendars = repartition_for_fan_out(locations, "location_id").withColumn(
        "days", _calendar_days(orders).scalar()
    )
    date_spine = location_calendars.select("location_id", explode("days").alias("day"))
    return date_spine.join(sales, ["location_id", "day"], "left").withColumns(
        {
            "order_count": zero_if_null("order_count"),
            "revenue": round_money(zero_if_null("revenue")),
        }
    )


def weekday_bias_by_location(
    orders: DataFrame, channel: str = STORE_CHANNEL
) -> DataFrame:
    """Compute each location's weekday means with and without no-sale days, and flag the worst."""
    weekday_counts = (
        build_sales_calendar(orders)
        .groupBy("weekday")
        .agg(count("*").alias("calendar_days"))
    )
    weekday_counts_array = weekday_counts.agg(
        collect_list(struct("weekday", "calendar_days"))
    ).scalar()
    sales_entries = collect_list(struct("weekday", struct("selling_days", "revenue")))
    weekday_sales = (
        _daily_totals(orders, channel, "location_id")
        .groupBy("location_id", iso_weekday("day").alias("weekday"))
        .agg(count("*").alias("selling_days"), money_sum("revenue").alias("revenue"))
        .groupBy("location_id")
        .agg(map_from_entries(sales_entries).alias("sold"))
        .withColumn("week", weekday_counts_array)
        .select("location_id", "sold", inline("week"))
        .select(
            *("location_id", "weekday", "calendar_days"),
            zero_if_null(expr("sold[weekday].selling_days")).alias("selling_days"),
            round_money(zero_if_null(expr("sold[weekday].revenue"))).alias("revenue"),
        )
    )
    revenue = col("revenue").cast("double")
    rank_window = Window.partitionBy("location_id").orderBy(
        exact_mean("revenue", "calendar_days"), "weekday"
    )
    return weekday_sales.withColumns(
        {
            "calendar_mean": try_divide(revenue, "calendar_days"),
            "selling_day_mean": try_divide(revenue, "selling_days"),
            "is_worst": row_number().over(rank_window) == 1,
        }
    )


def _calendar_days(orders: DataFrame) -> DataFrame:
    """Return one row with the calendar as a date array, which is null if no order was placed."""
    start_date = to_date(F.min("placed_at"))
    end_date = to_date(F.max("placed_at"))
    epoch_days = sequence(unix_date(start_date), unix_date(end_date))
    return orders.agg(transform(epoch_days, date_from_unix_date).alias("days"))


def _filter_channel_orders(orders: DataFrame, channel: str) -> DataFrame:
    return orders.where((col("channel") == channel) & col("placed_at").isNotNull())


def _daily_totals(orders: DataFrame, channel: str, *group_cols: str) -> DataFrame:
    return (
        _filter_channel_orders(orders, channel)
        .groupBy(*group_cols, to_date("placed_at").alias("day"))
        .agg(count("*").alias("order_count"), money_sum("total").alias("revenue"))
    )
