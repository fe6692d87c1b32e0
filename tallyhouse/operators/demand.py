"""Gap-filled monthly demand per product name. Products with the same name share a series."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    expr,
    greatest,
    lead,
    months_between,
    when,
)

from tallyhouse.functions.dates import date_literal, month_start
from tallyhouse.operators import lookups
from tallyhouse.runtime.tuning import repartition_for_fan_out
from tallyhouse.sources.tables import ErpTables


@dataclass(frozen=True)
class Months:
    """An inclusive range of months from `first` to `last`, each represented by its first day."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.last.day != 1 or self.first > self.last:
            raise ValueError("months are named by their first day and must run forward")

    @classmethod
    def parse(cls, text: str) -> Months:
        """Parse `YYYY-MM:YYYY-MM`, or a single `YYYY-MM`."""
        first, _, last = text.partition(":")
        return cls(
            date.fromisoformat(f"{first}-01"), date.fromisoformat(f"{last or first}-01")
        )

    @classmethod
    def in_progress_after(cls, day: date) -> Months:
        """Return the first month that is still incomplete at the end of `day`."""
        month = (day + timedelta(days=1)).replace(day=1)
        return cls(month, month)

    def __len__(self) -> int:
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    def preceding(self, num_months: int) -> Months:
        """Return the `num_months` months immediately before this range."""
        return Months(_add_months(self.first, -num_months), _add_months(self.first, -1))

    def hold(self, column: str = "month") -> Column:
        return col(column).between(date_literal(self.first), date_literal(self.last))


def get_dated_order_lines(erp: ErpTables) -> DataFrame:
    """Return lines of known products and placed orders (any status) with product_name and month."""
    orders = lookups.orders(erp, "placed_at").where(col("placed_at").isNotNull())
    order_months = orders.select("order_id", month_start("placed_at").alias("month"))
    return lookups.catalog_lines(erp, "product_name", of_orders=order_months)


def build_demand_series(
    erp: ErpTables, until: date, since: date | None = None
) -> DataFrame:
    """Return units per product_name and month from the first sale through `until`, with 0 in gaps.

    If `since` is set, earlier months are excluded. They are collapsed into one month before the
    shuffle, because they are only needed to show that the series has already started.
    """
    lines = get_dated_order_lines(erp).where(col("month") <= date_literal(until))
    if since:
        lines = lines.withColumn(
            "month", greatest("month", date_literal(_add_months(since, -1)))
        )
    monthly_units = lines.groupBy("product_name", "month").agg(
        F.sum("quantity").alias("units")
    )

    next_sale_month = coalesce(
        lead("month").over(series_window()), date_literal(_add_months(until, 1))
    )
    spans = repartition_for_fan_out(monthly_units, "product_name").withColumn(
        "span", months_between(next_sale_month, "month").cast("int")
    )
    series = spans.withColumn("offset", expr("explode(sequence(0, span - 1))")).select(
        "product_name",
        add_months("month", col("offset")).alias("month"),
        when(col("offset") == 0, col("units")).otherwise(0).alias("units"),
    )
    return series.where(col("month") >= date_literal(since)) if since else series


def series_window() -> WindowSpec:
    """Return a per-series window ordered by month. A partition has at most one row per month."""
    return Window.partitionBy("product_name").orderBy("month")


def preceding_months_window(num_months: int) -> WindowSpec:
    """Return a window over the previous `num_months` months, or fewer at the start of a series."""
    if num_months < 1:
        raise ValueError("a window needs at least one month")
    return series_window().rowsBetween(-num_months, -1)


def _add_months(month: date, num_months: int) -> date:
    year, month_index = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return date(year, month_index + 1, 1)
