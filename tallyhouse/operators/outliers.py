"""Detect outliers using the interquartile range (IQR) method, also known as Tukey's fences."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from tallyhouse.functions.money import round_money, zero_if_null
from tallyhouse.operators import lookups
from tallyhouse.operators.quantiles import quartiles
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.tables import ErpTables

IQR_MULTIPLIER = Decimal("1.5")

# Accuracy for percentile_approx: rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class OutlierFences:
    """Exact quartiles and outlier thresholds. All fields are None if the column has no values."""

    q1: Decimal | None = None
    q3: Decimal | None = None
    lower_fence: Decimal | None = None
    upper_fence: Decimal | None = None

    @classmethod
    def around(
        cls, df: DataFrame, column: str, multiplier: Decimal = IQR_MULTIPLIER
    ) -> OutlierFences:
        """Compute a column's fences at `multiplier` times the IQR below Q1 and above Q3."""
        quartile_values = quartiles(df, column)
        if quartile_values is None:
            return cls()
        q1, q3 = quartile_values
        return cls(q1, q3, q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1))

    def below(self, column: str) -> Column:
        return col(column) < lit(self.lower_fence)

    def above(self, column: str) -> Column:
        return col(column) > lit(self.upper_fence)


def summarise_outliers(
    df: DataFrame, column: str, multiplier: Decimal = IQR_MULTIPLIER
) -> DataFrame:
    """Return a single row with a column's exact fences and outlier counts."""
    fences = OutlierFences.around(df, column, multiplier)
    counts = df.agg(
        count(column).alias("value_count"),
        *(
            lit(value).cast("decimal(18,5)").alias(name)
            for name, value in asdict(fences).items()
        ),
        count_if(fences.below(column)).alias("low_outliers"),
        count_if(fences.above(column)).alias("high_outliers"),
    )
    outlier_share = try_divide(
        col("low_outliers") + col("high_outliers"), "value_count"
    )
    return counts.withColumn("outlier_share", outlier_share)


def review_outlier_orders(
    erp: ErpTables, multiplier: Decimal = IQR_MULTIPLIER
) -> DataFrame:
    """Find orders with outlier totals and reconcile them against their order lines.

    An order is marked `explained` if it has lines and their sum less the discount equals its total.
    """
    fences = OutlierFences.around(erp["orders"], "total", multiplier)
    outliers = lookups.orders(erp, "total", "discount_amount").where(
        fences.below("total") | fences.above("total")
    )
    outliers = materialize(outliers, "outliers")
    line_totals = (
        lookups.lines(erp)
        .join(outliers, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            F.sum(col("quantity") * col("unit_price")).alias("lines_value"),
        )
    )
    enriched_outliers = outliers.join(line_totals, "order_id", "left").withColumns(
        {
            "line_count": zero_if_null("line_count"),
            "lines_value": round_money(zero_if_null("lines_value")),
        }
    )
    return enriched_outliers.select(
        "order_id",
        round_money(col("total")).alias("total"),
        when(fences.below("total"), "low").otherwise("high").alias("side"),
        "line_count",
        "lines_value",
        expr("line_count > 0 and lines_value - discount_amount = total").alias(
            "explained"
        ),
    )


def estimate_outliers_by_group(
    df: DataFrame, group_key: str, column: str, multiplier: Decimal = IQR_MULTIPLIER
) -> DataFrame:
    """Count outliers in a monetary column per group, using approximate quartiles.

    The fences are estimates, but the count of values outside them is exact.
    """
    values = df.select(group_key, column).where(col(column).isNotNull())
    percentiles = percentile_approx(column, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    estimates = values.groupBy(group_key).agg(
        count("*").alias("value_count"),
        *(
            round_money(percentiles[i]).alias(name)
            for i, name in enumerate(("q1", "median", "q3"))
        ),
    )
    # Materialize because percentile_approx may return different results when recomputed.
    estimates = materialize(estimates, "quartiles")
    margin = (col("q3") - col("q1")) * lit(multiplier)
    fences = estimates.select(
        group_key,
        (col("q1") - margin).alias("lower"),
        (col("q3") + margin).alias("upper"),
    )
    outlier_counts = (
        values.join(fences, group_key)
        .groupBy(group_key)
        .agg(
            count_if(expr(f"{column} not between lower and upper")).alias(
                "outlier_count"
            )
        )
    )
    return estimates.join(outlier_counts, group_key)
