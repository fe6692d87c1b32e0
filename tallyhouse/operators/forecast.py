"""Walk-forward moving-average forecasts and their backtests.

A month's forecast is the mean of the actual units in the preceding months. It never uses the month
itself or other forecasts. Values that are rounded or compared are computed without floating point.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bround,
    col,
    count,
    expr,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators import lookups
from tallyhouse.operators.demand import (
    Months,
    series_window,
    build_demand_series,
    preceding_months_window,
)
from tallyhouse.sources.tables import ErpTables

WINDOW_MONTHS = 3
CANDIDATE_WINDOWS = (1, 2, 3, 6, 12)


def moving_average_forecast(window: int = WINDOW_MONTHS) -> Column:
    """Return the forecast for each row of a demand series, or null in its first month."""
    return avg("units").over(preceding_months_window(window))


def forecast_product(
    erp: ErpTables, product_name: str, test_period: Months, window: int = WINDOW_MONTHS
) -> DataFrame:
    """Return a product name's full series, with forecast and abs_error for the test period.

    Every row also includes the mae and forecast_total for that period.
    """
    series = build_demand_series(
        lookups.filter_by_product_name(erp, product_name), test_period.last
    )
    scored = series.withColumn(
        "forecast", when(test_period.hold(), _decimal_moving_average(window))
    )
    scored = scored.withColumn("abs_error", F.abs(col("forecast") - col("units")))
    product_window = Window.partitionBy("product_name")
    return scored.select(
        "month",
        "units",
        _round_to_two_decimals(col("forecast")).alias("forecast"),
        _round_to_two_decimals(col("abs_error")).alias("abs_error"),
        _round_to_two_decimals(avg("abs_error").over(product_window)).alias("mae"),
        zero_if_null(_round_to_units(F.sum("forecast").over(product_window))).alias(
            "forecast_total"
        ),
    )


def evaluate_moving_average(
    erp: ErpTables, test_period: Months, window: int = WINDOW_MONTHS
) -> DataFrame:
    """Return mae, forecast_total and actual_total for each series starting before `test_period`."""
    series = build_demand_series(
        erp, test_period.last, since=test_period.preceding(window).first
    )
    return (
        series.withColumn("forecast", _decimal_moving_average(window))
        .where(test_period.hold())
        .groupBy("product_name")
        .agg(
            count("forecast").alias("forecasts"),
            avg(F.abs(col("forecast") - col("units"))).cast("double").alias("mae"),
            _round_to_units(F.sum("forecast")).alias("forecast_total"),
            F.sum("units").alias("actual_total"),
        )
        .where(col("forecasts") == len(test_period))
        .drop("forecasts")
    )


def select_best_windows(
    erp: ErpTables,
    test_period: Months,
    windows: Sequence[int] = CANDIDATE_WINDOWS,
    validation_months: int = 12,
) -> DataFrame:
    """Select each series' best window on the validation period, then score it on the test period.

    The validation period immediately precedes the test period. Ties go to the shorter window. Only
    series with full history for the longest window are included.
    """
    validation_period = test_period.preceding(validation_months)
    full_period = Months(
        validation_period.preceding(max(*windows, WINDOW_MONTHS)).first,
        test_period.last,
    )
    scale = math.lcm(*windows, WINDOW_MONTHS)
    errors = {
        f"error_{w}": _scaled_abs_error(w, scale) for w in {*windows, WINDOW_MONTHS}
    }

    def sum_errors(window: int, period: Months) -> Column:
        return F.sum(when(period.hold(), col(f"error_{window}")))

    candidates = [
        struct(
            sum_errors(window, validation_period).alias("validation"),
            lit(window).alias("window"),
            sum_errors(window, test_period).alias("test"),
        )
        for window in windows
    ]
    totals = _aggregate_complete_series(
        build_demand_series(erp, full_period.last, full_period.first).withColumns(
            errors
        ),
        full_period,
        array_min(array(*candidates)).alias("best"),
        sum_errors(WINDOW_MONTHS, test_period).alias("baseline"),
    )
    return totals.select(
        "product_name",
        col("best.window").alias("best_window"),
        (col("best.validation") / (scale * len(validation_period))).alias(
            "validation_mae"
        ),
        (col("best.test") / (scale * len(test_period))).alias("test_mae"),
        (col("baseline") / (scale * len(test_period))).alias("baseline_mae"),
    )


def compare_with_seasonal_naive(
    erp: ErpTables, test_period: Months, window: int = WINDOW_MONTHS
) -> DataFrame:
    """Compare the moving average with a 12-month seasonal naive forecast; the average wins ties."""
    full_period = Months(test_period.preceding(max(12, window)).first, test_period.last)
    prior_year_units = lag("units", 12).over(series_window())
    errors = {
        "baseline": _scaled_abs_error(window, scale=window),
        "seasonal": F.abs(prior_year_units - col("units")) * window,
    }
    totals = _aggregate_complete_series(
        build_demand_series(erp, full_period.last, full_period.first).withColumns(
            errors
        ),
        full_period,
        *(F.sum(when(test_period.hold(), col(name))).alias(name) for name in errors),
    )
    return totals.select(
        "product_name",
        *(
            (col(name) / (window * len(test_period))).alias(f"{name}_mae")
            for name in errors
        ),
        expr("if(seasonal < baseline, 'seasonal', 'baseline')").alias("winner"),
    )


def _aggregate_complete_series(
    series: DataFrame, period: Months, *aggregates: Column
) -> DataFrame:
    """Aggregate each series that covers every month of `period`."""
    totals = series.groupBy("product_name").agg(count("*").alias("months"), *aggregates)
    return totals.where(col("months") == len(period))


def _scaled_abs_error(window: int, scale: int) -> Column:
    """Return the absolute forecast error multiplied by `scale`, as an integer.

    Assumes a full window. `scale` must be a multiple of `window`.
    """
    window_sum = F.sum("units").over(preceding_months_window(window))
    return F.abs(window_sum - col("units") * window) * (scale // window)


def _decimal_moving_average(window: int) -> Column:
    """Compute the moving average to 20 decimal places."""
    frame = preceding_months_window(window)
    return try_divide(
        F.sum("units").over(frame).cast("decimal(18,0)"), count("*").over(frame)
    )


def _trim_precision(value: Column) -> Column:
    """Round to 12 places, so repeating decimals that sum to 0.5 are treated as an exact half."""
    return F.round(value, 12)


def _round_to_units(value: Column) -> Column:
    return bround(_trim_precision(value)).cast("bigint")


def _round_to_two_decimals(value: Column) -> Column:
    return _trim_precision(value).cast("decimal(18,2)")
