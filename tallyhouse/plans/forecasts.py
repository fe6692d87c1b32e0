"""Monthly demand forecasting and backtesting jobs.

`data_dir` is a data directory, a loaded warehouse or a directory of CSV files.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import forecast, lookups, seasonal_model
from tallyhouse.operators.demand import Months, build_demand_series
from tallyhouse.operators.forecast import WINDOW_MONTHS
from tallyhouse.plans.defaults import AS_OF, FORECAST_PRODUCT, TEST_QUARTER, TEST_YEAR
from tallyhouse.sources.tables import ErpTables

log = logging.getLogger(__name__)


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    product: str = FORECAST_PRODUCT,
    test: Months = TEST_QUARTER,
    window: int = WINDOW_MONTHS,
) -> DataFrame:
    """Build a moving-average demand forecast for a product name and evaluate it on the test period.

    Products that share the name are aggregated, and all their IDs are logged. An unknown name
    raises an error.
    """
    erp = ErpTables.open(spark, data_dir)
    for product_ids in lookups.paginate_product_ids(erp, product):
        log.info("%r names the products %s", product, product_ids)
    return forecast.forecast_product(erp, product, test, window)


def catalog_monthly_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    until: date = TEST_QUARTER.last,
    window: int = WINDOW_MONTHS,
) -> DataFrame:
    """Return monthly units sold and the moving-average forecast for each product name.

    Each series starts at the first sale, and months without sales are zero-filled.
    """
    demand_df = build_demand_series(ErpTables.open(spark, data_dir), until)
    return demand_df.withColumn("forecast", forecast.moving_average_forecast(window))


def catalog_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    test: Months = TEST_QUARTER,
    window: int = WINDOW_MONTHS,
) -> DataFrame:
    """Evaluate the accuracy of the moving-average forecast for each product.

    Returns the mean absolute error (MAE) and the forecast and actual units over the test period.
    """
    return forecast.evaluate_moving_average(
        ErpTables.open(spark, data_dir), test, window
    )


def forecast_window_backtest(
    spark: SparkSession, data_dir: str, *, test: Months = TEST_QUARTER
) -> DataFrame:
    """Backtest a window size tuned per product against the three-month baseline.

    The window size is selected on the year before the test period to avoid data leakage.
    """
    return forecast.select_best_windows(ErpTables.open(spark, data_dir), test)


def seasonal_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    test: Months = TEST_YEAR,
    window: int = WINDOW_MONTHS,
) -> DataFrame:
    """Backtest the moving average against a seasonal naive forecast (same month, previous year).

    A moving average lags seasonal changes, so it underperforms on products with seasonal demand.
    """
    return forecast.compare_with_seasonal_naive(
        ErpTables.open(spark, data_dir), test, window
    )


def learned_demand_forecast(
    spark: SparkSession, data_dir: str, *, test: Months = TEST_QUARTER
) -> DataFrame:
    """Forecast the test period with a seasonal model, and log the model and baseline MAE."""
    forecasts_df = seasonal_model.forecast_seasonal_median(
        ErpTables.open(spark, data_dir), test
    )
    metrics = seasonal_model.compute_mae(forecasts_df).first()
    log.info(
        "mean absolute error: model %s, baseline %s",
        metrics.model_mae,
        metrics.baseline_mae,
    )
    return forecasts_df


def next_month_demand(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Forecast next month's unit demand per product name for purchase planning.

    The forecast is the seasonal model's mean, so it is additive across products; the moving average
    is included as a baseline. Only months that are complete on `as_of` are used, so partial months
    and future-dated orders do not bias either forecast.
    """
    erp = ErpTables.open(spark, data_dir)
    forecast_month = Months.in_progress_after(as_of)
    return seasonal_model.forecast_seasonal_mean(erp, forecast_month).drop("units")
