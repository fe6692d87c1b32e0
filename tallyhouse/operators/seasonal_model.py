"""A global seasonal demand model shared by all products in the catalog.

Monthly demand is predicted from the series' recent level, yearly level, and the yearly level
scaled by a seasonal index from prior years. The model is fitted on the full history by iteratively
reweighted least squares (IRLS), with one aggregation per iteration, for one of two objectives:

- The median minimises the absolute error: a censored least-absolute-deviation regression (Powell,
  1984). Most products have intermittent demand, so medians sum to far less than total demand.
- The mean gives expected demand and is additive: a Poisson regression with an identity link.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lit,
    month,
    sqrt,
    try_divide,
    when,
)

from tallyhouse.functions.dates import date_literal
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.demand import Months, series_window, build_demand_series
from tallyhouse.operators.forecast import moving_average_forecast
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.tables import ErpTables

FEATURES = (
    "constant",
    "recent_level",
    "yearly_level",
    "seasonal_level",
    "seasonal_spread",
)

# Additive smoothing, in units, that shrinks the product and catalog seasonal ratios toward 1.
_INDEX_PRIOR = 0.5
_SCALE_PRIOR = 100
_SEASON_YEARS = 3
_MIN_SPREAD = 0.1
_FIT_ITERATIONS = 6


def forecast_seasonal_median(erp: ErpTables, test_period: Months) -> DataFrame:
    """Return units, baseline and the median forecast for each month of the test period.

    Only series that start before the test period are included. The model is fitted on all earlier
    months, and each forecast uses only data from before its own month.
    """
    return _fit_and_forecast(erp, test_period, _median_regression_weight).where(
        test_period.hold()
    )


def forecast_seasonal_mean(erp: ErpTables, test_period: Months) -> DataFrame:
    """Like `forecast_seasonal_median`, but forecast the expected number of units.

    A single product's history carries little signal for any one month, so the fit underestimates
    seasonality. Forecasts are therefore scaled by the catalog-wide ratio of actual to fitted sales
    in the same month of prior years.
    """
    forecasts = _fit_and_forecast(erp, test_period, _poisson_weight)
    totals = forecasts.groupBy("month").agg(
        F.sum("units").alias("sold"), F.sum("forecast").alias("fit")
    )
    prior_years = (
        Window.partitionBy(month("month"))
        .orderBy("month")
        .rowsBetween(-_SEASON_YEARS, -1)
    )
    actual, fitted = (
        greatest(F.sum(name).over(prior_years), lit(0)) for name in ("sold", "fit")
    )
    scales = totals.select(
        "month", ((actual + _SCALE_PRIOR) / (fitted + _SCALE_PRIOR)).alias("scale")
    )
    with_scale = forecasts.where(test_period.hold()).join(scales, "month")
    return with_scale.withColumn("forecast", expr("forecast * scale")).select(
        *forecasts.columns
    )


def fit_model(train_df: DataFrame, weight_fn: Callable[[Column], Column]) -> np.ndarray:
    """Fit the `FEATURES` coefficients, falling back to the moving average without training data."""
    coefficients = np.array([float(name == "recent_level") for name in FEATURES])
    cross_products = (
        f"array({', '.join(f'sum(weight * {x} * {y})' for y in (*FEATURES, 'units'))})"
        for x in FEATURES
    )
    moments = expr(f"array({', '.join(cross_products)})")

    # Variance grows with demand; without weights, one best seller would dominate the first fit.
    weight = 1 / (1 + col("yearly_level"))
    for _ in range(_FIT_ITERATIONS):
        normal_equations = np.array(
            train_df.withColumn("weight", weight).agg(moments).first()[0], dtype=float
        )
        if not np.isfinite(normal_equations).all():
            break
        coefficients = np.linalg.lstsq(
            normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-12
        )[0]
        weight = weight_fn(_predict(coefficients))
    return coefficients


def compute_mae(forecasts: DataFrame) -> DataFrame:
    """Return the mean absolute errors as one row with model_mae and baseline_mae."""
    return forecasts.selectExpr(
        "avg(abs(forecast - units)) as model_mae",
        "avg(abs(baseline - units)) as baseline_mae",
    )


def _fit_and_forecast(
    erp: ErpTables, test_period: Months, weight_fn: Callable[[Column], Column]
) -> DataFrame:
    features = _with_features(build_demand_series(erp, test_period.last)).where(
        col("baseline").isNotNull()
        & (expr("add_months(month, -age)") < date_literal(test_period.first))
    )
    model_input = features.select(
        "product_name", "month", "units", "baseline", *FEATURES
    )
    features = materialize(model_input, "demand")
    forecast = _predict(fit_model(features.where(~test_period.hold()), weight_fn))
    return features.withColumn("forecast", forecast).drop(*FEATURES)


def _median_regression_weight(fitted: Column) -> Column:
    """Return the IRLS row weight that minimises the absolute error."""
    residual = greatest(F.abs(fitted - col("units")), lit(_MIN_SPREAD))
    return when(fitted > 0, 1 / residual)


def _poisson_weight(fitted: Column) -> Column:
    """Return the IRLS row weight for a variance proportional to the mean."""
    return 1 / greatest(fitted, lit(_MIN_SPREAD))


def _predict(coefficients: np.ndarray) -> Column:
    linear_predictor = sum(
        col(name) * float(value) for name, value in zip(FEATURES, coefficients)
    )
    return greatest(linear_predictor, lit(0.0))


def _with_features(series: DataFrame) -> DataFrame:
    """Add features using differences of running totals, which is far cheaper than sliding windows."""
    history_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    running_totals = series.withColumns(
        {
            "age": count("*").over(history_window),
            "sold": F.sum(greatest("units", lit(0))).over(history_window),
        }
    )

    def mean_demand(*lag_ranges: tuple[int, int]) -> Column:
        """Average demand over (max_lag, min_lag) month ranges, clipped to the available history."""
        units = months = lit(0)
        for max_lag, min_lag in lag_ranges:
            units += lagged_running_total(min_lag - 1) - lagged_running_total(max_lag)
            months += expr(f"greatest(least(age, {max_lag}) - {min_lag - 1}, 0)")
        return try_divide(units, months)

    def lagged_running_total(lag_months: int) -> Column:
        return zero_if_null(lag("sold", lag_months).over(series_window()))

    seasonal_lag_ranges = [
        (12 * years + 1, 12 * years - 1) for years in range(1, _SEASON_YEARS + 1)
    ]
    levels = running_totals.withColumns(
        {
            "baseline": moving_average_forecast(),
            "recent_level": mean_demand((3, 1)),
            "yearly_level": mean_demand((12, 1)),
            "usual": mean_demand((12 * _SEASON_YEARS, 1)),
            "season": mean_demand(*seasonal_lag_ranges),
        }
    )
    seasonal_index = (coalesce("season", "usual") + _INDEX_PRIOR) / (
        col("usual") + _INDEX_PRIOR
    )
    return levels.withColumn(
        "seasonal_level", col("yearly_level") * seasonal_index
    ).withColumns({"seasonal_spread": sqrt("seasonal_level"), "constant": lit(1.0)})
