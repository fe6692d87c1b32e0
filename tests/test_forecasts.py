"""Test moving-average forecasts against known values and the trained model on held-out months."""

from __future__ import annotations

import logging
import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.operators.demand import Months, build_demand_series
from tallyhouse.operators.lookups import paginate_product_ids
from tallyhouse.operators.seasonal_model import compute_mae
from tallyhouse.plans import forecasts, forecasts_sql
from tallyhouse.sources.tables import ErpTables
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.datasets import write_data


def write_sales_data(folder, **series: dict[str, int]) -> str:
    """Write a sales dataset from each product's monthly units and return its path."""
    sales = [
        (product_id, datetime.fromisoformat(f"{month}-15"), units)
        for product_id, units_by_month in enumerate(series.values())
        for month, units in units_by_month.items()
    ]
    return write_data(
        folder,
        products=[
            {"id": product_id, "name": name} for product_id, name in enumerate(series)
        ],
        product_variants=[{"id": n, "product_id": n} for n in range(len(series))],
        orders=[
            {"id": n, "placed_at": placed_at}
            for n, (_, placed_at, _) in enumerate(sales)
        ],
        order_items=[
            {
                "id": n,
                "order_id": n,
                "product_variant_id": product_id,
                "quantity": units,
            }
            for n, (product_id, _, units) in enumerate(sales)
        ],
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    months = ["2025-10", "2025-11", "2025-12", "2026-01", "2026-02", "2026-03"]
    return write_sales_data(
        tmp_path_factory.mktemp("series"),
        compass=dict(zip(months, [34, 60, 22, 79, 68, 60])),
        gaps={"2024-01": 6, "2024-03": 3, "2024-06": 9},
        even={"2025-11": 1, "2025-12": 0, "2026-01": 0, "2026-02": 5},
        odd={"2025-11": 1, "2025-12": 0, "2026-01": 0, "2026-02": 2},
        late={"2026-04": 1},
    )


def test_forecast_uses_actuals_from_preceding_months(spark, data_dir):
    rows = collect_sorted_rows(
        forecasts.product_demand_forecast(spark, data_dir, product="compass")
    )
    assert [str(row[2]) for row in rows] == [*["None"] * 3, "38.67", "53.67", "56.33"]
    assert {row[4:] for row in rows} == {(Decimal("19.44"), 149)}


def test_forecast_zero_fills_gaps_and_averages_partial_windows(spark, data_dir):
    test_period = Months.parse("2024-01:2024-04")
    rows = collect_sorted_rows(
        forecasts.product_demand_forecast(
            spark, data_dir, product="gaps", test=test_period
        )
    )
    assert [row[1:3] for row in rows] == [(6, None), (0, 6), (3, 3), (0, 3)]


def test_window_size_is_configurable(spark, data_dir):
    forecast_df = forecasts.product_demand_forecast(
        spark, data_dir, product="compass", window=1
    )
    assert [row[2] for row in collect_sorted_rows(forecast_df)[3:]] == [22, 79, 68]


def test_forecast_is_empty_for_product_first_sold_after_test_period(spark, data_dir):
    assert forecasts.product_demand_forecast(spark, data_dir, product="late").isEmpty()


def test_forecast_total_of_repeating_decimals_rounds_half_to_even(spark, data_dir):
    accuracy_rows = forecasts.catalog_forecast_accuracy(spark, data_dir).collect()
    totals = {row.product_name: row.forecast_total for row in accuracy_rows}
    assert totals == {"compass": 149, "gaps": 0, "even": round(2.5), "odd": round(1.5)}


def test_month_range_spans_whole_months_and_rejects_reversed_bounds():
    assert len(Months.parse("2025-11:2026-02")) == 4
    assert Months.parse("2026-01").preceding(13) == Months(
        date(2024, 12, 1), date(2025, 12, 1)
    )
    with pytest.raises(ValueError):
        Months.parse("2026-02:2026-01")


def test_model_outperforms_moving_average_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    forecast_df = forecasts.learned_demand_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("forecast"), data_dir, forecasts_sql.TEST_MONTH_BASELINES
    )
    metrics = compute_mae(forecast_df).first()
    assert metrics.model_mae <= 0.9 * metrics.baseline_mae


def test_model_handles_edge_cases_and_empty_tables(spark, awkward_dir, empty_dir):
    forecast_df = forecasts.learned_demand_forecast(spark, awkward_dir)
    assert_matches_sql(
        forecast_df.drop("forecast"), awkward_dir, forecasts_sql.TEST_MONTH_BASELINES
    )
    assert all(
        math.isfinite(row.forecast) and row.forecast >= 0
        for row in forecast_df.collect()
    )
    assert forecasts.learned_demand_forecast(spark, empty_dir).isEmpty()


def test_model_has_no_target_leakage(spark, tmp_path):
    def forecast_through_february(
        dataset_name: str, february_units: int
    ) -> list[tuple]:
        history = {
            f"{y}-{m:02d}": 30 if m < 3 else m
            for y in (2023, 2025)
            for m in range(1, 13)
        }
        folder = write_sales_data(
            tmp_path / dataset_name,
            oar=history | {"2026-02": february_units},
            jib=history,
        )
        forecast_df = forecasts.learned_demand_forecast(spark, folder)
        return collect_sorted_rows(
            forecast_df.where("month <= '2026-02-01'").drop("units")
        )

    assert_same_rows(
        forecast_through_february("calm", 1), forecast_through_february("boom", 5000)
    )


@pytest.mark.parametrize("as_of", [date(2025, 12, 31), date(2026, 1, 30)])
def test_next_month_forecast_uses_only_complete_months(spark, tmp_path, as_of):
    history = {
        f"{y}-{m:02d}": 30 if m < 3 else m for y in (2024, 2025) for m in range(1, 13)
    }
    history_dir = write_sales_data(tmp_path / "known", oar=history, jib={"2025-12": -4})
    with_future_dir = write_sales_data(
        tmp_path / "with future",
        oar=history | {"2026-01": 900, "2026-07": 900},
        jib={"2025-12": -4},
        novelty={"2026-01": 5},
    )

    forecast_rows = collect_sorted_rows(
        forecasts.next_month_demand(spark, with_future_dir, as_of=as_of)
    )

    january = date(2026, 1, 1)
    assert [row[:3] for row in forecast_rows] == [
        ("jib", january, -4),
        ("oar", january, 11),
    ]
    assert_same_rows(
        forecast_rows,
        collect_sorted_rows(
            forecasts.next_month_demand(spark, history_dir, as_of=as_of)
        ),
    )


def test_forecast_tracks_total_and_per_product_holdout_demand(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    demand_df = build_demand_series(
        ErpTables.open(spark, data_dir), date(2026, 9, 1), date(2026, 1, 1)
    )
    units_sold = {(name, month): units for name, month, units in demand_df.collect()}
    for as_of in (date(2026, 2, 28), date(2026, 5, 31), date(2026, 8, 31)):
        rows = forecasts.next_month_demand(spark, data_dir, as_of=as_of).collect()
        predicted = np.array([row.forecast for row in rows])
        actual = np.array([units_sold[row.product_name, row.month] for row in rows])
        assert predicted.sum() == pytest.approx(actual.sum(), rel=0.15)
        assert np.mean((predicted - actual) ** 2) < 0.25 * actual.var()


def test_training_includes_oldest_months(spark, tmp_path):
    def forecast_january(dataset_name: str, spike_units: int) -> float:
        history = {
            f"{y}-{m:02d}": 1 + (y * m) % 7
            for y in range(2016, 2026)
            for m in range(1, 13)
        }
        folder = write_sales_data(
            tmp_path / dataset_name, oar=history | {"2016-06": spike_units}
        )
        return (
            forecasts.next_month_demand(spark, folder, as_of=date(2025, 12, 31))
            .first()
            .forecast
        )

    assert forecast_january("calm", 1) != pytest.approx(
        forecast_january("boom", 500), rel=1e-3
    )


def test_all_ids_for_product_name_are_logged_and_paginated(spark, tmp_path, caplog):
    folder = write_data(
        tmp_path,
        products=[{"id": product_id, "name": "Oar"} for product_id in range(150)],
    )
    with caplog.at_level(logging.INFO, "tallyhouse"):
        forecasts.product_demand_forecast(spark, folder, product="Oar")
    assert str(list(range(150))) in caplog.text
    pages = paginate_product_ids(ErpTables.open(spark, folder), "Oar", page_size=40)
    assert [product_id for page in pages for product_id in page] == list(range(150))
