"""Check jobs against hand-calculated results on small synthetic datasets, including tie-breaks."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tallyhouse.plans import customers, forecasts, incremental, quality, recommendations
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.datasets import table, write_data
from tests.test_forecasts import write_sales_data


def january(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


def purchases(
    data_dir, train: dict[int, list[int]], holdout: dict[int, list[int]] | None = None
) -> str:
    """Write each customer's 2024 (train) and 2026 (holdout) purchases and return the directory."""
    periods = ((january(1), train), (datetime(2026, 1, 1), holdout or {}))
    lines = [
        (customer, product, ts)
        for ts, baskets in periods
        for customer in baskets
        for product in baskets[customer]
    ]
    product_ids = {product for _, product, _ in lines}
    return write_data(
        data_dir,
        products=[{"id": n, "name": f"P{n}"} for n in product_ids],
        product_variants=[{"id": n, "product_id": n} for n in product_ids],
        orders=table(
            "id customer_id placed_at", *((n, x[0], x[2]) for n, x in enumerate(lines))
        ),
        order_items=table(
            "order_id product_variant_id", *((n, x[1]) for n, x in enumerate(lines))
        ),
    )


def test_status_history(spark, tmp_path):
    change_feed = table(
        "change_id change_type order_id status updated_at",
        (5, "update", 1, "paid", january(3, 12)),
        (1, "update", 1, "confirmed", january(1)),
        (3, "update", 1, "confirmed", january(2)),
        (2, "update", 1, "cancelled", january(2)),
        (4, "delete", 1, "confirmed", january(3)),
        (5, "update", 1, "paid", january(3, 12)),
    )
    orders = table(
        "id status updated_at", (1, "draft", january(1)), (2, "paid", january(9))
    )
    data_dir = write_data(tmp_path, orders=orders, order_changes=change_feed)
    assert collect_sorted_rows(incremental.order_status_history(spark, data_dir)) == [
        (1, january(1), january(3), "confirmed", False),
        (1, january(3), january(3, 12), "deleted", False),
        (1, january(3, 12), None, "paid", True),
        (2, january(9), None, "paid", True),
    ]


def test_tied_customers_get_equal_rfm_scores(spark, tmp_path):
    orders = table(
        "id customer_id total placed_at",
        *[(1, 1, 70, january(1)), (2, 1, 210, january(3)), (3, 2, 80, january(8, 23))],
        *[(4, 3, 80, january(9)), (5, 3, None, january(10)), (6, 4, 20, january(15))],
        *[(7, 4, 999, None), (8, None, 999, january(31))],
    )
    assert collect_sorted_rows(
        customers.customer_rfm_scores(spark, write_data(tmp_path, orders=orders))
    ) == [
        (1, 12, 2, 280, 1, 3, 4),
        (2, 7, 1, 80, 2, 1, 2),
        (3, 5, 2, 80, 3, 3, 2),
        (4, 0, 1, 20, 4, 1, 1),
    ]


def test_forecast_backtests(spark, tmp_path):
    months = [f"{2024 + i // 12}-{i % 12 + 1:02d}" for i in range(27)]
    data_dir = write_sales_data(
        tmp_path,
        alternating={month: (2, 8)[i % 2] for i, month in enumerate(months)},
        late=dict.fromkeys(months[1:], 5),
        rising={month: i for i, month in enumerate(months, 1)},
    )
    # Windows of 2, 6 and 12 months tie with an error of 3 on the alternating series.
    assert collect_sorted_rows(forecasts.forecast_window_backtest(spark, data_dir)) == [
        ("alternating", 2, 3.0, 3.0, 4.0),
        ("rising", 1, 1.0, 1.0, 2.0),
    ]
    assert collect_sorted_rows(
        forecasts.seasonal_forecast_backtest(spark, data_dir)
    ) == [
        ("alternating", 4.0, 0.0, "seasonal"),
        ("late", 0.0, 0.0, "baseline"),
        ("rising", 2.0, 12.0, "baseline"),
    ]


def test_recommendations_exclude_purchased_products_and_break_ties_by_lower_id(
    spark, tmp_path
):
    data_dir = purchases(tmp_path, {1: [1, 3], 2: [1, 2], 3: [1]})
    expected = [(1, 1, 2), (2, 1, 3), (3, 1, 2), (3, 2, 3)]
    actual = collect_sorted_rows(
        recommendations.customer_recommendations(spark, data_dir)
    )
    assert_same_rows(actual, [(*row, 3**-0.5) for row in expected])


def test_recommender_holdout(spark, tmp_path):
    # The popularity ranking is 8, then 1 to 7 and 9. Product 5 is the last recommendation for
    # customer 2 and misses the cutoff for customer 4.
    train = {1: [1, 2, 3, 4, 5, 6], 2: [8, 9], 3: [8], 4: [7]}
    data_dir = purchases(tmp_path, train, {1: [9], 2: [5], 3: [9], 4: [5], 5: [8]})
    assert collect_sorted_rows(
        recommendations.recommender_holdout(spark, data_dir)
    ) == [
        ("cosine", 4, 1, 0.25),
        ("popular", 4, 2, 0.5),
    ]


def test_random_walk_scores(spark, tmp_path):
    # Each iteration updates the anchor's score from x to 0.15 + 0.85 * (0.75 * x + 0.5 * (1 - x)).
    fixed_point = 0.575 / 0.7875
    anchor_score = fixed_point + (1 - fixed_point) * 0.2125**10
    data_dir = purchases(tmp_path, {1: [1, 2], 2: [1], 3: [3]})
    scores_df = recommendations.random_walk_recommendations(
        spark, data_dir, product="P1"
    )
    assert_same_rows(
        collect_sorted_rows(scores_df), [(1, anchor_score), (2, 1 - anchor_score)]
    )


def test_order_payment_status(spark, tmp_path):
    payments = table(
        "id order_id amount status paid_at",
        *[
            (1, 1, 60, "paid", january(2)),
            (1, 1, 60, "paid", january(2)),
            (2, 1, 40, "paid", None),
        ],
        *[
            (3, 2, 50, "failed", january(3)),
            (4, 3, 10, "paid", None),
            (5, 4, 5, "paid", None),
        ],
        (6, 99, 1, "paid", january(4)),
    )
    orders = table("id total", (1, 100), (2, 50), (3, 30), (4, None), (5, None))
    data_dir = write_data(tmp_path, orders=orders, payments=payments)
    assert collect_sorted_rows(quality.order_payment_status(spark, data_dir)) == [
        (1, 2, 100, january(2), 0, "settled"),
        (2, 0, 0, None, 50, "unpaid"),
        (3, 1, 10, None, 20, "underpaid"),
        (4, 1, 5, None, -5, "overpaid"),
        (5, 0, 0, None, 0, "settled"),
    ]


def test_net_after_returns(spark, tmp_path):
    data_dir = write_data(
        tmp_path,
        orders=table("id total", (1, 100), (2, None), (3, 30)),
        order_items=table("id order_id quantity", (1, 1, 2), (2, 1, 1), (3, 2, 1)),
        returns=table(
            "id order_id total_refund_amount", (1, 1, 40), (2, 1, 40), (3, 2, 5)
        ),
        return_items=table(
            "return_id quantity", (1, 1), (1, 1), (2, 1), (3, Decimal("0.5")), (9, 7)
        ),
    )
    assert collect_sorted_rows(quality.order_net_after_returns(spark, data_dir)) == [
        (1, 80, 20, 3, 3, "full"),
        (2, 5, -5, 1, Decimal("0.5"), "partial"),
        (3, 0, 30, 0, 0, "none"),
    ]
