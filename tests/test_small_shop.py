"""Check jobs against hand-calculated results on a six-order dataset."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.errors import ProductError
from tallyhouse.operators.demand import Months
from tallyhouse.plans import customers, quality, recommendations, sales
from tallyhouse.sources.tables import ErpTables
from tallyhouse.sources.warehouse import Warehouse
from tests.comparison import collect_sorted_rows
from tests.datasets import table, write_data


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_data(
        tmp_path_factory.mktemp("shop"),
        categories=table("id name", (1, "Rope"), (2, "Sail"), (3, "Motor")),
        products=table(
            "id name category_id",
            *[(1, "Line", 1), (2, "Jib", 2), (3, "Outboard", 3)],
            *[(4, "Jib", 2), (5, "Unsold", 1), (6, "Oar", 3)],
        ),
        product_variants=table(
            "id product_id cost_price",
            *[(10, 1, 4), (11, 1, 5), (20, 2, 30), (30, 3, 150)],
            *[(40, 4, 35), (50, 5, 1), (60, 6, 25)],
        ),
        customers=[{"id": n, "legal_name": f"C{n}"} for n in range(1, 6)],
        orders=table(
            "id customer_id channel status total placed_at",
            (1, 1, "pos", "paid", 70, datetime(2024, 1, 1, 10)),
            (2, 1, "ecommerce", "paid", 210, datetime(2024, 1, 3, 9)),
            (3, 2, "pos", "cancelled", 140, datetime(2024, 1, 8, 23, 59, 59)),
            (4, 3, "pos", "paid", 50, datetime(2024, 1, 9, 12)),
            (5, 3, "ecommerce", "draft", 30, datetime(2024, 1, 10, 12)),
            (6, 4, "ecommerce", "paid", 20, datetime(2024, 1, 15, 8)),
        ),
        order_items=table(
            "id order_id product_variant_id quantity unit_price line_total",
            *[(1, 1, 10, 2, 10, 20), (2, 1, 20, 1, 50, 50), (3, 2, 11, 1, 10, 10)],
            *[(4, 2, 30, 1, 200, 200), (5, 3, 10, 4, 10, 40), (6, 3, 20, 2, 50, 100)],
            *[(7, 4, 40, 1, 50, 50), (8, 6, 60, 1, 20, 20)],
        ),
        return_items=table(
            "id order_item_id quantity unit_refund_amount",
            *[(1, 2, 1, 50), (2, 7, Decimal("0.5"), 50), (3, 1, 1, 0)],
        ),
    )


def test_sales_kpis_include_cancelled_orders_and_customers_without_orders(spark, shop):
    date_range = (date(2024, 1, 1), date(2024, 1, 15))
    expected = (520, 6, 5, Decimal("86.67"), *date_range, 260, 3, 260, 3)
    assert collect_sorted_rows(sales.sales_kpis(spark, shop)) == [expected]


def test_loyalty_threshold_is_inclusive_and_ties_break_by_lower_id(spark, shop):
    ranking_df = customers.loyal_customers(spark, shop, min_categories=2)
    assert collect_sorted_rows(ranking_df) == [
        (1, 1, 280, 2, 140, 3),
        (2, 2, 140, 1, 140, 2),
    ]


def test_excluded_statuses_are_configurable(spark, shop):
    ranking_df = customers.loyal_customers_by_status(
        spark, shop, excluded_statuses=("paid",), min_categories=0
    )
    assert collect_sorted_rows(ranking_df) == [
        (1, 2, 140, 1, 140, 2),
        (2, 3, 30, 1, 30, 0),
    ]


def test_category_mix_includes_only_top_ranked_customers(spark, shop):
    mix_df = customers.loyal_category_mix(spark, shop, min_categories=2, size=1)
    assert collect_sorted_rows(mix_df) == [
        (1, 1, "Rope", 3),
        (2, 2, "Sail", 1),
        (3, 3, "Motor", 1),
    ]


def test_weekday_means_use_date_range_of_all_channels(spark, shop):
    weekday_df = sales.weekday_store_sales(spark, shop)
    rows = collect_sorted_rows(
        weekday_df.select("weekday", "day_count", "mean_revenue", "days_without_sales")
    )
    assert rows[:3] == [(1, 3, 70, 1), (2, 2, 25, 1), (3, 2, 0, 2)]


def test_refund_losses_group_by_product_name_and_keep_fractional_quantities(
    spark, shop
):
    assert collect_sorted_rows(sales.refund_loss_ranking(spark, shop)) == [
        (1, "Jib", 75),
        (2, "Line", 0),
    ]


def test_profit_uses_variant_level_cost(spark, shop):
    ranking_df = customers.customer_profit_ranking(spark, shop)
    assert [row.profit for row in ranking_df.collect()] == [87, 64, 15, -5]


def test_similar_products_are_padded_with_zero_similarity_products(spark, shop):
    rows = recommendations.similar_products(spark, shop, product="Line").collect()
    expected = [(2, 1), (3, Decimal("0.7071")), (4, 0), (6, 0)]
    assert [(row.product_id, row.similarity) for row in rows] == expected


@pytest.mark.parametrize(
    "job",
    [recommendations.similar_products, recommendations.random_walk_recommendations],
)
def test_anchor_product_without_buyers_raises(spark, shop, job):
    with pytest.raises(ProductError, match="no buyers"):
        job(spark, shop, product="Unsold")


def test_tables_can_be_queried_as_sql_views(spark, shop):
    session = spark.newSession()
    ErpTables.open(session, shop).create_views("orders", "order_items")
    query = "select id from orders where id not in (select order_id from order_items)"
    assert collect_sorted_rows(session.sql(query)) == [(5,)]


def test_summary_is_written_with_every_field_quoted(spark, shop, tmp_path):
    for _ in range(2):
        quality.orders_summary_report(spark, shop, target=str(tmp_path / "summary"))
    (csv_path,) = (tmp_path / "summary").glob("*.csv")
    header, values = csv_path.read_text().splitlines()
    assert header.startswith('"row_count","first_created_at",')
    assert values.startswith(
        '"6","2024-01-01 00:00:00","2024-01-01 00:00:00","20.00","210.00",'
    )


def test_dashboard_overwrites_target_with_pretty_printed_json(spark, shop, tmp_path):
    path = tmp_path / "dashboard.json"
    path.write_text("an older document")
    sales.dashboard_report(
        spark,
        shop,
        target=str(path),
        forecast_product="Jib",
        anchor_product="Line",
        test=Months.parse("2024-02"),
    )
    text = path.read_text(encoding="utf-8")
    document = json.loads(text)
    assert "Terça-feira" in text and "\n  " in text
    assert len(document) == 9
    assert document["similar_products"]["for_product"] == "Line"
    assert document["sales_kpis"]["avg_order_value"] == 86.67
    assert document["category_revenue"]["category_name"] == ["Motor", "Sail", "Rope"]
    assert document["product_demand_forecast"]["forecast"] == [None, 4]
    assert document["loyal_customers"]["customer_id"] == []


def test_reading_one_month_of_sales_facts_prunes_other_partitions(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        facts_df = sales.sales_fact_table(spark, awkward_dir, target=str(tmp_path))
    september_df = Warehouse.open(spark, str(tmp_path)).read(
        "sales_facts", ["2025-09-01"]
    )
    assert all("2025-09-01" in path for path in september_df.inputFiles())
    assert (
        collect_sorted_rows(september_df)
        == collect_sorted_rows(facts_df.where("month = '2025-09-01'").distinct())
        != []
    )


def test_clean_orders_accepts_or_quarantines_every_order_unchanged(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        quality.clean_orders(spark, awkward_dir, target=str(tmp_path))
    warehouse = Warehouse.open(spark, str(tmp_path))
    quarantined_df = warehouse.read("quarantined_orders").drop("outcome")
    source_df = spark.read.parquet(f"{awkward_dir}/erp_orders.parquet")
    assert collect_sorted_rows(
        warehouse.read("accepted_orders").union(quarantined_df)
    ) == collect_sorted_rows(source_df)
