"""Physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

from tallyhouse.plans import customers, sales, validation
from tallyhouse.runtime.tuning import build_key_range_filter
from tallyhouse.sources.tables import ErpTables


def get_query_plan(df) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def test_loyalty_ranking_prunes_order_item_columns_and_avoids_global_sort(
    spark, sample_dir
):
    plan = get_query_plan(customers.loyal_customers(spark, sample_dir))
    assert "ReadSchema: struct<order_id:bigint,product_variant_id:bigint>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_catalog_is_broadcast_only_below_threshold(spark, sample_dir):
    assert "SortMergeJoin" not in get_query_plan(
        sales.category_revenue(spark, sample_dir)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    assert "Broadcast" not in get_query_plan(
        sales.category_revenue(session, sample_dir)
    )
    assert "Broadcast" not in get_query_plan(
        sales.product_margin_and_returns(session, sample_dir)
    )


def test_channel_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(channel,pos)" in get_query_plan(
        sales.weekday_store_sales(spark, sample_dir)
    )


def test_file_id_filter_is_pushed_down_when_reading_exported_table(spark, sample_dir):
    plan = get_query_plan(validation.typed_orders_scan(spark, sample_dir))
    assert re.search(r"PushedFilters: \[.*In\(file_id", plan)


def test_batch_key_range_filter_is_pushed_down_to_lookup_scan(spark, sample_dir):
    key_range_filter = build_key_range_filter(
        spark.range(3).selectExpr("if(id = 2, 5000, id + 10) as id"), "id"
    )
    orders_df = ErpTables.open(spark, sample_dir)["orders"].where(
        key_range_filter("id")
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(id,5000\)", get_query_plan(orders_df)
    )
    assert spark.range(9999).where(key_range_filter("id")).count() == 3
