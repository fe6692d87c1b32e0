"""Test that sketch- and sample-based estimates stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tallyhouse.plans import discovery, discovery_sql, quality, sales, sales_sql
from tests.comparison import sort_rows, collect_sorted_rows, fetch_sql_rows

TYPE_FAMILIES = ["empty", "boolean", "date", "timestamp", "integer", "decimal", "text"]


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, empty_dir) -> str:
    folders = {
        "large": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return folders[request.param]


def assert_last_column_is_close(
    estimated_rows: list[tuple], exact_rows: list[tuple]
) -> None:
    assert [row[:-1] for row in estimated_rows] == [row[:-1] for row in exact_rows]
    for (*_, count, estimate), (*_, exact_value) in zip(estimated_rows, exact_rows):
        assert min(count, 1) <= estimate <= count
        assert abs(estimate - exact_value) <= max(0.05 * exact_value, 2)


def test_approx_column_cardinality(spark, data_dir):
    assert_last_column_is_close(
        collect_sorted_rows(discovery.approx_column_cardinality(spark, data_dir)),
        sort_rows(fetch_sql_rows(data_dir, discovery_sql.EXACT_COLUMN_CARDINALITY)),
    )


def test_approx_distinct_buyers(spark, data_dir):
    assert_last_column_is_close(
        collect_sorted_rows(sales.approx_distinct_buyers(spark, data_dir)),
        sort_rows(fetch_sql_rows(data_dir, sales_sql.EXACT_DISTINCT_BUYERS)),
    )


@pytest.mark.parametrize(("min_share", "error"), [(0.001, 0.0002), (0.02, 0.01)])
def test_approx_best_sellers(spark, data_dir, min_share, error):
    query = "select product_variant_id, count(*) from erp_order_items group by all"
    exact_counts = dict(fetch_sql_rows(data_dir, query))
    total = sum(exact_counts.values())
    estimated_rows = collect_sorted_rows(
        sales.approx_best_sellers(spark, data_dir, min_share=min_share, error=error)
    )
    heavy_hitters = {
        variant for variant, count in exact_counts.items() if count >= min_share * total
    }
    assert heavy_hitters <= {variant for variant, _, _ in estimated_rows}
    for variant, estimate, total_lines in estimated_rows:
        assert total_lines == total
        assert exact_counts[variant] >= (min_share - error) * total
        assert abs(estimate - exact_counts[variant]) <= error * total


def test_approx_best_sellers_with_empty_partitions(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    expected = collect_sorted_rows(sales.approx_best_sellers(spark, awkward_dir))
    assert (
        collect_sorted_rows(sales.approx_best_sellers(session, awkward_dir)) == expected
    )


def test_approx_outlier_fences(spark, data_dir):
    query = """select location_id, list(total order by total)
        from erp_orders where total is not null group by all"""
    totals_by_location = dict(fetch_sql_rows(data_dir, query))
    estimated_rows = collect_sorted_rows(quality.approx_outlier_fences(spark, data_dir))
    assert [row[0] for row in estimated_rows] == sorted(totals_by_location)
    for location, count, q1, median, q3, outlier_count in estimated_rows:
        totals, rank_tolerance = totals_by_location[location], 0.001 * count + 1
        assert count == len(totals)
        for quantile, value in ((0.25, q1), (0.5, median), (0.75, q3)):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )
        margin = Decimal("1.5") * (q3 - q1)
        assert outlier_count == sum(
            not q1 - margin <= total <= q3 + margin for total in totals
        )


def test_sampled_type_inference(spark, data_dir):
    exact_rows = sort_rows(
        fetch_sql_rows(data_dir, discovery_sql.TYPE_FAMILY_MISMATCHES)
    )
    inferred_rows = collect_sorted_rows(
        discovery.sampled_type_inference(spark, data_dir)
    )
    assert [row[:3] for row in inferred_rows] == [row[:3] for row in exact_rows]
    for (*_, sample_size, family), (*_, record_count, mismatch_counts) in zip(
        inferred_rows, exact_rows
    ):
        assert sample_size == min(record_count, 2000)
        assert TYPE_FAMILIES.index(family) <= mismatch_counts.index(0)
        max_mismatches = 0.01 * record_count if record_count > sample_size else 0
        assert mismatch_counts[TYPE_FAMILIES.index(family)] <= max_mismatches
