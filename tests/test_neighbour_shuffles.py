"""Recommender shuffle volume stays low when the work is spread over many partitions."""

from __future__ import annotations

import pytest

from tallyhouse.operators import cooccurrence, recommend, similarity
from tallyhouse.operators.cooccurrence import Baskets
from tallyhouse.plans import recommendations, recommendations_sql
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.local import create_local_df
from tests.comparison import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def wide_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def purchases(spark, customer_count: int, basket_size: int, product_count: int):
    columns = (
        f"id div {basket_size} as customer_id",
        f"pmod(xxhash64(id), {product_count}) as product_id",
    )
    return materialize(
        spark.range(customer_count * basket_size).selectExpr(*columns).distinct(),
        "purchases",
    )


def sum_shuffle_metric(df, metric: str) -> int:
    """Execute a DataFrame and sum a metric over the shuffle exchanges in its physical plan."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def test_shuffle_bytes_per_pair_stay_low_with_large_basket(wide_session):
    large_basket_df = wide_session.range(600).selectExpr("-1L", "id")
    purchases_df = purchases(wide_session, 100, 200, 2000).union(large_basket_df)
    baskets = Baskets.of(purchases_df, "customer_id", "product_id")
    pair_count = baskets.sizes.selectExpr("sum(size * size)").first()[0]
    assert (
        4 * pair_count
        < sum_shuffle_metric(baskets.nearest(5), "dataSize")
        < 6 * pair_count
    )


def test_find_similar_pairs_shuffles_far_fewer_rows_than_pairs(wide_session):
    large_basket_df = wide_session.range(600).selectExpr("-1L", "id")
    pairs_df = similarity.find_similar_pairs(
        purchases(wide_session, 200, 100, 50_000).union(large_basket_df)
    )
    total_df = pairs_df.selectExpr("sum(shared_buyers)")
    assert (
        sum_shuffle_metric(total_df, "shuffleRecordsWritten")
        < total_df.collect()[0][0] / 10
    )


def test_products_bought_by_every_customer_do_not_cause_skew(wide_session, monkeypatch):
    original_gather = cooccurrence._gathered_meetings
    captured_dfs = []

    def gather_spy(*args):
        captured_dfs.append(original_gather(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(cooccurrence, "_gathered_meetings", gather_spy)
    columns = ("id as customer_id", "explode(array(-2, -1, id)) as product_id")
    pairs_df = similarity.find_similar_pairs(
        wide_session.range(3000).selectExpr(*columns)
    )
    assert collect_sorted_rows(pairs_df.where("shared_buyers > 1")) == [
        (-2, -1, 3000, 1.0)
    ]
    assert collect_sorted_rows(
        captured_dfs[0].groupBy("a").count().select("count").distinct()
    ) == [(2,)]


def test_best_sellers_shuffle_fewer_rows_than_purchases(wide_session):
    wide_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    purchases_df = purchases(wide_session, 200, 100, 3000)
    assert (
        sum_shuffle_metric(
            recommend.recommend_best_sellers(purchases_df), "shuffleRecordsWritten"
        )
        < purchases_df.count()
    )


@pytest.mark.parametrize("head", [1, 3, 64])
def test_best_sellers_extend_past_top_n_and_handle_nulls_and_duplicates(
    spark, monkeypatch, head
):
    monkeypatch.setattr(recommend, "_CHART_HEAD", head, raising=False)
    rows = [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 1),
        (3, 2),
        (3, 4),
        (4, None),
        (None, 1),
        (None, 3),
    ]
    purchases_df = create_local_df(spark, rows, "customer_id bigint, product_id bigint")
    expected = {None: [1, 2], 1: [None, 4], 2: [2, 3], 3: [1, 3], 4: [1, 2]}
    assert collect_sorted_rows(recommend.recommend_best_sellers(purchases_df, 2)) == [
        (customer, *entry)
        for customer, products in expected.items()
        for entry in enumerate(products, 1)
    ]


def test_candidate_scores_are_shuffled_only_once(wide_session):
    purchases_df = purchases(wide_session, 400, 10, 400)
    max_score_rows = purchases_df.count() * 21
    assert (
        sum_shuffle_metric(
            recommend.recommend_item_based(purchases_df), "shuffleRecordsWritten"
        )
        <= max_score_rows + 400 * 5
    )


def test_candidate_scoring_shuffles_one_row_per_purchase(wide_session):
    purchases_df = purchases(wide_session, 100, 10, 50)
    neighbours_df = wide_session.range(250).selectExpr("id div 5", "id % 47", "0.5D")
    scores_df = recommend._score_candidates(
        purchases_df, neighbours_df.toDF("product_id", "neighbour_id", "weight"), 5
    )
    assert (
        sum_shuffle_metric(scores_df, "shuffleRecordsWritten") == purchases_df.count()
    )


@pytest.mark.parametrize("per_part", [1, 4096])
def test_scoring_handles_null_duplicate_and_unmatched_purchases(
    spark, monkeypatch, per_part
):
    monkeypatch.setattr(recommend, "_PRODUCTS_PER_PART", per_part)
    rows = [(1, 1), (1, 1), (1, 3), (2, None), (None, 2)]
    purchases_df = create_local_df(spark, rows, "customer_id bigint, product_id int")
    weights = [(1, 2, 0.5), (1, 3, 0.25), (2, 1, 0.5)]
    neighbours_df = create_local_df(
        spark, weights, "product_id bigint, neighbour_id bigint, weight double"
    )
    assert collect_sorted_rows(
        recommend._score_candidates(purchases_df, neighbours_df, 2)
    ) == [(None, 1, 0.5), (1, 2, 1.0)]


def test_scores_for_large_baskets_are_summed_across_chunks(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(recommend, "_PRODUCTS_PER_PART", 2)
    result_df = recommendations.customer_recommendations(spark, awkward_dir)
    assert_matches_sql(
        result_df, awkward_dir, recommendations_sql.CUSTOMER_RECOMMENDATIONS
    )
