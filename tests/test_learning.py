"""Test segmentation and recommendation models using quality metrics rather than fixed outputs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice, permutations

import numpy as np
import pytest

from tallyhouse.operators import content
from tallyhouse.plans import (
    customers,
    customers_sql,
    recommendations,
    recommendations_sql,
)
from tallyhouse.sources.tables import ErpTables
from tests.comparison import assert_matches_sql, collect_sorted_rows, fetch_sql_rows
from tests.datasets import table, write_data


def test_segments_are_compact_and_numbered_by_revenue(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    segments_df = customers.learned_customer_segments(spark, data_dir)
    rfm_df = segments_df.select("customer_id", "recency_days", "order_count", "revenue")
    assert_matches_sql(rfm_df, data_dir, customers_sql.RFM_METRICS)

    rows = np.array(segments_df.drop("customer_id").collect(), dtype=float)
    log_features = np.log1p(rows[:, :3].clip(0))
    labels = rows[:, 3].astype(int) - 1
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(labels) == set(range(5))
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.3 * (
        scaled_features**2
    ).sum()
    assert centroids[0, 1] == centroids[:, 1].max()


@pytest.mark.parametrize(
    ("totals", "expected"),
    [([], []), ([5, 5], [1, 1]), ([9, None, -3, 9], [1, 2, 2, 1])],
)
def test_handles_fewer_distinct_feature_vectors_than_segments(
    spark, tmp_path, totals, expected
):
    orders = [
        {"id": n, "customer_id": n, "total": total, "placed_at": datetime(2024, 1, 1)}
        for n, total in enumerate(totals)
    ]
    segments_df = customers.learned_customer_segments(
        spark, write_data(tmp_path, orders=orders)
    )
    assert [row[-1] for row in collect_sorted_rows(segments_df)] == expected


def validate_and_count_hits(spark, data_dir: str) -> tuple[int, int]:
    """Validate recommendations and return hit counts for the model and the popularity baseline."""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for customer, product, is_train in fetch_sql_rows(
        data_dir, recommendations_sql.FIRST_PURCHASES
    ):
        (train_purchases if is_train else holdout_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs_by_customer = defaultdict(list)
    for customer, *rec in collect_sorted_rows(
        recommendations.learned_recommendations(spark, data_dir)
    ):
        recs_by_customer[customer].append(rec)

    assert set(recs_by_customer) <= set(train_purchases)
    model_hits = baseline_hits = 0
    for customer, products in train_purchases.items():
        baseline_recs = list(
            islice(
                (product for product in popularity_ranking if product not in products),
                5,
            )
        )
        ranks, model_recs, scores = (
            zip(*recs_by_customer[customer])
            if recs_by_customer[customer]
            else ((), (), ())
        )
        assert ranks == tuple(range(1, len(baseline_recs) + 1))
        assert len(
            {p for p in model_recs if p in buyer_counts and p not in products}
        ) == len(ranks)
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
        model_hits += not holdout_purchases[customer].isdisjoint(model_recs)
        baseline_hits += not holdout_purchases[customer].isdisjoint(baseline_recs)
    return model_hits, baseline_hits


def test_recommendations_outperform_popularity_baseline_on_holdout(spark, data_root):
    model_hits, baseline_hits = validate_and_count_hits(spark, str(data_root / "sf0.1"))
    assert model_hits > 1.5 * baseline_hits


def test_recommendations_fill_top_k_unless_candidates_are_exhausted(
    spark, awkward_dir, empty_dir
):
    validate_and_count_hits(spark, awkward_dir)
    assert validate_and_count_hits(spark, empty_dir) == (0, 0)


def test_content_neighbours_match_brute_force_top_k(spark, awkward_dir):
    erp = ErpTables.open(spark, awkward_dir)
    features = defaultdict(dict)
    prices = {}
    buyers = defaultdict(set)
    for row in content.build_weighted_features(erp).collect():
        features[row.product_id][row.reason, row.trait] = row.weight
        prices[row.product_id] = row.price + 1
    for customer, product in fetch_sql_rows(
        awkward_dir, recommendations_sql.PURCHASE_INTERACTIONS
    ):
        buyers[product].add(customer)

    expected_scores = defaultdict(dict)
    for a, b in permutations(features, 2):
        weight = max(
            features[a][feature] for feature in features[a].keys() & features[b].keys()
        )
        price_gap = 1 - min(prices[a], prices[b]) / max(prices[a], prices[b])
        damped_count_product = math.prod(
            len(buyers[product]) + content.BUYER_DAMPING for product in (a, b)
        )
        buyer_similarity = len(buyers[a] & buyers[b]) / math.sqrt(damped_count_product)
        expected_scores[a][b] = max(
            weight * (1 - content.PRICE_WEIGHT * price_gap), buyer_similarity
        )

    actual_rows = collect_sorted_rows(
        recommendations.content_similar_products(spark, awkward_dir)
    )
    assert (
        len({row[:3:2] for row in actual_rows})
        == len(actual_rows)
        == 5 * erp["products"].count()
    )
    for product, rank, neighbour, score, _ in actual_rows:
        assert score == pytest.approx(expected_scores[product][neighbour])
        assert score == pytest.approx(sorted(expected_scores[product].values())[-rank])


def test_unsold_products_get_content_based_neighbours(spark, tmp_path):
    products = table(
        "id name description brand_id category_id",
        (1, "Teak Paddle 100", None, 1, 1),
        (2, "Carbon PADDLE 200", None, 2, 1),
        (3, "Anchor 100", "galvanised steel", 3, 2),
        (4, "Chain 7", "x " * 20_000 + "galvanised", 4, 3),
        (5, "Rowlock 9", None, 5, 1),
    )
    neighbours_df = recommendations.content_similar_products(
        spark, write_data(tmp_path, products=products), size=1
    )
    assert [(row[2], row[4]) for row in collect_sorted_rows(neighbours_df)[:4]] == [
        *[(2, "name and category"), (1, "name and category")],
        *[(1, "name"), (3, "description")],
    ]


def test_cold_start_holdout_scores_neighbours_against_buyer_history(spark, tmp_path):
    names = ["Teak Paddle", "Carbon Paddle", "Flare", "Unsold", *["Rope"] * 7, "Kettle"]
    categories = [1, 2, 3, 3, *[3] * 7, 4]
    train_ts = datetime(2025, 6, 1)
    holdout_ts = datetime(2026, 6, 1)
    sales = [
        *[(1, 0, train_ts), (1, 1, holdout_ts), (1, 1, holdout_ts)],
        *[(2, 11, train_ts), (2, 2, holdout_ts)],
        *[(3, 4, train_ts), (None, 3, holdout_ts), (3, 3, None)],
    ]
    data_dir = write_data(
        tmp_path,
        products=table(
            "id name category_id brand_id", *zip(range(12), names, *[categories] * 2)
        ),
        product_variants=[{"id": n, "product_id": n} for n in range(12)],
        orders=[
            {"id": n, "customer_id": c, "placed_at": ts}
            for n, (c, _, ts) in enumerate(sales)
        ],
        order_items=[
            {"id": n, "order_id": n, "product_variant_id": sale[1]}
            for n, sale in enumerate(sales)
        ],
    )
    # The new paddle is a hit: its buyer bought the old one. The flare is a miss: it is unrelated to the kettle.
    assert collect_sorted_rows(recommendations.cold_start_holdout(spark, data_dir)) == [
        ("category", 2, 0, 0.0),
        ("category_and_price", 2, 0, 0.0),
        ("content", 2, 1, 0.5),
    ]


def test_hit_rate_is_null_without_new_products(spark, empty_dir):
    hit_rates_df = recommendations.cold_start_holdout(spark, empty_dir)
    methods = ("category", "category_and_price", "content")
    assert collect_sorted_rows(hit_rates_df) == [
        (method, 0, 0, None) for method in methods
    ]


def test_sizes_and_model_numbers_are_kept_as_tokens(spark, tmp_path):
    names = ["Pump 12V", "Horn 24V", "Lamp 24V", "Winch 12V"]
    products = [
        {"id": n, "name": name, "brand_id": n, "category_id": n}
        for n, name in enumerate(names)
    ]
    data_dir = write_data(tmp_path, products=products)
    neighbours_df = recommendations.content_similar_products(spark, data_dir, size=1)
    assert collect_sorted_rows(neighbours_df.select("product_id", "similar_id")) == [
        (0, 3),
        (1, 2),
        (2, 1),
        (3, 0),
    ]
