"""Product-to-product and personalized recommendation jobs.

`data_dir` is a data directory, a loaded warehouse or a directory of CSV files.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import (
    content,
    lookups,
    market_baskets,
    purchases,
    recommend,
    similarity,
)
from tallyhouse.operators.market_baskets import MIN_ORDERS
from tallyhouse.operators.similarity import (
    NUM_NEIGHBOURS,
    MIN_COSINE,
    MIN_SHARED_BUYERS,
)
from tallyhouse.plans.defaults import ANCHOR_PRODUCT, HOLDOUT_START
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.tuning import run_concurrently
from tallyhouse.sources.tables import ErpTables
from tallyhouse.sources.warehouse import Warehouse, TableWrite

log = logging.getLogger(__name__)


def purchase_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (customer, product) purchase pairs across all orders.

    This sparse interaction matrix is the recommenders' only preference signal.
    """
    return purchases.get_purchase_pairs(ErpTables.open(spark, data_dir))


def interaction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute matrix density: the fraction of (customer, product) pairs with a purchase."""
    return purchases.compute_matrix_density(purchase_interactions(spark, data_dir))


def similar_products(
    spark: SparkSession,
    data_dir: str,
    *,
    product: str = ANCHOR_PRODUCT,
    size: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Rank products by the cosine similarity of their buyers to those of the named product.

    If several products share the name, the lowest id is used. Raises an error if the product is
    unknown or unsold.
    """
    erp = ErpTables.open(spark, data_dir)
    anchor_id = lookups.get_min_product_id(erp, product)
    pairs = purchases.materialize_purchase_pairs(erp)
    log.info(
        "purchase matrix: %s", purchases.compute_matrix_density(pairs).first().asDict()
    )
    return similarity.rank_similar_to_anchor(pairs, erp["products"], anchor_id, size)


def random_walk_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    product: str = ANCHOR_PRODUCT,
    steps: int = 10,
) -> DataFrame:
    """Score products by a random walk with restart from the named product on the purchase graph.

    Unlike cosine similarity, this also scores products that share no buyers with the named one.
    """
    erp = ErpTables.open(spark, data_dir)
    anchor_id = lookups.get_min_product_id(erp, product)
    return similarity.random_walk_with_restart(
        purchases.materialize_purchase_pairs(erp), anchor_id, steps
    )


def product_similarity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries above the diagonal of the product similarity matrix.

    Output size is quadratic in the longest purchase history; use `product_neighbours` if only
    the top matches are needed.
    """
    return similarity.find_similar_pairs(_materialize_pairs(spark, data_dir))


def approx_similar_products(
    spark: SparkSession,
    data_dir: str,
    *,
    min_shared: int = MIN_SHARED_BUYERS,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return the product pairs that meet the shared-buyer and cosine similarity thresholds.

    Two products are compared only if their buyer counts are close enough and they share a buyer
    who is not among the most active of either. This pruning drops no qualifying pair, so the
    result is exact.
    """
    return similarity.find_similar_pairs(
        _materialize_pairs(spark, data_dir), min_shared, min_cosine
    )


def product_families(
    spark: SparkSession,
    data_dir: str,
    *,
    min_shared: int = MIN_SHARED_BUYERS,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Cluster products bought by the same customers into families.

    A family is a connected component of highly similar pairs, identified by its lowest product id.
    """
    return similarity.group_into_families(
        _materialize_pairs(spark, data_dir), min_shared, min_cosine
    )


def product_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    size: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Write each product's nearest neighbours to `product_neighbours` for use in the storefront."""
    neighbours = similarity.find_nearest_neighbours(
        _materialize_pairs(spark, data_dir), size
    )
    warehouse = Warehouse.open(spark, target).commit(
        TableWrite("product_neighbours", neighbours)
    )
    return warehouse.read("product_neighbours")


def content_similar_products(
    spark: SparkSession, data_dir: str, *, size: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find similar products for every product, including those with no sales.

    The score combines text, brand, category and price with shared buyers; `reason` names the
    deciding signal.
    """
    erp = ErpTables.open(spark, data_dir)
    return content.find_similar_by_content(
        erp, purchases.materialize_purchase_pairs(erp), size
    )


def cold_start_fallback(
    spark: SparkSession, data_dir: str, *, size: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return fallback recommendations for products the cosine recommender cannot score.

    For each product with no buyers, recommend the products in its category with the most buyers.
    """
    erp = ErpTables.open(spark, data_dir)
    pairs = purchases.get_purchase_pairs(erp)
    return recommend.recommend_for_unsold_products(pairs, erp["products"], size)


def cold_start_holdout(
    spark: SparkSession, data_dir: str, *, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Evaluate content-based recommendations for new products on a temporal holdout.

    Recommendations are built from purchases before `cutoff` for the products first bought later.
    The baselines are the category's best sellers and its products closest in price. A hit is a
    list that contains one of the product's current cosine neighbours.
    """
    erp = ErpTables.open(spark, data_dir)
    return content.evaluate_cold_start_recommendations(
        erp, *purchases.split_purchases(erp, cutoff)
    )


def customer_recommendations(
    spark: SparkSession, data_dir: str, *, size: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return personalized recommendations for each customer.

    Candidates are the nearest neighbours of their purchases, scored by summed cosine similarity.
    Products they have already bought are excluded.
    """
    return recommend.cosine_lists(_materialize_pairs(spark, data_dir), size)


def recommender_holdout(
    spark: SparkSession, data_dir: str, *, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Backtest personalized recommendations against a best-seller baseline.

    Both are built from purchases before `cutoff`. A hit is a customer who later bought a
    recommended product.
    """
    training, test = purchases.split_purchases(ErpTables.open(spark, data_dir), cutoff)
    popular_recs, cosine_recs = run_concurrently(
        spark,
        lambda: recommend.recommend_best_sellers(training),
        lambda: recommend.cosine_lists(training),
    )
    return recommend.compute_hit_rates(
        {"popular": popular_recs, "cosine": cosine_recs}, training, test
    )


def learned_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = HOLDOUT_START,
    size: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Train on purchases before `cutoff` and predict each customer's next purchases.

    Logs the holdout hit rates of the model and the best-seller baseline.
    """
    training, test = purchases.split_purchases(ErpTables.open(spark, data_dir), cutoff)
    popular_recs, predictions = run_concurrently(
        spark,
        lambda: materialize(
            recommend.recommend_best_sellers(training, size), "popular"
        ),
        lambda: recommend.recommend_item_based(training, size),
    )
    learned_recs = materialize(
        recommend.backfill_recommendations(predictions, popular_recs, size), "learned"
    )
    hit_rates = recommend.compute_hit_rates(
        {"learned": learned_recs, "popular": popular_recs}, training, test
    )
    log.info("hit rates: %s", {row.method: row.hit_rate for row in hit_rates.collect()})
    return learned_recs


def basket_rules(
    spark: SparkSession, data_dir: str, *, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Mine association rules between products bought in the same order.

    Confidence is the share of a product's orders that also contain the other product; lift is
    confidence divided by the other product's share of all orders.
    """
    baskets = market_baskets.build_order_baskets(ErpTables.open(spark, data_dir))
    return market_baskets.mine_association_rules(baskets, min_orders)


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_orders: int = MIN_ORDERS,
    max_size: int = 4,
) -> DataFrame:
    """Mine frequent itemsets from orders as candidates for product bundles."""
    baskets = market_baskets.build_order_baskets(ErpTables.open(spark, data_dir))
    return market_baskets.mine_frequent_itemsets(baskets, min_orders, max_size)


def _materialize_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.materialize_purchase_pairs(ErpTables.open(spark, data_dir))
