"""Hybrid content-based and collaborative product similarity that covers cold-start products.

A pair's similarity is the maximum over its signals. One signal is the cosine similarity of the
products' buyers. The others are shared features, such as a token, brand or category, which score
higher the rarer the feature is (Resnik, 1995) and the closer the two prices are.

For a given feature, scores vary only with price, so a product's best matches are adjacent to it in
price order. Comparing only those gives the exact top scores without an all-pairs join within each
brand or category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log,
    lower,
    map_from_arrays,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.literals import case_when, string_array_literal
from tallyhouse.operators.purchases import count_buyers
from tallyhouse.operators.recommend import (
    recommend_for_unsold_products,
    compute_hit_rates,
)
from tallyhouse.operators.relational import top_per_group, with_position
from tallyhouse.operators.similarity import (
    NUM_NEIGHBOURS,
    build_customer_baskets,
    find_nearest_neighbours,
)
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.tuning import run_concurrently, repartition_if_small
from tallyhouse.sources.tables import ErpTables

# Base weight of each feature type, before scaling by inverse document frequency (IDF).
FEATURE_WEIGHTS = {
    "name and category": 1.0,
    "name": 0.95,
    "description": 0.7,
    "brand and category": 0.7,
    "category": 0.6,
    "brand": 0.5,
    "parent category": 0.4,
    "price": 0.1,
}
PRICE_WEIGHT = 0.2
BUYER_DAMPING = 2


def find_similar_by_content(
    erp: ErpTables, purchases: DataFrame, size: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each catalog product's nearest neighbours, with rank, similar_id, score and reason."""
    catalog_ids = erp["products"].selectExpr("id as product_id")
    catalog_purchases = purchases.join(catalog_ids, "product_id", "left_semi")
    content_scores, buyer_neighbours = run_concurrently(
        purchases.sparkSession,
        lambda: _score_price_neighbours(build_weighted_features(erp), size),
        lambda: materialize(
            build_customer_baskets(catalog_purchases).nearest(size, BUYER_DAMPING),
            "nearest",
        ),
    )
    buyer_scores = buyer_neighbours.selectExpr(
        "a", "b", "cosine as score", "'buyers' as reason"
    )
    candidates = content_scores.unionByName(buyer_scores)
    best_per_pair = top_per_group(candidates, ["a", "b"], 1, desc("score"), "reason")
    top_neighbours = top_per_group(best_per_pair, ["a"], size, desc("score"), "b")
    return top_neighbours.selectExpr(
        "a as product_id", "rank", "b as similar_id", "score", "reason"
    )


def evaluate_cold_start_recommendations(
    erp: ErpTables, training: DataFrame, test: DataFrame
) -> DataFrame:
    """Run `compute_hit_rates` on recommendations for products with no `training` purchases.

    A recommendation list is a hit if it contains one of the product's ground-truth neighbours,
    computed from the combined training and test purchases.
    """
    by_content, by_category, by_price, ground_truth = run_concurrently(
        training.sparkSession,
        lambda: find_similar_by_content(erp, training),
        lambda: recommend_for_unsold_products(training, erp["products"]),
        lambda: _find_nearest_by_price(erp),
        lambda: materialize(find_nearest_neighbours(training.union(test)), "revealed"),
    )
    recommendations = {
        "content": by_content.withColumnRenamed("similar_id", "neighbour_id"),
        "category": by_category.withColumnRenamed("suggested_id", "neighbour_id"),
        "category_and_price": by_price,
    }
    catalog_ids = erp["products"].selectExpr("id as product_id")
    cold_start_ids = catalog_ids.join(count_buyers(training), "product_id", "left_anti")
    return compute_hit_rates(
        recommendations,
        cold_start_ids,
        ground_truth.select("product_id", "neighbour_id"),
    )


def build_weighted_features(erp: ErpTables) -> DataFrame:
    """Return IDF-weighted features shared by at least two products.

    The columns are product_id, price, reason (feature type), trait (feature value), holders
    (number of products with the feature) and weight.
    """
    features = materialize(_extract_product_features(erp), "traits")
    catalog_size = erp["products"].agg(count("*") + 1).scalar()
    normalized_idf = log(catalog_size / col("holders")) / log(catalog_size)
    weights = (
        features.groupBy("reason", "trait")
        .agg(count("*").alias("holders"))
        .where("holders > 1")
        .withColumn(
            "weight", case_when(col("reason"), FEATURE_WEIGHTS, 0.0) * normalized_idf
        )
    )
    return features.join(materialize(weights, "trait-weights"), ["reason", "trait"])


def _find_nearest_by_price(erp: ErpTables, size: int = NUM_NEIGHBOURS) -> DataFrame:
    """Return the closest-priced products in the same category as (product_id, neighbour_id)."""
    scored = _score_price_neighbours(
        build_weighted_features(erp).where("reason = 'category'"), size
    )
    top_neighbours = top_per_group(scored, ["a"], size, desc("score"), "b")
    return top_neighbours.selectExpr("a as product_id", "b as neighbour_id")


def _extract_product_features(erp: ErpTables) -> DataFrame:
    prices = (
        erp["product_variants"]
        .groupBy("product_id")
        .agg(avg("sale_price").alias("price"))
    )
    parent_categories = erp["categories"].selectExpr(
        "id as category_id", "parent_category_id"
    )
    products = (
        repartition_if_small(erp["products"], "id")
        .withColumnRenamed("id", "product_id")
        .join(prices, "product_id", "left")
        .join(parent_categories, "category_id", "left")
    )

    def to_feature_array(*values: Column | str) -> Column:
        return array(concat_ws(" ", *values))

    name_tokens = _words(col("name"))
    features = {
        "name and category": transform(
            name_tokens, lambda x: concat_ws(" ", x, "category_id")
        ),
        "name": name_tokens,
        "description": _words(concat_ws(" ", "name", "description")),
        "brand and category": to_feature_array("brand_id", "category_id"),
        "category": to_feature_array("category_id"),
        "brand": to_feature_array("brand_id"),
        "parent category": to_feature_array(
            coalesce("parent_category_id", "category_id")
        ),
        "price": to_feature_array(lit("any")),
    }
    features_by_type = map_from_arrays(
        string_array_literal(features), array(*features.values())
    )
    price = greatest(col("price").cast("double"), lit(0.0)).alias("price")
    exploded = products.select(
        "product_id", price, explode(features_by_type).alias("reason", "traits")
    )
    return exploded.withColumn("trait", explode("traits")).drop("traits")


def _words(text: Column) -> Column:
    """Extract distinct lowercase alphanumeric tokens, including sizes such as `12V`.

    Common tokens are kept and later down-weighted by IDF.
    """
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"([\p{L}\p{M}\p{N}]++)"))
    )


def _score_price_neighbours(features: DataFrame, size: int) -> DataFrame:
    """Score each product against the `size` preceding and following products by price, per feature.

    A feature shared by more than `size` products guarantees a full neighbour list with a minimum
    score regardless of price, so the product's features weighted below that bound are pruned.
    """
    hashed = features.withColumn("trait_hash", xxhash64("reason", "trait"))
    indexed = with_position(
        hashed, "trait_hash", "reason", "trait", "price", "product_id"
    )
    score_lower_bound = when(
        col("holders") > size, col("weight") * (1 - PRICE_WEIGHT)
    ).otherwise(0)
    candidate_positions = (
        indexed.withColumn(
            "assured", F.max(score_lower_bound).over(Window.partitionBy("product_id"))
        )
        .where("weight >= assured")
        .selectExpr(
            "product_id as a",
            "price as own_price",
            "reason",
            "trait",
            f"explode(sequence(position - {size}, position + {size})) as position",
        )
    )
    price_ratio = expr(
        "(least(own_price, price) + 1) / (greatest(own_price, price) + 1)"
    )
    score = col("weight") * (1 - PRICE_WEIGHT + PRICE_WEIGHT * price_ratio)
    candidate_pairs = candidate_positions.join(
        indexed, ["position", "reason", "trait"]
    ).where("a != product_id")
    return candidate_pairs.select(
        "a", col("product_id").alias("b"), score.alias("score"), "reason"
    )
