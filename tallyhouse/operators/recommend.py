"""Generate product recommendations and evaluate their hit rate against later purchases.

`pairs` is always a materialized DataFrame of distinct (customer_id, product_id) pairs.
Recommendations exclude products the customer already bought, and ties go to the lower product id.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tallyhouse.operators.purchases import PAIR_KEYS, count_buyers
from tallyhouse.operators.relational import top_per_group, union_all, with_position
from tallyhouse.operators.similarity import (
    NUM_NEIGHBOURS,
    build_customer_baskets,
    find_nearest_neighbours,
)
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.tuning import (
    repartition_for_fan_out,
    fits_broadcast_threshold,
    prepare_selection_for_join,
)

# Floating-point sums depend on summation order, so round scores to keep ranks deterministic.
_SCORE_DECIMALS = 9
# Number of best sellers to broadcast, regardless of catalog size.
_CHART_HEAD = 64
_CHART_PAGE = 4096
# A task aggregates this many score contributions (votes) in about 150 MB.
_VOTES_PER_TASK = 2_000_000
# The candidates of a customer with more products than this are salted across several tasks.
_PRODUCTS_PER_PART = 4096


def cosine_lists(
    pairs: DataFrame, size: int = NUM_NEIGHBOURS, num_neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Rank the neighbours of each customer's purchases by summed cosine similarity."""
    links = find_nearest_neighbours(pairs, num_neighbours).withColumnRenamed(
        "cosine", "weight"
    )
    return _top_n_per_customer(_score_candidates(pairs, links, num_neighbours), size)


def recommend_item_based(
    pairs: DataFrame,
    size: int = NUM_NEIGHBOURS,
    num_neighbours: int = 20,
    shrinkage: int = 5,
) -> DataFrame:
    """Rank products by their summed conditional probability given each of a customer's purchases.

    For each product and its nearest neighbours, the model (Deshpande and Karypis, 2004) holds the
    fraction of its buyers who also bought the neighbour. `shrinkage` is added to the buyer count
    to down-weight products with few buyers.
    """
    links = build_customer_baskets(pairs).nearest(num_neighbours)
    model = links.select(
        col("a").alias("product_id"),
        col("b").alias("neighbour_id"),
        (col("shared") / (col("support_a") + shrinkage)).alias("weight"),
    )
    return _top_n_per_customer(_score_candidates(pairs, model, num_neighbours), size)


def backfill_recommendations(
    recs: DataFrame, fallback: DataFrame, size: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Backfill scored recommendations from `fallback`, whose products get negative scores."""
    scored_fallback = fallback.withColumn("score", -col("rank").cast("double"))
    score = F.round(F.max("score"), _SCORE_DECIMALS).alias("score")
    return _top_n_per_customer(
        recs.unionByName(scored_fallback).groupBy(*PAIR_KEYS).agg(score), size
    )


def recommend_best_sellers(pairs: DataFrame, size: int = NUM_NEIGHBOURS) -> DataFrame:
    """Return rank and product_id of each customer's top unpurchased products by buyer count.

    A customer with n products only needs the top n + `size` of the popularity ranking, so the work
    is linear in purchases rather than customers times products. If the head of the ranking has
    enough unpurchased products, only the customer's purchases within the head count towards n.
    """
    ranking = with_position(count_buyers(pairs), desc("buyer_count"), "product_id")
    ranking = materialize(ranking.select("product_id", "position"), "chart")
    head = broadcast(ranking.where(col("position") <= _CHART_HEAD))
    head_depth = count("position") + size
    depth = when(head_depth <= _CHART_HEAD, head_depth).otherwise(count("*") + size)
    depths = (
        pairs.join(head, "product_id", "left")
        .groupBy("customer_id")
        .agg(depth.alias("depth"))
    )
    depths = materialize(depths, "depths")

    tail_customers = prepare_selection_for_join(
        depths.where(col("depth") > _CHART_HEAD), depths
    )
    tail = ranking.where(col("position") > _CHART_HEAD)
    purchased = pairs.join(head, "product_id").unionByName(
        pairs.join(tail_customers, "customer_id", "left_semi").join(tail, "product_id")
    )

    pages = depths.withColumn(
        "first", expr(f"explode(sequence(1, depth, {_CHART_PAGE}))")
    )
    positions = expr(
        f"explode(sequence(first, least(first + {_CHART_PAGE} - 1, depth)))"
    )
    candidates = repartition_for_fan_out(pages, "customer_id", "first").withColumn(
        "position", positions
    )
    unpurchased = candidates.join(purchased, ["customer_id", "position"], "left_anti")
    recs = top_per_group(unpurchased, ["customer_id"], size, "position")
    # Spark underestimates the size of `recs` from the small `depths` table and must not broadcast it.
    lookup = (
        broadcast(ranking)
        if fits_broadcast_threshold(ranking)
        else ranking.hint("merge")
    )
    return recs.join(lookup, "position").select("customer_id", "rank", "product_id")


def compute_hit_rates(
    recs_by_method: Mapping[str, DataFrame],
    eligible: DataFrame,
    ground_truth: DataFrame,
) -> DataFrame:
    """Compute each method's hit rate over the `eligible` entities that appear in `ground_truth`.

    `ground_truth` has two columns, named as in the recommendations: an entity id, such as
    customer_id, and a product that counts as a hit for that entity.
    """
    entity_col, _ = ground_truth.columns
    flag_dfs = [
        eligible.selectExpr(entity_col, "true as is_eligible"),
        ground_truth.selectExpr(entity_col, "true as has_answer"),
        *(
            recs.join(ground_truth, ground_truth.columns, "left_semi").selectExpr(
                entity_col, f"true as hit_{i}"
            )
            for i, recs in enumerate(recs_by_method.values())
        ),
    ]
    flag_cols = [df.columns[-1] for df in flag_dfs]
    entity_flags = (
        union_all(flag_dfs, fill_missing=True)
        .groupBy(entity_col)
        .agg(*(F.max(name).alias(name) for name in flag_cols))
        .where("is_eligible and has_answer")
    )
    results = [
        struct(
            lit(method).alias("method"),
            count("*").alias(entity_col.removesuffix("_id") + "_count"),
            count(f"hit_{i}").alias("hit_count"),
            try_divide(count(f"hit_{i}"), count("*")).alias("hit_rate"),
        )
        for i, method in enumerate(recs_by_method)
    ]
    return entity_flags.agg(array(*results).alias("results")).select(inline("results"))


def recommend_for_unsold_products(
    pairs: DataFrame, products: DataFrame, size: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return category best sellers (rank, suggested_id, buyer_count) for each unsold product."""
    catalog = products.selectExpr("id as product_id", "category_id")
    catalog = materialize(
        catalog.join(count_buyers(pairs), "product_id", "left"), "catalog"
    )
    sold = catalog.where("buyer_count > 0").withColumnRenamed(
        "product_id", "suggested_id"
    )
    best_sellers = top_per_group(
        sold, ["category_id"], size, desc("buyer_count"), "suggested_id"
    )
    unsold = catalog.where("buyer_count is null").drop("buyer_count")
    recs = unsold.join(materialize(best_sellers, "best-sellers"), "category_id")
    return recs.select("product_id", "rank", "suggested_id", "buyer_count")


def _score_candidates(
    pairs: DataFrame, links: DataFrame, links_per_product: int
) -> DataFrame:
    """Score unpurchased products by summing the weights of links from the customer's purchases.

    Few score contributions (votes) share a key, so each purchase's votes are shuffled in one row
    without pre-aggregation. A customer's votes are co-located in one task, which lets the ranking
    prune to the top candidates before the next shuffle.
    """
    vote = struct(col("neighbour_id").alias("product_id"), "weight")
    links = links.groupBy("product_id").agg(collect_list(vote).alias("votes"))
    links = materialize(links, "links")
    num_salts = ceil(count("*") / _PRODUCTS_PER_PART).alias("parts")
    skewed_customers = materialize(
        pairs.groupBy("customer_id").agg(num_salts).where("parts > 1"), "heavy-buyers"
    )
    purchased = pairs.join(skewed_customers, "customer_id", "left")
    # Mark purchased products with a null weight to avoid a second shuffle for an anti-join.
    marked_votes_sql = (
        "array(struct(product_id, double(null) as weight)) || coalesce(votes, array())"
    )
    # A skewed customer's votes go to different tasks, so each needs its own row.
    vote_groups_sql = (
        "if(parts is null, array(votes), transform(votes, vote -> array(vote)))"
    )
    votes = (
        purchased.join(links, "product_id", "left")
        .withColumn("votes", expr(marked_votes_sql))
        .selectExpr("customer_id", "parts", f"explode({vote_groups_sql}) as votes")
    )
    salt = expr("pmod(xxhash64(votes[0].product_id), coalesce(parts, 1))").alias("part")
    min_partitions = math.ceil(
        pairs.count() * (links_per_product + 1) / _VOTES_PER_TASK
    )
    return (
        repartition_for_fan_out(
            votes.select("customer_id", salt, "votes"),
            "customer_id",
            "part",
            at_least=min_partitions,
        )
        .select("customer_id", "part", inline("votes"))
        .groupBy(*PAIR_KEYS, "part")
        .agg(
            F.sum("weight").alias("score"),
            F.max(col("weight").isNull()).alias("is_owned"),
        )
        .where("not is_owned")
        .drop("part", "is_owned")
    )


def _top_n_per_customer(scores: DataFrame, size: int) -> DataFrame:
    score_order = floor(col("score") * 10**_SCORE_DECIMALS + 0.5).desc()
    ranked = top_per_group(scores, ["customer_id"], size, score_order, "product_id")
    return ranked.select("customer_id", "rank", "product_id", "score")
