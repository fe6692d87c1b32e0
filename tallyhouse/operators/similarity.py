"""Item-to-item product similarity based on shared buyers.

The cosine similarity of two products is their shared buyer count divided by the square root of the
product of their buyer counts. `purchases` is always a materialized DataFrame of distinct
(customer_id, product_id) pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    col,
    collect_list,
    count,
    expr,
    sqrt,
)

from tallyhouse.errors import ProductError
from tallyhouse.operators.cooccurrence import Baskets
from tallyhouse.operators.graph import find_connected_components
from tallyhouse.operators.relational import top
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.tuning import (
    repartition_for_fan_out,
    fits_broadcast_threshold,
    run_concurrently,
    prepare_selection_for_join,
)
from tallyhouse.sources.local import create_local_df

NUM_NEIGHBOURS = 5
MIN_SHARED_BUYERS = 3
MIN_COSINE = 0.5

_WALK_STEPS_PER_PLAN = 3
_NEIGHBOURS_PER_ROW = 1024


def build_customer_baskets(purchases: DataFrame) -> Baskets:
    """Build one basket per customer from their full purchase history."""
    return Baskets.of(purchases, "customer_id", "product_id")


def find_similar_pairs(
    purchases: DataFrame, min_shared: int = 1, min_cosine: float = 0.0
) -> DataFrame:
    """Return pairs (product_a < product_b) whose shared_buyers and cosine meet both thresholds."""
    similar_pairs = build_customer_baskets(purchases).pairs(min_shared, min_cosine)
    return similar_pairs.selectExpr(
        "a as product_a", "b as product_b", "shared as shared_buyers", "cosine"
    )


def find_nearest_neighbours(
    purchases: DataFrame, size: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each product's nearest neighbours: rank, neighbour_id, shared_buyers and cosine."""
    nearest = build_customer_baskets(purchases).nearest(size)
    return nearest.selectExpr(
        "a as product_id",
        "rank",
        "b as neighbour_id",
        "shared as shared_buyers",
        "cosine",
    )


def group_into_families(
    purchases: DataFrame,
    min_shared: int = MIN_SHARED_BUYERS,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return family_id and family_size per sold product, as connected components of similar pairs."""
    products = purchases.selectExpr("product_id as node").distinct()
    components = find_connected_components(
        products, build_customer_baskets(purchases).pairs(min_shared, min_cosine)
    )
    return components.toDF("product_id", "family_id", "family_size")


def rank_similar_to_anchor(
    purchases: DataFrame,
    products: DataFrame,
    anchor_id: int,
    size: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Return rank, product_id, name and rounded similarity for the sold products nearest the anchor.

    Only the anchor's row of the similarity matrix is computed, in time linear in the purchases.
    Short results are padded with products that share no buyers. A product missing from `products`
    is dropped, leaving a gap in the ranks.
    """
    anchor_buyer_count = _require_buyers(purchases, anchor_id)
    anchor_buyers = purchases.where(col("product_id") == anchor_id).selectExpr(
        "customer_id", "true as is_fan"
    )
    overlaps = (
        purchases.where(col("product_id") != anchor_id)
        .join(
            prepare_selection_for_join(anchor_buyers, purchases), "customer_id", "left"
        )
        .groupBy("product_id")
        .agg(count("is_fan").cast("double").alias("shared"), count("*").alias("buyers"))
    )
    top_matches = top(
        overlaps, size, expr("shared * shared / buyers").desc(), "product_id"
    )
    cosine = col("shared") / sqrt(col("buyers") * float(anchor_buyer_count))
    similarity = bround(cosine, 4).cast("decimal(5,4)").alias("similarity")
    with_names = products.selectExpr("id as product_id", "name").join(
        broadcast(top_matches), "product_id"
    )
    return (
        with_names.select("rank", "product_id", "name", similarity)
        .orderBy("rank")
        .limit(size)
    )


def random_walk_with_restart(
    purchases: DataFrame,
    anchor_id: int,
    num_steps: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Return product_id and score from a random walk with restart on the product-buyer graph.

    The walk can reach products that share no buyers with the anchor. Scores sum to 1.
    """
    _require_buyers(purchases, anchor_id)
    product_to_buyers, buyer_to_products = run_concurrently(
        purchases.sparkSession,
        lambda: _AdjacencyList.of(purchases, "product_id", "customer_id"),
        lambda: _AdjacencyList.of(purchases, "customer_id", "product_id"),
    )

    def create_anchor_df(score: float) -> DataFrame:
        return create_local_df(
            purchases.sparkSession, [(anchor_id, score)], "node bigint, score double"
        )

    def sum_by_node(contributions: DataFrame) -> DataFrame:
        return contributions.groupBy("node").agg(F.sum("score").alias("score"))

    scores = create_anchor_df(1.0)
    restart_scores = create_anchor_df(restart_prob)
    for step in range(num_steps):
        if step and step % _WALK_STEPS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
        buyer_scores = sum_by_node(product_to_buyers.hand_on(scores, 1.0))
        scores = sum_by_node(
            buyer_to_products.hand_on(buyer_scores, 1 - restart_prob).union(
                restart_scores
            )
        )
    return scores.where("score > 0").withColumnRenamed("node", "product_id")


@dataclass(frozen=True, eq=False)
class _AdjacencyList:
    """Each node's degree and neighbours, so that a walk step joins nodes rather than edges.

    High-degree nodes are split across several rows to bound the length of each neighbour list.
    """

    lists: DataFrame
    has_few_nodes: bool

    @classmethod
    def of(
        cls, purchases: DataFrame, node_col: str, neighbour_col: str
    ) -> _AdjacencyList:
        edges = purchases.select(node_col, neighbour_col).toDF("node", "neighbour")
        degrees = materialize(
            edges.groupBy("node").agg(count("*").alias("degree")), "degrees"
        )
        bucket = expr(
            f"pmod(xxhash64(neighbour), ceil(degree / {_NEIGHBOURS_PER_ROW}))"
        )
        adjacency = (
            repartition_for_fan_out(
                edges.join(degrees, "node").withColumn("page", bucket), "node", "page"
            )
            .groupBy("node", "page", "degree")
            .agg(collect_list("neighbour").alias("neighbours"))
        )
        return cls(
            materialize(adjacency.drop("page"), "neighbours"),
            fits_broadcast_threshold(degrees),
        )

    def hand_on(self, scores: DataFrame, damping: float) -> DataFrame:
        """Distribute each node's score, scaled by `damping`, equally among its neighbours."""
        if not self.has_few_nodes:
            # Materializing both sides lets Spark split a join skewed by a high-degree node.
            scores = materialize(scores, "scores")
        contribution_exprs = (
            "explode(neighbours) as node",
            f"score / degree * {damping!r}D as score",
        )
        return self.lists.join(scores, "node").selectExpr(*contribution_exprs)


def _require_buyers(purchases: DataFrame, product_id: int) -> int:
    buyer_count = purchases.where(col("product_id") == product_id).count()
    if buyer_count == 0:
        raise ProductError(f"product {product_id} has no buyers")
    return buyer_count
