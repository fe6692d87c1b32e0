"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    call_function,
    col,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    to_date,
)

from tallyhouse.functions.money import money_sum
from tallyhouse.operators.quantiles import compute_order_statistics
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.tuning import repartition_for_fan_out

_MAX_SCORE = 5
_KMEANS_SEED = 7


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Return recency_days, order_count and revenue per customer, as of the latest sale."""
    rfm = (
        orders.dropna(subset=["customer_id", "placed_at"])
        .groupBy("customer_id")
        .agg(
            to_date(F.max("placed_at")).alias("last_day"),
            F.count("*").alias("order_count"),
            money_sum("total").alias("revenue"),
        )
    )
    rfm = materialize(rfm, "habits")
    recency = datediff(rfm.agg(F.max("last_day")).scalar(), "last_day")
    return rfm.select(
        "customer_id", recency.alias("recency_days"), "order_count", "revenue"
    )


def score_rfm(rfm: DataFrame) -> DataFrame:
    """Add a 1-5 quintile score per metric, based on the share of customers who are strictly worse.

    A customer ranks above a quintile exactly when their value exceeds its upper bound, so four
    order statistics per metric replace a global ranking.
    """
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "revenue_score": col("revenue"),
    }
    quintiles = range(1, _MAX_SCORE)

    def cutoff_positions(count: Column) -> list[Column]:
        return [
            call_function("div", count * quintile - 1, lit(_MAX_SCORE))
            for quintile in quintiles
        ]

    stats_by_metric = compute_order_statistics(
        rfm.withColumns(metrics), list(metrics), cutoff_positions
    )
    scores = dict.fromkeys(metrics, lit(1))
    for name, stats in stats_by_metric.items():
        for quintile in quintiles:
            cutoff = stats.at[(stats.count * quintile - 1) // _MAX_SCORE]
            scores[name] += (metrics[name] > cutoff).cast("int")
    return rfm.withColumns(scores)


def cluster_rfm(rfm: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a segment column using k-means on the log-transformed, standardised RFM metrics.

    Segments are numbered from 1 by descending revenue, so 1 holds the most valuable customers.
    """
    log_metrics = [
        log1p(greatest(col(name).cast("double"), lit(0.0)))
        for name in ("revenue", "order_count", "recency_days")
    ]
    moments = rfm.agg(*(struct(avg(x), stddev_pop(x)) for x in log_metrics)).first()
    if not any(stddev for _, stddev in moments):
        return rfm.withColumn("segment", lit(1))
    z_scores = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(log_metrics, moments)
    ]

    # Fixed partitioning and row order make the random initialisation and the segments reproducible.
    partitioned = repartition_for_fan_out(rfm, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    features = partitioned.select(array_to_vector(array(*z_scores)).alias("features"))
    model = KMeans(k=num_segments, seed=_KMEANS_SEED, maxIter=100, tol=0.01).fit(
        features
    )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), reverse=True
    )
    distances = array(
        *(sum((x - coord) ** 2 for x, coord in zip(z_scores, c)) for c in centroids)
    )
    nearest_segment = array_position("distances", array_min("distances")).cast("int")
    with_distances = rfm.withColumn("distances", distances)
    return with_distances.select(*rfm.columns, nearest_segment.alias("segment"))
