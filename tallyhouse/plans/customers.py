"""Customer jobs: rankings, category mix, segmentation and duplicate detection.

`data_dir` is a data directory, a loaded warehouse or a directory of CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import identity, loyalty, sales, segments
from tallyhouse.operators.loyalty import COHORT_SIZE, MIN_CATEGORIES
from tallyhouse.plans.defaults import NON_SALE_STATUSES
from tallyhouse.sources.tables import ErpTables


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, order count and category diversity for every buyer.

    These are the metrics behind the loyalty ranking, for all customers rather than the top cohort.
    """
    return loyalty.compute_customer_metrics(ErpTables.open(spark, data_dir))


def loyal_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_categories: int = MIN_CATEGORIES,
    size: int = COHORT_SIZE,
) -> DataFrame:
    """Return the top customers by average order value among those who meet `min_categories`.

    Orders of every status are included, as are orders without line items.
    """
    return loyalty.select_loyal_cohort(
        ErpTables.open(spark, data_dir), min_categories, size
    )


def loyal_customers_by_status(
    spark: SparkSession,
    data_dir: str,
    *,
    excluded_statuses: tuple[str, ...] = NON_SALE_STATUSES,
    min_categories: int = MIN_CATEGORIES,
    size: int = COHORT_SIZE,
) -> DataFrame:
    """Compute the loyalty ranking, excluding orders with a non-sale status.

    Statuses are matched exactly. Lines of excluded orders do not count toward category diversity.
    """
    erp = loyalty.exclude_order_statuses(
        ErpTables.open(spark, data_dir), excluded_statuses
    )
    return loyalty.select_loyal_cohort(erp, min_categories, size)


def loyal_category_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    min_categories: int = MIN_CATEGORIES,
    size: int = COHORT_SIZE,
) -> DataFrame:
    """Return the units purchased per category by the loyal cohort.

    Only the top `size` customers are included, not everyone who meets `min_categories`.
    """
    return loyalty.rank_cohort_categories(
        ErpTables.open(spark, data_dir), min_categories, size
    )


def customer_profit_ranking(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """Return the top customers by total profit.

    Profit is price minus current cost, before discounts, taxes and returns.
    """
    return sales.rank_customer_profit(ErpTables.open(spark, data_dir), size)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer quintile scores for recency, frequency and monetary value (RFM).

    5 is the best quintile. Ties get the same score, so quintiles may differ in size.
    """
    rfm = segments.compute_rfm_metrics(ErpTables.open(spark, data_dir)["orders"])
    return segments.score_rfm(rfm)


def learned_customer_segments(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Cluster buyers by RFM metrics with k-means to find groups that fixed scores would split.

    Segment 1 has the highest spend.
    """
    rfm = segments.compute_rfm_metrics(ErpTables.open(spark, data_dir)["orders"])
    return segments.cluster_rfm(rfm, count).select(
        "customer_id", "order_count", "revenue", "recency_days", "segment"
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate customer records.

    Records that share a tax ID, phone or email, directly or transitively, get the same group_id,
    which can be used to aggregate their purchases.
    """
    return identity.group_duplicate_customers(
        ErpTables.open(spark, data_dir)["customers"]
    )
