"""Every job with an exact result matches its reference SQL query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.cli import discover_jobs
from tallyhouse.errors import ProductError
from tallyhouse.runtime.scratch import materialize
from tests.comparison import assert_matches_sql, assert_scalable_plan, get_reference_sql

JOBS_REQUIRING_NAMED_PRODUCT = (
    "dashboard_report",
    "product_demand_forecast",
    "random_walk_recommendations",
    "similar_products",
)

CASES = [
    (name, data)
    for data in ("sample", "awkward", "empty")
    for name in discover_jobs()
    if get_reference_sql(name)
    and not (data == "empty" and name in JOBS_REQUIRING_NAMED_PRODUCT)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected cases concurrently, because one small job leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def check_job(job_name: str, dataset: str) -> None:
        result_df = discover_jobs()[job_name](spark, data_dirs[dataset])
        assert_matches_sql(result_df, data_dirs[dataset], get_reference_sql(job_name))
        assert_scalable_plan(result_df)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(check_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", JOBS_REQUIRING_NAMED_PRODUCT)
def test_unknown_product_raises(spark, empty_dir, name):
    with pytest.raises(ProductError, match="no product is named"):
        discover_jobs()[name](spark, empty_dir)


def test_cartesian_product_in_materialized_step_is_detected(spark):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")), "product")
