"""Test large-data code paths against reference SQL by lowering the thresholds that trigger them."""

from __future__ import annotations

from functools import partial

import pytest

from tallyhouse.cli import discover_jobs
from tallyhouse.operators.cooccurrence import Baskets
from tests.comparison import assert_matches_sql, get_reference_sql


@pytest.fixture
def cramped_session(spark, monkeypatch):
    monkeypatch.setattr(Baskets, "of", partial(Baskets.of, tile_size=8))
    monkeypatch.setattr("tallyhouse.operators.cooccurrence._CIRCLE_PAIR_COST", 0)
    monkeypatch.setattr("tallyhouse.operators.partner_counts.TILES_PER_ITEM", 6)
    monkeypatch.setattr("tallyhouse.operators.recommend._CHART_PAGE", 7)
    monkeypatch.setattr("tallyhouse.operators.similarity._NEIGHBOURS_PER_ROW", 5)
    monkeypatch.setattr("tallyhouse.sources.exports._MAX_PUSHED_FILE_IDS", 1)
    monkeypatch.setattr("tallyhouse.runtime.tuning._SMALL_INPUT_BYTES_PER_CORE", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "name",
    [
        "basket_rules",
        "category_revenue",
        "category_tree_rollup",
        "frequent_product_sets",
        "loyal_category_mix",
        "polymorphic_reference_check",
        "product_demand_forecast",
        "product_families",
        "random_walk_recommendations",
        "recommender_holdout",
        "similar_products",
    ],
)
def test_job_matches_reference_sql(cramped_session, awkward_dir, name):
    assert_matches_sql(
        discover_jobs()[name](cramped_session, awkward_dir),
        awkward_dir,
        get_reference_sql(name),
    )
