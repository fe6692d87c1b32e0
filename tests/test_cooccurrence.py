"""Test tiled co-occurrence counts, including oversized baskets, against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tallyhouse.operators import partner_counts
from tallyhouse.operators.cooccurrence import Baskets
from tallyhouse.sources.local import create_local_df
from tests.comparison import collect_sorted_rows

_rng = random.Random(3)
ITEMS_BY_BASKET = {
    basket: sorted(_rng.sample(range(-5, 60 if size > 8 else 20), size))
    for basket, size in enumerate(
        [60, 50, 40, 35, 20, *_rng.choices([1, 2, 5, 6], k=140)], -2
    )
}
SUPPORT = Counter(item for items in ITEMS_BY_BASKET.values() for item in items)


def count_itemsets(size: int) -> Counter:
    return Counter(
        itemset
        for items in ITEMS_BY_BASKET.values()
        for itemset in combinations(items, size)
    )


@pytest.fixture(scope="module", params=[30, 8, 4], ids=lambda size: f"tiles of {size}")
def baskets(spark, request):
    entries = [
        (basket, item) for basket, items in ITEMS_BY_BASKET.items() for item in items
    ]
    df = create_local_df(spark, entries, "cart bigint, article bigint")
    return Baskets.of(df, "cart", "article", tile_size=request.param)


@pytest.fixture(
    params=[False, True], ids=["usual limits", "small blocks and all giants"]
)
def any_blocks(request, monkeypatch):
    if request.param:
        monkeypatch.setattr("tallyhouse.operators.cooccurrence._CIRCLE_PAIR_COST", 0)
        monkeypatch.setattr(partner_counts, "TILES_PER_ITEM", 25)
        monkeypatch.setattr(partner_counts, "PAIRS_PER_BLOCK", 200)
        monkeypatch.setattr(partner_counts, "_PAIRS_PER_SORT", 30)


@pytest.mark.parametrize(
    ("min_shared", "min_cosine"), [(1, 0.0), (4, 0.0), (3, 0.5), (1, 0.4)]
)
def test_pairs_match_brute_force(baskets, min_shared, min_cosine):
    expected = [
        (a, b, pair_count)
        for (a, b), pair_count in count_itemsets(2).items()
        if pair_count >= min_shared
        and pair_count**2 >= min_cosine**2 * SUPPORT[a] * SUPPORT[b]
    ]
    actual_df = baskets.pairs(min_shared, min_cosine).select("a", "b", "shared")
    assert collect_sorted_rows(actual_df) == sorted(expected)


@pytest.mark.parametrize("share", [0.02, 1], ids=["some items common", "none common"])
def test_pairs_are_counted_once_regardless_of_common_item_threshold(
    baskets, monkeypatch, share
):
    monkeypatch.setattr("tallyhouse.operators.cooccurrence._COMMON_SHARE", share)
    expected = [
        (a, SUPPORT[a], b, SUPPORT[b], pair_count)
        for (a, b), pair_count in count_itemsets(2).items()
    ]
    assert collect_sorted_rows(baskets.pairs().drop("cosine")) == sorted(expected)


@pytest.mark.parametrize("singles", [0, 10_000], ids=["common items", "rare items"])
def test_pairs_ignore_null_ids_and_count_duplicate_entries(spark, singles):
    entries = [
        (1, 1),
        (1, 2),
        (1, 2),
        (1, None),
        (2, 2),
        (2, None),
        (None, 1),
        (None, 3),
    ]
    df = create_local_df(spark, entries, "cart bigint, article bigint")
    df = df.union(spark.range(10, 10 + singles).selectExpr("id", "id"))
    assert collect_sorted_rows(
        Baskets.of(df, "cart", "article").pairs().drop("cosine")
    ) == [(1, 1, 2, 3, 2)]
    assert Baskets.of(df.limit(0), "cart", "article").pairs().isEmpty()


@pytest.mark.parametrize(("size", "damping"), [(1, 0), (3, 2)])
def test_nearest_neighbours_match_brute_force(baskets, any_blocks, size, damping):
    candidates_by_item = {item: [] for item in SUPPORT}
    for pair, pair_count in count_itemsets(2).items():
        for a, b in (pair, pair[::-1]):
            candidates_by_item[a].append(
                (-Fraction(pair_count**2, SUPPORT[b] + damping), b, pair_count)
            )
    expected = [
        (a, rank, b, pair_count)
        for a, candidates in candidates_by_item.items()
        for rank, (_, b, pair_count) in enumerate(sorted(candidates)[:size], 1)
    ]
    actual_df = baskets.nearest(size, damping).select("a", "rank", "b", "shared")
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_basket_count_includes_small_and_large_baskets(baskets):
    assert baskets.basket_count == len(ITEMS_BY_BASKET)


def test_partial_counts_for_skewed_item_sum_to_total(spark):
    basket_count = 4 * partner_counts.TILES_PER_ITEM
    df = spark.range(basket_count).selectExpr(
        "id as cart", "explode(array(-1, id % 8)) as article"
    )
    neighbours_df = Baskets.of(df, "cart", "article").nearest(2).where("a <= 0")
    assert collect_sorted_rows(neighbours_df.select("a", "rank", "b", "shared")) == [
        *[(-1, 1, 0, basket_count // 8), (-1, 2, 1, basket_count // 8)],
        (0, 1, -1, basket_count // 8),
    ]


def test_neighbour_lists_are_shuffled_as_typed_arrays(spark):
    df = spark.range(6).selectExpr("id div 3 as cart", "int(id % 4) as article")
    neighbours_df = Baskets.of(df, "cart", "article").nearest(1)
    plan = neighbours_df._jdf.queryExecution().analyzed().toJSON()
    assert '"elementType":"long"' in plan and '"binary"' not in plan
    assert collect_sorted_rows(neighbours_df.select("a", "b")) == [
        (0, 1),
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_nearest_handles_empty_tiles_and_int64_boundary_ids(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    items_by_basket = {1: [min_id, 0, 7, max_id], 2: [min_id, max_id], 3: [7]}
    entries = [
        (basket, item) for basket, items in items_by_basket.items() for item in items
    ]
    df = create_local_df(spark, entries, "cart bigint, article bigint")
    neighbours_df = Baskets.of(df, "cart", "article", tile_size=1).nearest(1)
    expected = [(min_id, max_id, 2), (0, min_id, 1), (7, 0, 1), (max_id, min_id, 2)]
    assert collect_sorted_rows(neighbours_df.select("a", "b", "shared")) == expected


def test_frequent_itemsets_match_brute_force(baskets):
    expected = [
        (list(itemset), support)
        for size in (2, 3, 4)
        for itemset, support in count_itemsets(size).items()
        if support >= 4
    ]
    assert collect_sorted_rows(baskets.frequent_sets(4, 4)) == sorted(expected)


def test_full_catalog_basket_skips_pair_enumeration(spark):
    """Enumerating this basket's 20 billion pairs would be prohibitively slow."""
    size = 200_000
    full_catalog_df = spark.range(size).selectExpr("-1L as cart", "id as article")
    two_item_baskets_df = spark.range(size // 2).selectExpr(
        "id div 2 as cart", "id as article"
    )
    baskets = Baskets.of(full_catalog_df.union(two_item_baskets_df), "cart", "article")

    neighbours_df = (
        baskets.nearest(2).where(f"a in (0, {size - 1})").select("a", "rank", "b")
    )

    first_unpaired_id = size // 2
    assert collect_sorted_rows(neighbours_df) == [
        *[(0, 1, 1), (0, 2, first_unpaired_id)],
        *[(size - 1, 1, first_unpaired_id), (size - 1, 2, first_unpaired_id + 1)],
    ]
    assert baskets.pairs(min_shared=2).count() == size // 4


def test_many_oversized_baskets_skip_pair_enumeration(spark):
    """Each basket would produce 25 million pairs, and all baskets share one item."""
    size, basket_count = 5000, 200
    df = spark.range(basket_count * size).selectExpr(
        f"id div {size} as cart", "id as article"
    )
    baskets = Baskets.of(
        df.union(spark.range(basket_count).selectExpr("id", "-1L")), "cart", "article"
    )
    expected_neighbour_sql = f"if(a % {size} = 0, a + 1, a - a % {size})"
    assert (
        baskets.nearest(1).where(f"b = {expected_neighbour_sql} and cosine = 1").count()
        == basket_count * size
    )
    assert baskets.pairs(3, 0.5).isEmpty()


def test_oversized_threshold_excludes_overlapping_midsize_baskets(spark):
    full_catalog_df = spark.range(100_000).selectExpr("-1L as cart", "id as article")
    midsize_df = (
        spark.range(63 * 600)
        .selectExpr("id div 600", "pmod(xxhash64(id), 9000)")
        .distinct()
    )
    baskets = Baskets.of(full_catalog_df.union(midsize_df), "cart", "article")
    entries_df = baskets.entries.join(baskets.sizes, "basket")
    assert 600 <= baskets._giant_limit(entries_df, 100_000) < 100_000
