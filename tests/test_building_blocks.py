"""Test distributed ranking, quantiles and graph traversal against reference implementations."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, desc, expr

from tallyhouse.operators.graph import find_connected_components
from tallyhouse.operators.hierarchy import roll_up_hierarchy
from tallyhouse.operators.quantiles import quartiles
from tallyhouse.operators.relational import with_position
from tallyhouse.sources.local import create_local_df
from tests.comparison import collect_sorted_rows


@pytest.mark.parametrize(
    "edges_at_once", [5, 10_000], ids=["by contraction", "within tasks"]
)
def test_connected_components_handle_long_chains_and_hubs(spark, edges_at_once):
    nodes = random.Random(2).sample(range(-500, 500), 700)
    chain = nodes[:300]
    star = nodes[300:600]
    ring = nodes[600:690]
    isolated = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], spoke) for spoke in star),
        *zip(ring, ring[1:] + ring[:1]),
        *zip(ring[1:], ring),
        (isolated[0], isolated[0]),
    ]
    components = [chain, star, ring, *([node] for node in isolated)]

    result_df = find_connected_components(
        create_local_df(spark, zip(nodes), "node bigint"),
        create_local_df(spark, edges, "a bigint, b bigint"),
        edges_at_once=edges_at_once,
    )

    assert collect_sorted_rows(result_df) == sorted(
        (n, min(component), len(component))
        for component in components
        for n in component
    )


CHAIN = {node: node - 1 for node in range(130)}
SMALL_CYCLE = {200: 201, 201: 202, 202: 200, 203: 202}
CYCLE_WITH_TAILS = {node: 300 + (node + 1) % 37 for node in range(300, 337)} | {
    node: node + 3 for node in range(260, 300)
}


@pytest.mark.parametrize(
    "parents",
    [CHAIN | SMALL_CYCLE, CYCLE_WITH_TAILS | {1: 1, 2: 1, 3: None, 4: 3, 5: 3}],
    ids=["a deep chain and a loop", "long loops with tails"],
)
def test_rollup_has_no_depth_limit_and_traverses_cycles_once(spark, parents):
    ancestor_paths = {node: [node] for node in parents}
    for path in ancestor_paths.values():
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
    expected = []
    for node, path in ancestor_paths.items():
        root_and_depth = (
            (None, None) if parents[path[-1]] in parents else (path[-1], len(path) - 1)
        )
        subtree = [other for other in parents if node in ancestor_paths[other]]
        expected.append((node, *root_and_depth, node, len(subtree), sum(subtree)))
    edges_df = create_local_df(spark, parents.items(), "node bigint, parent bigint")
    assert collect_sorted_rows(
        roll_up_hierarchy(edges_df.withColumn("amount", col("node")))
    ) == sorted(expected)


@pytest.mark.parametrize("count", [2, 3, 4, 5, 2000])
def test_quartiles_are_exact_with_duplicate_and_close_values(spark, count):
    rng = random.Random(count)
    cents = [
        rng.choice([0, -1, 10**9, -(10**9)]) + rng.randint(-9, 9) for _ in range(count)
    ]
    values = [Decimal(amount) / 100 for amount in cents]
    q1, _, q3 = statistics.quantiles(values, method="inclusive")
    df = create_local_df(spark, zip([*values, None]), "total decimal(10,2)")
    assert quartiles(df, "total") == (q1, q3)


def test_quartiles_of_single_value_and_empty_input(spark):
    assert quartiles(spark.range(7, 8), "id") == (7, 7)
    assert quartiles(spark.range(0), "id") is None


@pytest.mark.parametrize(
    "coalesced", [False, True], ids=["as configured", "adaptively more"]
)
def test_positions_are_consecutive_across_partitions(spark, coalesced):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(coalesced))
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "20")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    df = session.range(3000).withColumn("weight", expr("if(id % 3 = 0, 5, id % 11)"))
    numbered_rows = with_position(df, desc("weight"), "id").collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (-row.weight, row.id))
    assert [row.position for row in sorted_rows] == list(range(1, 3001))
