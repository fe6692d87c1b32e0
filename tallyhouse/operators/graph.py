"""Connected components of any size and shape, in a logarithmic number of passes.

In each pass, every task first collapses the edges in its partition into star graphs. Every node
then merges into its neighbour with the lowest hash, which shrinks any graph, long chains included,
by a constant factor (Bögeholz, Brand and Todor, 2020).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.tuning import register_pickle_by_value

register_pickle_by_value(__name__)

# A chunk of this many edges takes tens of megabytes as arrays.
MAX_EDGES_PER_CHUNK = 1_000_000


def find_connected_components(
    nodes: DataFrame, edges: DataFrame, *, edges_at_once: int = MAX_EDGES_PER_CHUNK
) -> DataFrame:
    """Assign each row of `nodes` (node) to its connected component under `edges` (a, b).

    group_id is the component's lowest node id and group_size is its node count. An isolated node
    forms a component of size one.
    """
    labels = _component_labels(edges, edges_at_once)
    components = labels.groupBy("label").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    # With both sides materialized, Spark can split the skewed join if one component has most nodes.
    members = labels.join(materialize(components, "groups"), "label")
    return nodes.join(members, "node", "left").select(
        "node",
        coalesce("lowest", "node").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def _component_labels(edges: DataFrame, edges_at_once: int) -> DataFrame:
    """Return (node, label) for every node with an edge. Connected nodes share a label."""
    label_mappings = []
    for seed in count():
        stars = materialize(_build_local_stars(edges, seed, edges_at_once), "stars")
        # A hub has the lowest hash in its star, so a node's lowest-hash neighbour is one of its hubs.
        mapping = stars.groupBy("node").agg(
            min_by("hub", xxhash64("hub", lit(seed))).alias("label"),
            F.count("*").alias("hubs"),
        )
        if mapping.where("hubs > 1").isEmpty():
            break
        label_mappings.append(materialize(mapping.drop("hubs"), "merges"))
        edges = _contract_edges(stars, label_mappings[-1])

    labels = stars.withColumnRenamed("hub", "label")
    for mapping in reversed(label_mappings):
        resolved = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = resolved.selectExpr("node", "coalesce(final, label) as label")
        labels = materialize(labels, "labels")
    return labels


def _build_local_stars(edges: DataFrame, seed: int, edges_at_once: int) -> DataFrame:
    """Rewrite edges as (node, hub) stars with the same connectivity, one row per node and chunk."""
    endpoints = edges.selectExpr("bigint(a) as a", "bigint(b) as b").hint(
        "rebalance", "a"
    )
    hashed_edges = endpoints.withColumns(
        {f"hash_{column}": xxhash64(column, lit(seed)) for column in "ab"}
    )
    return hashed_edges.mapInArrow(
        partial(_collapse_to_stars, size=edges_at_once), "node bigint, hub bigint"
    )


def _contract_edges(stars: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        stars.join(mapping.toDF("node", "a"), "node")
        .join(mapping.toDF("hub", "b"), "hub")
        .where("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )


def _collapse_to_stars(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for edges in _iter_chunks(batches, size):
        ids = np.concatenate([edges["a"], edges["b"]])
        hashes = np.concatenate([edges["hash_a"], edges["hash_b"]])
        nodes, first_indices, endpoints = np.unique(
            ids, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_indices], kind="stable")
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        yield pa.record_batch(
            {"node": nodes, "hub": nodes[_find_component_roots(len(nodes), endpoints)]}
        )


def _iter_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*buffer.to_batches(), batch] if buffer else [batch]
        )
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer


def _find_component_roots(node_count: int, endpoints: np.ndarray) -> np.ndarray:
    roots = np.arange(node_count)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots
