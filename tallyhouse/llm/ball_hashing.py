"""Find near-duplicate 64-bit fingerprints with a meet-in-the-middle search.

Two fingerprints are within a given Hamming distance only if their Hamming balls of half that radius
intersect. Each fingerprint emits every variant in its ball, identical variants are grouped, and the
resulting candidate pairs are deduplicated and verified.

A ball of radius 2 has 2,081 variants, too many to shuffle as individual rows. The shuffle key is
instead a bucket, computed by XOR-folding the variant's bits. This hash is linear, so a
fingerprint's variants in a bucket can be reconstructed from a single (bucket, fingerprint) row
after the shuffle. Every bit affects the bucket, so near-duplicates do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, shiftrightunsigned

from tallyhouse.functions.literals import nested_literal
from tallyhouse.llm.arrays import ranges, run_start_mask
from tallyhouse.runtime.tuning import repartition_for_fan_out, register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_SUPPORTED_DISTANCE = 6
_MIN_BUCKET_BITS = 16
_VARIANTS_PER_BATCH = 1 << 18
_FILTER_BITS = 18


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (a, b) between fingerprints within Hamming distance `max_distance`.

    `fingerprints` should be materialized and have distinct `node` values. Edges are unique and give
    the same connected components as the full set of near-duplicate pairs. Fingerprints that share
    a variant are paired only with the one nearest to it, so dense clusters do not emit every pair.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    ball = _HammingBall((max_distance + 1) // 2, fingerprints.count())
    bucketed_df = repartition_for_fan_out(
        fingerprints.withColumn("home", ball.bucket_column(col("node"))), "node"
    )
    exploded_df = bucketed_df.select(
        "*", explode(nested_literal(ball.moves.tolist(), "array<bigint>")).alias("move")
    ).selectExpr("home ^ move as bucket", "node")
    shuffled_df = repartition_for_fan_out(exploded_df, "bucket").sortWithinPartitions(
        "bucket"
    )
    candidates_df = shuffled_df.mapInArrow(
        partial(_find_collisions, ball), "a bigint, b bigint"
    )
    return candidates_df.where(expr("bit_count(a ^ b)") <= max_distance)


class _HammingBall:
    """Bit-flip masks within a Hamming radius, grouped by the XOR delta they apply to a bucket ID.

    The number of bucket bits grows with the corpus so that each bucket's variants fit in memory.
    """

    def __init__(self, radius: int, num_fingerprints: int) -> None:
        bit_sets = (
            bits
            for count in range(radius + 1)
            for bits in combinations(range(64), count)
        )
        flips = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
        )
        num_buckets = num_fingerprints * len(flips) // _VARIANTS_PER_BATCH
        self._bits = max(_MIN_BUCKET_BITS, num_buckets.bit_length())
        self._flips = flips[np.argsort(self._buckets(flips))]
        self.moves, self._firsts, self._counts = np.unique(
            self._buckets(self._flips), return_index=True, return_counts=True
        )
        self.rows_at_once = max(_VARIANTS_PER_BATCH * len(self.moves) // len(flips), 1)

    def bucket_column(self, value: Column) -> Column:
        slices = (
            shiftrightunsigned(value, shift) for shift in range(0, 64, self._bits)
        )
        return reduce(lambda a, b: a.bitwiseXOR(b), slices).bitwiseAND(
            (1 << self._bits) - 1
        )

    def variants(
        self, buckets: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each (bucket, node) pair into its variants and their bit-flip masks."""
        delta_idx = np.searchsorted(self.moves, buckets ^ self._buckets(nodes))
        flips = self._flips[ranges(self._firsts[delta_idx], self._counts[delta_idx])]
        return np.repeat(nodes, self._counts[delta_idx]) ^ flips, flips

    def _buckets(self, values: np.ndarray) -> np.ndarray:
        slices = (values >> shift for shift in range(0, 64, self._bits))
        return reduce(np.bitwise_xor, slices) & ((1 << self._bits) - 1)


def _find_collisions(
    ball: _HammingBall, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for buckets, nodes in _chunk_by_bucket(batches, ball.rows_at_once):
        variants, flips = ball.variants(buckets, nodes)
        if len(candidates := _find_duplicate_candidates(variants)):
            src, dst = _build_edges(variants[candidates], flips[candidates])
            yield pa.record_batch({"a": src.view(np.int64), "b": dst.view(np.int64)})


def _chunk_by_bucket(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[np.ndarray]:
    """Yield (buckets, nodes) chunks of about `size` sorted rows without splitting a bucket."""
    buffer = np.empty((2, 0), np.uint64)
    for batch in batches:
        rows = np.stack([batch["bucket"].to_numpy(), batch["node"].to_numpy()]).view(
            np.uint64
        )
        for start in range(0, len(batch), size):
            buffer = np.concatenate([buffer, rows[:, start : start + size]], axis=1)
            last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
            yield buffer[:, :last_bucket_start]
            buffer = buffer[:, last_bucket_start:]
    yield buffer


def _find_duplicate_candidates(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicates, plus a few false positives, without an argsort."""

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> (64 - _FILTER_BITS)).view(
            np.int64
        )

    sorted_values = np.sort(values)
    duplicate_filter = np.zeros(1 << _FILTER_BITS, bool)
    duplicate_filter[hash_to_slots(sorted_values[~run_start_mask(sorted_values)])] = (
        True
    )
    return np.flatnonzero(duplicate_filter[hash_to_slots(values)])


def _build_edges(
    variants: np.ndarray, flips: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Connect nodes that share a variant to its hub: the nearest node, or the smallest on ties.

    Two nodes can collide at many variants. To deduplicate, a pair is emitted only at its midpoint:
    the smaller node with the lower half of the differing bits flipped. If a third node is the hub
    there, it forms closer or smaller pairs with both, so by induction the two remain connected.
    """
    nodes = variants ^ flips
    distances = np.bitwise_count(flips)
    order = np.lexsort((nodes, distances, variants))
    is_hub = run_start_mask(variants[order])
    hub_idx = order[is_hub][np.cumsum(is_hub) - 1][~is_hub]
    member_idx = order[~is_hub]
    at_midpoint = (
        (nodes[hub_idx] < nodes[member_idx])
        & (distances[member_idx] - distances[hub_idx] <= 1)
        & (flips[hub_idx] < (flips[member_idx] & -flips[member_idx]))
    )
    return nodes[hub_idx[at_midpoint]], nodes[member_idx[at_midpoint]]
