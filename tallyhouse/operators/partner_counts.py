"""Count item co-occurrences in baskets without shuffling one row per pair.

This is a row-wise sparse matrix multiplication (Gustavson, 1978). One shuffle groups items by
basket, and a second sends the basket, as a partner list, to each of its items (the anchors). Spark
sorts the lists by anchor, so a task counts a few anchors at a time and emits only top-k candidates.

The lists hold item indices (`number`) instead of ids. Indices are contiguous within a kind, which
is a group of items with the same support and number of large baskets (`giants`), so a partner's
index also identifies the values needed to score it.

No task has to hold a hot key. Wide baskets are split into tiles. Pairs of a high-frequency item
(`is_common`) and a regular item are counted from the regular item's side. Pairs of two
high-frequency items are salted (`part`), and all their partial counts are emitted for Spark to sum.

Large baskets are excluded from the counts. Two items with the same large-basket signature
(`circle`) share all their large baskets; any other pair shares at most the smaller of its two
large-basket counts. A count is emitted if the pair could reach the top k within those bounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, inline, struct

from tallyhouse.operators.relational import with_position
from tallyhouse.runtime.tuning import repartition_for_fan_out, register_pickle_by_value

register_pickle_by_value(__name__)

# The partner lists for this many pairs take about 100 MB in the task that sorts them.
PAIRS_PER_BLOCK = 16_000_000
# An item paired with more tiles than this is high-frequency, and its counting is salted.
TILES_PER_ITEM = 8192

_PAIRS_PER_SORT = 250_000
_LISTS_PER_COMPARISON = 512
_NUMBER_BITS = 40
_KIND = ("is_common", "giants", "support")

ColumnArrays = dict[str, np.ndarray]


def count_top_cooccurrences(
    basket_items: DataFrame, items: DataFrame, pair_count: float, size: int
) -> DataFrame:
    """Count co-occurrences for at least the top `size` partners b of each item a, by cosine.

    `basket_items` has basket, tiles and item, and yields at most `pair_count` ordered pairs.
    `items` has item, support, circle, giants and tiles_met. Each output pair has its count in
    `shared`, plus the support and circle of both items.
    """
    indexed_items, kinds = _index_items(items.where("tiles_met > 0"))
    min_partitions = math.ceil(pair_count / PAIRS_PER_BLOCK)
    partner_lists = _build_partner_lists(
        basket_items.join(indexed_items, "item"), min_partitions
    )
    counts = (
        repartition_for_fan_out(
            partner_lists, "anchor", "part", at_least=min_partitions
        )
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(
            partial(_count_cooccurrences, kinds, size),
            "number_a bigint, number_b bigint, shared bigint",
        )
    )
    for side in "ba":
        item_cols = (
            f"{name} as {name}_{side}" for name in ("number", "support", "circle")
        )
        item_lookup = indexed_items.selectExpr(f"bigint(item) as {side}", *item_cols)
        counts = counts.join(item_lookup, f"number_{side}")
    pairs = counts.groupBy(counts.drop("shared").columns)
    return pairs.agg(F.sum("shared").alias("shared")).drop("number_a", "number_b")


def _index_items(items: DataFrame) -> tuple[DataFrame, ColumnArrays]:
    """Index items by kind and then id, and return them with a lookup of each kind's last index.

    The number of kinds is small, since n distinct supports require about n * n / 2 basket items.
    """
    flagged = items.withColumn("is_common", col("tiles_met") > TILES_PER_ITEM)
    indexed = with_position(flagged, *_KIND, "item")
    bounds = (
        indexed.groupBy(*_KIND)
        .agg(F.max("position").alias("last"))
        .select("last", *_KIND)
    )
    kinds = dict(
        zip(
            bounds.columns,
            np.array(sorted(bounds.collect()), np.int64).reshape(-1, 4).T,
        )
    )
    index_type = "int" if kinds["last"].max(initial=0) < 2**31 else "bigint"
    return indexed.withColumn("number", col("position").cast(index_type)), kinds


def _build_partner_lists(basket_items: DataFrame, min_partitions: int) -> DataFrame:
    """Build one row per anchor and partner tile, with partners and any large-basket signatures."""
    # A cell pairs the anchors of one tile with the partners of the same or another tile.
    cells = (
        basket_items.withColumn("tile", expr("pmod(xxhash64(item), tiles)"))
        .withColumn("step", expr("explode(sequence(1 - tiles, tiles - 1))"))
        .selectExpr(
            "basket",
            "pmod(tile + least(step, 0), tiles) * tiles + abs(step) as cell",
            "step",
            "is_common",
            f"pmod(xxhash64(basket), ceil(tiles_met / {TILES_PER_ITEM})) as part",
            "if(giants > 0, circle, null) as circle",
            "number",
        )
    )
    members = collect_list(struct(*cells.drop("basket", "cell").columns))
    return (
        repartition_for_fan_out(cells, "basket", "cell", at_least=min_partitions)
        .groupBy("basket", "cell")
        .agg(members.alias("members"))
        .withColumn("every", expr("filter(members, x -> x.step <= 0)"))
        .withColumn("common", expr("filter(every, x -> x.is_common)"))
        .selectExpr(
            "filter(members, x -> x.step >= 0) as anchors",
            *(f"{name}.number as {name}_numbers" for name in ("every", "common")),
            *(
                f"array_compact({name}.circle) as {name}_circles"
                for name in ("every", "common")
            ),
        )
        .select("*", inline("anchors"))
        .selectExpr(
            "number as anchor",
            "part",
            "coalesce(circle, 0) as circle",
            "if(is_common, common_numbers, every_numbers) as partners",
            "if(is_common, common_circles, every_circles) as circles",
        )
    )


def _count_cooccurrences(
    kinds: ColumnArrays, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_by_anchor(batches):
        for pair_counts in _iter_pair_counts(chunk, kinds):
            yield _prune_counts(kinds, size, *pair_counts)


def _prune_counts(
    kinds: ColumnArrays,
    size: int,
    a: np.ndarray,
    b: np.ndarray,
    shared: np.ndarray,
    same_signature: np.ndarray,
) -> pa.RecordBatch:
    """Drop pairs that cannot reach the top `size`, regardless of the pairs outside this batch."""
    kind_a, kind_b = (
        np.searchsorted(kinds["last"], item_indices) for item_indices in (a, b)
    )
    max_large_shared = np.minimum(kinds["giants"][kind_a], kinds["giants"][kind_b])
    low = (shared + max_large_shared * same_signature) ** 2.0
    high = (shared + max_large_shared) ** 2.0

    def select_candidates(
        rows: np.ndarray, anchors: np.ndarray, partner_kinds: np.ndarray
    ) -> np.ndarray:
        kind = partner_kinds[rows]
        bounds = (bound[rows] / kinds["support"][kind] for bound in (low, high))
        return rows[_top_k_candidate_indices(anchors[rows], *bounds, kind, size)]

    is_complete = kinds["is_common"][kind_a] == 0
    selected = np.append(
        select_candidates(np.flatnonzero(is_complete), a, kind_b),
        np.flatnonzero(~is_complete),
    )
    mirrored = np.flatnonzero(is_complete & (kinds["is_common"][kind_b] == 1))
    mirrored = select_candidates(
        mirrored[np.argsort(b[mirrored], kind="stable")], b, kind_a
    )
    return pa.record_batch(
        {
            "number_a": np.append(a[selected], b[mirrored]),
            "number_b": np.append(b[selected], a[mirrored]),
            "shared": np.append(shared[selected], shared[mirrored]),
        }
    )


def _chunk_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rechunk sorted partner lists to about `_PAIRS_PER_SORT` pairs, keeping (anchor, part) intact."""
    buffered = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        anchors = table["anchor"].to_numpy()
        salts = table["part"].to_numpy()
        starts = np.flatnonzero(_is_run_start(anchors) | _is_run_start(salts))
        weights = pc.list_value_length(table["partners"]).to_numpy() + 1
        offsets = starts[
            _is_run_start((np.cumsum(weights) - weights)[starts] // _PAIRS_PER_SORT)
        ]
        yield from (
            table.slice(start, stop - start) for start, stop in pairwise(offsets)
        )
        buffered = table.slice(offsets[-1]).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _iter_pair_counts(
    chunk: pa.Table, kinds: ColumnArrays
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sorted distinct pairs (a, b), their counts, and whether their signatures match.

    Scoring a pair takes over ten times the memory of sorting it, and a single anchor may have
    millions, so pairs are yielded in bounded batches. A pair is never split across batches.
    """
    anchors, anchor_codes = np.unique(
        chunk["anchor"].to_numpy().astype(np.int64), return_inverse=True
    )
    keys = np.repeat(
        anchor_codes << _NUMBER_BITS, pc.list_value_length(chunk["partners"]).to_numpy()
    )
    keys |= pc.list_flatten(chunk["partners"]).to_numpy()
    # Pack the signature-match flag into the lowest bit so that it is preserved by the sort.
    keys <<= 1
    if kinds["giants"].any():
        batches = chunk.to_batches(_LISTS_PER_COMPARISON)
        keys |= np.concatenate([_same_large_baskets(batch, kinds) for batch in batches])
    keys.sort()
    for key_batch in np.split(
        keys, np.unique(np.searchsorted(keys, keys[::_PAIRS_PER_SORT]))[1:]
    ):
        pairs, shared = _run_length_encode(key_batch)
        a = anchors[pairs >> (_NUMBER_BITS + 1)]
        b = (pairs >> 1) & ((1 << _NUMBER_BITS) - 1)
        off_diagonal = a != b
        a = a[off_diagonal]
        b = b[off_diagonal]
        shared = shared[off_diagonal]
        yield a, b, shared, (pairs[off_diagonal] & 1) == 1


def _run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(_is_run_start(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def _same_large_baskets(batch: pa.RecordBatch, kinds: ColumnArrays) -> np.ndarray:
    """Return a mask of the partners with the same non-empty set of large baskets as their anchor."""
    partners = pc.list_flatten(batch["partners"]).to_numpy()
    mask = (kinds["giants"] > 0)[np.searchsorted(kinds["last"], partners)]
    anchor_signatures = np.repeat(
        batch["circle"].to_numpy(), pc.list_value_length(batch["circles"]).to_numpy()
    )
    mask[np.flatnonzero(mask)] = (
        anchor_signatures == pc.list_flatten(batch["circles"]).to_numpy()
    )
    return mask


def _top_k_candidate_indices(
    anchors: np.ndarray, low: np.ndarray, high: np.ndarray, kinds: np.ndarray, size: int
) -> np.ndarray:
    """Return the indices of rows that could reach their anchor's top `size`, given score bounds.

    Rows must be sorted by anchor, kind and id. Ties go to the lower id, but id order is only known
    within a kind. Multi-key sorts are slow, so a single-key sort of rounded scores prefilters the
    rows. This relies on non-negative floats sorting in the same order as their bit patterns.
    """
    groups = np.cumsum(_is_run_start(anchors)) - 1
    approx_keys = (groups << 32) - low.astype(np.float32).view(np.int32)
    group_sizes = np.bincount(groups)
    cutoffs = np.sort(approx_keys)[
        np.cumsum(group_sizes) - np.maximum(group_sizes - size, 0) - 1
    ]
    prefiltered = np.flatnonzero(approx_keys <= cutoffs[groups])
    ranked = prefiltered[np.lexsort((-low[prefiltered], groups[prefiltered]))]
    rank = np.arange(len(ranked)) - np.searchsorted(groups[ranked], groups[ranked])
    kth_indices = ranked[rank == size - 1]
    thresholds = np.full(len(group_sizes), -1.0)
    thresholds[groups[kth_indices]] = low[kth_indices]

    candidates = np.flatnonzero(high >= thresholds[groups])
    groups, low, high, kinds = (
        values[candidates] for values in (groups, low, high, kinds)
    )
    num_above = np.bincount(
        groups[low > thresholds[groups]], minlength=len(group_sizes)
    )
    is_tied = low == thresholds[groups]
    prior_ties = np.cumsum(is_tied) - is_tied
    prior_ties -= np.maximum.accumulate(
        prior_ties * (_is_run_start(groups) | _is_run_start(kinds))
    )
    return candidates[
        (high > thresholds[groups]) | (num_above[groups] + prior_ties < size)
    ]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones_like(values[:1], bool), values[1:] != values[:-1]])
