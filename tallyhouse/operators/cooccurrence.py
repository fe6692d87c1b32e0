"""Exact item co-occurrence counts for baskets of any size.

A basket is any set of items, such as an order or a customer's whole history. Counting shared
baskets is a sparse matrix product, whose cost is quadratic in basket size. Four optimisations
limit that cost while keeping the results exact, for any number of large baskets:

- With a threshold, pair generation skips an item's largest baskets, as long as those alone cannot
  meet the threshold (after Bayardo, Ma and Srikant, 2007). The skipped baskets are looked up
  afterwards, and only for candidate pairs that can still qualify.
- Without a threshold, most pairs are too infrequent to benefit from map-side aggregation. An item's
  partners are shuffled as one array per basket instead, and exploded in the task that counts them.
- For nearest neighbours, items with the same set of oversized baskets form a group (the `circle`
  column), and those baskets generate pairs of groups. A group is represented by its rarest items.
- The remaining pair generation is split into tiles of bounded size, distributed across all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.partner_counts import count_top_cooccurrences
from tallyhouse.operators.relational import top_per_group, union_all
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.tuning import repartition_for_fan_out

TILE_SIZE = 512

_PAIR = ("a", "support_a", "b", "support_b")
_BASKET = ("basket", "size", "tiles")
_ROUNDING_SLACK = 1e-9
# Up to this size, generating a basket's pairs is cheaper than looking the basket up afterwards.
_ALWAYS_PAIRED = 8
# A pair of item groups is a shuffled row, and costs about as much as this many in-task pair counts.
_CIRCLE_PAIR_COST = 20
# Handling oversized baskets separately adds group ids to the partner lists of all other baskets.
# That pays off only if multi-tile baskets account for more than this fraction of the pairs.
_WIDE_SHARE_TO_PAIR = 0.25
# An item with more than this fraction of all entries is common. Such items are so few that their
# pairs repeat within a task, and no other item is a hot key.
_COMMON_SHARE = 1 / 2000
# A task can count this many pair occurrences in a few hundred MB, even if all pairs are distinct.
_MEETINGS_PER_TASK = 1_500_000


@dataclass(frozen=True, eq=False)
class Baskets:
    """Baskets prepared for counting: `entries` (basket, item) and materialized basket `sizes`."""

    entries: DataFrame
    sizes: DataFrame
    tile_size: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        basket_col: str,
        item_col: str,
        *,
        tile_size: int = TILE_SIZE,
    ) -> Baskets:
        """Build baskets from distinct (basket, item) id pairs.

        `rows` is read several times, so it should be materialized.
        """
        entries = rows.select(
            col(basket_col).alias("basket"), col(item_col).alias("item")
        )
        sizes = entries.groupBy("basket").agg(count("*").alias("size"))
        tiled_sizes = materialize(sizes, "sizes").withColumn(
            "tiles", ceil(col("size") / tile_size)
        )
        return cls(entries, tiled_sizes, tile_size)

    @property
    def basket_count(self) -> int:
        return self.sizes.count()

    def pairs(self, min_shared: int = 1, min_cosine: float = 0.0) -> DataFrame:
        """Return pairs a < b meeting both thresholds, with their supports, shared and cosine."""

        def meets_thresholds(shared: Column) -> Column:
            # Compare squares to avoid sqrt rounding, so a cosine equal to the threshold passes.
            squared_threshold = expr("double(support_a) * support_b") * min_cosine**2
            return (shared >= min_shared) & (
                shared.cast("double") * shared >= squared_threshold
            )

        if min_shared > 1 or min_cosine > 0:
            sized_entries = self.entries.join(self.sizes, "basket")
            entries = self._with_reach(sized_entries, min_shared, min_cosine)
            # Prune pairs whose supports differ too much before they are shuffled.
            pair_counts = _count(
                _generate_basket_pairs(entries).where(
                    meets_thresholds(least("support_a", "support_b"))
                )
            )
            candidates = materialize(
                pair_counts.where(meets_thresholds(expr("shared + skipped"))), "hopeful"
            )
            pair_counts = _add_skipped_basket_counts(candidates, entries)
        else:
            pair_counts = self._count_all()
        qualifying_pairs = _canonicalize_pairs(
            pair_counts.where(meets_thresholds(col("shared")))
        )
        return qualifying_pairs.select(
            *_PAIR, "shared", _cosine_similarity().alias("cosine")
        )

    def frequent_sets(self, min_shared: int, max_size: int) -> DataFrame:
        """Return itemsets of 2 to `max_size` items that occur in at least `min_shared` baskets.

        The columns are items (sorted ascending) and shared. Itemsets grow by one item per pass.
        Within a basket, two frequent itemsets are combined only if they differ in just their last
        item, so the subsets of a large basket are never enumerated.
        """
        entries = self.entries.join(self.sizes, "basket")
        prefix = []
        levels = []
        for size in range(2, max_size + 1):
            entries = self._with_reach(entries, min_shared, 0.0, prefix)
            basket_pairs = _generate_basket_pairs(entries, prefix)
            candidates = _count(basket_pairs, prefix).where(
                expr("shared + skipped") >= min_shared
            )
            counts = _add_skipped_basket_counts(
                materialize(candidates, "hopeful"), entries, prefix
            )
            frequent = materialize(
                counts.where(col("shared") >= min_shared), "frequent-sets"
            )
            item_cols = [*prefix, least("a", "b"), greatest("a", "b")]
            levels.append(frequent.select(array(*item_cols).alias("items"), "shared"))

            # Keep only occurrences of frequent itemsets, computed only if another pass follows.
            occurrences = basket_pairs.join(frequent, [*prefix, "a", "b"], "left_semi")
            occurrences = occurrences.unionByName(
                _find_skipped_baskets(frequent, entries, prefix).drop("shared")
            )
            prefix = [*prefix, f"item_{size - 1}"]
            entries = occurrences.select(*_BASKET, *item_cols).toDF(
                *_BASKET, *prefix, "item"
            )
            if size < max_size:
                entries = materialize(entries, "occurrences")
        return union_all(levels)

    def nearest(self, size: int, damping: int = 0) -> DataFrame:
        """Rank the top `size` neighbours b of each item a by positive cosine, as in `pairs`.

        Ties go to the lower id. `damping` is added to all supports, so that a chance co-occurrence
        of two rare items does not score like a strong association.
        """
        max_basket_size, multi_tile_share = self.sizes.selectExpr(
            "max(size) filter (where tiles > 1)",
            "sum(pow(size, 2)) filter (where tiles > 1) / sum(pow(size, 2))",
        ).first()
        if max_basket_size:
            multi_tile_sizes = materialize(self.sizes.where("tiles > 1"), "wide")
            entries = self.entries.join(multi_tile_sizes, "basket", "left").fillna(1)
            size_limit = max_basket_size
            if multi_tile_share > _WIDE_SHARE_TO_PAIR:
                size_limit = self._giant_limit(
                    entries.where("tiles > 1"), max_basket_size
                )
        else:
            entries = self.entries.withColumns({"size": lit(1), "tiles": lit(1)})
            max_basket_size = size_limit = self.tile_size
        is_oversized = col("size") > size_limit
        item_stats = entries.groupBy("item").agg(
            (count("*") + damping).alias("support"),
            F.sum(when(~is_oversized, col("tiles"))).alias("tiles_met"),
            count_if(is_oversized).alias("giants"),
            _basket_set_hash(size_limit).alias("circle"),
        )
        item_stats = materialize(item_stats, "items")

        pair_count = (
            self.sizes.where(~is_oversized)
            .agg(zero_if_null(F.sum(F.pow("size", 2))))
            .first()[0]
        )
        counts = count_top_cooccurrences(
            entries.where(~is_oversized), item_stats, pair_count, size
        )
        if max_basket_size > size_limit:
            counts = self._with_giants(
                counts, entries.where(is_oversized), item_stats, size
            )
        scored = counts.select(*_PAIR, "shared", _cosine_sort_key().alias("closeness"))
        neighbours = top_per_group(scored, ["a"], size, desc("closeness"), "b")
        return neighbours.drop("closeness").withColumn("cosine", _cosine_similarity())

    def _count_all(self) -> DataFrame:
        """Count all pairs: map-side for two common items, else partitioned by the rarer item."""
        totals = (
            zero_if_null(expr(f"sum({term})"))
            for term in ("size", "size * (size - 1) / 2")
        )
        entry_count, occurrence_count = self.sizes.agg(*totals).first()
        # No basket is skipped, so only multi-tile baskets need their actual size.
        multi_tile_sizes = materialize(self.sizes.where("tiles > 1"), "wide")
        sized_entries = (
            self.entries.dropna()
            .join(multi_tile_sizes, "basket", "left")
            .fillna(1, ["size", "tiles"])
        )
        entries = self._with_reach(sized_entries, 1, 0.0)

        is_common = col("support") > entry_count * _COMMON_SHARE
        tasks = math.ceil(occurrence_count / _MEETINGS_PER_TASK)
        rare_pair_counts = _count(_gathered_meetings(entries, ~is_common, tasks))
        return rare_pair_counts.unionByName(
            _count(_generate_basket_pairs(entries.where(is_common)))
        )

    def _with_reach(
        self,
        entries: DataFrame,
        min_shared: int,
        min_cosine: float,
        prefix: Sequence[str] = (),
    ) -> DataFrame:
        """Materialize the entries of frequent items, adding support, reach and skipped.

        `reach` is the largest basket size for which an item's pairs are generated. Larger baskets
        are skipped; there are too few of them for any pair to qualify on those alone.
        """
        item_keys = [*prefix, "item"]
        item_window = Window.partitionBy(*item_keys)
        cumulative_count = col("as_large")
        size = col("size")
        min_overlap = col("support") * (min_cosine**2 - _ROUNDING_SLACK)
        is_skipped = ((cumulative_count < min_overlap) & (size > _ALWAYS_PAIRED)) | (
            (cumulative_count < min_shared) & (size > self.tile_size)
        )
        item_limits = (
            # Pre-aggregate so the window has one row per basket size instead of one per basket.
            entries.groupBy(*item_keys, "size")
            .count()
            .withColumn("support", F.sum("count").over(item_window))
            .withColumn(
                "as_large", F.sum("count").over(item_window.orderBy(desc("size")))
            )
            .where(col("support") >= min_shared)
            .groupBy(*item_keys, "support")
            .agg(
                F.max(when(~is_skipped, col("size"))).alias("reach"),
                zero_if_null(F.sum(when(is_skipped, col("count")))).alias("skipped"),
            )
        )
        return materialize(
            entries.join(materialize(item_limits, "reaches"), item_keys), "entries"
        )

    def _giant_limit(self, multi_tile_entries: DataFrame, max_basket_size: int) -> int:
        """Choose the size above which baskets are treated as oversized.

        A lower limit avoids more item pairs, but many overlapping oversized baskets put nearly
        every item in its own group. The limit minimises estimated cost and does not affect results.
        """
        limits = [self.tile_size]
        while limits[-1] < max_basket_size:
            limits.append(limits[-1] * 4)
        item_groups = multi_tile_entries.groupBy("item").agg(
            *(_basket_set_hash(n).alias(f"c{n}") for n in limits)
        )
        group_counts = (
            multi_tile_entries.join(materialize(item_groups, "circles"), "item")
            .groupBy("basket", "size")
            .agg(*(approx_count_distinct(f"c{n}", 0.2).alias(f"c{n}") for n in limits))
        )
        cost_template = "sum(if(size > {0}, {1} * pow(c{0}, 2), pow(size, 2)))"
        costs = group_counts.selectExpr(
            *(cost_template.format(n, _CIRCLE_PAIR_COST) for n in limits)
        ).first()
        return min(zip(costs, limits))[1]

    def _with_giants(
        self,
        counts: DataFrame,
        oversized_entries: DataFrame,
        item_stats: DataFrame,
        size: int,
    ) -> DataFrame:
        """Add shared oversized baskets to the counts, plus candidates found only in those baskets.

        Items in a group have the same oversized baskets, so the rarest score highest and one
        shortlist serves the whole group. It has one extra slot, as it may contain the item itself.
        """
        members = item_stats.where("giants > 0")
        overlaps = materialize(
            self._circle_overlaps(oversized_entries, members), "overlaps"
        )
        representatives = top_per_group(
            members, ["circle"], size + 1, "support", "item"
        )
        representatives = representatives.selectExpr(
            "circle as circle_b", "item as b", "support as support_b"
        )
        candidates = overlaps.join(
            materialize(representatives, "stand-ins"), "circle_b"
        )
        shortlists = top_per_group(
            candidates, ["circle_a"], size + 1, _cosine_sort_key().desc(), "b"
        )
        anchors = members.selectExpr(
            "circle as circle_a", "item as a", "support as support_a"
        )
        oversized_pairs = anchors.join(
            materialize(shortlists, "lists"), "circle_a"
        ).where("a != b")

        overlap_counts = overlaps.withColumnRenamed("shared", "in_giants")
        joined_counts = materialize(counts, "counts").join(
            overlap_counts, ["circle_a", "circle_b"], "left"
        )
        total_counts = joined_counts.selectExpr(
            *_PAIR, "shared + coalesce(in_giants, 0) as shared"
        )
        all_pairs = total_counts.union(oversized_pairs.select(*_PAIR, "shared"))
        return all_pairs.groupBy(*_PAIR).agg(F.max("shared").alias("shared"))

    def _circle_overlaps(
        self, oversized_entries: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Count the oversized baskets shared by groups circle_a and circle_b, with self-pairs."""
        basket_groups = (
            oversized_entries.join(members, "item")
            .select("basket", "circle")
            .distinct()
        )
        basket_groups = materialize(basket_groups, "circles")
        cross_pairs = symmetrize_pairs(
            Baskets.of(
                basket_groups, "basket", "circle", tile_size=self.tile_size
            ).pairs()
        )
        self_pairs = members.selectExpr(
            "circle as circle_a", "circle as circle_b", "giants as shared"
        )
        return self_pairs.distinct().union(cross_pairs.select("a", "b", "shared"))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each counted pair as both (a, b) and (b, a), in a single pass."""
    directions = expr(
        "stack(2, a, support_a, b, support_b, b, support_b, a, support_a)"
    )
    return pairs.select(directions.alias(*_PAIR), "shared")


def _assign_tile_pairs(entries: DataFrame) -> DataFrame:
    """Replicate each non-skipped entry for every tile pair (low <= high) that includes its tile.

    A basket's items are hashed into tiles, and each tile pair is an independent unit of work.
    """
    return (
        entries.where("size <= reach")
        .withColumn("tile", expr("pmod(xxhash64(item), tiles)"))
        .withColumn("partner", expr("explode(sequence(0, tiles - 1))"))
        .selectExpr(
            "*", "least(tile, partner) as low", "greatest(tile, partner) as high"
        )
    )


def _generate_basket_pairs(entries: DataFrame, prefix: Sequence[str] = ()) -> DataFrame:
    """Return one row per pair and basket that neither item skips; a has the lower `reach`."""
    join_keys = [*_BASKET, *prefix, "low", "high"]
    item_struct = struct("reach", "item", "tile", "support", "skipped")
    replicated = _assign_tile_pairs(entries).select(*join_keys, item_struct.alias("x"))
    # Both sides of the self-join reuse the same shuffle.
    partitioned = repartition_for_fan_out(replicated, *join_keys)
    return (
        partitioned.join(
            partitioned.withColumnRenamed("x", "y").hint("merge"), join_keys
        )
        .where("low = high or x.tile != y.tile")
        .where("x.reach < y.reach or x.reach = y.reach and x.item < y.item")
        .select(
            *join_keys[:-2], "x.item", "x.support", "y.item", "y.support", "x.skipped"
        )
        .toDF(*join_keys[:-2], *_PAIR, "skipped")
    )


def _gathered_meetings(entries: DataFrame, gathers: Column, tasks: int) -> DataFrame:
    """Return one row per basket and pair whose rarer item a matches `gathers`, partitioned by a."""
    partition_keys = ["basket", "low", "high"]
    support_window = Window.partitionBy(*partition_keys).orderBy(
        desc("support"), "item"
    )
    preceding_rows = support_window.rowsBetween(Window.unboundedPreceding, -1)

    def collect_partner_values(column: str) -> Column:
        low_values = collect_list(expr(f"if(tile = low, {column}, null)")).over(
            preceding_rows
        )
        high_values = collect_list(expr(f"if(tile = high, {column}, null)")).over(
            preceding_rows
        )
        return when(expr("tile = low"), high_values).otherwise(low_values)

    partner_lists = (
        repartition_for_fan_out(_assign_tile_pairs(entries), *partition_keys)
        .withColumns(
            {
                "b": collect_partner_values("item"),
                "support_b": collect_partner_values("support"),
            }
        )
        .where(gathers)
        .selectExpr("item as a", "support as support_a", "skipped", "b", "support_b")
    )
    return (
        repartition_for_fan_out(partner_lists, "a", at_least=tasks)
        .select("a", "support_a", inline(arrays_zip("b", "support_b")), "skipped")
        .where("a != b")
    )


def _count(basket_pairs: DataFrame, prefix: Sequence[str] = ()) -> DataFrame:
    return basket_pairs.groupBy(*prefix, *_PAIR, "skipped").agg(
        count("*").alias("shared")
    )


def _add_skipped_basket_counts(
    counts: DataFrame, entries: DataFrame, prefix: Sequence[str] = ()
) -> DataFrame:
    """Add the co-occurrences in skipped baskets to materialized pair counts."""
    skipped_counts = (
        _find_skipped_baskets(counts, entries, prefix)
        .withColumn("shared", lit(1))
        .select(counts.columns)
    )
    grouped = counts.union(skipped_counts).groupBy(*prefix, *_PAIR, "skipped")
    return grouped.agg(F.sum("shared").alias("shared"))


def _find_skipped_baskets(
    pairs: DataFrame, entries: DataFrame, prefix: Sequence[str] = ()
) -> DataFrame:
    """Return one row per pair and shared basket that was skipped for item a."""
    skipped_entries = entries.where("size > reach").selectExpr(
        *prefix, "item as a", *_BASKET
    )
    partner_entries = entries.selectExpr(*prefix, "item as b", "basket")
    return pairs.join(skipped_entries, [*prefix, "a"]).join(
        partner_entries, partner_entries.columns, "left_semi"
    )


def _basket_set_hash(size_limit: int) -> Column:
    """Hash the set of an item's baskets that are larger than `size_limit`."""
    return expr(f"bit_xor(if(size > {size_limit}, xxhash64(basket), 0))")


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    column_swaps = zip(_PAIR, _PAIR[2:] + _PAIR[:2])
    return pairs.withColumns({x: expr(f"if(a < b, {x}, {y})") for x, y in column_swaps})


def _cosine_sort_key() -> Column:
    """Return a sort key that orders an item's partners by cosine and preserves exact ties."""
    return expr("double(shared) * shared / support_b")


def _cosine_similarity() -> Column:
    return expr("shared / sqrt(double(support_a) * support_b)")
