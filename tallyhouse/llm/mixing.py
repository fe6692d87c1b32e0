"""Sample a corpus to match target token shares by source, language and topic.

The corpus is aggregated into cells, one per combination of dimension values. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), then scales the cells' sampling probabilities to each
marginal in turn. This meets all targets while staying as close as possible to the original
distribution.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import text_or_empty, join_row_results, split_words
from tallyhouse.llm.steps import checkpoint_step

_log = logging.getLogger(__name__)

# Cell tables with at most this many rows (a few megabytes) are raked in one task and broadcast.
SMALL_CELL_TABLE_THRESHOLD = 50_000

_ITERATIONS_PER_CHECK = 4
_CONTENT_WORD_BYTES = 6
_DRAW_BITS = 53


@dataclass(frozen=True)
class MixtureTarget:
    """Target distribution of sampled tokens over the values of one dimension.

    Values listed in `shares` get the given share. Other values, including null, split the remainder
    in proportion to their token counts raised to `exponent`: 1 preserves their relative sizes and 0
    weights them equally. If the shares sum to less than 1, for example because a listed value is
    missing from the corpus, they are normalized to 1.
    """

    dimension: str | Column
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("shares must not be negative or add up to more than 1")


def vocabulary_topic(text: Column, num_topics: int) -> Column:
    """Derive a coarse topic id for corpora without topic labels.

    The id is the bucketed MinHash of the text's long words, so texts with more vocabulary in common
    are more likely to share a topic. Returns null if the text has no long words.
    """
    long_words = F.filter(
        split_words(text), lambda word: octet_length(word) >= _CONTENT_WORD_BYTES
    )
    return pmod(
        array_min(transform(long_words, lambda word: xxhash64(word))), num_topics
    )


def mix_to_targets(
    documents: DataFrame,
    targets: Mapping[str, MixtureTarget],
    *,
    token_share: float = 0.5,
    tokens: Column | None = None,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_sweeps: int = 40,
    few_cells: int = SMALL_CELL_TABLE_THRESHOLD,
    text: str = "text",
    identifier: str = "doc_id",
) -> DataFrame:
    """Add a calibrated sampling `probability` and a `selected` flag to every row.

    In expectation, the selected rows contain `token_share` of all tokens and match the target
    distribution of each dimension. `tokens` is a row's token count and defaults to its word count;
    null and negative counts are treated as 0. Also adds `n_tokens` and `cell`, a struct of the
    row's value for each target dimension.

    Sampling is without replacement. A value with too few tokens for its share is sampled almost
    entirely and remains below target; `mixture_report` shows the shortfall. Raking converges when a
    sweep over all targets changes no probability by more than `tolerance`.

    Selection uses a hash of seed, id and text, so it is deterministic across clusters and retries,
    and duplicate rows get the same result. Rows with no tokens are sampled at their cell's rate.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "mixing needs a target, and a token share above 0 and at most 1"
        )
    token_count = size(split_words(text_or_empty(text))) if tokens is None else tokens
    token_count = greatest(token_count.cast("bigint"), lit(0))
    cell = struct(
        *(_dimension_value(target).alias(name) for name, target in targets.items())
    )
    row_hash = xxhash64(lit(seed), identifier, text_or_empty(text))
    uniform_draw = shiftrightunsigned(row_hash, 64 - _DRAW_BITS) / float(
        1 << _DRAW_BITS
    )

    with_cells = documents.withColumns({"cell": cell, "n_tokens": token_count})
    cells = with_cells.groupBy(col("cell").alias("key")).agg(
        F.sum("n_tokens").alias("tokens")
    )
    cells = checkpoint_step(
        cells.withColumn("probability", lit(float(token_share))), "cells"
    )
    raking = _Raking(targets, token_share, in_one_task=cells.count() <= few_cells)
    fitted = raking.fit(cells, tolerance, max_sweeps).select("key", "probability")
    return join_row_results(
        with_cells,
        col("cell"),
        broadcast(fitted) if raking.in_one_task else fitted,
        lambda fitted_cell: struct(
            fitted_cell["probability"].alias("probability"),
            (uniform_draw < fitted_cell["probability"]).alias("selected"),
        ),
    )


def mixture_report(mixed: DataFrame) -> DataFrame:
    """Report the available, expected and selected token counts per dimension and value."""
    names = mixed.schema["cell"].dataType.names
    values = create_map(
        *(part for name in names for part in (lit(name), col("cell")[name]))
    )
    exploded = mixed.select(
        explode(values).alias("dimension", "value"),
        "n_tokens",
        "probability",
        "selected",
    )
    return exploded.groupBy("dimension", "value").agg(
        F.sum("n_tokens").alias("available_tokens"),
        F.sum(expr("n_tokens * probability")).alias("expected_tokens"),
        F.sum(expr("if(selected, n_tokens, 0)")).alias("selected_tokens"),
    )


def _dimension_value(target: MixtureTarget) -> Column:
    column = (
        col(target.dimension) if isinstance(target.dimension, str) else target.dimension
    )
    return column.cast("string")


@dataclass(frozen=True)
class _Raking:
    """Iterative proportional fitting on a table of cells (key, tokens, probability)."""

    targets: Mapping[str, MixtureTarget]
    token_share: float
    in_one_task: bool

    def fit(self, cells: DataFrame, tolerance: float, max_sweeps: int) -> DataFrame:
        cells = self._with_goals(self._placed(cells))
        for _ in range(0, max_sweeps, _ITERATIONS_PER_CHECK):
            for _ in range(_ITERATIONS_PER_CHECK):
                cells = self._sweep(cells)
            cells = self._placed(checkpoint_step(cells, "raked"))
            if cells.where(F.abs(expr("probability - previous")) > tolerance).isEmpty():
                break
        else:
            _log.warning(
                "raking still moved after %d sweeps; the targets may conflict",
                max_sweeps,
            )
        return cells

    def _with_goals(self, cells: DataFrame) -> DataFrame:
        """Add `goal_<n>`, the target token count for the cell's value in the n-th dimension."""
        tokens = col("tokens")
        global_group = col("key").isNull()
        cells = self._with_sum(cells, "budget", tokens * self.token_share, global_group)
        for index, (name, target) in enumerate(self.targets.items()):
            value = col("key")[name]
            explicit_share = lit(None).cast("double")
            for label, share in target.shares.items():
                explicit_share = when(value == label, float(share)).otherwise(
                    explicit_share
                )
            cells = self._with_sum(cells, "available", tokens, value)

            # Weight each cell by its fraction of the value's tokens so each value is counted once.
            cell_fraction = try_divide(tokens, "available")
            weight = when(
                explicit_share.isNull(), F.pow("available", lit(target.exponent))
            )
            cells = self._with_sum(
                cells, "appeal", weight * cell_fraction, global_group
            )
            remaining_share = max(1.0 - sum(target.shares.values()), 0.0)
            share = coalesce(
                explicit_share, remaining_share * try_divide(weight, "appeal")
            )
            cells = self._with_sum(cells, "shares", share * cell_fraction, global_group)
            target_tokens = col("budget") * coalesce(
                try_divide(share, "shares"), lit(0.0)
            )
            cells = cells.withColumn(f"goal_{index}", target_tokens)
        return cells.drop("budget", "available", "appeal", "shares")

    def _sweep(self, cells: DataFrame) -> DataFrame:
        cells = cells.withColumn("previous", col("probability"))
        for index, name in enumerate(self.targets):
            expected = expr("tokens * probability")
            cells = self._with_sum(cells, "expected", expected, col("key")[name])
            factor = f"coalesce(try_divide(goal_{index}, expected), 1)"
            cells = cells.withColumn(
                "probability", expr(f"least(probability * {factor}, 1)")
            )
        return cells.drop("expected")

    def _with_sum(
        self, cells: DataFrame, name: str, term: Column, group: Column
    ) -> DataFrame:
        """Add the group sum of `term` to each cell, via a window for small tables or else a join."""
        if self.in_one_task:
            return cells.withColumn(name, F.sum(term).over(Window.partitionBy(group)))
        terms = checkpoint_step(
            cells.withColumns({"term": term, "group": array(group)}), "terms"
        )
        sums = checkpoint_step(
            terms.groupBy("group").agg(F.sum("term").alias(name)), "sums"
        )
        return terms.drop(name, "term").join(sums, "group").drop("group")

    def _placed(self, cells: DataFrame) -> DataFrame:
        return cells.coalesce(1) if self.in_one_task else cells
