"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008) using native Spark expressions.

A signature is a common word (the anchor) plus the chain of content words that follows it. Anchors
are frequent in prose and rare in menus and banners, so a page's signature set captures its main
content and largely ignores boilerplate. `spot_matching` finds similar signature sets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    ceil,
    coalesce,
    concat,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import (
    hex64,
    index_range,
    let,
    text_or_empty,
    with_struct_fields,
)
from tallyhouse.llm.stop_words import ARTICLES_AND_COPULAS, STOP_WORDS

MIN_SIMILARITY = 0.8

_NON_WORD_PATTERN = r"[^\p{L}\p{N}\p{M}]+"
# Prose has one chain per five to ten words. At this many words per chain, a text is likely a list.
_SPARSE_WORDS_PER_CHAIN = 20
# Tolerance for pruning bounds, so that floating-point rounding never drops a match.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature settings. A chain takes every `distance`-th non-stop word after an anchor."""

    anchors: Sequence[str] = ARTICLES_AND_COPULAS
    stop_words: Sequence[str] = STOP_WORDS
    chain_length: int = 2
    distance: int = 1

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct signatures of a text as 64-bit hashes.

        Words are lowercased runs of letters and digits. A chain truncated by the end of the text
        is kept if it has at least one word. The first word is always an anchor. In a text with very
        few chains for its length, such as a table, every word is an anchor. The result is empty
        only if the text has no words.
        """

        def build_signatures(words: Column) -> Column:
            def add_leading_signatures(chains: Column) -> Column:
                count = when(_is_too_sparse(chains, words), F.size(words)).otherwise(1)
                return concat(chains, self._openings(words, count))

            return let(self._anchored(words), add_leading_signatures)

        tokens = array_remove(split(lower(text), _NON_WORD_PATTERN), "")
        return sort_array(array_distinct(let(tokens, build_signatures)))

    def _anchored(self, words: Column) -> Column:
        skip_words = sorted({*self.stop_words, *self.anchors})
        stop_positions = F.filter(
            index_range(F.size(words)), lambda i: words[i].isin(skip_words)
        )

        def hash_chains(content_words: Column) -> Column:
            def hash_chain(position: Column, stops_before: Column) -> Column:
                start = position - stops_before + self.distance - 1
                offsets = range(0, self.chain_length * self.distance, self.distance)
                chain_words = (get(content_words, start + offset) for offset in offsets)
                has_chain = words[position].isin(*self.anchors) & (
                    start < F.size(content_words)
                )
                return when(has_chain, xxhash64(words[position], *chain_words))

            return array_compact(transform(stop_positions, hash_chain))

        return let(F.filter(words, lambda word: ~word.isin(skip_words)), hash_chains)

    def _openings(self, words: Column, count: Column) -> Column:
        """Hash the n-gram starting at each of the first `count` words, including stop words."""
        return transform(
            index_range(count),
            lambda i: xxhash64(F.slice(words, i + 1, self.chain_length + 1)),
        )


def fingerprint_documents(
    documents: DataFrame,
    config: SpotSignatureConfig = SpotSignatureConfig(),
    *,
    text: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Add a `signatures` column and its hex string representation, `fingerprint`.

    Both depend only on the text. Null and empty texts get no signatures and an empty fingerprint.
    `prefix` is prepended to both column names, for rows with multiple text columns.
    """

    def build_fields(signatures: Column) -> Column:
        fingerprint = array_join(transform(signatures, hex64), " ").alias(
            f"{prefix}fingerprint"
        )
        return struct(signatures.alias(f"{prefix}signatures"), fingerprint)

    return with_struct_fields(
        documents, let(config.signatures(text_or_empty(text)), build_fields)
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty."""

    def compute_ratio(overlap: Column) -> Column:
        return coalesce(
            try_divide(overlap, F.size(left) + F.size(right) - overlap), lit(1.0)
        )

    return let(F.size(array_intersect(left, right)), compute_ratio)


def length_partition(size: Column, threshold: float = MIN_SIMILARITY) -> Column:
    """Bucket a set size so that sets meeting `threshold` fall in the same or adjacent buckets."""
    return floor(log(greatest(size, lit(1))) / -math.log(threshold - _EPSILON))


def min_overlap(left_size: Column, right_size: Column, threshold: float) -> Column:
    """Return the minimum intersection size for sets of these sizes to meet `threshold`."""
    return ceil((left_size + right_size) * (threshold / (1 + threshold) - _EPSILON))


def is_match(left: Column, right: Column, threshold: float = MIN_SIMILARITY) -> Column:
    """Check whether similarity meets `threshold`, pruning by set size before intersecting."""
    sizes = F.size(left), F.size(right)
    is_candidate = least(*sizes) >= min_overlap(*sizes, threshold)
    return when(is_candidate, jaccard_similarity(left, right) >= threshold).otherwise(
        False
    )


def _is_too_sparse(chains: Column, words: Column) -> Column:
    """Check whether a text has too few chains per word, by either total or distinct counts."""
    sparse_by_total = F.size(chains) * _SPARSE_WORDS_PER_CHAIN <= F.size(words)
    cutoff = F.size(array_distinct(chains)) * _SPARSE_WORDS_PER_CHAIN
    # The first comparison short-circuits for prose, which avoids computing its distinct words.
    return sparse_by_total | (
        (cutoff <= F.size(words)) & (cutoff <= F.size(array_distinct(words)))
    )
