"""Group near-duplicate documents using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    isnull,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.ball_hashing import find_near_duplicate_pairs
from tallyhouse.llm.columns import row_key, text_or_empty, unique_column_name
from tallyhouse.llm.steps import releasing_shuffles, checkpoint_step
from tallyhouse.operators.graph import find_connected_components
from tallyhouse.runtime.tuning import register_pickle_by_value, repartition_if_small

register_pickle_by_value(__name__)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLES_PER_BATCH = 60_000


def simhash_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text",
    identifier: str = "doc_id",
) -> DataFrame:
    """Return the id, 64-bit `fingerprint`, `component_id` and `component_size` of every row.

    Rows whose fingerprints are within Hamming distance `max_distance` are linked into connected
    components. `component_id` is the component's smallest id, and is null only if all its ids are.
    Null, empty and blank texts have fingerprint 0 and are linked like any others. Duplicate rows
    are preserved and count towards the size. Other input columns are dropped.
    """
    members = _assign_components(
        documents, shingle_words, max_distance, text, identifier
    )
    return members.select(
        col("id").alias(identifier),
        "fingerprint",
        col("first.id").alias("component_id"),
        col("size").alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text",
    identifier: str = "doc_id",
) -> DataFrame:
    """Keep exactly one full row per `simhash_groups` component, the one with the smallest id.

    Null ids sort last. Ties are broken by content hash, so the result is deterministic.
    """
    members = _assign_components(
        documents, shingle_words, max_distance, text, identifier
    )
    key = unique_column_name(documents, "key")
    rank = unique_column_name(documents, "rank")
    canonical_keys = checkpoint_step(
        members.select(col("first.key").alias(key)).distinct(), "keepers"
    )
    # Spark also applies the rank limit before the shuffle, so each task sends one row per key.
    dedup_window = Window.partitionBy(key).orderBy(rank)
    content_hash = xxhash64(struct("*").cast("string"))
    keyed = documents.withColumns(
        {key: row_key(col(identifier), text_or_empty(text)), rank: content_hash}
    )
    deduplicated = keyed.withColumn(rank, row_number().over(dedup_window)).where(
        col(rank) == 1
    )
    return deduplicated.join(canonical_keys, key, "left_semi").drop(key, rank)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text as a signed 64-bit integer.

    The text is lowercased (A to Z only) and split on ASCII whitespace. Each shingle of
    `shingle_words` words, or all words of a shorter text, is joined by spaces and hashed by XXH64
    with seed 42. A bit is set if it is set in more than half of the hashes, counting duplicates.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return arrow_udf(fingerprint_batch, "bigint")(text.cast("binary"))


def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    text: str,
    identifier: str,
) -> DataFrame:
    """Return each row's (id, fingerprint) with its component's `size` and `first` row (id, key)."""
    texts = documents.select(
        col(identifier).alias("id"), text_or_empty(text).alias("text")
    )
    fingerprints = repartition_if_small(texts).select(
        "id",
        row_key(col("id"), col("text")).alias("key"),
        fingerprint(col("text"), shingle_words).alias("fingerprint"),
    )
    fingerprints = checkpoint_step(fingerprints, "fingerprints")
    # Deduplicate fingerprints so each is searched once, however many documents share it.
    nodes = fingerprints.groupBy(col("fingerprint").alias("node")).agg(
        F.min(struct(isnull("id").alias("unnamed"), "id", "key")).alias("first"),
        count("*").alias("size"),
    )
    nodes = checkpoint_step(nodes, "nodes")
    links = checkpoint_step(
        find_near_duplicate_pairs(nodes.select("node"), max_distance), "links"
    )
    with releasing_shuffles(documents.sparkSession):
        labels = find_connected_components(nodes.select("node"), links)
    labelled = checkpoint_step(nodes.join(labels, "node"), "labelled")
    components = labelled.groupBy("group_id").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    component_lookup = labelled.select(
        col("node").alias("fingerprint"), "group_id"
    ).join(checkpoint_step(components, "components"), "group_id")
    return fingerprints.join(
        checkpoint_step(component_lookup, "by-fingerprint"), "fingerprint"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
