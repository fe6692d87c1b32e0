from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import jobs
from tallyhouse.llm.ball_hashing import find_near_duplicate_pairs
from tallyhouse.llm.simhash import drop_near_duplicates, simhash_groups
from tallyhouse.sources.local import create_local_df
from tests.llm.corpora import (
    bag,
    components,
    documents,
    make_near_duplicate,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in shingle_starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_simhash_dedup(texts) -> list[tuple]:
    doc_ids = [doc_id for doc_id, _ in texts]
    fingerprints = [reference_simhash(text) for _, text in texts]
    component_ids = components(
        doc_ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return list(zip(doc_ids, fingerprints, component_ids))


def corpus() -> list[tuple]:
    near_duplicates = [
        (100 + i, make_near_duplicate(generate_prose(50, 400), i)) for i in range(40)
    ]
    return [
        *make_edge_case_texts(),
        (30, "Three SHORT\twords"),
        (31, "three short words"),
        *near_duplicates,
    ]


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_near_duplicate_pairs_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(10)]
    while len(values) < 600:
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    # Add a dense cluster containing all 8-bit values.
    values = sorted({*values, *range(256)})
    signed_values = [value - (value >> 63 << 64) for value in values]
    rows = find_near_duplicate_pairs(
        create_local_df(spark, zip(signed_values), "node bigint"), distance
    ).collect()

    edges = set(map(frozenset, rows))
    assert len(edges) == len(rows) < 8 * len(values)
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in rows)
    actual = components(
        signed_values,
        lambda a, b: frozenset((signed_values[a], signed_values[b])) in edges,
    )
    assert actual == components(
        signed_values, lambda a, b: (values[a] ^ values[b]).bit_count() <= distance
    )


def test_groups_edge_case_rows_and_near_duplicates(spark):
    rows = simhash_groups(
        with_conflicting_columns(documents(spark, corpus()))
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert bag(actual) == bag(brute_force_simhash_dedup(corpus()))
    assert {(3, 0, 1), (31, reference_simhash("three short words"), 30)} <= set(actual)
    assert {row.component_size for row in rows if row.component_id == 1} == {4}


def test_dedup_keeps_one_complete_row_per_component(spark):
    df = with_conflicting_columns(documents(spark, corpus()))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    rows = deduplicated_df.collect()
    assert not bag(rows) - bag(df.collect())
    expected = {
        row
        for row, (*_, component_id) in zip(
            corpus(), brute_force_simhash_dedup(corpus())
        )
        if row[0] == component_id
    }
    assert bag((row.doc_id, row.text) for row in rows) == bag(expected)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_on_sample_documents(spark, sample_dir):
    texts = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force_simhash_dedup(texts)
    ]
    actual = jobs.simhash_components(spark, sample_dir).drop("component_size").collect()
    assert bag(actual) == bag(expected)
