from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, sort_array, xxhash64

from tallyhouse.llm import jobs, spot_matching
from tallyhouse.llm.spot_matching import spot_signature_groups
from tallyhouse.llm.spot_signatures import (
    SpotSignatureConfig,
    fingerprint_documents,
    is_match,
    jaccard_similarity,
)
from tallyhouse.sources.local import create_local_df
from tests.llm.corpora import (
    bag,
    components,
    documents,
    make_near_duplicate,
    make_edge_case_texts,
    generate_prose,
    uses_python,
    with_conflicting_columns,
)


def reference_signatures(
    text: str | None, config: SpotSignatureConfig = SpotSignatureConfig()
) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    skip_words = {*config.stop_words, *config.anchors}
    signatures = []
    for i, word in enumerate(words):
        if word in config.anchors:
            content_words = [
                token for token in words[i + 1 : i + 200] if token not in skip_words
            ]
            if chain := content_words[config.distance - 1 :: config.distance][
                : config.chain_length
            ]:
                signatures.append((word, *chain))
    is_sparse = 20 * len(signatures) <= len(words) or 20 * len(set(signatures)) <= len(
        set(words)
    )
    shingle_starts = range(len(words) if is_sparse else 1)
    return set(signatures) | {
        tuple(words[i : i + config.chain_length + 1]) for i in shingle_starts
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def brute_force_components(texts, threshold: float) -> list[tuple]:
    doc_ids = [doc_id for doc_id, _ in texts]
    signature_sets = [reference_signatures(text) for _, text in texts]
    component_ids = components(
        doc_ids, lambda a, b: jaccard(signature_sets[a], signature_sets[b]) >= threshold
    )
    return list(zip(doc_ids, map(len, signature_sets), component_ids))


def test_signatures_match_hand_computed_values(spark):
    text = lit("Today, THE crew of the boat is out to sea. The")
    chains = ["today the crew", "the crew boat", "the boat out", "is out sea"]
    expected_col = array(*(xxhash64(*map(lit, chain.split())) for chain in chains))
    actual, expected = (
        spark.range(1)
        .select(SpotSignatureConfig().signatures(text), sort_array(expected_col))
        .first()
    )
    assert actual == expected


@pytest.mark.parametrize(
    "spots",
    [
        SpotSignatureConfig(),
        SpotSignatureConfig(anchors=["of"], chain_length=3, distance=2),
    ],
)
def test_jaccard_similarity_matches_reference(spark, spots):
    article = generate_prose(1, 300)
    pairs = [
        (article, f"Home | News | Contact\n{article}"),
        (article, make_near_duplicate(article, 1, edits=30)),
        (article, generate_prose(2, 300)),
        ("x1 | x2 | x3 | x4", "x1 | x2 | x3 | y4"),
        ("", "?!"),
        ("", "word"),
    ]
    signature_cols = [spots.signatures(col(name)) for name in "ab"]
    df = create_local_df(spark, pairs, "a string, b string")
    expected = [
        jaccard(*(reference_signatures(text, spots) for text in pair)) for pair in pairs
    ]
    actual = df.select(
        jaccard_similarity(*signature_cols), is_match(*signature_cols)
    ).collect()
    assert list(map(tuple, actual)) == [
        (similarity, similarity >= 0.8) for similarity in expected
    ]
    assert expected[0] > 0.8 > expected[1] > expected[2]


def test_falls_back_to_shingles_when_anchors_are_sparse(spark):
    parts = [f"part{i}" for i in range(300)]
    cases = [
        ("size a", parts[:100], parts[100:200], parts[200:]),
        ("size a big box " * 30, parts[:100], parts[100:200], parts[200:]),
        ("size a", ["0", "1"] * 50, ["2", "3"] * 50, ["4", "5"] * 50),
    ]
    pairs = [
        tuple(" ".join([header, *shared, *suffix]) for suffix in suffixes)
        for header, shared, *suffixes in cases
    ]
    signature_cols = [SpotSignatureConfig().signatures(col(name)) for name in "ab"]
    df = create_local_df(spark, pairs, "a string, b string")
    actual = df.select(
        F.size(signature_cols[0]), jaccard_similarity(*signature_cols)
    ).collect()
    assert actual[0][0] == 202 and all(
        0.2 < similarity < 0.5 for _, similarity in actual
    )


def test_fingerprints_edge_case_rows(spark):
    fingerprinted_df = fingerprint_documents(
        with_conflicting_columns(documents(spark, make_edge_case_texts()))
    )
    rows = fingerprinted_df.collect()
    assert not uses_python(fingerprinted_df) and len(rows) == len(
        make_edge_case_texts()
    )
    for row in rows:
        assert len(row.signatures) == len(reference_signatures(row.text))
        assert row.fingerprint == " ".join(
            f"{signature % 2**64:016x}" for signature in row.signatures
        )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_groups_match_brute_force(spark, threshold):
    texts = make_edge_case_texts()
    mutated_text = generate_prose(40)
    for i in range(60):
        mutated_text = make_near_duplicate(mutated_text, i, edits=1 + i % 9)
        texts += [
            (100 + i, mutated_text),
            (200 + i, make_near_duplicate(generate_prose(41), i, edits=i // 3)),
            (300 + i, generate_prose(42, 5 + i * i // 4)),
            (400 + i, f"{generate_prose(43, 30)}\n{generate_prose(i + 500, i)}"),
        ]
    df = with_conflicting_columns(documents(spark, texts))
    rows = (
        spot_signature_groups(df, threshold=threshold).drop("component_size").collect()
    )
    assert bag(rows) == bag(brute_force_components(texts, threshold))


def test_shared_template_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    texts = [
        (i, f"{generate_prose(44, 400)}\n{generate_prose(i, i % 150)}")
        for i in range(600)
    ]
    pair_counts = []
    original_verify = spot_matching._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(spot_matching, "_verified", count_and_verify)
    rows = (
        spot_signature_groups(documents(spark, texts)).drop("component_size").collect()
    )
    assert bag(rows) == bag(brute_force_components(texts, 0.8))
    assert sum(pair_counts) < 3 * len(texts)


def test_large_star_graphs_converge_in_two_iterations(spark):
    edges_df = spark.range(3, 30_003).selectExpr("id % 3 as a", "id as b")
    with patch.object(
        spot_matching, "_merges", wraps=spot_matching._merges
    ) as merges_spy:
        components_df = spot_matching._find_connected_components(edges_df)
    sizes = components_df.groupBy(col("node") % 3, "group").count().collect()
    assert merges_spy.call_count == 2
    assert [size for *_, size in sizes] == [10_001] * 3 and len(
        {row.group for row in sizes}
    ) == 3


def test_empty_table(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
    assert spot_signature_groups(documents(spark, [])).collect() == []


def test_job_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = (
        jobs.read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = (
        jobs.spot_signature_components(spark, data_dir).drop("component_size").collect()
    )
    assert bag(rows) == bag(brute_force_components(texts, 0.8))
