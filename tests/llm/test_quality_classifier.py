from __future__ import annotations

import zlib

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.quality_classifier import score_documents, train_classifier
from tallyhouse.llm.subword_model import SubwordModel
from tallyhouse.sources.local import create_local_df
from tests.llm.corpora import (
    bag,
    documents,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
)


def make_text_for_label(label: int, seed: int) -> str:
    """Generate synthetic prose, corrupted with symbols when the label is 0."""
    return (
        generate_prose(seed, 40)
        if label
        else generate_prose(seed, 40).replace(" ", "$$ ")
    )


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model() -> SubwordModel:
    classifier = SubwordModel.untrained(hash_bits=14, dimensions=4, classes=2, seed=0)
    for seed in range(200):
        classifier.learn(make_text_for_label(seed % 2, seed), seed % 2, rate=0.5)
    return classifier


def test_character_ngrams_generalize_to_unseen_words(model):
    clean_probs, junk_probs = model.probabilities(
        ["the kalomirentusbil of quadunpestolo", "xq$$ zzw$$ kkj$$"]
    )
    assert clean_probs[1] > 0.9 and junk_probs[1] < 0.1


def test_score_uses_full_text_and_is_unaffected_by_batching_or_serialization(model):
    clean_text = make_text_for_label(1, 1)
    texts = [
        "",
        "a a a",
        clean_text,
        f"{clean_text} {make_text_for_label(0, 2) * 500}",
        "x" * 600_000,
    ]
    batch_probs = model.probabilities(texts)
    assert batch_probs[2, 1] > 0.9 and batch_probs[3, 1] < 0.1
    restored_model = SubwordModel.from_bytes(model.folded().to_bytes())
    individual_probs = np.concatenate(
        [restored_model.probabilities([text]) for text in texts]
    )
    assert individual_probs == pytest.approx(batch_probs, abs=1e-5)


def test_scores_all_edge_case_rows(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_texts()))
    labels_df = labels(
        spark, [(1, 0), (2, 0), (5, 1), (5, 1), (6, 1), (4, None), (None, 0), (99, 1)]
    )
    rows = score_documents(df, train_classifier(df, labels_df)).collect()
    assert bag((row.doc_id, row.text) for row in rows) == bag(make_edge_case_texts())
    (blank_score,) = {round(row.score, 9) for row in rows if row.doc_id in (1, 2, 3)}
    assert (
        0 <= blank_score < 0.5 < min(row.score for row in rows if row.doc_id == 5) <= 1
    )


def test_scores_are_one_half_without_valid_labels(spark):
    df = documents(spark, [(1, "one"), (2, "two")])
    untrained_model = train_classifier(
        df, labels(spark, [(1, 0), (1, 1), (2, 7)]), epochs=1
    )
    assert [row.score for row in score_documents(df, untrained_model).collect()] == [
        0.5,
        0.5,
    ]
    empty_df = documents(spark, [])
    assert score_documents(
        empty_df, train_classifier(empty_df, labels(spark, []), epochs=1)
    ).isEmpty()


def test_parallel_training_is_deterministic_and_respects_max_examples(spark):
    df = documents(
        spark,
        [(doc_id, make_text_for_label(doc_id % 2, doc_id)) for doc_id in range(1100)],
    )
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(1100)])
    first_model, second_model = (
        train_classifier(d, labels_df, epochs=1) for d in (df, df.repartition(3))
    )
    assert (first_model.vectors == second_model.vectors).all()
    unseen_texts = [make_text_for_label(0, 5000), make_text_for_label(1, 5001)]
    assert first_model.probabilities(unseen_texts).argmax(axis=1).tolist() == [0, 1]
    sampled_model = train_classifier(df, labels_df, epochs=1, max_examples=1)
    assert (
        0
        < sampled_model.vectors.any(axis=1).sum()
        < 1000
        < first_model.vectors.any(axis=1).sum()
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    scores = []
    for flip_labels in (False, True):
        data_dir = tmp_path / str(flip_labels)
        held_out_ids = {n for n in range(40) if zlib.crc32(str(n).encode()) % 5 == 0}
        label_rows = [
            (n, (n + (flip_labels and n in held_out_ids)) % 2) for n in range(40)
        ]
        texts = [(n, make_text_for_label(n % 2, n)) for n in range(40)]
        documents(spark, texts).write.parquet(str(data_dir / "documents.parquet"))
        labels(spark, label_rows).write.parquet(str(data_dir / "labels.parquet"))
        scores.append(sorted(jobs.quality_scores(spark, str(data_dir)).collect()))
    assert scores[0] == scores[1]
    assert {row.doc_id for row in scores[0] if row.held_out} == held_out_ids


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    scored_df = jobs.quality_scores(spark, sample_dir).where("held_out")
    rows = scored_df.join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )
