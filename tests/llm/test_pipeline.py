from __future__ import annotations

from pyspark.sql.functions import lit

import corpus_pipeline
from tallyhouse.llm.stages import strip_boilerplate
from tallyhouse.llm.steps import checkpoint_step
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    bag,
    documents,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
)


def test_every_stage_takes_effect_and_preserves_schema(spark):
    # Synthetic articles with a shared banner, plus a case-variant duplicate and a low-quality text.
    articles = {doc_id: generate_prose(doc_id) for doc_id in range(100, 160)}
    texts = [
        (doc_id, f"Accept our cookies\n{text}") for doc_id, text in articles.items()
    ]
    texts += [
        (200, articles[100].replace("k", "K")),
        (201, generate_prose(201).replace(" ", "### ")),
    ]
    docs_df = input_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_texts(), *texts])
    )

    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = checkpoint_step(stage(spark, docs_df, "unused"), name)
        results.append(docs_df.collect())
    filtered, cleaned, deduplicated, mixed, chunks = results

    assert {row.doc_id for row in filtered} == {None, 5, 6, 2**63 - 1, 200, *articles}
    assert {
        row.doc_id: row.text for row in cleaned if row.doc_id in articles
    } == articles
    assert len(cleaned) == len(filtered) and all(
        row.n_chars == len(row.text) for row in cleaned
    )
    dropped = bag(cleaned) - bag(deduplicated)
    assert bag(row[:1] for row in dropped.elements()) == bag([(None,), (5,), (200,)])
    assert 0 < len(mixed) < len(deduplicated) and not bag(mixed) - bag(deduplicated)
    assert {row[name] for row in mixed for name in CONFLICTING_COLUMN_NAMES} == {"mine"}
    assert bag(row[:1] for row in chunks if row.start == 0) == bag(
        row[:1] for row in mixed
    )


def run_strip_boilerplate(spark, texts):
    docs_df = documents(spark, texts).withColumn("source", lit("web"))
    return bag(
        strip_boilerplate(spark, docs_df, "unused").select("doc_id", "text").collect()
    )


def test_removes_lines_in_over_two_percent_of_source_documents(spark):
    # Of 200 synthetic articles, five (2.5%) share a banner and four (2%) share a quotation.
    articles = [(n, generate_prose(n) + "\nAs they say" * (n < 4)) for n in range(200)]
    texts = [(n, "Accept our cookies\n" * (n < 5) + text) for n, text in articles]
    assert run_strip_boilerplate(spark, texts) == bag(articles)


def test_keeps_one_duplicate_and_strips_its_banner(spark):
    # Synthetic articles with a shared banner, many duplicates of another, and a banner-only page.
    articles = [(n, generate_prose(n)) for n in range(20)]
    duplicates = [(n, generate_prose(50)) for n in (None, *range(59, 49, -1))] + [
        (60, generate_prose(50) + " \n")
    ]
    texts = [(n, f"Accept our cookies\n{text}") for n, text in articles + duplicates]
    texts.append((70, "Accept our cookies"))
    assert run_strip_boilerplate(spark, texts) == bag(
        [*articles, (50, generate_prose(50))]
    )


def test_keeps_one_duplicate_intact_when_other_pages_repeat_all_its_lines(spark):
    comments = [(n, generate_prose(n, 20)) for n in range(5)]
    texts = [(n, f"{generate_prose(50)}\n{text}") for n, text in comments]
    duplicates = [(50, generate_prose(50)), (51, generate_prose(50))]
    assert run_strip_boilerplate(spark, texts + duplicates) == bag(
        [*comments, duplicates[0]]
    )


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
