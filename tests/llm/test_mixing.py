from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm import jobs
from tallyhouse.llm.mixing import MixtureTarget, mix_to_targets, mixture_report
from tallyhouse.sources.local import create_local_df
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    uses_python,
    with_conflicting_columns,
)


def cells(spark, *rows):
    doc_rows = [(doc_id, None, *row) for doc_id, row in enumerate(rows)]
    schema = "doc_id int, text string, source string, lang string, size int"
    return create_local_df(spark, doc_rows, schema)


def probabilities(df, targets, **options):
    mixed_df = mix_to_targets(df, targets, tokens=col("size"), **options)
    return [
        row.probability
        for row in sorted(mixed_df.select("doc_id", "probability").collect())
    ]


@pytest.mark.parametrize("few_cells", [100, 0])
def test_raking_matches_both_marginals_and_preserves_odds_ratio(spark, few_cells):
    df = cells(
        spark, ("a", "en", 800), ("a", None, 200), ("b", "en", 200), ("b", None, 200)
    )
    targets = {name: MixtureTarget(name, exponent=0) for name in ("source", "lang")}
    actual = probabilities(
        df, targets, token_share=0.3, tolerance=1e-3, few_cells=few_cells
    )
    # With uniform marginals and an odds ratio of 4, 420 tokens split into 140, 70, 70 and 140.
    assert actual == pytest.approx([140 / 800, 70 / 200, 70 / 200, 140 / 200], abs=1e-3)


def test_rare_values_are_fully_sampled_and_zero_share_values_excluded(spark):
    df = cells(spark, ("big", "en", 900), ("rare", "en", 10), ("spam", "en", 90))
    target = MixtureTarget(
        "source", {"big": 0.25, "rare": 0.25, "spam": 0, "absent": 0.5}
    )
    assert probabilities(df, {"source": target}) == pytest.approx([250 / 900, 1, 0])


def test_sample_matches_three_marginals_regardless_of_partitioning(spark):
    df = spark.range(60_000).selectExpr(
        "id as doc_id",
        "'' as text",
        "if(id % 3 = 0, 'hot', concat('s', id % 7)) as source",
        "if(id % 3 = 0 and id % 10 < 8 or id % 10 < 5, 'en', if(id % 2 = 0, 'de', 'fr')) as lang",
        "least(pmod(hash(id), 6), 3) as topic",
        "10 + id % 50 as size",
    )
    targets = {
        "source": MixtureTarget("source", {"hot": 0.16}),
        "lang": MixtureTarget("lang", {"en": 0.5, "de": 0.2}),
        "topic": MixtureTarget("topic", exponent=0),
    }
    mixed_df, repartitioned_df = (
        mix_to_targets(input_df, targets, token_share=0.25, tokens=col("size"))
        for input_df in (df, df.repartition(3))
    )
    assert not uses_python(mixed_df)
    token_budget = 0.25 * df.agg(F.sum("size")).first()[0]
    target_shares = {
        "hot": 0.16,
        "en": 0.5,
        "de": 0.2,
        "fr": 0.3,
        **dict.fromkeys("0123", 0.25),
    }
    for row in mixture_report(mixed_df).collect():
        assert row.expected_tokens / token_budget == pytest.approx(
            target_shares.get(row.value, 0.12), abs=1e-3
        )
        assert row.selected_tokens == pytest.approx(row.expected_tokens, rel=0.08)
    first_ids, second_ids = (
        result_df.where("selected").select("doc_id").collect()
        for result_df in (mixed_df, repartitioned_df)
    )
    assert sorted(first_ids) == sorted(second_ids)


def test_assigns_probability_to_every_edge_case_row(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_texts()))
    rows = mix_to_targets(df, jobs.training_mixture(), max_sweeps=4).collect()
    assert len(rows) == len(make_edge_case_texts())
    assert all(0 <= row.probability <= 1 and row.key == "mine" for row in rows)
    assert {row.n_tokens for row in rows if row.doc_id in (1, 2, 3)} == {0}
    assert len({row.selected for row in rows if row.doc_id == 5}) == 1


def test_empty_table_and_table_without_tokens(spark):
    targets = {"source": MixtureTarget("source")}
    assert probabilities(cells(spark), targets) == []
    assert probabilities(cells(spark, ("a", "en", None), ("b", "en", -3)), targets) == [
        0.5,
        0.5,
    ]


def test_rejects_shares_summing_above_one():
    with pytest.raises(ValueError):
        MixtureTarget("source", {"a": 0.7, "b": 0.4})
