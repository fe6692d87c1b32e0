from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.llm import jobs
from tallyhouse.llm.jobs_sql import QUALITY_RULE_VERDICTS_SQL
from tallyhouse.llm.quality_rules import QualityRule, apply_quality_rules
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_prose,
    uses_python,
    with_conflicting_columns,
)


def collect_rule_results(spark, texts, *rules, **options):
    result_df = apply_quality_rules(
        documents(spark, enumerate(texts)), *rules, **options
    )
    return sorted(result_df.collect())


def test_counts_match_hand_computed_values(spark):
    repeated_phrase, duplicate_lines, repeated_word = collect_rule_results(
        spark,
        [
            "a b c d e f x a b c d e f y",
            "é<1>\n\n \né<1>\n\né<1> \né<1>",
            "o o o o o o p",
        ],
    )
    assert (
        repeated_phrase.n_words,
        repeated_phrase.n_repeat_words,
        repeated_phrase.base_failed,
    ) == (14, 12, True)
    assert (
        duplicate_lines.n_words,
        duplicate_lines.word_chars,
        duplicate_lines.n_symbols,
        duplicate_lines.n_dup_lines,
    ) == (4, 16, 8, 2)
    assert repeated_word.n_repeat_words == 6


def test_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    texts = ["a b c d e f x a b c d e f y", "a b c d e f g", "ab c d e f a bc d e f"]
    assert [row.n_repeat_words for row in collect_rule_results(spark, texts)] == [
        12,
        0,
        0,
    ]


def test_splits_words_on_ascii_whitespace_only(spark):
    (row,) = collect_rule_results(
        spark, ["a\tb\nc\x0bd\x0ce\rf g\xa0h\x85i\u2003j\x1ck"]
    )
    assert (row.n_words, row.word_chars) == (7, 15)


def test_base_filter_boundary_values(spark):
    def make_text_with_repeat(word_count: int) -> str:
        return " ".join(
            [
                "the b c d e",
                *(f"word{n}" for n in range(word_count - 10)),
                "the b c d e",
            ]
        )

    rows = collect_rule_results(
        spark,
        [
            generate_prose(1, 9),
            generate_prose(1, 10),
            make_text_with_repeat(49),
            make_text_with_repeat(50),
        ],
    )
    assert [row.base_failed for row in rows] == [True, False, True, False]
    assert [row.kept for row in rows] == [False, True, False, True]


def test_each_rule_rejects_violating_text(spark):
    # Synthetic low-quality texts, one per rule.
    words = generate_prose(2).split()
    failing_text_by_rule = {
        "mean_word_length": " ".join(
            word if len(word) < 4 else word * 5 for word in words
        ),
        "symbols_per_word": " ".join(
            word if len(word) < 4 else word + "##" for word in words
        ),
        "exclamations_per_word": " ".join(
            word if len(word) < 4 else word + "!!" for word in words
        ),
        "stop_word_share": " ".join(word for word in words if len(word) > 3),
        "duplicate_line_share": "\nmenu\nmenu\nmenu\n".join(
            generate_prose(2).split("\n")
        ),
        "bullet_line_share": "\n".join(
            f" • {line}" for line in generate_prose(2).split("\n")
        ),
        "ellipsis_line_share": generate_prose(2).replace("\n", "…\r\n"),
    }
    *rejected_rows, clean_row = collect_rule_results(
        spark, [*failing_text_by_rule.values(), generate_prose(2)]
    )
    assert [(row.failed_rules, row.kept) for row in rejected_rows] == [
        ([name], False) for name in failing_text_by_rule
    ]
    assert clean_row.kept


def test_rules_and_stop_words_are_configurable(spark):
    rules = [QualityRule("n_words", high=100), QualityRule("stop_word_share", low=0.05)]
    texts = [generate_prose(3), "il " + generate_prose(3, 15), generate_prose(3, 15)]
    rows = collect_rule_results(spark, texts, rules, stop_words=["il"])
    expected = [["n_words", "stop_word_share"], [], ["stop_word_share"]]
    assert [row.failed_rules for row in rows] == expected
    assert all(row.kept for row in collect_rule_results(spark, texts, []))


def test_edge_case_rows_match_sql(spark, tmp_path):
    df = with_conflicting_columns(documents(spark, make_edge_case_texts()))
    assert {row.fields for row in apply_quality_rules(df).collect()} == {"mine"}
    df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.quality_rule_verdicts(spark, str(tmp_path))
    assert_matches_sql(result_df, tmp_path, QUALITY_RULE_VERDICTS_SQL)


def test_empty_table(spark):
    assert collect_rule_results(spark, []) == []


def test_sample_matches_sql_and_labels_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    result_df = jobs.quality_rule_verdicts(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, QUALITY_RULE_VERDICTS_SQL)
    labelled_rows = result_df.join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.kept == (row.quality == 1) for row in labelled_rows if not row.base_failed
    )

    evaluated_df = apply_quality_rules(jobs.read_table(spark, sample_dir, "documents"))
    assert not uses_python(evaluated_df)
    assert (
        "Exchange" not in evaluated_df._jdf.queryExecution().executedPlan().toString()
    )
