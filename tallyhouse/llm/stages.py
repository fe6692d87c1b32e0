"""Stages of the corpus pipeline.

Every stage except the last preserves its input columns. Extra columns pass through unchanged, even
if an operator outputs a column with the same name. Texts are never truncated, ids may be null or
duplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tallyhouse.llm.columns import strip, text_or_empty
from tallyhouse.llm.jobs import (
    END_OF_DOCUMENT,
    HOST_BOILERPLATE_RATIO,
    default_tokenizer_path,
    training_mixture,
)
from tallyhouse.llm.line_dedup import remove_boilerplate_lines
from tallyhouse.llm.mixing import mix_to_targets
from tallyhouse.llm.packing import pack_along_curve
from tallyhouse.llm.quality_rules import quality_verdict
from tallyhouse.llm.simhash import drop_near_duplicates


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return docs.where(quality_verdict(text_or_empty("text"))["kept"])


def strip_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, update `n_chars`, and drop null and blank texts.

    Each row counts as a page. If duplicates would cause a text to lose all lines, one copy is kept.
    """
    cleaned_df = remove_boilerplate_lines(
        _wrap_row(docs),
        col("source"),
        max_ratio=HOST_BOILERPLATE_RATIO,
        spare_one_copy=True,
    )
    non_blank_df = _unwrap_row(
        cleaned_df.where(strip(col("kept_text")) != ""), "kept_text"
    )
    return non_blank_df.withColumn("n_chars", length("text").cast("bigint"))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop SimHash near-duplicates and duplicate rows, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample half the tokens per the training mixture. Null source or language is its own group."""
    mixed_df = mix_to_targets(_wrap_row(docs), training_mixture())
    return _unwrap_row(mixed_df.where("selected"), "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return the document chunks with their token ids."""
    return pack_along_curve(docs, default_tokenizer_path(), end_id=END_OF_DOCUMENT)


def _wrap_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the rest in a `row` struct to avoid name collisions."""
    row = struct("*").withField("text", lit(""))
    return docs.select(row.alias("row"), "doc_id", "text", "lang", "source")


def _unwrap_row(df: DataFrame, text_col: str) -> DataFrame:
    return df.select(col("row").withField("text", col(text_col)).alias("row")).select(
        "row.*"
    )
