"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `pages`
(page_id, url, html) and `labels` (doc_id, quality).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
)

from tallyhouse.errors import TallyhouseError
from tallyhouse.llm.columns import hex64, text_or_empty
from tallyhouse.llm.html_extraction import extract_visible_text
from tallyhouse.llm.line_dedup import extract_host, remove_boilerplate_lines
from tallyhouse.llm.mixing import MixtureTarget, mix_to_targets, vocabulary_topic
from tallyhouse.llm.packing import pack_along_curve
from tallyhouse.llm.quality_classifier import (
    MAX_EXAMPLES,
    score_documents,
    train_classifier,
)
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.simhash import simhash_groups
from tallyhouse.llm.spot_matching import spot_signature_groups
from tallyhouse.llm.steps import checkpoint_step
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tallyhouse.llm.warc import read_archive, write_archive
from tallyhouse.runtime.files import escape_glob
from tallyhouse.runtime.scratch import new_scratch_path
from tallyhouse.runtime.tuning import repartition_if_small

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
TOPICS = 8
ARCHIVE_FILE_BYTES = 16 << 20
# A host uses several templates, so even its menus appear on only a small fraction of its pages.
HOST_BOILERPLATE_RATIO = 0.02


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(escape_glob(f"{data_dir.rstrip('/')}/{name}.parquet"))


def default_tokenizer_path() -> str:
    """Return the production tokenizer's path, using the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise TallyhouseError("name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def training_mixture() -> dict[str, MixtureTarget]:
    """Return mixture targets: 50% English, otherwise square-root weights to favour small groups."""
    return {
        "source": MixtureTarget("source", exponent=0.5),
        "lang": MixtureTarget("lang", {"en": 0.5}, exponent=0.5),
        "topic": MixtureTarget(
            vocabulary_topic(text_or_empty("text"), TOPICS), exponent=0.5
        ),
    }


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings. Return per-document counts and a hash of the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = octet_length(text_or_empty("text")).cast("bigint")
    return remove_repeated_substrings(documents).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, quality filter result and failed rules."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(repartition_if_small(documents)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", array_join("failed_rules", ",").alias("failed_rules")),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's training mixture cell, sampling probability and selection flag."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    mixture = mix_to_targets(documents, training_mixture())
    return mixture.select("doc_id", "cell.*", "n_tokens", "probability", "selected")


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer_file = tokenizer_file or default_tokenizer_path()
    return pack_along_curve(documents, tokenizer_file, end_id=END_OF_DOCUMENT).select(
        *("doc_id", "start", "length", crc32("token_ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "curve_key"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and all visible text of each page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_visible_text(pages).select("page_id", "url", "title", "text")


def page_texts_without_boilerplate(
    spark: SparkSession, data_dir: str, *, max_ratio: float = HOST_BOILERPLATE_RATIO
) -> DataFrame:
    """Extract visible page text, dropping lines found on over `max_ratio` of the host's pages."""
    texts = page_texts(spark, data_dir).withColumn("host", extract_host(col("url")))
    texts = checkpoint_step(texts.select("page_id", "host", "text"), "page-texts")
    cleaned = remove_boilerplate_lines(
        texts, col("host"), max_ratio=max_ratio, identifier="page_id"
    )
    return cleaned.selectExpr(
        "page_id", "host", "n_lines", "n_dropped", "kept_text as text"
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    file_bytes: int = ARCHIVE_FILE_BYTES,
) -> DataFrame:
    """Write the pages to a WARC archive, then read it back and return its record metadata.

    Without a `target` directory, the archive lasts only until the application ends. Each file is
    one task and one manifest entry, so raise `file_bytes` towards a gigabyte for a large crawl.
    """
    archive_dir = target or new_scratch_path(spark, "archive")
    write_archive(
        read_table(spark, data_dir, "pages"), archive_dir, file_bytes=file_bytes
    )
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of four.
    """
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", hex64(col("fingerprint")))


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    max_examples: int = MAX_EXAMPLES,
    cutoff: float = 0.3,
) -> DataFrame:
    """Return each document's quality classifier score and whether it reaches `cutoff`.

    A fifth of the ids are held out for evaluation. The model is trained on at most `max_examples`
    of the remaining labelled documents.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = read_table(spark, data_dir, "labels").where(~_is_holdout())
    model = train_classifier(documents, train_labels, max_examples=max_examples)
    predicted = (col("score") >= cutoff).cast("int")
    return score_documents(documents, model).select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def spot_signature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest id in each document's connected component, by SpotSigs similarity."""
    return spot_signature_groups(read_table(spark, data_dir, "documents"))


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
