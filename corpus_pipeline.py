"""Corpus pipeline: filter, clean, deduplicate, mix and pack documents into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import stages
from tallyhouse.llm.jobs import read_table
from tallyhouse.llm.steps import checkpoint_step
from tallyhouse.runtime.tuning import repartition_if_small

STAGES = [
    ("quality_rules", stages.filter_by_quality),
    ("line_dedup", stages.strip_boilerplate),
    ("simhash_near_dedup", stages.keep_one_per_group),
    ("source_mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to Parquet."""
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir), name)
    return docs
