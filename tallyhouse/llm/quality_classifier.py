"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.llm.arrays import iter_rows, chunk_texts
from tallyhouse.llm.columns import row_key, text_or_empty
from tallyhouse.llm.steps import releasing_shuffles, checkpoint_step
from tallyhouse.llm.subword_model import SubwordModel
from tallyhouse.runtime.tuning import (
    register_pickle_by_value,
    repartition_if_small,
    with_column_evaluated_once,
)

register_pickle_by_value(__name__)

MAX_EXAMPLES = 12_000

_MIN_EXAMPLES_PER_LEARNER = 500
_CHARS_PER_BATCH = 4 << 20
_SHUFFLE_KEY_BITS = 53


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    epochs: int = 4,
    learning_rate: float = 0.8,
    learners: int = 4,
    hash_bits: int = 18,
    dimensions: int = 8,
    seed: int = 0,
    text: str = "text",
    identifier: str = "doc_id",
) -> SubwordModel:
    """Train subword embeddings and a softmax classifier on the binary `label` column of `labels`.

    The training set is at most `max_examples` labelled documents, sampled by id hash and not
    truncated. In each epoch, up to `learners` tasks run stochastic gradient descent on their
    partition with a decaying learning rate, and their models are averaged. Partitioning and
    ordering are hash-based, so task retries are deterministic.

    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored, and rows are
    deduplicated. With no training examples, the model scores every text 0.5.
    """
    spark = documents.sparkSession
    texts = documents.select(
        col(identifier).alias("id"), _valid_utf8_text(text).alias("text")
    )
    doc_labels = labels.select(col(identifier).alias("id"), col(label).alias("label"))
    examples = _sample_examples(texts, doc_labels, max_examples, seed)
    num_examples = examples.count()
    learners = max(min(learners, num_examples // _MIN_EXAMPLES_PER_LEARNER), 1)

    model = SubwordModel.untrained(hash_bits, dimensions, classes=2, seed=seed)
    for epoch in range(epochs if num_examples else 0):
        shuffle_key = xxhash64("key", lit(seed), lit(epoch))
        progress = (
            epoch
            + shiftrightunsigned(shuffle_key, 64 - _SHUFFLE_KEY_BITS)
            / 2.0**_SHUFFLE_KEY_BITS
        ) / epochs
        epoch_examples = (
            examples.repartitionById(learners, pmod(shuffle_key, learners).cast("int"))
            .select("text", "label", (learning_rate * (1 - progress)).alias("rate"))
            .sortWithinPartitions(desc("rate"))
        )
        model_broadcast = spark.sparkContext.broadcast(model.to_bytes())
        partition_models = epoch_examples.mapInArrow(
            partial(_train_partition, model_broadcast), "model binary"
        )
        with releasing_shuffles(spark):
            (averaged,) = (
                partition_models.repartition(1)
                .mapInArrow(_average_models, "model binary")
                .collect()
            )
        model_broadcast.destroy()
        model = SubwordModel.from_bytes(averaged.model)
    return model


def score_documents(
    documents: DataFrame, model: SubwordModel, *, text: str = "text"
) -> DataFrame:
    """Add a `score` column with the predicted probability of label 1 for each row's full text.

    The text is the only feature. Null, empty and blank texts are all scored as empty text. The
    broadcast model has a fixed size, 2 MB by default.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        model.folded().to_bytes()
    )

    def score(texts: pa.Array) -> pa.Array:
        classifier = SubwordModel.from_bytes(model_broadcast.value)
        chunk_probs = map(
            classifier.probabilities, chunk_texts(texts, _CHARS_PER_BATCH)
        )
        return pa.array(
            np.concatenate([np.empty(0), *(probs[:, 1] for probs in chunk_probs)])
        )

    scores = arrow_udf(score, "double")(_valid_utf8_text(text))
    return with_column_evaluated_once(repartition_if_small(documents), "score", scores)


def _valid_utf8_text(column_name: str) -> Column:
    return make_valid_utf8(text_or_empty(column_name))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample at most `size` examples (key, text, label). Sampling by id avoids a shuffle."""
    valid_labels = (
        labels.where(col("id").isNotNull() & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .join(texts.select("id"), "id", "left_semi")
    )
    sampled_labels = (
        valid_labels.orderBy(xxhash64("id", lit(seed)))
        .limit(size)
        .select("id", "label")
    )
    examples = texts.join(
        broadcast(checkpoint_step(sampled_labels, "picked")), "id"
    ).select(row_key(col("id"), col("text")).alias("key"), "text", "label")
    examples = checkpoint_step(examples.dropDuplicates(["key"]), "examples")
    # An id may have multiple texts, so reapply the limit after the join.
    sampled_keys = examples.select("key").orderBy(xxhash64("key")).limit(size)
    return examples.join(
        broadcast(checkpoint_step(sampled_keys, "example-keys")), "key", "left_semi"
    )


def _train_partition(
    start: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = SubwordModel.from_bytes(start.value)
    for text, label, rate in iter_rows(batches):
        model.learn(text, label, rate)
    yield pa.record_batch({"model": [model.to_bytes()]})


def _average_models(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the partition models in sorted order so the result is independent of task timing."""
    models = [
        SubwordModel.from_bytes(serialized)
        for (serialized,) in sorted(iter_rows(batches))
    ]
    yield pa.record_batch({"model": [SubwordModel.average(models).to_bytes()]})
