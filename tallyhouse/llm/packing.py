"""Pack documents into training sequences, keeping similar documents adjacent.

Each document is tokenized and mapped onto a space-filling curve (see `curve`). The documents are
concatenated in curve order into one token stream, which is split into fixed-length sequences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import lengths_to_offsets, ranges, chunk_texts
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.curve import compute_curve_keys
from tallyhouse.llm.ordering import sort_key, sortable, with_prefix_sum
from tallyhouse.llm.steps import broadcast_object, checkpoint_step
from tallyhouse.llm.tokenizing import CorpusTokenizer
from tallyhouse.runtime.tuning import register_pickle_by_value, repartition_if_small

register_pickle_by_value(__name__)

SEQUENCE_LENGTH = 2048

_BYTES_PER_BATCH = 8 << 20
_OUTPUT_ID_TYPE = np.dtype("<u4")
_PIECE_SCHEMA = (
    "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "curve_key bigint, token_ids binary"
)


def pack_along_curve(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    dimensions: int = 6,
    text: str = "text",
    identifier: str = "doc_id",
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Each text is tokenized using a local `tokenizers` JSON file and terminated with `end_id`; a null
    or empty text yields only `end_id`. Every token belongs to exactly one piece, and all sequences
    except the last are full. The output contains the document id and:

    - `start`, `length`: the piece's span within the document's `doc_tokens` tokens;
    - `sequence_id`, `offset`: its sequence and position within it, both contiguous from 0;
    - `curve_key`: the document's distance along the curve;
    - `token_ids`: the piece's token ids as little-endian unsigned 32-bit integers.

    Ties on the curve are broken by ascending document id, nulls first, so the result is independent
    of input partitioning. Duplicate rows are each packed. Other input columns are dropped.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 31:
        raise ValueError(
            "packing needs a positive sequence length and 1 to 31 dimensions"
        )
    spark = documents.sparkSession
    tokenizer = CorpusTokenizer(
        Path(tokenizer_file).read_text(encoding="utf-8"), end_id
    )
    text_bytes = make_valid_utf8(text_or_empty(text)).cast("binary")
    texts = documents.select(col(identifier).alias("id"), text_bytes.alias("text"))
    id_ddl = f"id {texts.schema['id'].dataType.simpleString()}"

    tokenized = repartition_if_small(texts).mapInArrow(
        partial(_tokenize, broadcast_object(spark, tokenizer), dimensions),
        f"{id_ddl}, curve_key bigint, doc_tokens bigint, ids binary",
    )
    sort_columns = (
        col("curve_key"),
        col("id").try_cast("bigint"),
        xxhash64("id", "ids"),
    )
    checkpointed = checkpoint_step(
        tokenized.withColumn("key", sort_key(*map(sortable, sort_columns))), "tokens"
    )
    sorted_docs = with_prefix_sum(checkpointed, "doc_tokens").drop("key")
    pieces = sorted_docs.mapInArrow(
        partial(_split_at_sequence_boundaries, tokenizer.id_type, sequence_length),
        f"{id_ddl}, {_PIECE_SCHEMA}",
    )
    return pieces.withColumnRenamed("id", identifier)


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate pieces into one row per sequence (sequence_id, n_tokens, piece_offsets, token_ids).

    Token ids keep the pieces' encoding and are padded to `sequence_length` unless the token count
    is a power of two. The offsets mark where a trainer should reset attention.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    token_bytes = array_join(col("parts.token_ids").cast("array<string>"), "").cast(
        "binary"
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padding = lit(np.array(pad_id, _OUTPUT_ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("piece_offsets"),
        rpad(
            token_bytes, (padded_length * _OUTPUT_ID_TYPE.itemsize).cast("int"), padding
        ).alias("token_ids"),
    )


def _tokenize(
    tokenizer: Broadcast, dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in chunk_texts(batch["text"], _BYTES_PER_BATCH):
            token_ids, offsets = tokenizer.value.encode(texts)
            yield pa.record_batch(
                {
                    "id": batch["id"].slice(row_offset, len(texts)),
                    "curve_key": compute_curve_keys(token_ids, offsets, dimensions),
                    "doc_tokens": np.diff(offsets),
                    "ids": _as_binary(token_ids, offsets),
                }
            )
            row_offset += len(texts)


def _split_at_sequence_boundaries(
    id_type: np.dtype, sequence_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at every multiple of `sequence_length` in the global token stream."""
    for batch in batches:
        row_offset = 0
        for encoded_docs in chunk_texts(batch["ids"], _BYTES_PER_BATCH):
            rows = batch.slice(row_offset, len(encoded_docs))
            row_offset += len(encoded_docs)
            doc_starts = rows["before"].to_numpy()
            doc_lengths = rows["doc_tokens"].to_numpy()
            first_sequence = doc_starts // sequence_length
            piece_counts = (
                (doc_starts + doc_lengths - 1) // sequence_length - first_sequence + 1
            )

            doc_indices = np.repeat(np.arange(len(rows)), piece_counts)
            sequence_ids = ranges(first_sequence, piece_counts)
            starts = np.maximum(sequence_ids * sequence_length, doc_starts[doc_indices])
            ends = np.minimum(
                (sequence_ids + 1) * sequence_length,
                (doc_starts + doc_lengths)[doc_indices],
            )
            token_ids = np.frombuffer(b"".join(encoded_docs), id_type).astype(
                _OUTPUT_ID_TYPE
            )
            yield pa.record_batch(
                {
                    "id": rows["id"].take(doc_indices),
                    "start": starts - doc_starts[doc_indices],
                    "length": ends - starts,
                    "doc_tokens": doc_lengths[doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": starts % sequence_length,
                    "curve_key": rows["curve_key"].take(doc_indices),
                    "token_ids": _as_binary(
                        token_ids, lengths_to_offsets(ends - starts)
                    ),
                }
            )


def _as_binary(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * token_ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
