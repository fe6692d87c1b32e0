"""Executor-side NumPy and Arrow helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

from tallyhouse.runtime.tuning import register_pickle_by_value

register_pickle_by_value(__name__)

Item = TypeVar("Item")

_ROWS_PER_CHUNK = 256


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting in small chunks to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            chunk = batch.slice(start, _ROWS_PER_CHUNK)
            yield from zip(*(column.to_pylist() for column in chunk.columns))


def chunk_by_size(
    items: Iterable[Item], size: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Chunk consecutive items up to a total size of `limit`. Oversized items get their own chunk."""
    chunk, chunk_size = [], 0
    for item in items:
        item_size = size(item)
        if chunk and chunk_size + item_size > limit:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(item)
        chunk_size += item_size
    if chunk:
        yield chunk


def chunk_texts(texts: pa.Array, limit: int) -> Iterator[list]:
    """Split a string or binary array into lists of about `limit` total characters."""
    return chunk_by_size(
        (text.as_py() for text in texts), lambda text: len(text) + 1, limit
    )


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    mask = np.empty(len(values), bool)
    mask[:1] = True
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
