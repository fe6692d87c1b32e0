"""Segment text by winnowing so identical byte windows can be shuffled to the same partition.

A window's anchor is the minimum hash of its n-grams (Schleimer, Wilkerson and Aiken, 2003). It
depends only on the window's bytes, so identical windows have the same anchor. Adjacent windows
usually share an anchor and are merged into one segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.arrays import run_start_mask, splitmix64
from tallyhouse.runtime.tuning import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_WINDOW = 1 << 14

_WINDOWS_PER_BATCH = 1 << 14
_POSITIONS = np.arange(_WINDOWS_PER_BATCH + MAX_WINDOW, dtype=np.uint16)
_POSITION_MASK = np.uint64(0xFFFF)
_MULTIPLIERS = splitmix64(np.arange(MAX_WINDOW.bit_length())) | np.uint64(1)


def segments(
    data: bytes, window_size: int, ngram_size: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield overlapping segments (start, stop, anchor, occurrences) that cover each window once.

    `occurrences` is the number of distinct anchor positions in the segment. A segment can contain
    duplicate windows only if this exceeds 1. Periodic text has the same anchor throughout, so it
    is split into identical segments, which are then treated as duplicates.
    """
    symbols = np.frombuffer(data, np.uint8)
    for offset in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_ngrams(
            symbols[offset : offset + _WINDOWS_PER_BATCH + window_size - 1], ngram_size
        )
        packed_hashes = (hashes & ~_POSITION_MASK) | _POSITIONS[: len(hashes)]
        minimizers = _sliding_minimum(packed_hashes, window_size - ngram_size + 1)
        run_starts = run_start_mask(minimizers).nonzero()[0]
        anchors = (
            hashes[minimizers[run_starts] & _POSITION_MASK].view(np.int64).tolist()
        )

        bounds = [*run_starts.tolist(), len(minimizers)]
        first_run = 0
        for run, anchor in enumerate([*anchors[1:], None], 1):
            if (
                anchor != anchors[first_run]
                or bounds[run] - bounds[first_run] >= window_size
            ):
                stop = offset + bounds[run] + window_size - 1
                yield offset + bounds[first_run], stop, anchors[
                    first_run
                ], run - first_run
                first_run = run


def _hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = symbols.astype(np.uint64)
    for multiplier, step in zip(_MULTIPLIERS, _doubling_steps(ngram_size)):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes * _MULTIPLIERS[-1]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a span from 1 to `width`, at most doubling it at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        yield step
        span += step
