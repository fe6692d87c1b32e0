"""Find long repeated substrings in a block of strings using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) lengths are computed breadth-first, in increasing order, by extending
suffix array intervals backwards (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops
at the length threshold: adjacent suffixes with no LCP assigned by then share at least that length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, ranges, run_start_mask
from tallyhouse.runtime.tuning import register_pickle_by_value

register_pickle_by_value(__name__)

# Two ranks and a position must fit into one 64-bit sort key.
MAX_SYMBOLS = 1 << 21

_SEPARATOR = 256
_SYMBOL_BITS = 9


def find_repeat_starts(strings: Sequence[bytes], length: int) -> np.ndarray:
    """Return a mask of the positions where a repeated substring of `length` bytes starts.

    Positions index the concatenated strings, each followed by a separator that no match can span.
    """
    sizes = np.array([len(string) + 1 for string in strings])
    separators = lengths_to_offsets(sizes)[1:] - 1
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16)
    symbols[separators] = _SEPARATOR

    suffix_array = build_suffix_array(symbols, length)
    shares_prefix = compute_bounded_lcp(symbols[suffix_array - 1], length) == length
    is_repeat = np.empty(len(symbols), bool)
    is_repeat[suffix_array] = shares_prefix[:-1] | shares_prefix[1:]
    return is_repeat & (
        np.arange(len(symbols)) + length <= np.repeat(separators, sizes)
    )


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a cyclic suffix array, sorted by at least the first `depth` symbols of each suffix.

    Each round of prefix doubling sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a block holds at most {MAX_SYMBOLS} symbols, not {size}")
    bits = max(size - 1, 1).bit_length()
    prefix_length = (63 - bits) // _SYMBOL_BITS
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = (keys << _SYMBOL_BITS) | np.roll(symbols, -offset)

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    rows = np.arange(size)
    keys = np.sort((keys << bits) | rows)
    while True:
        suffix_array[rows] = suffixes = keys & ((1 << bits) - 1)
        is_group_start = run_start_mask(keys >> bits)
        if prefix_length >= depth or is_group_start.all():
            return suffix_array
        rank[suffixes] = groups = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = (groups[tied] << bits) | rank.take(
            suffixes + prefix_length % size, mode="wrap"
        )
        # Keys are unsorted only within groups, so a merge-based sort is efficient here.
        keys = np.sort((keys << bits) | suffixes, kind="stable")
        prefix_length *= 2


def compute_bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return each sorted suffix's LCP with its predecessor, capped at `limit`, plus a trailing 0.

    Level n processes the intervals of substrings of length n + 1. If an interval ends at an
    unvisited boundary, the LCP at that boundary is exactly n. Only those intervals are extended
    further, so each boundary is visited once.
    """
    index = _RunLengthIndex(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.int32)
    lcp[[0, -1]] = 0
    starts = np.array([0])
    stops = np.array([len(bwt)])
    for level in range(limit):
        starts, stops = index.extend(starts, stops)
        unvisited = lcp[stops] == limit
        starts = starts[unvisited]
        stops = stops[unvisited]
        if not len(stops):
            break
        lcp[stops] = level
    return lcp


class _RunLengthIndex:
    """Index for backward search over a run-length encoded BWT."""

    def __init__(self, bwt: np.ndarray) -> None:
        size = len(bwt)
        self._last_to_first = np.empty(size, np.int64)
        self._last_to_first[np.argsort(bwt, kind="stable")] = np.arange(size)

        is_run_start = run_start_mask(bwt)
        self._run_of = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._bounds = np.append(np.flatnonzero(is_run_start), size)

        run_symbols = bwt[is_run_start]
        by_symbol = np.argsort(run_symbols, kind="stable")
        same_symbol = ~run_start_mask(run_symbols[by_symbol])[1:]
        prev_runs = by_symbol[:-1][same_symbol]
        next_runs = by_symbol[1:][same_symbol]
        self._previous_alike = np.full(len(run_symbols), -1, np.int32)
        self._next_alike = np.full(len(run_symbols), size, np.int32)
        self._previous_alike[next_runs], self._next_alike[prev_runs] = (
            prev_runs,
            next_runs,
        )

    def extend(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all one-symbol left extensions of the given disjoint suffix array intervals."""
        is_single_run = self._run_of[starts] == self._run_of[stops - 1]
        mapped_starts = self._last_to_first[starts]
        mapped_stops = mapped_starts + (stops - starts)
        if is_single_run.all():
            return mapped_starts, mapped_stops
        split_starts, split_stops = self._branch(
            starts[~is_single_run], stops[~is_single_run]
        )
        return (
            np.concatenate([mapped_starts[is_single_run], split_starts]),
            np.concatenate([mapped_stops[is_single_run], split_stops]),
        )

    def _branch(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend multi-run intervals, using each symbol's first and last run as the new bounds."""
        first_run = self._run_of[starts]
        last_run = self._run_of[stops - 1]
        counts = last_run - first_run + 1
        runs = ranges(first_run, counts)
        interval_idx = np.repeat(np.arange(len(starts)), counts)
        is_first = self._previous_alike[runs] < first_run[interval_idx]
        is_last = self._next_alike[runs] > last_run[interval_idx]
        lower = np.maximum(self._bounds[runs[is_first]], starts[interval_idx[is_first]])
        upper = (
            np.minimum(self._bounds[runs[is_last] + 1], stops[interval_idx[is_last]])
            - 1
        )
        return (
            np.sort(self._last_to_first[lower]),
            np.sort(self._last_to_first[upper]) + 1,
        )
