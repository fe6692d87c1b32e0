"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A corpus-wide suffix array is too large for one task, so indexing uses blocks that keep all matches:

1. Texts are split into segments so that identical windows fall in segments with the same anchor.
2. Segments whose anchor occurs only once contain no repeats and are filtered out. Identical
   segments are counted and deduplicated, so many copies cost no more than two.
3. Segments are shuffled by anchor into blocks. Interval expansion on each block's Burrows-Wheeler
   transform finds the repeated windows (see `bwt`).
4. Segments of a skewed anchor that would overflow a block (e.g. from a very common line) are split
   again with longer n-grams. At the last level, n is the window size and an anchor has one segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from tallyhouse.llm.anchors import MAX_WINDOW, segments
from tallyhouse.llm.arrays import chunk_by_size, lengths_to_offsets, ranges, iter_rows
from tallyhouse.llm.bwt import MAX_SYMBOLS, find_repeat_starts
from tallyhouse.llm.columns import let, row_key, text_or_empty, join_row_results
from tallyhouse.llm.steps import checkpoint_step
from tallyhouse.runtime.tuning import (
    repartition_for_fan_out,
    register_pickle_by_value,
    repartition_if_small,
)

register_pickle_by_value(__name__)

MIN_LENGTH = 400

# Blocks of this size keep the index in the CPU cache.
_BLOCK_BYTES = 1 << 19
_SEGMENTS_PER_BATCH = 20_000
_SEGMENT_SCHEMA = (
    "key binary, copies bigint, digest binary, "
    "start bigint, stop bigint, anchor bigint, occurrences bigint"
)


def remove_repeated_substrings(
    documents: DataFrame,
    *,
    min_length: int = MIN_LENGTH,
    text: str = "text",
    identifier: str = "doc_id",
    max_anchor_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every substring of at least `min_length` UTF-8 bytes that occurs more than once.

    Occurrences may be in the same text and may overlap. All are removed, including the first.
    Matches are computed on the original input and never span texts. Adds these columns:

    - `removed_spans`: the maximal removed spans as byte offsets (start, stop), stop exclusive;
    - `kept_bytes`: the remaining bytes, concatenated;
    - `kept_text`: the remaining bytes as a string, with partial characters replaced by U+FFFD.

    Nothing is removed from null, empty or short texts. Duplicate rows match each other and are all
    returned. Ids are only used to distribute the work. A task's memory is bounded by about 150
    times `max_anchor_bytes`, which does not affect the result.
    """
    if not 1 <= min_length <= MAX_WINDOW:
        raise ValueError(f"min_length must be between 1 and {MAX_WINDOW}")
    if not min_length < max_anchor_bytes <= MAX_SYMBOLS:
        raise ValueError(
            f"max_anchor_bytes must be above min_length and at most {MAX_SYMBOLS}"
        )
    data = text_or_empty(text).cast("binary")
    key = row_key(col(identifier), data)
    texts_df = documents.where(length(data) >= min_length).select(
        key.alias("key"), lit(1).cast("bigint").alias("copies"), data.alias("data")
    )
    gram_sizes = sorted(
        {max(min_length * percent // 100, 1) for percent in (25, 75, 95, 100)}
    )
    spans_df = checkpoint_step(
        _find_repeated_spans(texts_df, min_length, gram_sizes, max_anchor_bytes),
        "spans",
    )
    return join_row_results(
        documents,
        key,
        spans_df,
        lambda result: _remove_spans(data, coalesce(result["spans"], array())),
    )


def _find_repeated_spans(
    texts_df: DataFrame, window: int, gram_sizes: Sequence[int], max_anchor_bytes: int
) -> DataFrame:
    """Return maximal repeated spans (key, spans) for the texts (key, copies, data) with repeats."""
    shared_df = _find_shared_segments(texts_df, window, gram_sizes[0])
    distinct_df = shared_df.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("key", "start", "stop")).alias("place"),
    )
    distinct_df = checkpoint_step(
        distinct_df.select("anchor", "digest", "copies", "place.*"), "distinct"
    )
    anchor_sizes_df = distinct_df.groupBy("anchor").agg(
        F.sum(expr("stop - start + 1")).alias("load")
    )
    skewed_anchors_df = checkpoint_step(
        anchor_sizes_df.where(col("load") > max_anchor_bytes).select("anchor"),
        "crowded",
    )

    segments_df = _fetch_segment_bytes(distinct_df, texts_df)
    if len(gram_sizes) == 1 or skewed_anchors_df.isEmpty():
        matches_df = _search_segments(segments_df, window)
    else:
        segments_df = checkpoint_step(segments_df, "contents")
        skewed_df = segments_df.join(skewed_anchors_df, "anchor", "left_semi")
        skewed_df = checkpoint_step(
            skewed_df.selectExpr("digest as key", "copies", "data"), "crowded-contents"
        )
        skewed_spans_df = _find_repeated_spans(
            skewed_df, window, gram_sizes[1:], max_anchor_bytes
        )
        matches_df = _search_segments(
            segments_df.join(skewed_anchors_df, "anchor", "left_anti"), window
        )
        matches_df = matches_df.unionByName(
            skewed_spans_df.select("key", inline("spans"))
        )
    matches_df = checkpoint_step(matches_df.toDF("digest", "first", "last"), "found")
    spans = collect_set(expr("struct(start + first as start, start + last as stop)"))
    spans_df = (
        shared_df.join(matches_df, "digest").groupBy("key").agg(spans.alias("spans"))
    )
    return spans_df.withColumn("spans", _merged(col("spans")))


def _find_shared_segments(texts_df: DataFrame, window: int, gram: int) -> DataFrame:
    """Locate the segments whose anchor occurs more than once, without shuffling the text."""
    segments_df = repartition_if_small(texts_df).mapInArrow(
        partial(_split_into_segments, window, gram), _SEGMENT_SCHEMA
    )
    segments_df = checkpoint_step(segments_df, "segments")
    counts_df = segments_df.groupBy("anchor").agg(
        F.sum(expr("copies * occurrences")).alias("count")
    )
    repeated_anchors_df = checkpoint_step(
        counts_df.where("count > 1").select("anchor"), "anchors"
    )
    return checkpoint_step(
        segments_df.drop("occurrences").join(
            repeated_anchors_df, "anchor", "left_semi"
        ),
        "shared",
    )


def _fetch_segment_bytes(locations_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Fetch each segment's bytes and return (anchor, digest, copies, data)."""
    grouped_df = locations_df.groupBy("key").agg(
        collect_list(struct("anchor", "digest", "copies", "start", "stop")).alias(
            "wanted"
        )
    )

    def slice_segments(data: Column) -> Column:
        return transform(
            "wanted",
            lambda segment: segment.withField(
                "data", _slice_bytes(data, segment["start"], segment["stop"])
            ),
        )

    joined_df = (
        texts_df.select("key", "data").dropDuplicates(["key"]).join(grouped_df, "key")
    )
    return joined_df.select(inline(let(col("data"), slice_segments))).drop(
        "start", "stop"
    )


def _search_segments(segments_df: DataFrame, window: int) -> DataFrame:
    partitioned_df = repartition_for_fan_out(
        segments_df, "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned_df.mapInArrow(
        partial(_search_blocks, window), "key binary, start bigint, stop bigint"
    )


def _split_into_segments(
    window: int, gram: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        (
            key,
            copies,
            sha256(data[start:stop]).digest()[:16],
            start,
            stop,
            anchor,
            occurrences,
        )
        for key, copies, data in iter_rows(batches)
        for start, stop, anchor, occurrences in segments(data, window, gram)
    )
    column_names = [column.split()[0] for column in _SEGMENT_SCHEMA.split(",")]
    for chunk in chunk_by_size(rows, lambda _: 1, _SEGMENTS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)], column_names
        )


def _search_blocks(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index segments a few anchors at a time and yield the spans covered by repeated windows."""
    anchor_groups = (
        list(rows) for _, rows in groupby(iter_rows(batches), itemgetter(0))
    )
    for block in chunk_by_size(
        anchor_groups, lambda rows: sum(len(row[-1]) + 1 for row in rows), _BLOCK_BYTES
    ):
        _, digests, copies, strings = zip(*(row for rows in block for row in rows))
        sizes = np.array([len(string) for string in strings])
        offsets = lengths_to_offsets(sizes + 1)

        repeat_mask = find_repeat_starts(strings, window)
        # If a deduplicated segment had multiple copies, all of its windows are repeats.
        duplicate_indices = np.flatnonzero(np.array(copies) > 1)
        repeat_mask[
            ranges(offsets[duplicate_indices], sizes[duplicate_indices] - window + 1)
        ] = True

        starts, stops = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False)).reshape(-1, 2).T
        )
        segment_indices = np.searchsorted(offsets, starts, side="right") - 1
        yield pa.record_batch(
            {
                "key": pa.array(digests).take(segment_indices),
                "start": starts - offsets[segment_indices],
                "stop": stops - offsets[segment_indices] + window - 1,
            }
        )


def _merged(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Assumes that no span contains another."""

    def merge(sorted_spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(left["stop"] < right["start"], lit(True))

        first_spans = F.filter(
            sorted_spans, lambda span, i: has_gap(get(sorted_spans, i - 1), span)
        )
        last_spans = F.filter(
            sorted_spans, lambda span, i: has_gap(span, get(sorted_spans, i + 1))
        )
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("stop", last["stop"]),
        )

    return let(sort_array(spans), merge)


def _remove_spans(data: Column, spans: Column) -> Column:
    def slice_between_spans(text_bytes: Column) -> Column:
        starts = array_prepend(spans["stop"], lit(0).cast("bigint"))
        stops = array_append(spans["start"], length(text_bytes).cast("bigint"))
        return zip_with(
            starts,
            stops,
            lambda start, stop: _slice_bytes(text_bytes, start, stop).cast("string"),
        )

    # Spark strings can hold arbitrary bytes, and only strings can be concatenated in linear time.
    return let(
        array_join(let(data, slice_between_spans), ""),
        lambda remaining: struct(
            spans.alias("removed_spans"),
            remaining.cast("binary").alias("kept_bytes"),
            make_valid_utf8(remaining).alias("kept_text"),
        ),
    )


def _slice_bytes(data: Column, start: Column, stop: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (stop - start).cast("int"))
