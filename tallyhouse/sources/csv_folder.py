"""Read folders of CSV files as raw records, with each file split across tasks.

Spark's CSV reader processes a multiline file in a single task, skips blank lines and discards the
raw text, so this module reads files line by line instead. A split may start inside or outside a
quoted field, so the first pass summarizes it for both cases. Combining the summaries in order
resolves each split's starting state, and the second pass assembles records within each partition.
Nothing is persisted, and only the few records that cross a split boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    is_valid_utf8,
    length,
    lit,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
)

from tallyhouse.errors import ExportError
from tallyhouse.functions.csv import ends_inside_quotes
from tallyhouse.runtime.files import Files, escape_glob
from tallyhouse.runtime.scratch import new_scratch_path
from tallyhouse.runtime.tuning import pin_partitions, register_pickle_by_value
from tallyhouse.sources.local import create_local_df
from tallyhouse.sources.schema import Schema

register_pickle_by_value(__name__)

# record_id = file_id * _MAX_LINES_PER_FILE + the record's starting line number.
_MAX_LINES_PER_FILE = 10**13

_LISTING_SCHEMA = (
    "file_id bigint, export_name string, file_name string, header_text string"
)
_SPLIT_SUMMARY_SCHEMA = (
    "file_id bigint, split bigint, lines bigint, is_text boolean, header binary, "
    "complete_lines array<bigint>"
)
_FRAGMENT_SCHEMA = (
    "file_id bigint, split bigint, line_number bigint, text string, is_whole boolean"
)

# Maps (file_id, split) to (number of preceding lines, number of those in complete records).
SplitPositions = dict[tuple[int, int], tuple[int, int]]


def resolve_export_folders(
    spark: SparkSession, base_path: str, names: Sequence[str]
) -> dict[str, str]:
    """Map each export name to its subfolder, or to `base_path` if that is the export itself."""
    base_path = base_path.rstrip("/")
    if len(names) > 1 or (names and not _list_csv_files(spark, base_path)):
        return {name: f"{base_path}/{name}" for name in names}
    return {names[0] if names else base_path.rpartition("/")[2]: base_path}


def read_csv_exports(
    spark: SparkSession, folders: Mapping[str, str], schema: Schema | None
) -> tuple[DataFrame, DataFrame]:
    """Read folders of UTF-8 CSV files into the file listing and raw records used by `Exports`.

    A quote starts a quoted field only as its first character, so `Hose 3" blue` is plain text.
    """
    files: dict[int, tuple[str, str]] = {}
    line_dfs = []
    for export_name, folder in folders.items():
        if not (file_names := _list_csv_files(spark, folder)):
            raise ExportError(f"{folder} holds no CSV files")
        if schema is not None:
            file_names = [
                table.file_name for table in schema if table.file_name in file_names
            ]
        names_by_id = dict(enumerate(file_names, len(files) + 1))
        line_dfs.append(_read_lines(spark, folder, names_by_id))
        files |= {file_id: (export_name, name) for file_id, name in names_by_id.items()}
    lines_df = pin_partitions(reduce(lambda left, right: left.union(right), line_dfs))

    summaries = sorted(
        lines_df.mapInArrow(_summarise_splits, _SPLIT_SUMMARY_SCHEMA).collect()
    )
    positions, headers = {}, {}
    for file_id, group in groupby(summaries, attrgetter("file_id")):
        file_summaries = list(group)
        positions |= _resolve_split_positions(file_summaries, "/".join(files[file_id]))
        headers[file_id] = file_summaries[0].header.decode().removesuffix("\r")
    listing = [
        (file_id, *names, headers.get(file_id, "")) for file_id, names in files.items()
    ]
    return create_local_df(spark, listing, _LISTING_SCHEMA), _assemble_records(
        lines_df, positions
    )


def _list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the CSV files in a folder (non-recursive)."""
    fs = Files(spark)
    file_names = fs.file_names(folder) if fs.exists(folder) else []
    return [name for name in file_names if name.lower().endswith(".csv")]


def _read_lines(
    spark: SparkSession, folder: str, names_by_id: Mapping[int, str]
) -> DataFrame:
    """Read lines and flag whether each ends inside quotes, for both starting quote states."""
    paths = {
        file_id: _ensure_readable_path(spark, folder, name)
        for file_id, name in names_by_id.items()
    }
    file_rows = [(file_id, path.rpartition("/")[2]) for file_id, path in paths.items()]
    line = col("value")
    lines_df = spark.read.text(
        list(map(escape_glob, paths.values())), lineSep="\n"
    ).select(
        _decode_file_name(col("_metadata.file_name")).alias("name"),
        col("_metadata.file_block_start").alias("split"),
        line.alias("line"),
        is_valid_utf8(line).alias("is_text"),
        ends_inside_quotes(line, begins_inside=False).alias("from_outside"),
        ends_inside_quotes(line, begins_inside=True).alias("from_inside"),
    )
    return lines_df.join(
        broadcast(create_local_df(spark, file_rows, "file_id bigint, name string")),
        "name",
    )


def _ensure_readable_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return a readable path, copying files prefixed with `.` or `_` because Spark skips them."""
    if not name.startswith((".", "_")):
        return f"{folder}/{name}"
    Files(spark).copy(
        f"{folder}/{name}", temp_path := new_scratch_path(spark, "hidden-table")
    )
    return temp_path


def _resolve_split_positions(
    summaries: Sequence[Row], file_name: str
) -> SplitPositions:
    positions, line_offset, last_record_end = {}, 0, 0
    for summary in summaries:
        if not summary.is_text:
            raise ExportError(f"{file_name} is not UTF-8")
        if line_offset and not last_record_end:
            raise ExportError(f"{file_name} has a header that does not end")
        positions[summary.file_id, summary.split] = (line_offset, last_record_end)
        if complete_lines := summary.complete_lines[last_record_end < line_offset]:
            last_record_end = line_offset + complete_lines
        line_offset += summary.lines
    if last_record_end < line_offset:
        raise ExportError(
            f"{file_name} has a quote that is never closed, from line {last_record_end + 1}"
        )
    return positions


def _assemble_records(lines_df: DataFrame, positions: SplitPositions) -> DataFrame:
    """Assemble lines into (record_id, file_id, record_text) rows, excluding headers."""
    fragments_df = lines_df.mapInArrow(
        partial(_join_lines, positions), _FRAGMENT_SCHEMA
    )
    records_df = fragments_df.where("is_whole").select("file_id", "line_number", "text")
    if any(
        last_record_end < line_offset
        for line_offset, last_record_end in positions.values()
    ):
        sorted_texts = sort_array(collect_list(struct("split", "text")))["text"]
        cross_split_groups = fragments_df.where("not is_whole").groupBy(
            "file_id", "line_number"
        )
        records_df = records_df.union(
            cross_split_groups.agg(array_join(sorted_texts, "\n"))
        )
    text = col("text")
    stripped_text = when(text.endswith("\r"), F.left(text, length(text) - 1)).otherwise(
        text
    )
    record_id = col("file_id") * _MAX_LINES_PER_FILE + col("line_number")
    data_df = records_df.where("line_number > 1")
    return data_df.select(
        record_id.alias("record_id"), "file_id", stripped_text.alias("record_text")
    )


def _summarise_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each split's lines up to its last record boundary, for both starting quote states."""
    for (file_id, split), split_batches in _group_by_split(batches):
        num_lines, is_utf8, header_lines, complete_lines = 0, True, [], [0, 0]
        for _, batch in split_batches:
            quote_states = (
                [count < num_lines for count in complete_lines]
                if num_lines
                else [False, True]
            )
            ends_by_state = [_find_record_ends(batch, state) for state in quote_states]
            if split == 0 and complete_lines[0] == 0:
                header_lines += (
                    batch["line"][: ends_by_state[0].min(initial=len(batch))]
                    .cast("binary")
                    .to_pylist()
                )
            complete_lines = [
                num_lines + int(ends[-1]) if len(ends) else prev
                for ends, prev in zip(ends_by_state, complete_lines)
            ]
            num_lines, is_utf8 = (
                num_lines + len(batch),
                is_utf8 and not batch["is_text"].false_count,
            )
        summary = (
            file_id,
            split,
            num_lines,
            is_utf8,
            b"\n".join(header_lines),
            complete_lines,
        )
        column_names = [
            column.split()[0] for column in _SPLIT_SUMMARY_SCHEMA.split(",")
        ]
        yield pa.RecordBatch.from_pylist([dict(zip(column_names, summary))])


def _join_lines(
    positions: SplitPositions, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's complete records, plus fragments of those that cross a split boundary."""
    for split_key, split_batches in _group_by_split(batches):
        line_offset, last_record_end = positions[split_key]
        split_start_line, buffer = line_offset + 1, []
        for _, batch in split_batches:
            ends = _find_record_ends(batch, last_record_end < line_offset)
            if len(ends):
                lines = pa.concat_arrays([*buffer, batch["line"]])
                starts = np.append(last_record_end, line_offset + ends[:-1]) + 1
                offsets = np.append(0, len(lines) - len(batch) + ends)
                yield _build_fragment_batch(
                    split_key, lines, offsets, starts, starts >= split_start_line
                )
                last_record_end = line_offset + ends[-1]
                buffer = [batch["line"][ends[-1] :]]
            else:
                buffer.append(batch["line"])
            line_offset += len(batch)
        if last_record_end < line_offset:
            lines = pa.concat_arrays(buffer)
            yield _build_fragment_batch(
                split_key, lines, [0, len(lines)], [last_record_end + 1], [False]
            )


def _build_fragment_batch(
    split_key: tuple[int, int],
    lines: pa.Array,
    offsets: Sequence,
    starts: Sequence,
    is_whole: Sequence,
) -> pa.RecordBatch:
    file_ids, splits = (np.full(len(starts), value, np.int64) for value in split_key)
    grouped_lines = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines)
    texts = pc.binary_join(grouped_lines, pa.scalar("\n", lines.type))
    column_names = [column.split()[0] for column in _FRAGMENT_SCHEMA.split(",")]
    return pa.record_batch([file_ids, splits, starts, texts, is_whole], column_names)


def _find_record_ends(batch: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return the exclusive end offset of each record in a batch of consecutive lines.

    Each line resets the quote state to a fixed value, preserves it or toggles it. The state after
    a line therefore follows from the most recent reset and the parity of the toggles since then.
    """
    from_outside, from_inside = (
        np.asarray(batch[name]) for name in ("from_outside", "from_inside")
    )
    toggle_counts = np.cumsum(np.concatenate([[0, starts_in_quotes], from_outside]))
    last_reset = np.maximum.accumulate(
        np.arange(1, len(batch) + 1) * (from_outside == from_inside)
    )
    return np.flatnonzero((toggle_counts[2:] - toggle_counts[last_reset]) % 2 == 0) + 1


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Iterator]]:
    """Group a task's lines by (file_id, split). Relies on lines arriving in file order."""

    def slice_batches() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            split_keys = np.stack([batch["file_id"], batch["split"]], axis=1)
            boundaries = np.flatnonzero(np.diff(split_keys, axis=0).any(axis=1)) + 1
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield tuple(split_keys[start].tolist()), batch[start:stop]

    return groupby(slice_batches(), itemgetter(0))


def _decode_file_name(encoded_name: Column) -> Column:
    """Decode a percent-encoded name from file metadata, preserving literal plus signs."""
    decoded_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    return when(encoded_name.contains("%"), decoded_name).otherwise(encoded_name)
