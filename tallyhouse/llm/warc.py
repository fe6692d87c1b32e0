"""A deterministic, sharded WARC (web archive) writer and its reader.

Records are compressed individually, so their sizes are known before they are assigned to files.
They are sorted by host and URL, then split into files by compressed size. One task writes each file
to a temporary path and renames it to a name containing its checksum, which makes task retries
idempotent. The manifest is written last and acts as the archive's commit marker.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    make_valid_utf8,
    reverse,
    sha2,
    split,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import chunk_by_size, iter_rows
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.line_dedup import extract_host
from tallyhouse.llm.ordering import (
    find_range_index,
    sort_key,
    sortable,
    with_prefix_sum,
)
from tallyhouse.llm.steps import releasing_shuffles, checkpoint_step
from tallyhouse.llm.warc_records import (
    ArchiveError,
    Capture,
    decode_records,
    encode_file_header,
    encode_record,
)
from tallyhouse.runtime.files import Files
from tallyhouse.runtime.tuning import register_pickle_by_value, repartition_if_small
from tallyhouse.sources.local import create_local_df

register_pickle_by_value(__name__)

MANIFEST = "manifest.json"
FILE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 1000

_SORTED_URL_BYTES = 200
_BATCH_BYTES = 4 << 20
_FILE_SCHEMA = "name string, records bigint, bytes bigint, sha256 string"
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint, "
    "refers_to_record string, payload_bytes bigint, payload_digest string, payload binary, "
    "file string"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    file_bytes: int = FILE_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime = datetime(1970, 1, 1),
) -> DataFrame:
    """Write each row (page_id, url, html) as a WARC record and return the manifest's file entries.

    The payload is the UTF-8 html, with null treated as empty. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id becomes a response record and
    the rest become revisit records. Null ids sort lowest, and rows tied for the largest id are all
    responses. Duplicate rows produce duplicate records. Spaces and control characters in URLs are
    percent-encoded, and a missing URL is stored as `about:invalid`. All records are timestamped
    with `captured_at`, interpreted as UTC.

    Records are assigned to files by start offset, so each file is within one record of
    `file_bytes`. Empty input produces a manifest with no files. Raises `ArchiveError` if `folder`
    already contains a complete archive; a failed run is safe to retry. Executors write through
    PyArrow, so `folder` must be on a shared file system supported by both PyArrow and Spark.
    """
    spark = pages.sparkSession
    fs = Files(pages.sparkSession)
    folder = fs.qualified(folder)
    if fs.exists(f"{folder}/{MANIFEST}"):
        raise ArchiveError(f"{folder} already holds an archive")
    date = f"{captured_at:%Y-%m-%dT%H:%M:%S}Z"

    records_df = checkpoint_step(
        _build_sortable_records(pages, min_revisit_bytes, date), "warc-records"
    )
    boundaries = _find_file_boundaries(records_df, file_bytes)
    partitioned_df = (
        records_df.withColumn("file", find_range_index(col("key"), boundaries))
        .repartitionById(max(len(boundaries), 1), "file")
        .sortWithinPartitions("file", "key")
        .select("file", "member")
    )
    with releasing_shuffles(spark):
        entries = sorted(
            partitioned_df.mapInArrow(
                partial(_write, folder, date), _FILE_SCHEMA
            ).collect()
        )
    manifest = {"format": "WARC/1.1", "files": [row.asDict() for row in entries]}
    fs.write_text(f"{folder}/{MANIFEST}", json.dumps(manifest, indent=1), replace=False)
    return create_local_df(spark, entries, _FILE_SCHEMA)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest's files into one row per page, with the `Record` fields plus `file`.

    Files are streamed, one per task. The job fails if a record's digest is invalid, or if a file's
    size, checksum or record count does not match the manifest.
    """
    fs = Files(spark)
    folder = fs.qualified(folder)
    if not fs.exists(f"{folder}/{MANIFEST}"):
        raise ArchiveError(f"{folder} holds no finished archive")
    entries = json.loads(fs.read_text(f"{folder}/{MANIFEST}"))["files"]
    get_fields = itemgetter("name", "records", "bytes", "sha256")
    rows = [
        (file_index, *get_fields(entry)) for file_index, entry in enumerate(entries)
    ]
    files_df = create_local_df(spark, rows, f"number int, {_FILE_SCHEMA}")
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    return files_df.repartitionById(max(len(rows), 1), "number").mapInArrow(
        partial(_read, folder, to_arrow_schema(schema)), schema
    )


def restore_pages(records_df: DataFrame) -> DataFrame:
    """Rebuild pages (page_id, url, html) from WARC records, resolving each revisit's payload."""
    records_df = checkpoint_step(records_df, "warc-contents")
    responses_df = records_df.where("record_type = 'response'")
    revisits_df = records_df.where("record_type = 'revisit'").drop("payload")
    originals_df = responses_df.selectExpr("record_id as refers_to_record", "payload")
    originals_df = originals_df.join(
        revisits_df.select("refers_to_record").distinct(), "refers_to_record"
    )
    # Materializing both sides lets Spark split the skewed join when most pages revisit one payload.
    originals_df = checkpoint_step(
        originals_df.dropDuplicates(["refers_to_record"]), "warc-originals"
    )
    restored_df = responses_df.unionByName(
        revisits_df.join(originals_df, "refers_to_record")
    )
    return restored_df.select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def _build_sortable_records(
    pages: DataFrame, min_revisit_bytes: int, date: str
) -> DataFrame:
    """Encode each page as a compressed record and return (key, size, member)."""
    payload = text_or_empty("html").cast("binary")
    captures_df = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals_df = (
        captures_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    joined_df = repartition_if_small(captures_df).join(
        checkpoint_step(originals_df, "originals"), "content", "left"
    )
    original = when(
        ~col("original.page_id").eqNullSafe(col("page_id")), col("original")
    )

    # Sort by reversed host (top-level domain first) to keep each site's pages together.
    reversed_host = concat_ws(",", reverse(split(extract_host(col("url")), r"\.")))
    url_key = substring(
        concat_ws(" ", reversed_host, "url").cast("binary"), 1, _SORTED_URL_BYTES
    )
    tiebreakers = sortable(col("page_id")), sortable(xxhash64("url", "content"))
    keyed_df = joined_df.select(
        sort_key(url_key, lit(b"\0"), *tiebreakers),
        "page_id",
        "url",
        "payload",
        original,
    ).toDF("key", "page_id", "url", "payload", "original")
    return keyed_df.mapInArrow(
        partial(_encode_batches, date), "key binary, size bigint, member binary"
    )


def _find_file_boundaries(records_df: DataFrame, file_bytes: int) -> list[bytes]:
    """Return the sort key of each file's first record, using only the key and size columns."""
    offsets_df = with_prefix_sum(records_df.select("key", "size"), "size")
    boundaries_df = offsets_df.groupBy(expr(f"before div {int(file_bytes)}")).agg(
        F.min("key")
    )
    return sorted(bytes(first_key) for _, first_key in boundaries_df.collect())


def _encode_batches(
    date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        (
            key,
            encode_record(
                Capture(page_id, url), payload, original and Capture(**original), date
            ),
        )
        for key, page_id, url, payload, original in iter_rows(batches)
    )
    for chunk in chunk_by_size(records, lambda record: len(record[1]), _BATCH_BYTES):
        keys, members = map(list, zip(*chunk))
        yield pa.record_batch(
            {"key": keys, "size": list(map(len, members)), "member": members}
        )


def _write(
    folder: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _locate(folder)
    for file_index, rows in groupby(iter_rows(batches), itemgetter(0)):
        fs.create_dir(root)
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        try:
            entry = _write_file(
                fs,
                temp_path,
                encode_file_header(file_index, date),
                map(itemgetter(1), rows),
            )
            name = f"part-{file_index:06}-{entry['sha256'][:16]}.warc.gz"
            fs.move(temp_path, f"{root}/{name}")
        except BaseException:
            with suppress(OSError):
                fs.delete_file(temp_path)
            raise
        yield pa.RecordBatch.from_pylist([{"name": name, **entry}])


def _write_file(
    fs: FileSystem, path: str, header: bytes, members: Iterable[bytes]
) -> dict:
    """Write a WARC file and return its record count, size and checksum for the manifest."""
    checksum = sha256(header)
    size = len(header)
    record_count = 0
    with fs.open_output_stream(path, compression=None, buffer_size=1 << 20) as stream:
        stream.write(header)
        for member in members:
            stream.write(member)
            checksum.update(member)
            size, record_count = size + len(member), record_count + 1
    return {"records": record_count, "bytes": size, "sha256": checksum.hexdigest()}


def _read(
    folder: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _locate(folder)
    for _, name, remaining_records, expected_size, expected_checksum in iter_rows(
        batches
    ):
        if fs.get_file_info(f"{root}/{name}").size != expected_size:
            raise ArchiveError(
                f"{name} is missing or does not have the {expected_size} bytes listed"
            )
        with fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
            checksum_stream = _ChecksumStream(stream)
            decompressed = io.BufferedReader(
                pa.CompressedInputStream(checksum_stream, "gzip"), 1 << 20
            )
            records = decode_records(decompressed)
            for chunk in chunk_by_size(
                records, lambda record: record.payload_bytes + 500, _BATCH_BYTES
            ):
                remaining_records -= len(chunk)
                yield pa.record_batch(
                    [*map(list, zip(*chunk)), [name] * len(chunk)], schema=schema
                )
        if (
            remaining_records
            or checksum_stream.checksum.hexdigest() != expected_checksum
        ):
            raise ArchiveError(
                f"{name} does not have the checksum or the record count listed"
            )


class _ChecksumStream(io.RawIOBase):
    """A stream wrapper that computes a running SHA-256 checksum of the bytes read."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream, self.checksum = stream, sha256()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: bytearray) -> int:
        bytes_read = self._stream.readinto(buffer)
        self.checksum.update(buffer[:bytes_read])
        return bytes_read


def _locate(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop directory URI to a PyArrow file system and path."""
    scheme = urlsplit(folder).scheme
    if scheme == "file":
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(
        folder.replace("s3a:", "s3:", 1) if scheme == "s3a" else folder
    )
