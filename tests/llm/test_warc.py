from __future__ import annotations

import gzip
import io
from hashlib import sha256
from unittest.mock import patch

import pyarrow as pa
import pytest

from tallyhouse.llm import jobs, warc
from tallyhouse.llm.jobs_sql import ARCHIVE_RECORDS_SQL
from tallyhouse.llm.warc import MANIFEST, read_archive, restore_pages, write_archive
from tallyhouse.llm.warc_records import (
    ArchiveError,
    Capture,
    decode_records,
    encode_record,
)
from tallyhouse.runtime.files import Files
from tallyhouse.sources.local import create_local_df
from tests.comparison import assert_matches_sql
from tests.llm.corpora import bag, generate_prose, with_conflicting_columns

PAGE_DDL = "page_id bigint, url string, html string"

# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
EDGE_CASE_PAGES = [
    (1, "http://a.example/1", "é" * 500),
    (3, "http://b.example/3", "é" * 500),
    (2, None, "é" * 500),
    (None, "http://a.example/none", "é" * 500),
    (4, "http://a.example/4", "x" * 999),
    (5, "http://a.example/5", "x" * 999),
    (6, "http://a.example/6", None),
    (7, "http://a.example/7", ""),
    (
        8,
        "http://a.example/é 8\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n",
    ),
    (9, "http://c.example/9", generate_prose(9, 40_000)),
    (9, "http://c.example/9", generate_prose(9, 40_000)),
]


def test_edge_case_pages_round_trip(spark, tmp_path):
    pages_df = with_conflicting_columns(
        create_local_df(spark, EDGE_CASE_PAGES, PAGE_DDL)
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    archive_dir = str(tmp_path / "an archive")
    records_df = jobs.archived_pages(spark, str(tmp_path), target=archive_dir)
    assert_matches_sql(records_df.drop("file"), tmp_path, ARCHIVE_RECORDS_SQL)
    assert {
        row.page_id: row.refers_to for row in records_df.collect() if row.refers_to
    } == {
        1: 3,
        2: 3,
        None: 3,
    }
    escaped_urls = {8: "http://a.example/é%208%0D%0AWARC-Type:%20revisit"}
    assert bag(restore_pages(read_archive(spark, archive_dir)).collect()) == bag(
        (page_id, escaped_urls.get(page_id, url), html or "")
        for page_id, url, html in EDGE_CASE_PAGES
    )


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    rows = [
        (n, f"http://{'ab'[n % 3 > 0]}.example/{n:03}", generate_prose(n))
        for n in range(200)
    ]
    pages_df = create_local_df(spark, rows + rows[:1] * 100, PAGE_DDL)
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    files = write_archive(pages_df, str(first_dir), file_bytes=20_000).collect()
    assert (
        write_archive(
            pages_df.repartition(5), str(second_dir), file_bytes=20_000
        ).collect()
        == files
    )
    assert (first_dir / MANIFEST).read_bytes() == (second_dir / MANIFEST).read_bytes()
    assert not list(first_dir.glob(".draft-*"))

    urls = []
    for file in files:
        content = (first_dir / file.name).read_bytes()
        assert (len(content), sha256(content).hexdigest()) == (file.bytes, file.sha256)
        urls += [
            record.url
            for record in decode_records(io.BytesIO(gzip.decompress(content)))
        ]
    assert urls == sorted(row.url for row in pages_df.collect())
    assert len(files) > 5 and all(
        abs(file.bytes - 20_000) < 1500 for file in files[:-1]
    )


def test_archive_is_committed_only_when_manifest_is_written(spark, tmp_path):
    pages_df = create_local_df(spark, EDGE_CASE_PAGES[:3], PAGE_DDL)
    archive_dir = str(tmp_path)
    with patch.object(Files, "write_text", side_effect=OSError), pytest.raises(OSError):
        write_archive(pages_df.limit(2), archive_dir)
    assert list(tmp_path.glob("part-*"))
    with pytest.raises(ArchiveError, match="no finished"):
        read_archive(spark, archive_dir)

    (file,) = write_archive(pages_df, archive_dir).collect()
    assert read_archive(spark, archive_dir).count() == 3
    with pytest.raises(ArchiveError, match="already"):
        write_archive(pages_df, archive_dir)

    (tmp_path / file.name).write_bytes(b"")
    with pytest.raises(Exception, match="does not have the"):
        read_archive(spark, archive_dir).collect()


def test_corruption_outside_records_fails_checksum(spark, tmp_path):
    (file,) = write_archive(
        create_local_df(spark, EDGE_CASE_PAGES, PAGE_DDL), str(tmp_path)
    ).collect()
    # Corrupt the gzip timestamp, which is not covered by any record digest.
    content = bytearray((tmp_path / file.name).read_bytes())
    content[4] ^= 1
    (tmp_path / file.name).write_bytes(content)
    with pytest.raises(Exception, match="does not have the checksum"):
        read_archive(spark, str(tmp_path)).collect()


def test_failed_task_cleans_up_temp_files(tmp_path):
    def generate_failing_batches():
        yield pa.record_batch({"file": [0], "member": [b"a member"]})
        assert list(tmp_path.glob(".draft-*"))
        raise ConnectionError

    with pytest.raises(ConnectionError):
        list(
            warc._write(
                f"file:{tmp_path}", "2020-01-01T00:00:00Z", generate_failing_batches()
            )
        )
    assert not list(tmp_path.iterdir())


def test_record_has_standard_headers_and_corruption_is_detected():
    gzip_member = encode_record(
        Capture(1, "http://a.example/"), b"abc", None, "2020-01-01T00:00:00Z"
    )
    record = gzip.decompress(gzip_member)
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n" in record
    assert record.endswith(b"Content-Length: 3\r\n\r\nabc\r\n\r\n")
    # Deliberately corrupted copies.
    for corrupted in (
        record.replace(b"\nabc", b"\nabd"),
        record[:-6],
        b"junk" + record,
    ):
        with pytest.raises(ArchiveError):
            list(decode_records(io.BytesIO(corrupted)))


def test_empty_table(spark, tmp_path):
    assert write_archive(
        create_local_df(spark, [], PAGE_DDL), str(tmp_path / "none")
    ).isEmpty()
    assert read_archive(spark, str(tmp_path / "none")).collect() == []


def test_job_on_sample_pages(spark, sample_dir):
    records_df = jobs.archived_pages(spark, sample_dir)
    assert_matches_sql(records_df.drop("file"), sample_dir, ARCHIVE_RECORDS_SQL)
