"""Encode and decode WARC 1.1 response and revisit records (ISO 28500)."""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from tallyhouse.errors import TallyhouseError
from tallyhouse.runtime.tuning import register_pickle_by_value

register_pickle_by_value(__name__)
register_pickle_by_value(TallyhouseError.__module__)

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 31


class ArchiveError(TallyhouseError):
    """Raised when an archive already exists, is incomplete, or fails digest verification."""


class Capture(NamedTuple):
    """The ID and URL of a captured page."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A decoded WARC record.

    The size and digest describe the full payload, even for revisit records, which omit it.
    """

    page_id: int | None
    url: str | None
    record_type: str
    record_id: str
    refers_to: int | None
    refers_to_record: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def encode_record(
    page: Capture, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Encode a page as a WARC record in a single gzip member.

    Produces a revisit record if `original`, a capture with the same payload, is given, and a
    response record otherwise. All headers derive from the arguments, so output is deterministic.
    """
    digest = _digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_header_block("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    return _encode_gzip_member(fields, block)


def encode_file_header(file_number: int, date: str) -> bytes:
    """Encode the warcinfo record that starts a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id("warcinfo", file_number, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _encode_gzip_member(
        fields, b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def decode_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield response and revisit records from an uncompressed stream, verifying their digests."""
    while first_line := stream.readline():
        if not first_line.startswith(b"WARC/"):
            raise ArchiveError(f"expected a record, found {first_line[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields.get("Content-Length", 0)))
        if stream.read(4) != _BLANK_LINE or _digest(block) != fields.get(
            "WARC-Block-Digest"
        ):
            raise ArchiveError(
                f"record {fields.get('WARC-Record-ID')} is cut off or damaged"
            )
        if fields["WARC-Type"] in ("response", "revisit"):
            yield _parse_record(fields, block)


def _parse_record(fields: Mapping[str, str], block: bytes) -> Record:
    headers, _, payload = block.partition(_BLANK_LINE)
    size = int(headers.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"]
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), _digest(payload)) != (size, digest):
        raise ArchiveError(f"record {fields['WARC-Record-ID']} has the wrong payload")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Record(
        page_id=page_id,
        url=(
            None
            if fields["WARC-Target-URI"] == _UNKNOWN_URL
            else fields["WARC-Target-URI"]
        ),
        record_type=fields["WARC-Type"],
        record_id=fields["WARC-Record-ID"],
        refers_to=refers_to,
        refers_to_record=fields.get("WARC-Refers-To"),
        payload_bytes=size,
        payload_digest=b32decode(digest.removeprefix("sha1:")).hex(),
        payload=payload if is_response else None,
    )


def _encode_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    block_fields = {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    record = (
        _encode_header_block(_VERSION, {**fields, **block_fields}) + block + _BLANK_LINE
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _encode_header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _target_uri(page: Capture) -> str:
    return _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), page.url or _UNKNOWN_URL
    )
