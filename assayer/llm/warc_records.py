"""Serialize and parse WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Defined by the standard: the version line and the revisit profile for identical payloads.
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WINDOW = 31
_GZIP_LEVEL = 6


class CorruptArchiveError(Exception):
    """Raised when a file or record does not match its manifest entry or digests."""


class Capture(NamedTuple):
    """A page's identity: its id, its URL and a hash of the URL and content."""

    page_id: int | None
    url: str | None
    hash: int

    def record_id(self, copy_index: int = 0) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.hash} {copy_index}').urn}>"

    def target(self) -> str:
        """Return the URL with whitespace and control characters escaped, or a URN if missing."""
        return (
            quote(self.url, safe=string.punctuation)
            if self.url
            else f"urn:page:{self.page_id}"
        )


class Record(NamedTuple):
    """A parsed record. The size and digest describe the full payload, even for a revisit."""

    page_id: int | None
    url: str
    record_type: str
    record_id: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, with the algorithm prefix used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_page_record(
    page: Capture,
    payload: bytes,
    date: str,
    original: Capture | None = None,
    copy_index: int = 0,
) -> bytes:
    """Build a response record or, given ``original``, a revisit record that omits the payload."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(copy_index),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
            "WARC-Truncated": "length",
        }
    return _build_gzip_member(
        fields,
        _encode_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def build_warcinfo_record(file_name: str, date: str, first_record: bytes) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, file_name + digest(first_record))
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: assayer\r\nformat: WARC File Format 1.1\r\n"
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield response and revisit records from an uncompressed stream, verifying their digests."""
    while version := stream.readline():
        fields = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(fields.get("Content-Length", 0)))
        is_well_formed = (
            version.startswith(b"WARC/")
            and stream.read(len(_DOUBLE_CRLF)) == _DOUBLE_CRLF
        )
        if not is_well_formed or digest(block) != fields.get("WARC-Block-Digest"):
            raise CorruptArchiveError(
                f"Record {fields.get('WARC-Record-ID')} is damaged"
            )
        if fields["WARC-Type"] in ("response", "revisit"):
            yield _parse_page(fields, block)


def _parse_page(fields: Mapping[str, str], block: bytes) -> Record:
    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    http_headers, _, payload = block.partition(_DOUBLE_CRLF)
    is_response = fields["WARC-Type"] == "response"
    if is_response and digest(payload) != fields["WARC-Payload-Digest"]:
        raise CorruptArchiveError(
            f"The payload of record {fields['WARC-Record-ID']} is damaged"
        )
    return Record(
        page_id=get_int_field("WARC-Page-ID"),
        url=fields["WARC-Target-URI"],
        record_type=fields["WARC-Type"],
        record_id=fields["WARC-Record-ID"],
        refers_to=get_int_field("WARC-Refers-To-Page-ID"),
        payload_bytes=int(
            _fields(iter(http_headers.split(b"\r\n")[1:]))["Content-Length"]
        ),
        payload_digest=fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        payload=payload if is_response else None,
    )


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    return {
        name: value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def _encode_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _DOUBLE_CRLF


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    header = _encode_headers(
        VERSION,
        {**fields, "WARC-Block-Digest": digest(block), "Content-Length": len(block)},
    )
    return zlib.compress(header + block + _DOUBLE_CRLF, _GZIP_LEVEL, _GZIP_WINDOW)
