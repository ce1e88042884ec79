"""Serialization and parsing of WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Values defined by the WARC specification.
_WARC_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_COMPRESSION_LEVEL = 1


class CorruptRecordError(ValueError):
    """Raised when the bytes at an indexed location do not match the record written there."""


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: hopwright\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping[str, Any], date: str) -> bytes:
    """Build a response or revisit record. `page` has the fields that `parse_record` returns."""
    digest = page["payload_digest"]
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(date, page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = _HTTP_HEADER_TEMPLATE % page["payload_bytes"] + _BLANK_LINE
    if page["record_type"] == RESPONSE:
        return _serialize_record(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, page["refers_to"], digest),
        "Refers-To-Page-ID": page["refers_to"],
    }
    return _serialize_record(headers | revisit_headers, http_header)


def parse_record(gzip_member: bytes) -> dict[str, Any]:
    """Parse a page record into its fields, verifying a response's payload against its digest."""
    try:
        warc_header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    except (OSError, EOFError, zlib.error) as error:
        raise CorruptRecordError(f"Not a whole gzip member: {error}") from error
    if not warc_header.startswith(_WARC_VERSION.encode()):
        raise CorruptRecordError(f"Not a WARC record: {warc_header[:20]!r}")
    headers = _parse_headers(warc_header)
    http_header, _, payload = body[: int(headers["Content-Length"])].partition(
        _BLANK_LINE
    )
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = headers["WARC-Type"] == RESPONSE
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise CorruptRecordError(
            f"The payload of {headers['WARC-Record-ID']} has changed"
        )
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(_parse_headers(http_header)["Content-Length"]),
        "payload_digest": digest.hex(),
        "payload": payload if is_response else None,
    }


def _serialize_record(headers: Mapping[str, Any], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header = "\r\n".join(
        [_WARC_VERSION, *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def _record_id(*parts: Any) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw_header.decode().split("\r\n")[1:])
