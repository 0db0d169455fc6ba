"""Record serialization and parsing for the WARC 1.1 web archive format (ISO 28500)."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO

# Maps columns to WARC headers. WARC-Page-ID is an extension field, which other readers ignore.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "refers_to_record": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")
_SHA1 = re.compile("sha1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", re.IGNORECASE | re.ASCII)
_BLANK_LINE = b"\r\n\r\n"

RECORD_SCHEMA = """
    record_type string, record_id string, date string, url string, page_id bigint,
    refers_to_record string, refers_to_url string, refers_to_date string,
    payload_digest string, payload_bytes bigint, http_head binary, payload binary
"""


def sha1_base32(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(record: Mapping) -> bytes:
    """Serialize a response or revisit record.

    ``record`` must contain the header columns, ``digest``, ``http_head`` and ``payload``. Spaces
    and control characters in header values are percent-encoded to prevent header injection by URLs.
    """
    block = record["http_head"] + (record["payload"] or b"")
    headers = {
        header: _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", str(record[column]))
        for column, header in _HEADERS.items()
        if record[column] is not None
    }
    if record["record_type"] == "revisit":
        headers |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Truncated": "length"}
    headers |= {
        "WARC-Payload-Digest": f"sha1:{b32encode(record['digest']).decode()}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(f"\r\n{name}: {value}" for name, value in headers.items())
    return f"WARC/1.1{header_lines}".encode() + _BLANK_LINE + block + _BLANK_LINE


def read_records(content: bytes) -> Iterator[dict]:
    """Yield the response and revisit records of a plain or gzipped archive in ``RECORD_SCHEMA``.

    Raises an error if a record is truncated or its payload doesn't match its SHA-1 digest.
    """
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 2**16)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:20]!r}")
        headers = _read_headers(stream)
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != _BLANK_LINE:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        if headers.get("warc-type") in ("response", "revisit"):
            yield _parse_record(headers, block)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if not line:
            raise ValueError("a record's headers are cut off")
        if line[0] in " \t":
            value = headers[name] + line
        else:
            name, _, value = line.partition(":")
            name = name.lower()
        headers[name] = value.strip(" \t\r\n")
    return headers


def _parse_record(headers: Mapping[str, str], block: bytes) -> dict:
    record = {
        column: headers.get(header.lower()) for column, header in _HEADERS.items()
    }
    record["page_id"] = record["page_id"] and int(record["page_id"])
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head, separator, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    declared_digest = _normalize_sha1(headers.get("warc-payload-digest", ""))

    if record["record_type"] == "revisit":
        return record | {
            "payload_digest": declared_digest,
            "http_head": http_head + separator,
        }
    digest = sha1_base32(payload)
    if declared_digest and declared_digest != digest:
        raise ValueError(
            f"the payload of record {record['record_id']} doesn't match its digest"
        )
    payload_metadata = {"payload_digest": digest, "payload_bytes": len(payload)}
    return (
        record
        | payload_metadata
        | {"http_head": http_head + separator, "payload": payload}
    )


def _normalize_sha1(header: str) -> str | None:
    """Convert a base32 or hex SHA-1 digest to uppercase base32; return None for anything else."""
    if not (match := _SHA1.fullmatch(header)):
        return None
    base32_digest, hex_digest = match.groups()
    return (
        base32_digest.upper()
        if base32_digest
        else b32encode(bytes.fromhex(hex_digest)).decode()
    )
