"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import Any
from urllib.parse import quote

from wattline.errors import InvalidInputError

RESPONSE, REVISIT = "response", "revisit"
BLANK_LINE = b"\r\n\r\n"

RECORD_SCHEMA = (
    "page_id bigint, url string, date string, record_id string, record_type string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)

# Standard profile URI for a revisit whose payload matches that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def format_record(capture: dict[str, Any], date: str) -> bytes:
    """Serialize a capture as a response record, or as a revisit record if it has an `original`."""
    page = capture["page"]
    original = capture.get("original")
    size = capture["payload_bytes"]
    http_fields = {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}
    block = _format_header("HTTP/1.1 200 OK", http_fields) + capture.get("payload", b"")
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "Wattline-Page-ID": page["page_id"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(capture["digest"]).decode(),
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return _format_header("WARC/1.1", fields) + block + BLANK_LINE


def parse_records(chunks: Iterator[bytes], archive: str) -> Iterator[dict[str, Any]]:
    """Parse response and revisit records from byte `chunks` into rows matching `RECORD_SCHEMA`.

    Record boundaries come from Content-Length, so a payload may itself look like a record.
    Extra line endings between records are skipped.
    """
    buffer = bytearray()

    def read_chunk() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while buffer or read_chunk():
        if buffer[0] in BLANK_LINE:
            del buffer[0]
            continue
        while (header_end := buffer.find(BLANK_LINE)) < 0:
            _require(read_chunk(), archive, "it ends inside a header")
        _require(
            buffer.startswith(b"WARC/"),
            archive,
            "a record does not start with its version",
        )
        fields = _fields(bytes(buffer[:header_end]))
        _require(
            fields.get("content-length", "").isdecimal(),
            archive,
            "a record has no length",
        )
        start = header_end + len(BLANK_LINE)
        end = start + int(fields["content-length"])
        while len(buffer) < end + len(BLANK_LINE):
            _require(read_chunk(), archive, "it ends inside a record")
        block = bytes(buffer[start:end])
        del buffer[: end + len(BLANK_LINE)]

        expected = _parse_digest_field(fields, "warc-block-digest")
        _require(
            expected in (None, _digest(block)),
            archive,
            "a record does not match its digest",
        )
        if fields.get("warc-type") in (RESPONSE, REVISIT):
            yield _record_to_row(fields, block)


def _record_to_row(fields: dict[str, str], block: bytes) -> dict[str, Any]:
    row = {
        "page_id": (
            int(fields["wattline-page-id"]) if "wattline-page-id" in fields else None
        ),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
    }
    if row["record_type"] == REVISIT:
        return row | {
            "payload_digest": _parse_digest_field(fields, "warc-payload-digest")
        }
    is_http = fields.get("content-type", "").startswith("application/http")
    body = block.partition(BLANK_LINE)[2] if is_http else block
    return row | {
        "payload_digest": _digest(body),
        "payload_bytes": len(body),
        "payload": body,
    }


def _format_header(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def _fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _parse_digest_field(fields: dict[str, str], name: str) -> str | None:
    """Return a field's SHA-1 digest as base32. Most crawlers write base32, but some use hex."""
    algorithm, _, value = fields.get(name, "").upper().partition(":")
    if algorithm != "SHA1":
        return None
    return (
        base64.b32encode(bytes.fromhex(value)).decode() if len(value) == 40 else value
    )


def _record_id(page: dict[str, Any]) -> str:
    return f"<{uuid.UUID(page['identity'], version=3).urn}>"


def _target_uri(page: dict[str, Any]) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _require(condition: bool, archive: str, reason: str) -> None:
    if not condition:
        raise InvalidInputError(f"{archive} is damaged: {reason}")
