"""Build and parse WARC records (ISO 28500). Headers are deterministic, so identical pages produce identical bytes."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from urllib.parse import quote

GZIP_WBITS = 31

ARCHIVES_DIR = "archives"
MANIFEST_DIR = "manifest"
MANIFEST_SCHEMA = (
    "file string, shard int, records bigint, bytes bigint, sha256 string, first_page_id bigint, "
    "last_page_id bigint, seek_points array<bigint>"
)

# Constants defined by the WARC standard.
VERSION = "WARC/1.1"
HTTP_RESPONSE = "application/http;msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

# Extension headers that store page ids in the archive.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"


class CorruptArchive(ValueError):
    """Raised when an archive's contents do not match its recorded lengths or digests."""


def sha1_label(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _encode_target_uri(page_id: int, url: str | None) -> str:
    """Return a header-safe URI with whitespace, control and non-ASCII characters percent-encoded."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _serialise_record(headers: dict[str, object], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [VERSION, *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])


def build_warcinfo_record(filename: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialise_record(
        headers, b"software: gridloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    record_type: str,
    page: dict,
    date: str,
    digest: str,
    length: int,
    extra_headers: dict,
    payload: bytes,
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["page_id"], page["url"]),
        "WARC-Payload-Digest": digest,
        PAGE_ID: page["page_id"],
        **extra_headers,
        "Content-Type": HTTP_RESPONSE,
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}"
    return _serialise_record(
        headers, b"".join([http_headers.encode(), BLANK_LINE, payload])
    )


def response_record(page: dict, date: str) -> bytes:
    """Build a ``response`` record containing the page's ``payload``."""
    payload = page["payload"]
    return _build_page_record(
        "response", page, date, sha1_label(payload), len(payload), {}, payload
    )


def revisit_record(page: dict, date: str) -> bytes:
    """Build a ``revisit`` record that references the ``original`` page's payload by ``sha1`` and ``length``."""
    digest = "sha1:" + base64.b32encode(page["sha1"]).decode()
    original = page["original"]
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], digest, date),
        "WARC-Refers-To-Target-URI": _encode_target_uri(
            original["page_id"], original["url"]
        ),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original["page_id"],
    }
    return _build_page_record(
        "revisit", page, date, digest, page["length"], revisit_headers, b""
    )


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )


def parse_page(record: bytes) -> dict | None:
    """Validate a record's length and digests and parse its page. Return ``None`` for non-page record types."""
    headers, body = _split_headers_and_body(record)
    block = body.removesuffix(BLANK_LINE)
    if (
        len(block) != int(headers["Content-Length"])
        or sha1_label(block) != headers["WARC-Block-Digest"]
    ):
        raise CorruptArchive(
            f"the block of record {headers['WARC-Record-ID']} has changed"
        )
    if headers["WARC-Type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers_and_body(block)
    is_response = headers["WARC-Type"] == "response"
    if is_response and sha1_label(payload) != headers["WARC-Payload-Digest"]:
        raise CorruptArchive(
            f"the payload of record {headers['WARC-Record-ID']} has changed"
        )
    return {
        "page_id": int(headers[PAGE_ID]),
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "target_uri": headers["WARC-Target-URI"],
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": headers["WARC-Payload-Digest"],
        "refers_to": None if is_response else int(headers[REFERS_TO_PAGE_ID]),
        "payload": payload if is_response else None,
    }
