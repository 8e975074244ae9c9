"""Read and write WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

from ordermesh.errors import OrderMeshError

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Standard profile for a revisit record whose payload is identical to an earlier response.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class DamagedArchiveError(OrderMeshError):
    """Raised when an archive's contents do not match its headers or manifest."""


def info_record(name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a WARC file."""
    headers = {"Content-Type": "application/warc-fields"}
    return _build_gzip_member(
        "warcinfo", name, date, headers, b"format: WARC File Format 1.1\r\n"
    )


def page_record(
    name: str,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: str | None,
) -> bytes:
    """Build a response record, or a revisit with no payload if ``original`` names a record."""
    headers = {
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": _digest(payload),
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER % len(payload)
    if original is None:
        return _build_gzip_member(
            "response", name, date, headers, http_header + payload
        )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original),
    }
    return _build_gzip_member("revisit", name, date, headers, http_header)


def read_records(gzip_file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and payload of each response and revisit record.

    Raises:
        DamagedArchiveError: if a record is truncated or does not match its digest.
    """
    with gzip.open(gzip_file) as stream:
        while version := stream.readline():
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                field, _, value = line.decode().partition(": ")
                headers[field] = value
            block = stream.read(int(headers.get("Content-Length", 0)))
            has_valid_framing = (
                version.startswith(b"WARC/") and stream.read(4) == _BLANK_LINE
            )
            if not has_valid_framing or headers.get("WARC-Block-Digest") != _digest(
                block
            ):
                raise DamagedArchiveError(
                    f"record {headers.get('WARC-Record-ID')} is damaged"
                )
            if headers["WARC-Type"] in ("response", "revisit"):
                yield headers, block.partition(_BLANK_LINE)[2]


def _build_gzip_member(
    record_type: str,
    name: str,
    date: str,
    extra_headers: Mapping[str, object],
    block: bytes,
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date,
        **extra_headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{field}: {value}" for field, value in headers.items() if value is not None
    ]
    warc_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        warc_header + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"
