"""Serialize and parse individual WARC records. Headers and digests are always recomputed from the content."""

import uuid
import zlib
from collections.abc import Iterator, Mapping
from hashlib import sha256
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from screenforge.errors import MalformedFileError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a missing URL, since the format requires a target URI.
NO_URL = "about:blank"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WITHOUT_TIMESTAMP = 31


class Capture(NamedTuple):
    """The fields that identify a page's record. ``repeat`` is the number of preceding duplicate rows."""

    page_id: int | None
    url: str | None
    payload_digest: str
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return _record_id(ascii(tuple(self)))

    @property
    def target(self) -> str:
        """The URL, percent-encoded as ASCII without whitespace to prevent header injection."""
        return quote(self.url or NO_URL, safe=punctuation)


class Page(NamedTuple):
    """A parsed page record. The size and digest describe the full payload, even for a revisit."""

    page_id: int | None
    url: str | None
    record_type: str
    record_id: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None
    payload: bytes | None


def build_info_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{date} {file_name}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers,
        _serialize_headers(
            {"software": "screenforge", "format": "WARC File Format 1.1"}
        ),
    )


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Build a response record or, given an ``original`` with the same payload, a revisit that omits it."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha256:{capture.payload_digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_headers = _serialize_headers(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    return _serialize_record(
        headers,
        b"HTTP/1.1 200 OK\r\n"
        + http_headers
        + b"\r\n"
        + (b"" if original else payload),
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as its own gzip member, so that readers can seek to any record."""
    return zlib.compress(record, level, _GZIP_WITHOUT_TIMESTAMP)


def read_pages(stream: BinaryIO) -> Iterator[Page]:
    """Yield the responses and revisits in an uncompressed stream. Raise on a length or digest mismatch."""
    while first_line := stream.readline():
        _require(first_line == _VERSION, "a record does not start with WARC/1.1")
        headers = _parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers["Content-Length"]))
        _require(
            stream.read(len(_BLANK_LINE)) == _BLANK_LINE,
            "a record has another length than it states",
        )
        _require(
            headers["WARC-Block-Digest"] == _digest(block),
            "a block does not match its digest",
        )
        if headers["WARC-Type"] in ("response", "revisit"):
            yield _parse_page(headers, block)


def _parse_page(headers: dict[str, str], block: bytes) -> Page:
    http_head, _, payload = block.partition(_BLANK_LINE)
    payload_bytes = int(_parse_headers(http_head.split(b"\r\n")[1:])["Content-Length"])
    is_response = headers["WARC-Type"] == "response"
    digest = headers["WARC-Payload-Digest"]
    target_uri = headers["WARC-Target-URI"]
    if is_response:
        _require(
            (len(payload), _digest(payload)) == (payload_bytes, digest),
            "a payload is not the stated one",
        )
    page_id, refers_to = (
        headers.get(name) and int(headers[name])
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Page(
        page_id=page_id,
        url=None if target_uri == NO_URL else target_uri,
        record_type=headers["WARC-Type"],
        record_id=headers["WARC-Record-ID"],
        payload_bytes=payload_bytes,
        payload_digest=digest.removeprefix("sha256:"),
        refers_to=refers_to,
        refers_to_record=headers.get("WARC-Refers-To"),
        payload=payload if is_response else None,
    )


def _serialize_record(headers: Mapping, block: bytes) -> bytes:
    all_headers = {
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    return b"".join(
        [_VERSION, _serialize_headers(all_headers), b"\r\n", block, _BLANK_LINE]
    )


def _serialize_headers(headers: Mapping) -> bytes:
    return "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ).encode()


def _parse_headers(lines) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _digest(content: bytes) -> str:
    return f"sha256:{sha256(content).hexdigest()}"


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise MalformedFileError(message)
