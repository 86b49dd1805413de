"""Serialise and parse individual WARC 1.1 (ISO 28500) records for pages fetched over HTTP."""

import base64
import string
from typing import NamedTuple
from urllib.parse import quote

# The WARC version line, and the standard profile URI for revisits with an identical payload.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_TERMINATOR = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"


class Record(NamedTuple):
    """A page's WARC record. A revisit sets `refers_to` to the id of the record that stores its `payload`."""

    record_id: str
    page_id: int | None
    url: str | None
    refers_to: str | None
    payload_digest: str
    payload_bytes: int
    payload: bytes | None


def format_record(record: Record, date: str) -> bytes:
    """Serialise a record to bytes, percent-encoding invalid URI characters in its URL, such as whitespace."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record.payload_bytes}"
    block = (
        http_header.encode()
        + _HEADER_TERMINATOR
        + (b"" if record.refers_to else record.payload)
    )
    fields = {
        "WARC-Type": "revisit" if record.refers_to else "response",
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": (
            _PLACEHOLDER_URL
            if record.url is None
            else quote(record.url, safe=string.punctuation)
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(record.payload_digest)).decode(),
        "WARC-Profile": record.refers_to and _REVISIT_PROFILE,
        "WARC-Refers-To": record.refers_to and f"<{record.refers_to}>",
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            _VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def parse_record(content: bytes, offset: int) -> tuple[Record, int]:
    """Parse the record written by `format_record` at `offset`, and return it with the next record's offset."""
    version, fields, block_start = _parse_header(content, offset)
    if version != _VERSION:
        raise ValueError(f"no WARC record begins at byte {offset}")
    _, http_fields, payload_start = _parse_header(content, block_start)
    end = block_start + int(fields["Content-Length"])
    if not content.startswith(_HEADER_TERMINATOR, end):
        raise ValueError(
            f"the WARC record at byte {offset} does not have its stated length"
        )
    is_revisit = fields["WARC-Type"] == "revisit"
    record = Record(
        record_id=fields["WARC-Record-ID"][1:-1],
        page_id=int(fields["Page-ID"]) if "Page-ID" in fields else None,
        url=(
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        refers_to=fields["WARC-Refers-To"][1:-1] if is_revisit else None,
        payload_digest=base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        payload_bytes=int(http_fields["Content-Length"]),
        payload=None if is_revisit else content[payload_start:end],
    )
    return record, end + len(_HEADER_TERMINATOR)


def _parse_header(content: bytes, offset: int) -> tuple[str, dict[str, str], int]:
    """Parse the header at `offset` and return its start line, its fields and the offset of the body."""
    end = content.index(_HEADER_TERMINATOR, offset)
    start_line, *lines = content[offset:end].decode().split("\r\n")
    return (
        start_line,
        dict(line.partition(": ")[::2] for line in lines),
        end + len(_HEADER_TERMINATOR),
    )
