"""Build, parse and serialise Web ARChive (WARC) 1.1 records. Runs on executors."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

# Extension headers: a record's source row and, for a revisit, the original page and payload size.
PAGE_ID_HEADER = "WARC-Page-ID"
REFERS_TO_PAGE_ID_HEADER = "WARC-Refers-To-Page-ID"
PAYLOAD_LENGTH_HEADER = "WARC-Payload-Length"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_MAX_READ_BYTES = 1 << 24


@dataclass(frozen=True)
class Record:
    """A WARC record, consisting of ordered header fields and a content block."""

    fields: tuple[tuple[str, str], ...]
    block: bytes
    version: str = "WARC/1.1"

    def get(self, name: str) -> str | None:
        """Return the first value of a field (case-insensitive). Invalid UTF-8 becomes ``?``."""
        name = name.lower()
        value = next((value for key, value in self.fields if key.lower() == name), None)
        return value and value.encode(errors="replace").decode()

    def number(self, name: str) -> int | None:
        """Return a field as an integer, or None if it is missing."""
        return None if (value := self.get(name)) is None else int(value)

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        if not (self.get("Content-Type") or "").startswith("application/http"):
            return self.block
        return (
            self.block[separator.end() :]
            if (separator := _HEADER_END.search(self.block))
            else b""
        )

    def changed(self, updates: Mapping[str, object], block: bytes) -> "Record":
        """Return a copy with a new block and updated fields. A value of None removes the field."""
        updates = {**updates, "Content-Length": len(block)}
        updated_names = {name.lower() for name in updates}
        unchanged_fields = [
            (name, value)
            for name, value in self.fields
            if name.lower() not in updated_names
        ]
        updated_fields = [
            (name, str(value)) for name, value in updates.items() if value is not None
        ]
        return Record((*unchanged_fields, *updated_fields), block)

    def to_bytes(self) -> bytes:
        """Serialise the record in WARC format."""
        lines = [
            self.version,
            *(f"{name}: {value}" for name, value in self.fields),
            "",
            "",
        ]
        return (
            "\r\n".join(lines).encode(errors="surrogateescape")
            + self.block
            + b"\r\n\r\n"
        )


def payload_digest(payload: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def response(
    record_id: str, date: str, page_id: int | None, url: str | None, html: bytes
) -> Record:
    """Build a response record, percent-encoding spaces and control characters in ``url``."""
    target_uri = _INVALID_URI_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest(html)}",
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return Record((), b"").changed(fields, _HTTP_HEADER_TEMPLATE % len(html) + html)


def revisit(record: Record, original: Mapping[str, object]) -> Record:
    """Convert ``record`` to a revisit that drops the duplicate payload and refers to ``original``."""
    payload = record.payload
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": None,
        REFERS_TO_PAGE_ID_HEADER: original["page_id"],
        PAYLOAD_LENGTH_HEADER: len(payload),
    }
    return record.changed(fields, record.block[: len(record.block) - len(payload)])


def describe(record: Record) -> dict[str, object]:
    """Return the catalog metadata of a record.

    Size and digest are computed from the payload, or read from the headers for a revisit.
    """
    record_type = record.get("WARC-Type")
    if record_type == "revisit":
        digest = (record.get("WARC-Payload-Digest") or "").removeprefix("sha1:") or None
        size = record.number(PAYLOAD_LENGTH_HEADER)
    else:
        payload = record.payload
        digest = payload_digest(payload)
        size = len(payload)
    return {
        "record_id": record.get("WARC-Record-ID"),
        "record_type": record_type,
        "page_id": record.number(PAGE_ID_HEADER),
        "url": record.get("WARC-Target-URI"),
        "date": record.get("WARC-Date"),
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": record.number(REFERS_TO_PAGE_ID_HEADER),
    }


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, holding one in memory at a time."""
    while line := stream.readline(_MAX_READ_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Not the start of a record: {line[:40]!r}")
        header = Record(_read_fields(stream), b"")
        length = header.number("Content-Length")
        if length is None or length < 0:
            raise ValueError("A record does not state its length")
        yield Record(header.fields, _read_block(stream, length), line.decode().strip())


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, _MAX_READ_BYTES))):
            raise EOFError("The archive ends inside a record")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_fields(stream: BinaryIO) -> tuple[tuple[str, str], ...]:
    fields = []
    while (
        line := stream.readline(_MAX_READ_BYTES)
        .decode(errors="surrogateescape")
        .rstrip("\r\n")
    ):
        if line[0] in " \t" and fields:
            name, value = fields.pop()
            value = f"{value} {line.lstrip()}"
        else:
            name, _, value = line.partition(":")
        fields.append((name, value.strip(" \t")))
    return tuple(fields)
