"""Record-by-record parsing and conversion for legacy ARC (versions 1 and 2) and WARC (ISO 28500) files."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from itertools import count
from typing import BinaryIO
from urllib.parse import quote

_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 24

# ARC header patterns by version. Old crawlers left spaces in URLs and content types, so anchor on the date.
_ARC_START = rb"(?P<url>.*?) (?P<ip>\S+) (?P<date>\d{8,14}) "
_ARC_HEADERS = {
    b"1": re.compile(_ARC_START + rb"(?:(?P<type>.*) )?(?P<length>\d{1,18})"),
    b"2": re.compile(
        _ARC_START
        + rb"(?P<type>.*?) (?:\d+|-) \S+ .+ (?:\d+|-) \S+ (?P<length>\d{1,18})"
    ),
}
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class DamagedArchiveError(ValueError):
    """Raised when a corrupt record prevents reading the rest of an archive."""


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record and its derived WARC fields. Record 0 is the ``filedesc`` file header."""

    file_name: str
    number: int
    url: str
    ip: str
    date: str
    content_type: str
    block: bytes

    @property
    def record_id(self) -> str:
        """Deterministic record id, so converting a file again produces the same identifiers."""
        name = f"{self.file_name} {self.number} {self.url} {self.date}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"

    @cached_property
    def http_head(self) -> bytes:
        return extract_http_head(self.block)

    @property
    def payload(self) -> bytes:
        return self.block[len(self.http_head) :]

    @property
    def record_type(self) -> str:
        if self.number == 0:
            return "warcinfo"
        return (
            "response" if self.http_head or self.url.startswith("dns:") else "resource"
        )


def extract_http_head(block: bytes) -> bytes:
    """Return a block's HTTP status line and headers, or empty bytes if it isn't an HTTP response."""
    if not block.startswith(b"HTTP/"):
        return b""
    separator = _HTTP_HEADER_END.search(block)
    return block[: separator.end()] if separator else block


def read_arc(stream: BinaryIO, file_name: str) -> Iterator[ArcRecord]:
    """Yield ARC records using their declared lengths, so payload bytes are never parsed as a header."""
    # The version 1 pattern matches the first line of either version; that record's block gives the actual version.
    pattern = _ARC_HEADERS[b"1"]
    for record_no in count():
        line = _read_nonblank_line(stream)
        if not line:
            return
        header = pattern.fullmatch(line)
        if not header or (record_no == 0 and not line.startswith(b"filedesc:")):
            raise DamagedArchiveError(f"record {record_no} has no valid ARC header")
        block = _read_block(stream, int(header["length"]), record_no)
        if line.startswith(b"filedesc:") and not (
            pattern := _ARC_HEADERS.get(block.partition(b" ")[0])
        ):
            raise DamagedArchiveError(
                f"record {record_no} names an unknown ARC version"
            )
        url = quote(header["url"], _URI_CHARACTERS)
        ip = quote(header["ip"], ":")
        content_type = quote(header["type"] or b"", _URI_CHARACTERS + ' "')
        yield ArcRecord(
            file_name,
            record_no,
            url,
            ip,
            _to_iso_date(header["date"].decode(), record_no),
            content_type,
            block,
        )


def to_warc(record: ArcRecord, original: dict | None = None) -> bytes:
    """Serialize a record as a WARC gzip member, writing a revisit if given an ``original`` with the same payload."""
    block = record.http_head if original else record.block
    content_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    headers = {
        "WARC-Type": "revisit" if original else record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.date,
    }
    if record.record_type == "warcinfo":
        content_type = "application/warc-fields"
        block = (
            b"format: WARC File Format 1.1\r\nconverted-from: %s\r\ndescription: %s\r\n"
            % (
                quote(record.file_name).encode(),
                b" ".join(record.block.split()),
            )
        )
    else:
        headers |= {
            "WARC-Target-URI": record.url,
            "WARC-Payload-Digest": labelled_digest(record.payload),
        }
        if record.ip not in ("-", "0", "0.0.0.0"):
            headers["WARC-IP-Address"] = record.ip
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    headers |= {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Type": (
            _HTTP_RESPONSE_CONTENT_TYPE if record.http_head else content_type
        ),
        "Content-Length": len(block),
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return zlib.compress(
        b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header_text.encode(), block),
        level=1,
        wbits=31,
    )


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lower-case name, and its block, verifying any SHA-1 block digest."""
    for record_no in count():
        version = _read_nonblank_line(stream)
        if not version:
            return
        headers, name = {}, ""
        while (
            line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip()
        ):
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip()
            else:
                raw_name, _, value = line.partition(":")
                headers[name := raw_name.lower()] = value.strip()
        if (
            not version.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise DamagedArchiveError(f"record {record_no} has no valid WARC header")
        block = _read_block(stream, int(headers["content-length"]), record_no)
        if hex_digest(headers.get("warc-block-digest")) not in (
            None,
            hashlib.sha1(block).hexdigest(),
        ):
            raise DamagedArchiveError(f"record {record_no} doesn't match its digest")
        yield headers, block


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def hex_digest(digest_header: str | None) -> str | None:
    """Convert a SHA-1 digest header to lower-case hex. Return ``None`` if it is missing or not SHA-1."""
    algorithm, _, value = (digest_header or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def _read_nonblank_line(stream: BinaryIO) -> bytes:
    """Return the next non-blank line, or empty bytes at EOF."""
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    return line.rstrip()


def _read_block(stream: BinaryIO, length: int, record_no: int) -> bytes:
    """Read a block in chunks, so a corrupt declared length can't trigger a huge up-front allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise DamagedArchiveError(
            f"record {record_no} is shorter than its declared length"
        )
    return b"".join(chunks)


def _to_iso_date(digits: str, record_no: int) -> str:
    try:
        return (
            datetime.fromisoformat(
                f"{digits[:8]}T{digits[8:].ljust(6, '0')}"
            ).isoformat()
            + "Z"
        )
    except ValueError:
        raise DamagedArchiveError(
            f"record {record_no} has the impossible date {digits}"
        ) from None
