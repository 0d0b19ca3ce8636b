"""Streaming record readers for ARC (versions 1 and 2) and WARC 1.1 (ISO 28500) files."""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from ferrybook.paths import resolve_arrow_path

# Record header patterns by ARC version. Legacy crawlers left spaces in URLs and content types.
_CAPTURE_PATTERN = (
    r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<content_type>.*)"
)
_ARC_HEADERS = {
    b"1": re.compile(rf"{_CAPTURE_PATTERN} (?P<length>\d+)"),
    b"2": re.compile(
        rf"{_CAPTURE_PATTERN} (?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d+)"
    ),
}
_FILE_HEADER = re.compile(rf"(?=filedesc://){_CAPTURE_PATTERN} (?P<length>\d+)")

_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_READ_BUFFER_BYTES = 2**20
# The zlib wbits value that selects the gzip format.
_GZIP_WBITS = 31
_GZIP_LEVEL = 3


@dataclass(frozen=True)
class ArcRecord:
    """A single ARC capture. ``offset`` is in uncompressed bytes, and ``date`` is in WARC date format."""

    offset: int
    url: str
    ip: str
    date: str
    content_type: str
    content: bytes
    truncated: bool


class ArcReader:
    """Iterates over the records of an ARC file, starting with the file header record.

    Lines that are not valid headers for the file's ARC version are skipped and counted in ``skipped_bytes``. If the
    file or gzip stream ends mid-record, the partial record is returned and marked as truncated. A file that is empty
    or truncated before its version field yields no records. Any other file without a known version raises
    ``ValueError``.
    """

    def __init__(self, uri: str) -> None:
        self._uri = uri
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        header_pattern, offset = _FILE_HEADER, 0
        with _open_archive(self._uri, may_be_cut=True) as stream:
            while line := stream.readline():
                fields = header_pattern.fullmatch(
                    line.decode(errors="replace").rstrip("\r\n")
                )
                if not fields or not (date := _warc_date(fields["date"])):
                    if header_pattern is _FILE_HEADER and (
                        line.endswith(b"\n") or not b"filedesc:".startswith(line[:9])
                    ):
                        raise ValueError(f"{self._uri} is not an ARC file")
                    self.skipped_bytes += len(line) if line.strip() else 0
                    offset += len(line)
                    continue
                content, content_type = (
                    _read(stream, int(fields["length"])),
                    fields["content_type"],
                )
                truncated = len(content) < int(fields["length"])
                if header_pattern is _FILE_HEADER:
                    if not content and (truncated or not line.endswith(b"\n")):
                        return
                    header_pattern, content_type = (
                        _ARC_HEADERS.get(content.partition(b" ")[0]),
                        "text/plain",
                    )
                    if header_pattern is None:
                        raise ValueError(f"{self._uri} has an unknown ARC version")
                yield ArcRecord(
                    offset,
                    fields["url"],
                    fields["ip"],
                    date,
                    content_type,
                    content,
                    truncated,
                )
                offset += len(line) + len(content)


def build_warc_member(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record as a standalone gzip member so readers can seek to it. Null fields are omitted."""
    lines = [
        f"{name}: {_CONTROL_CHARS.sub(' ', value)}"
        for name, value in fields.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return zlib.compress(
        b"".join([header.encode(), block, b"\r\n\r\n"]), _GZIP_LEVEL, wbits=_GZIP_WBITS
    )


def warc_records(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record, with lowercase field names. Raises ``ValueError`` on a corrupt record."""
    with _open_archive(uri) as stream:
        for version in filter(bytes.strip, stream):
            header_lines = [version]
            while (line := stream.readline()).strip():
                header_lines.append(line)
            fields = parse_headers(b"".join(header_lines))
            length = fields.get("content-length", "")
            block = (
                _read(stream, int(length))
                if version.startswith(b"WARC/") and length.isdecimal()
                else None
            )
            if block is None or len(block) < int(length):
                raise ValueError(f"{uri} holds a damaged WARC record")
            yield fields, block


def split_response(content: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Non-HTTP content is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    header_end = (
        match.end() if (match := _HEADER_TERMINATOR.search(content)) else len(content)
    )
    return content[:header_end], content[header_end:]


def parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, lowercasing their names. Duplicate fields keep the last value."""
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\n")[1:]
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


@contextmanager
def _open_archive(uri: str, may_be_cut: bool = False) -> Iterator[BinaryIO]:
    filesystem, path = resolve_arrow_path(uri)
    allow_truncated_gzip = may_be_cut and path.endswith(".gz")
    with filesystem.open_input_stream(
        path, compression=None if allow_truncated_gzip else "detect"
    ) as stream:
        buffered = io.BufferedReader(stream, _READ_BUFFER_BYTES)
        yield (
            io.BufferedReader(_TruncatedGzipReader(buffered), _READ_BUFFER_BYTES)
            if allow_truncated_gzip
            else buffered
        )


class _TruncatedGzipReader(io.RawIOBase):
    """Decompresses concatenated gzip members, treating truncation as EOF."""

    def __init__(self, compressed: BinaryIO) -> None:
        self._compressed = compressed
        self._member = zlib.decompressobj(_GZIP_WBITS)
        self._unread = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            if self._member.eof:
                self._member, self._unread = (
                    zlib.decompressobj(_GZIP_WBITS),
                    self._member.unused_data,
                )
            compressed_chunk = self._unread or self._compressed.read(
                io.DEFAULT_BUFFER_SIZE
            )
            chunk, self._unread = (
                self._member.decompress(compressed_chunk, len(buffer)),
                self._member.unconsumed_tail,
            )
            if chunk or not compressed_chunk:
                buffer[: len(chunk)] = chunk
                return len(chunk)


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length field cannot cause a huge up-front allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BUFFER_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _warc_date(arc_date: str) -> str | None:
    try:
        return (
            datetime.fromisoformat(f"{arc_date[:8]}T{arc_date[8:14]:0<6}").isoformat()
            + "Z"
        )
    except ValueError:
        return None
