"""Serialisation and parsing of WARC 1.1 records (ISO 28500), with executor-side file I/O helpers."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

LINE_END = b"\r\n"
RECORD_END = LINE_END * 2
MAX_HEADER_BYTES = 16 * 1024 * 1024
CHUNK_BYTES = 1024 * 1024


class CorruptArchiveError(ValueError):
    """Raised when the next record in the stream is malformed or truncated."""


def serialise_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header with its terminating blank line, omitting fields that are None."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + RECORD_END


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        serialise_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + RECORD_END
    )


def read_header(stream: BinaryIO) -> bytes:
    """Read the next header and its terminating blank line, skipping leading blank lines. Return empty bytes at EOF."""
    while (line := stream.readline(MAX_HEADER_BYTES)) in (LINE_END, b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError("A record does not begin with its version.")
    header = bytearray(line)
    while header and line not in (LINE_END, b"\n"):
        line = stream.readline(MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > MAX_HEADER_BYTES:
            raise CorruptArchiveError("A header does not end.")
    return bytes(header)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lowercase field name, joining folded lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    parts = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in parts
        if colon
    }


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block that follows a header, in chunks."""
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise CorruptArchiveError("A record does not state its length.")
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("A record is cut short.")
        remaining_bytes -= len(chunk)
        yield chunk


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Strip the HTTP header, if any, from a block. Transfer and content encodings are not decoded."""
    if not fields.get("content-type", "").startswith("application/http"):
        return block
    blank_line = re.search(rb"\r?\n\r?\n", block)
    return block[blank_line.end() :] if blank_line else b""


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (scheme-qualified and unescaped) to an Arrow filesystem and path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> BinaryIO:
    filesystem, fs_path = _locate(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def new_file(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temp file and rename on success, so failed or duplicate tasks never expose a partial file."""
    filesystem, fs_path = _locate(path)
    folder, _, name = fs_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
