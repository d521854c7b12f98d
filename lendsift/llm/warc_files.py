"""Executor-side WARC file I/O: rewrite an archive record by record, or read its gzip members."""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

INDEX_SUFFIX = ".idx"
RECORD_END = b"\r\n\r\n"

_BUFFER_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def rewrite_archive(source_uri: str, folder_uri: str, name: str) -> tuple[int, int]:
    """Write a seekable archive and its index to a directory; return its record and byte counts.

    The source is decompressed in one streaming pass, so neither it nor a record must fit in memory.
    """
    n_records = 0
    target_uri = f"{folder_uri}/{quote(name)}"
    with (
        _open_input(source_uri) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as source,
        _atomic_write(target_uri + INDEX_SUFFIX) as index,
        _atomic_write(target_uri) as archive,
    ):
        offset = 0
        try:
            while header := _read_header(source):
                fields = parse_fields(header)
                length = sum(
                    map(
                        archive.write,
                        _compress_member(_iter_record_parts(header, fields, source)),
                    )
                )
                index.write(_format_index_line(name, offset, length, fields))
                offset += length
                n_records += 1
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(
                f"{source_uri} is broken at record {n_records}: {error}"
            ) from error
    return n_records, offset


def read_members(uri: str, byte_ranges: Iterable[tuple[int, int]]) -> Iterator[bytes]:
    """Yield the decompressed record from the gzip member at each ``(offset, length)`` range."""
    with _open_input(uri) as archive:
        for offset, length in byte_ranges:
            archive.seek(offset)
            yield zlib.decompress(archive.read(length), _GZIP_FORMAT)


def split_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Split a record into its WARC header fields, HTTP header fields (if any) and payload."""
    stream = io.BytesIO(record.removesuffix(RECORD_END))
    fields = parse_fields(_read_header(stream))
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_header = b"".join(_iter_header_lines(stream)) if is_http else b""
    return fields, parse_fields(http_header), stream.read()


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse ``Name: value`` fields after the first line, unfolding lines and lowercasing names."""
    text = header.decode(errors="replace").replace("\r\n", "\n")
    lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")[1:]
    fields = (line.partition(":") for line in lines if ":" in line)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _iter_header_lines(stream: BinaryIO) -> Iterator[bytes]:
    remaining_bytes = _MAX_HEADER_BYTES
    while line := stream.readline(remaining_bytes):
        yield line
        if line in (b"\r\n", b"\n"):
            return
        remaining_bytes -= len(line)


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header and its terminating blank line; return empty bytes at EOF."""
    while (header := b"".join(_iter_header_lines(stream))) in (b"\r\n", b"\n"):
        continue
    if header and not (
        header.startswith(b"WARC/") and header.endswith((b"\n\r\n", b"\n\n"))
    ):
        raise ValueError(f"{header[:40]!r} doesn't begin a whole record header")
    return header


def _iter_record_parts(
    header: bytes, fields: dict[str, str], stream: BinaryIO
) -> Iterator[bytes]:
    """Yield a record in chunks. Content-Length alone determines where its content block ends."""
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record lacks its Content-Length")
    yield header
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, _BUFFER_BYTES))
        if not chunk:
            raise EOFError(f"a record lacks its last {remaining_bytes} bytes")
        yield chunk
        remaining_bytes -= len(chunk)
    yield RECORD_END


def _compress_member(chunks: Iterable[bytes]) -> Iterator[bytes]:
    compressor = zlib.compressobj(wbits=_GZIP_FORMAT)
    yield from map(compressor.compress, chunks)
    yield compressor.flush()


def _format_index_line(
    archive_name: str, offset: int, length: int, fields: dict[str, str]
) -> bytes:
    entry = {
        "archive": archive_name,
        "offset": offset,
        "length": length,
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
    }
    return f"{json.dumps(entry)}\n".encode()


def _open_input(uri: str) -> BinaryIO:
    file_system, path = fs.FileSystem.from_uri(uri)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden per-attempt file and move it into place, so task retries are safe."""
    file_system, path = fs.FileSystem.from_uri(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_attempt-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, path)
