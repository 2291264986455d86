"""Serialize and parse WARC records, uncompressed or as one gzip member each. Runs on executors.

Each member written here stores its length in the gzip extra field 'sl', following the WARC drafts
and GNU Wget. This lets readers skip a record without decompressing it.
"""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

# Gzip header: magic, deflate method, FEXTRA flag, MTIME, XFL, OS, XLEN, subfield ID and length.
_MEMBER_HEADER_PREFIX = (
    b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + b"\x0c\x00" + b"sl\x08\x00"
)
_MEMBER_SIZES_FORMAT = "<II"
_MEMBER_HEADER_BYTES = len(_MEMBER_HEADER_PREFIX) + struct.calcsize(
    _MEMBER_SIZES_FORMAT
)

# Decompression buffer size for reading headers, which rarely exceed it.
_HEADER_BUFFER_BYTES = 1024


def format_record(
    headers: Mapping[str, object], block: bytes, level: int | None
) -> bytes:
    """Serialize a record as a gzip member at compression `level`, or uncompressed if None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    record = b"".join(
        [b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", block, b"\r\n\r\n"]
    )
    if level is None:
        return record
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack(_MEMBER_SIZES_FORMAT, zlib.crc32(record), len(record))
    member_size = _MEMBER_HEADER_BYTES + len(compressed) + len(trailer)
    sizes = struct.pack(_MEMBER_SIZES_FORMAT, member_size, len(record))
    return b"".join([_MEMBER_HEADER_PREFIX, sizes, compressed, trailer])


def scan_records(
    file: BinaryIO, offset: int = 0
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's headers (lowercase keys) and a lazy block reader, from byte `offset`.

    Blocks not read before advancing are skipped: by seeking in uncompressed files and in members
    with a stored length, otherwise by decompressing in small chunks. A truncated or malformed file
    raises ValueError, EOFError, OSError or zlib.error at the point of corruption.
    """
    file_size = file.seek(0, io.SEEK_END)
    file.seek(offset)
    while member_size := _parse_member_size(
        member_header := file.read(_MEMBER_HEADER_BYTES)
    ):
        if offset + member_size > file_size:
            raise EOFError("the file ends within a record")
        headers = _read_headers(
            io.BufferedReader(_DeflateReader(file), _HEADER_BUFFER_BYTES)
        )

        def decompress_block(
            member_offset: int = offset, size: int = member_size
        ) -> bytes:
            file.seek(member_offset)
            record = io.BytesIO(zlib.decompress(file.read(size), 16 + zlib.MAX_WBITS))
            return _read_exactly(record, _parse_content_length(_read_headers(record)))

        if headers is not None:
            yield headers, decompress_block
        offset = file.seek(offset + member_size)

    file.seek(offset)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if member_header[:2] == _MEMBER_HEADER_PREFIX[:2]
        else file
    )
    while (headers := _read_headers(stream)) is not None:
        size = _parse_content_length(headers)
        block_end = stream.tell() + size
        yield headers, lambda size=size: _read_exactly(stream, size)
        if stream.tell() < block_end:
            stream.seek(block_end - 1)
            _read_exactly(stream, 1)


def split_http(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Parse an HTTP message into its status (None for a request), headers and dechunked body."""
    message = io.BytesIO(block)
    version, _, rest = message.readline().partition(b" ")
    status = (
        int(rest[:3]) if version.startswith(b"HTTP/") and rest[:3].isdigit() else None
    )
    headers = _read_fields(message)
    body = message.read()
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    return status, headers, body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Return it unchanged on failure, as some crawlers store it decoded."""
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(_read_exactly(stream, size))
            stream.readline()
    except (ValueError, EOFError, OverflowError):
        return body
    return b"".join(chunks)


class _DeflateReader(io.RawIOBase):
    """Lazily decompresses the deflate stream at a file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                _HEADER_BUFFER_BYTES
            )
            if not compressed:
                raise EOFError("the file ends within a record")
            data = self._inflater.decompress(compressed, len(buffer))
        buffer[: len(data)] = data
        return len(data)


def _parse_member_size(header: bytes) -> int:
    """Return the member size stored in a gzip header, or 0 if absent."""
    has_size = (
        header[:4] == _MEMBER_HEADER_PREFIX[:4]
        and header[10:16] == _MEMBER_HEADER_PREFIX[10:]
    )
    return int.from_bytes(header[16:20], "little") if has_size else 0


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    while (line := stream.readline(_HEADER_BUFFER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    headers = _read_fields(stream)
    _parse_content_length(headers)
    return headers


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the first blank line, merging folded lines and repeated fields."""
    fields, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _parse_content_length(headers: Mapping[str, str]) -> int:
    raw_length = headers.get("content-length", "")
    if not raw_length.isdecimal() or len(raw_length) > 18:
        raise ValueError(f"a record has the Content-Length {raw_length!r}")
    return int(raw_length)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read `size` bytes in chunks, so a corrupt length fails at EOF rather than on allocation."""
    chunks = []
    while size > 0:
        chunks.append(stream.read(min(size, 1 << 24)))
        if not chunks[-1]:
            raise EOFError("the file ends within a record")
        size -= len(chunks[-1])
    return b"".join(chunks)
