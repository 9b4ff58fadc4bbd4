"""Read the members of a ZIP or ZIP64 archive using range reads, following the public .ZIP format specification."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated, corrupt, or not in the expected format."""


class _RecordLayout(NamedTuple):
    """A ZIP record's signature and the struct format of the fields that follow it. Unused fields are skipped."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise CorruptArchiveError(
                f"The ZIP structure {self.signature!r} is missing"
            )
        return struct.unpack_from(self.layout, data, offset + len(self.signature))


_END_OF_CENTRAL_DIR = _RecordLayout(b"PK\x05\x06", "<6xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
_ZIP64_END_OF_CENTRAL_DIR = _RecordLayout(b"PK\x06\x06", "<28xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<4xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11


class ZipMember(NamedTuple):
    name: str
    method: int
    crc32: int
    stored_bytes: int
    header_offset: int


def read_range(file: pa.NativeFile, start: int, length: int) -> bytes:
    data = (
        file.read_at(length, start)
        if 0 <= start <= start + length <= file.size()
        else b""
    )
    if len(data) != length:
        raise CorruptArchiveError(
            f"The {length} bytes from {start} on lie outside the file"
        )
    return data


def _locate_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        file.size(), _ZIP64_LOCATOR.size + _END_OF_CENTRAL_DIR.size + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_size, tail_size)

    # The archive comment may also contain the signature, so look for the record whose comment ends exactly at EOF.
    pos = tail.rfind(
        _END_OF_CENTRAL_DIR.signature,
        0,
        max(
            len(tail) - _END_OF_CENTRAL_DIR.size + len(_END_OF_CENTRAL_DIR.signature), 0
        ),
    )
    while pos >= 0 and pos + _END_OF_CENTRAL_DIR.size + _END_OF_CENTRAL_DIR.unpack(
        tail, pos
    )[-1] != len(tail):
        pos = tail.rfind(_END_OF_CENTRAL_DIR.signature, 0, pos)
    if pos < 0:
        raise CorruptArchiveError("The file does not end with a ZIP directory")
    if pos >= _ZIP64_LOCATOR.size and tail.startswith(
        _ZIP64_LOCATOR.signature, pos - _ZIP64_LOCATOR.size
    ):
        (offset,) = _ZIP64_LOCATOR.unpack(tail, pos - _ZIP64_LOCATOR.size)
        return _ZIP64_END_OF_CENTRAL_DIR.unpack(
            read_range(file, offset, _ZIP64_END_OF_CENTRAL_DIR.size)
        )
    return _END_OF_CENTRAL_DIR.unpack(tail, pos)[:3]


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace sentinels with values from the ZIP64 extra field, which stores only those that overflow 32 bits."""
    num_missing = values.count(_ZIP64_SENTINEL)
    while num_missing and len(extra) >= 4 + 8 * num_missing:
        field_id, field_size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(struct.unpack_from(f"<{num_missing}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + field_size :]
    if num_missing:
        raise CorruptArchiveError("A directory entry lacks its ZIP64 field")
    return values


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """List the archive's members, reading only the end of the file and the central directory."""
    num_entries, size, offset = _locate_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = []
    for _ in range(num_entries):
        entry = _DIRECTORY_ENTRY.unpack(directory, pos)
        (
            flags,
            method,
            crc32,
            stored_size,
            original_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = entry
        name_pos = pos + _DIRECTORY_ENTRY.size
        extra_pos = name_pos + name_len
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        _, stored_size, header_offset = _resolve_zip64_values(
            [original_size, stored_size, header_offset],
            directory[extra_pos : extra_pos + extra_len],
        )
        members.append(ZipMember(name, method, crc32, stored_size, header_offset))
        pos = extra_pos + extra_len + comment_len
    return members


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset using its local header, which may differ in length from its directory entry."""
    name_len, extra_len = _LOCAL_HEADER.unpack(
        read_range(file, member.header_offset, _LOCAL_HEADER.size)
    )
    return member.header_offset + _LOCAL_HEADER.size + name_len + extra_len


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
    yield decompressor.flush()


def stream_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a member's uncompressed content in chunks. The CRC is verified after the last chunk."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} uses the unsupported compression method {member.method}"
        )
    start = read_data_offset(file, member)
    end = start + member.stored_bytes
    chunks = (
        read_range(file, pos, min(CHUNK_BYTES, end - pos))
        for pos in range(start, end, CHUNK_BYTES)
    )
    crc32 = 0
    for chunk in (
        chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)
    ):
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise CorruptArchiveError(f"{member.name} does not match its checksum")
