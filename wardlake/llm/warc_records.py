"""Parse uncompressed or individually gzipped WARC records, and scan unindexed archives for record boundaries."""

import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa

from wardlake.llm.zip_directory import CHUNK_BYTES, CorruptArchiveError, read_range

GZIP_WINDOW = 16 + zlib.MAX_WBITS
# Scans decompress this many input bytes at a time, which bounds memory use even for highly compressible records.
PIECE_BYTES = 8 << 10

_GZIP_MAGIC = b"\x1f\x8b"
_VERSION = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    _, *lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def parse_record(data: bytes) -> tuple[dict[str, str], str | None, bytes]:
    """Parse a record into its WARC headers (keyed by lowercase name), HTTP headers (if any) and raw payload."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WINDOW)
    raw_headers, _, body = data.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    if not raw_headers.startswith(_VERSION) or not 0 <= int(
        headers.get("content-length", -1)
    ) <= len(body):
        raise CorruptArchiveError("An indexed range is not a whole WARC record")
    block = body[: int(headers["content-length"])]
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, None, block
    http_headers, _, payload = block.partition(_BLANK_LINE)
    return headers, http_headers.decode("latin-1"), payload


def _scan_uncompressed_record(pieces: Iterator[bytes]) -> tuple[dict[str, str], int]:
    """Return the headers and length of the first record in `pieces` without reading its content block."""
    data = b""
    for piece in pieces:
        data += piece
        if _BLANK_LINE in data or not _VERSION.startswith(data[: len(_VERSION)]):
            break
    raw_headers, separator, _ = data.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    if not (
        separator
        and raw_headers.startswith(_VERSION)
        and headers.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(
            "An archive holds something that is not a WARC record"
        )
    return headers, len(raw_headers) + int(headers["content-length"]) + 2 * len(
        _BLANK_LINE
    )


def _scan_compressed_record(pieces: Iterator[bytes]) -> tuple[dict[str, str], int]:
    """Return the WARC headers and compressed length of the first gzip member in `pieces`."""
    decompressor, compressed_size, uncompressed_size = (
        zlib.decompressobj(GZIP_WINDOW),
        0,
        0,
    )

    def iter_decompressed() -> Iterator[bytes]:
        nonlocal compressed_size, uncompressed_size
        for piece in pieces:
            data = decompressor.decompress(piece)
            compressed_size += len(piece) - len(decompressor.unused_data)
            uncompressed_size += len(data)
            yield data
            if decompressor.eof:
                return
        raise CorruptArchiveError("An archive ends inside a record")

    stream = iter_decompressed()
    headers, length = _scan_uncompressed_record(stream)
    deque(stream, maxlen=0)
    if uncompressed_size > length:
        raise CorruptArchiveError(
            "Several records are compressed together, so they cannot be read by range"
        )
    return headers, compressed_size


def scan_records(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[dict[str, str], int, int]]:
    """Yield the headers, offset and length of each record between byte offsets `start` and `end` of `file`."""

    @lru_cache(maxsize=1)
    def read_chunk(offset: int) -> bytes:
        return read_range(file, offset, min(CHUNK_BYTES, end - offset))

    def stream_from(offset: int) -> Iterator[bytes]:
        while offset < end:
            offset_in_chunk = (offset - start) % CHUNK_BYTES
            yield (
                piece := read_chunk(offset - offset_in_chunk)[
                    offset_in_chunk : offset_in_chunk + PIECE_BYTES
                ]
            )
            offset += len(piece)

    position = start
    while position < end:
        scan_fn = (
            _scan_compressed_record
            if next(stream_from(position))[0] == _GZIP_MAGIC[0]
            else _scan_uncompressed_record
        )
        headers, length = scan_fn(stream_from(position))
        if position + length > end:
            raise CorruptArchiveError("An archive ends inside a record")
        yield headers, position, length
        position += length
