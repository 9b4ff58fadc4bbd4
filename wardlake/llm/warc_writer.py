"""Write pages as WARC 1.1 records to indexed ZIP packages, deduplicating payloads."""

import hashlib
import json
import re
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, nullif, sha2

from wardlake.filesystem import Folder, literal_pattern
from wardlake.llm.corpus import map_rows
from wardlake.llm.warc_reader import ARCHIVE_FOLDER, INDEX_FOLDER, PAGE_ID_HEADER
from wardlake.llm.warc_records import GZIP_WINDOW
from wardlake.operators.joins import lookup_join
from wardlake.scratch import materialize
from wardlake.task_files import resolve_file_system

MANIFEST = "packages.parquet"
MIN_REVISIT_BYTES = 100
PACKAGE_BYTES = 1 << 30
# Cap the records per package because its index is sorted in memory.
PACKAGE_RECORDS = 100_000
COMPRESSION_LEVEL = 3

_ARCHIVE, _INDEX = "data.warc.gz", "index.cdxj"
# Standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record ID, so a revisit can reference its original response without a lookup."""
    return f"<{uuid5(NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _sort_key(url: str) -> str:
    """Return the SURT-style key (the URL with its host labels reversed) used to sort web archive indexes."""
    parts = re.match(r"[^:/]+://([^/?#]*)([^#]*)", url.lower())
    return (
        f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
        if parts
        else quote(url.lower(), safe=":")
    )


def _record(page: tuple, captured_at: datetime) -> tuple[bytes, dict]:
    """Serialise a page as an individually gzipped WARC record and return it with its index fields."""
    page_id, url, payload, size, digest, original_id = page
    url = quote(url or "about:blank", safe=string.punctuation)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_HEADER: page_id,
    }
    if original_id is None:
        block += payload
    else:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original_id, digest),
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = zlib.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n",
        COMPRESSION_LEVEL,
        GZIP_WINDOW,
    )
    mime = "text/html" if original_id is None else "warc/revisit"
    return record, {
        "url": url,
        "mime": mime,
        "status": 200,
        "digest": f"sha256:{digest}",
        "filename": _ARCHIVE,
    }


def _build_resource_entry(folder: str, name: str, sha256: str, size: int) -> dict:
    return {
        "name": name,
        "path": folder + name,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }


def _write_package(
    uri: str, pages: Iterator[tuple], captured_at: datetime, package_bytes: int
) -> int:
    """Stream pages into a package until it reaches the size or record limit, and return the number written."""
    fs, path = resolve_file_system(uri)
    fs.create_dir(path.rpartition("/")[0])
    index_lines = []
    offset = 0
    checksum = hashlib.sha256()
    with fs.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as file, ZipFile(file, "w") as package:
        with package.open(ARCHIVE_FOLDER + _ARCHIVE, "w", force_zip64=True) as archive:
            for page in islice(pages, PACKAGE_RECORDS):
                record, fields = _record(page, captured_at)
                fields |= {"offset": offset, "length": len(record)}
                index_lines.append(
                    f"{_sort_key(fields['url'])} {captured_at:%Y%m%d%H%M%S} {json.dumps(fields)}\n"
                )
                checksum.update(record)
                offset += archive.write(record)
                if offset >= package_bytes:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(INDEX_FOLDER + _INDEX, index, ZIP_DEFLATED, COMPRESSION_LEVEL)
        resources = [
            _build_resource_entry(
                ARCHIVE_FOLDER, _ARCHIVE, checksum.hexdigest(), offset
            ),
            _build_resource_entry(
                INDEX_FOLDER, _INDEX, hashlib.sha256(index).hexdigest(), len(index)
            ),
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(index_lines)


def _mark_duplicate_payloads(pages: DataFrame) -> DataFrame:
    """Add the payload's `size` and `digest`, plus `original`: for revisits, the ID of the page storing the payload."""
    payload = coalesce("html", lit("")).cast("binary")
    payloads = pages.select(
        col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumns(
        {"size": length("payload"), "digest": sha2("payload", 256)}
    )
    digests = materialize(payloads.select("page_id", "size", "digest"))
    candidates = digests.filter(col("size") >= MIN_REVISIT_BYTES)
    groups = candidates.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    duplicates = materialize(groups.filter("copies > 1").drop("copies"))
    joined = lookup_join(
        payloads, duplicates, "digest", "left", row_id="page_id", sample_from=digests
    )
    return joined.select(
        *payloads.columns, nullif("original", "page_id").alias("original")
    )


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to new packages in a shared folder.

    Payloads of at least `MIN_REVISIT_BYTES` are deduplicated: the lowest `page_id` is written as the response and the
    rest as revisit records. Returns a manifest with `package` and `records` columns and saves it in the folder, failing
    if one already exists. Each task attempt writes unique file names and only successful tasks appear in the manifest.
    Use the manifest to read the output, since a lost executor may leave orphaned files.

    Null `html` becomes an empty payload, a missing URL becomes `about:blank`, and whitespace and control characters in
    URLs are percent-encoded. A row with a null ID becomes a revisit if a page with an ID has the same payload.
    Duplicate rows are all written, and those tied for the lowest ID are all responses. Payloads are never truncated,
    other columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    root = Folder(spark, folder).uri
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_row in rows:
            package = f"{root}/{uuid4().hex}.wacz"
            yield package, _write_package(
                package, chain([first_row], rows), captured_at_utc, package_bytes
            )

    manifest = map_rows(
        _mark_duplicate_payloads(pages), write_partition, "package string, records long"
    )
    manifest.write.parquet(f"{root}/{MANIFEST}")
    return spark.read.schema(manifest.schema).parquet(
        literal_pattern(f"{root}/{MANIFEST}")
    )
