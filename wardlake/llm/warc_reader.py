"""Read web archives packaged as ZIP files (the WACZ layout) without extracting them.

A package stores its WARC files as uncompressed ZIP members under `archive/` and indexes their records in CDXJ files
under `indexes/`. `read_index` turns the ZIP directories and indexes into a DataFrame of byte ranges, which can be
filtered and joined like any other. `read_records` then fetches only the remaining ranges, distributing the reads across
the cluster regardless of package size. Unindexed archives are scanned to find their ranges.
"""

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    lower,
    sha2,
    try_element_at,
    when,
)

from wardlake.filesystem import Folder
from wardlake.llm import zip_directory
from wardlake.llm.corpus import map_rows
from wardlake.llm.warc_records import GZIP_WINDOW, parse_record, scan_records
from wardlake.llm.zip_directory import CorruptArchiveError
from wardlake.operators.joins import lookup_join
from wardlake.scratch import materialize
from wardlake.task_files import resolve_file_system, list_files

ARCHIVE_FOLDER = "archive/"
INDEX_FOLDER = "indexes/"
PAGE_ID_HEADER = "Page-ID"
# Packages are distributed to tasks in byte-range splits, and nearby records are coalesced into a single request.
READ_SPLIT_BYTES = 4 << 20
MAX_GAP_BYTES = 64 << 10

_RECORD_SCHEMA = """package string, start long, record_type string, record_id string, url string, refers_to string,
    headers map<string, string>, http_headers string, payload binary"""


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    fs, path = resolve_file_system(package)
    with fs.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise CorruptArchiveError(f"{package}: {error}") from error


def _lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def iter_index_entries(file: pa.NativeFile) -> Iterator[tuple]:
    """Yield each record's archive name, URL, timestamp, MIME type, offset within the package and length."""
    members = [
        member for member in zip_directory.read_directory(file) if member.stored_bytes
    ]
    archives = {
        m.name.removeprefix(ARCHIVE_FOLDER): m
        for m in members
        if m.name.startswith(ARCHIVE_FOLDER)
    }
    indexes = [
        m for m in members if re.fullmatch(rf"{INDEX_FOLDER}.*\.cdxj?(\.gz)?", m.name)
    ]
    if any(archive.method != zip_directory.STORED for archive in archives.values()):
        raise CorruptArchiveError(
            "An archive is compressed as a ZIP member, so its records cannot be read by range"
        )
    data_offsets = {
        name: zip_directory.read_data_offset(file, archive)
        for name, archive in archives.items()
    }

    unindexed = dict(archives)
    for index in indexes:
        chunks = zip_directory.stream_member(file, index)
        for line in _lines(
            zip_directory.inflate(chunks, GZIP_WINDOW)
            if index.name.endswith(".gz")
            else chunks
        ):
            if not line.strip() or line.startswith(b"!meta "):
                continue
            _, timestamp, fields = line.decode().split(" ", 2)
            entry = json.loads(fields)
            name, offset, length = (
                entry["filename"],
                int(entry["offset"]),
                int(entry["length"]),
            )
            if (
                name not in archives
                or not 0 <= offset < offset + length <= archives[name].stored_bytes
            ):
                raise CorruptArchiveError(f"The index points outside {name}")
            unindexed.pop(name, None)
            yield name, entry.get("url"), timestamp, entry.get("mime"), data_offsets[
                name
            ] + offset, length

    for name, archive in unindexed.items():
        for headers, start, length in scan_records(
            file, data_offsets[name], data_offsets[name] + archive.stored_bytes
        ):
            timestamp = re.sub(r"\D", "", headers.get("warc-date", "")) or None
            url, mime = map(
                headers.get, ("warc-target-uri", "warc-identified-payload-type")
            )
            yield name, url, timestamp, mime, start, length


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) byte ranges so that each group can be fetched in a single read."""
    group = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > MAX_GAP_BYTES or end - group[0][0] > READ_SPLIT_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    yield group


def _fetch_records(entries: Iterator[tuple]) -> Iterator[tuple]:
    for package, ranges in groupby(entries, lambda entry: entry[0]):
        with _open_package(package) as file:
            for request in _coalesce_ranges(
                (start, start + length) for _, start, length in ranges
            ):
                base_offset = request[0][0]
                data = zip_directory.read_range(
                    file, base_offset, max(end for _, end in request) - base_offset
                )
                for start, end in request:
                    headers, http_headers, payload = parse_record(
                        data[start - base_offset : end - base_offset]
                    )
                    fields = map(
                        headers.get,
                        (
                            "warc-type",
                            "warc-record-id",
                            "warc-target-uri",
                            "warc-refers-to",
                        ),
                    )
                    yield package, start, *fields, headers, http_headers, payload


def _list_records(packages: Iterator[tuple]) -> Iterator[tuple]:
    for (package,) in packages:
        with _open_package(package) as file:
            yield from ((package, *entry) for entry in iter_index_entries(file))


def _get_num_partitions(df: DataFrame) -> int:
    """Return an explicit partition count so Spark does not coalesce partitions of tiny file metadata rows."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def list_packages(spark: SparkSession, folder: str, suffix: str = ".wacz") -> DataFrame:
    """List the `package` URI of every file under `folder` ending in `suffix`, including hidden and empty files."""
    root = Folder(spark, folder)
    files = list_files(spark, root).filter(lower("name").endswith(suffix.lower()))
    return files.select(concat(lit(f"{root.uri}/"), "name").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per record, with `package`, `archive`, `url`, `timestamp`, `mime`, `start` and `length`.

    Null and duplicate `package` paths are dropped, other columns are ignored, and empty input returns an empty result.
    Unindexed archives yield all their records, regardless of type, with `mime` set only if the headers specify it. A
    package that is corrupt or does not support range reads fails the job with an error naming it, rather than silently
    dropping records.
    """
    paths = (
        packages.select("package")
        .dropna()
        .repartition(_get_num_partitions(packages), "package")
        .distinct()
    )
    schema = "package string, archive string, url string, timestamp string, mime string, start long, length long"
    return map_rows(paths, _list_records, schema)


def read_records(entries: DataFrame) -> DataFrame:
    """Fetch one complete record for each index entry from `read_index`.

    Returns `package`, `start`, `record_type`, `record_id`, `url`, `refers_to`, all WARC `headers`, `http_headers` and
    `payload`, which is empty for revisit records.
    """
    ranges = entries.select("package", "start", "length")
    splits = ranges.repartition(
        _get_num_partitions(entries), "package", expr(f"start div {READ_SPLIT_BYTES}")
    )
    return map_rows(
        splits.sortWithinPartitions("package", "start"), _fetch_records, _RECORD_SCHEMA
    )


def extract_page_digests(records: DataFrame) -> DataFrame:
    """Extract page sizes and digests from response and revisit records, to reconcile an archive with its source.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` (for revisits, the page ID of
    the original response). Size and digest are computed from the payload actually read. Revisits inherit both from the
    original response, or get nulls if it is missing from `records`.
    """
    digests = records.filter(col("record_type").isin("response", "revisit")).select(
        try_element_at("headers", lit(PAGE_ID_HEADER.lower()))
        .try_cast("long")
        .alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("refers_to"))
        .otherwise(col("record_id"))
        .alias("response"),
    )
    digests = materialize(digests)
    responses = digests.filter("record_type = 'response'")
    originals = responses.select(
        "response", "payload_bytes", "payload_digest", col("page_id").alias("refers_to")
    )
    revisits = digests.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    resolved = lookup_join(
        revisits, originals.distinct(), "response", "left", row_id="page_id"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")
