"""WARC reader and writer tests. All pages and archives are synthetic, and some are deliberately corrupt."""

import gzip
import hashlib
import io
import json
import random
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tests.llm.support import table
from tests.support import assert_same_rows, values
from wardlake.llm import warc_reader, warc_records, warc_writer, zip_directory

SCHEMA = "page_id long, url string, html string"
RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: two\r\n  lines\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def package(
    index_name="indexes/index.cdx.gz", method=zipfile.ZIP_STORED, length=len(RECORD)
) -> bytes:
    """Build a third-party-style WACZ package with plain records, a multi-member gzip index and a ZIP comment."""
    entries = [
        {"filename": "é.warc", "offset": str(offset), "length": length}
        for offset in (0, len(RECORD))
    ]
    lines = [
        gzip.compress(f"test)/ 2024 {json.dumps(entry)}\n".encode())
        for entry in entries
    ]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(index_name, b"".join(lines), zipfile.ZIP_DEFLATED)
        archive.writestr("archive/é.warc", RECORD * 2, method)
        archive.comment = b"PK\x05\x06 looks like the end of the directory"
    return buffer.getvalue()


def make_package_with_archive(content: bytes, beside: bytes = b"") -> bytes:
    """Build a package with an unindexed WARC file, plus the members of the `beside` package if given."""
    buffer = io.BytesIO(beside and beside[: beside.rindex(b"PK\x05\x06") - 2] + b"\0\0")
    with zipfile.ZipFile(buffer, "a") as archive:
        archive.writestr("archive/unlisted.warc", content)
    return buffer.getvalue()


def split_raw_records(data: bytes) -> list[bytes]:
    return [
        data[start : start + length]
        for *_, start, length in warc_reader.iter_index_entries(pa.BufferReader(data))
    ]


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_in_zip_and_zip64_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    data = package()
    assert (b"PK\x06\x06" in data) == zip64
    members = zipfile.ZipFile(
        io.BytesIO(data[: data.rindex(b"PK\x05\x06") - 2] + b"\0\0")
    ).infolist()
    expected = [
        (m.filename, m.compress_type, m.CRC, m.compress_size, m.header_offset)
        for m in members
    ]
    assert zip_directory.read_directory(pa.BufferReader(data)) == expected
    assert split_raw_records(data) == [RECORD, RECORD]


@pytest.mark.parametrize("piece_bytes", [1, 7, 4096])
@pytest.mark.parametrize("store", [bytes, gzip.compress])
def test_scans_archive_without_index(monkeypatch, store, piece_bytes):
    monkeypatch.setattr(warc_records, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(warc_records, "CHUNK_BYTES", 1000)
    header = b"WARC/1.1\r\nWARC-Date: 2024-01-02T03:04:05Z\r\nWARC-Target-URI: http://a.test\r\nContent-Length: %d"
    blocks = [
        b"",
        RECORD,
        random.Random(0).randbytes(5000),
        b"\r\n" * 20_000,
        gzip.compress(RECORD),
    ]
    records = [
        store(header % len(block) + b"\r\n\r\n" + block + b"\r\n\r\n")
        for block in blocks
    ]
    data = make_package_with_archive(b"".join(records))
    assert split_raw_records(data) == records
    assert [warc_records.parse_record(record)[2] for record in records] == blocks
    metadata = {
        entry[:4] for entry in warc_reader.iter_index_entries(pa.BufferReader(data))
    }
    assert metadata == {("unlisted.warc", "http://a.test", "20240102030405", None)}


def test_includes_archives_missing_from_index():
    unindexed_record = RECORD.replace(b"hello", b"other")
    assert split_raw_records(
        make_package_with_archive(unindexed_record, beside=package())
    ) == [RECORD, RECORD, unindexed_record]
    assert split_raw_records(package(index_name="notes.gz")) == [RECORD, RECORD]


CORRUPT_PACKAGES = {
    "does not end": package()[:-60],
    "compressed together": make_package_with_archive(gzip.compress(RECORD * 2)),
    "not a WARC record": make_package_with_archive(RECORD + b"garbage!"),
    "ends inside": make_package_with_archive(RECORD[:-6]),
    "inside a record": make_package_with_archive(gzip.compress(RECORD)[:-6]),
    "cannot be read by range": package(method=zipfile.ZIP_DEFLATED),
    "points outside": package(length=len(RECORD) + 1),
    "is missing": package().replace(b"PK\x03\x04", b"PK??"),
}


@pytest.mark.parametrize("problem", CORRUPT_PACKAGES)
def test_corrupt_package_raises(problem):
    with pytest.raises(zip_directory.CorruptArchiveError, match=problem):
        list(warc_reader.iter_index_entries(pa.BufferReader(CORRUPT_PACKAGES[problem])))


def test_lists_hidden_and_empty_packages(spark, tmp_path):
    (tmp_path / "_site").mkdir()
    names = [".b.wacz", "C.WACZ", "_a.wacz", "_site/d.wacz"]
    for name in [*names, "notes.txt"]:
        (tmp_path / name).touch()
    paths = values(warc_reader.list_packages(spark, str(tmp_path)), "package")
    assert [path.partition(f"{tmp_path}/")[2] for path in paths] == names


def test_reads_only_selected_byte_ranges_of_third_party_package(spark, tmp_path):
    (tmp_path / "a b.wacz").write_bytes(package().replace(b"WARC/1.0", b"garbage!", 1))
    index_df = warc_reader.read_index(warc_reader.list_packages(spark, str(tmp_path)))
    (record,) = warc_reader.read_records(
        index_df.filter(index_df.start == max(values(index_df, "start")))
    ).collect()
    assert (record.record_type, record.headers["x-note"], record.payload) == (
        "resource",
        "two lines",
        b"hello",
    )
    with pytest.raises(PySparkException, match="a b.wacz: An indexed range"):
        warc_reader.read_records(index_df).collect()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    injected_record = "\r\n\r\n" + RECORD.decode()
    large_html = "<p>😀</p>" * 300_000
    pages = [
        (7, "https://a.test/x y\r\nWARC-Type: forged", at_threshold, "revisit", 3),
        (3, None, at_threshold, "response", None),
        (3, None, at_threshold, "response", None),
        (None, "", at_threshold, "revisit", 3),
        (4, "no url", below_threshold, "response", None),
        (5, "!meta ", below_threshold, "response", None),
        (6, "http://é.test", None, "response", None),
        (8, "http://a.test", injected_record, "response", None),
        (9, "http://a.test", large_html, "response", None),
    ]
    folder = tmp_path / "with space"
    packages_df = warc_writer.write_packages(
        table(spark, [page[:3] for page in pages], SCHEMA), folder, package_bytes=500
    )
    actual = warc_reader.extract_page_digests(
        warc_reader.read_records(warc_reader.read_index(packages_df))
    ).collect()
    payloads = [(page[0], (page[2] or "").encode(), *page[3:]) for page in pages]
    expected = [
        (page_id, len(data), hashlib.sha256(data).hexdigest(), *metadata)
        for page_id, data, *metadata in payloads
    ]
    assert_same_rows(actual, expected)

    archives = [zipfile.ZipFile(path) for path in folder.glob("*.wacz")]
    assert all(archive.testzip() is None for archive in archives)
    streams = [
        gzip.decompress(archive.read("archive/data.warc.gz")) for archive in archives
    ]
    assert (
        sum(stream.count(b"WARC/1.1\r\n") for stream in streams)
        == sum(values(packages_df, "records"))
        == len(pages)
    )


def test_empty_input_round_trips(spark, tmp_path):
    packages_df = warc_writer.write_packages(table(spark, [], SCHEMA), str(tmp_path))
    assert warc_reader.extract_page_digests(
        warc_reader.read_records(warc_reader.read_index(packages_df))
    ).isEmpty()
