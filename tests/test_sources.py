"""Tests for source file ingestion. All file contents are synthetic, and many are intentionally malformed."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    create_df,
    rows,
    settings,
    values,
    write_tables,
)
from wardlake.schema import ADMISSION_FEED, FEED_FILES, LAB_FEED, PATIENT_FEED
from wardlake.sources import exports, feed_files, folders, queries

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def files(spark, feed, *contents):
    return create_df(
        spark,
        FEED_FILES,
        [{"feed": feed.name, "content": content} for content in contents],
    )


def test_csv_values_are_preserved_verbatim(spark):
    content = (
        f'{BOM}\r\n"LAST_NAME", Patient_ID\xa0,other,phone\r\n'
        '"Lee, ""Sam""",007,x, N/A \r\n\n'
        '"two\r\n\nlines",null\n'
        'O"Neil\\,,x,"",surplus\n'
        " \n"
        "lone\rreturn,9"
    )
    records_df = feed_files.extract_records(
        files(spark, PATIENT_FEED, content), PATIENT_FEED
    )
    assert rows(
        records_df, "record_number", "last_name", "patient_id", "phone", "email"
    ) == [
        (1, 'Lee, "Sam"', "007", " N/A ", None),
        (2, "two\r\n\nlines", "null", "", None),
        (3, 'O"Neil\\', "", "", None),
        (4, " ", "", "", None),
        (5, "lone\rreturn", "9", "", None),
    ]


def random_text(rng: random.Random) -> str:
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "a",
        "é",
        "😀",
        "$1",
        ": 5",
        "-1.50",
        "]",
        "{",
        BOM,
    ]
    return "".join(rng.choices(tokens, k=rng.randrange(6)))


def test_random_csv_round_trips(spark):
    rng = random.Random(0)
    contents, expected = [], []
    for file_id in range(1, 41):
        records = [
            {name: random_text(rng) for name in ADMISSION_FEED.columns}
            for _ in range(rng.randrange(20))
        ]
        buffer = io.StringIO()
        header = rng.sample(ADMISSION_FEED.columns, len(ADMISSION_FEED.columns))
        writer = csv.DictWriter(
            buffer, header, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        writer.writeheader()
        writer.writerows(records)
        contents.append(buffer.getvalue())
        expected += [
            (file_id, record_number, *record.values())
            for record_number, record in enumerate(records, start=1)
        ]
    records_df = feed_files.extract_records(
        files(spark, ADMISSION_FEED, *contents), ADMISSION_FEED
    )
    assert_same_rows(records_df.collect(), expected)


def test_random_json_round_trips(spark):
    rng = random.Random(0)
    contents, expected = [], []
    for file_id in range(1, 41):
        records = [
            {
                name: rng.choice([random_text(rng), None, 12, -4.25, 1e-07, True])
                for name in LAB_FEED.columns
            }
            for _ in range(rng.randrange(20))
        ]
        contents.append(
            json.dumps(
                records,
                indent=rng.choice([None, 2]),
                ensure_ascii=rng.choice([True, False]),
            )
        )
        for record_number, record in enumerate(records, start=1):
            string_values = [
                value if isinstance(value, str | None) else json.dumps(value)
                for value in record.values()
            ]
            expected.append((file_id, record_number, *string_values))
    assert_same_rows(
        feed_files.extract_records(
            files(spark, LAB_FEED, *contents), LAB_FEED
        ).collect(),
        expected,
    )


def test_long_values_are_not_truncated(spark):
    long_text = 'a",\n\\ 1' * 100_000
    escaped = long_text.replace('"', '""')
    csv_df = feed_files.extract_records(
        files(spark, PATIENT_FEED, f'patient_id\n"{escaped}"'), PATIENT_FEED
    )
    json_df = feed_files.extract_records(
        files(spark, LAB_FEED, json.dumps([{"test_name": long_text}])), LAB_FEED
    )
    assert values(csv_df, "patient_id") == values(json_df, "test_name") == [long_text]


def test_json_parsing_preserves_number_formatting_and_normalizes_keys(spark):
    content = """[
        {" RESULT_Value\\t": 4.250, "test_name": "", "x": 1}, {"result_value": 1E+2}, {"result_value": -0.0}, {}
    ]"""
    records_df = feed_files.extract_records(files(spark, LAB_FEED, content), LAB_FEED)
    assert rows(records_df, "record_number", "result_value", "test_name") == [
        (1, "4.250", ""),
        (2, "1E+2", None),
        (3, "-0.0", None),
        (4, None, None),
    ]


def test_json_must_be_single_valid_array_of_objects(spark):
    malformed = [
        None,
        "",
        " ",
        "null",
        "12",
        '{"a": "b"}',
        '[{"a": "b"}, {"a":',
        '[{"a": "b"}',
        "[1]",
        "[null]",
        "[[]]",
    ]
    malformed += ['[{"a": "b"}] junk', "[{}][{}]", "[{}],[{}]", "[{}]]", "[{},]"]
    malformed += ["[{'a': 'b'}]", '[{"a": 012}]', "[{1: 2}]"]
    files_df = files(spark, LAB_FEED, *malformed, " [ ]\n")
    assert feed_files.extract_records(files_df, LAB_FEED).isEmpty()
    statuses = [
        status
        for _, status in rows(
            feed_files.build_file_ledger(files_df), "file_id", "status"
        )
    ]
    assert statuses == ["unreadable"] * len(malformed) + ["staged"]


def test_ingests_files_from_folder(spark, tmp_path, store):
    input_files = {
        "site 1/Patients_01.csv": "patient_id,city\nP1,Zürich\nP2,\n".encode(),
        "site 1/notes.txt": b"hello",
        "site%2/patients.csv": b"",
        "site3/patients.csv": "patient_id,city\nP3,Zürich\n".encode("latin-1"),
        "site4/patients.csv": b"city,PATIENT_ID\nBern,P4",
    }
    for name, content in input_files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    records_df = queries.extract_patients_csv(
        spark, str(tmp_path / "in"), store.root, from_folder=True
    )
    assert rows(records_df, "file_id", "patient_id", "city") == [
        (1, "P1", "Zürich"),
        (1, "P2", ""),
        (5, "P4", "Bern"),
    ]
    assert values(store["patients_unreadable_files"], "file_name") == [
        "site%2/patients.csv",
        "site3/patients.csv",
    ]
    unreadable_df = queries.unreadable_feed_files(
        spark, str(tmp_path / "in"), from_folder=True
    )
    assert rows(unreadable_df, "file_id", "problem") == [
        (2, "Unknown feed"),
        (3, "No content"),
        (4, "Not UTF-8"),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_read_folder_lists_every_file_in_ledger_without_shuffling_content(
    spark, tmp_path, capsys
):
    input_files = {
        ".patients.csv.part": b"patient_id\nP0",
        "_patients_late.csv": b"patient_id\nP1",
        "_site7/patients.csv": b"patient_id\nP2\nP3",
        "patients_all.csv": b"patient_id" + b"\nP4" * 20,
        "patients_old.csv": b"patient_id\n\xfc",
    }
    for name, content in input_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    files_df = folders.read_folder(spark, str(tmp_path), max_file_bytes=50)
    assert rows(
        feed_files.build_file_ledger(files_df),
        "file_id",
        "record_count",
        "problem",
        "raw_content",
    ) == [
        (1, 0, "Unknown feed", None),
        (2, 1, None, None),
        (3, 2, None, None),
        (4, 0, folders.TOO_LARGE, None),
        (5, 0, folders.NOT_UTF8, input_files["patients_old.csv"]),
    ]
    feed_files.extract_records(files_df, PATIENT_FEED).explain()
    post_read_plan, _ = capsys.readouterr().out.split("MapInArrow")
    assert "Exchange" not in post_read_plan


def assert_export_equals_files(spark, export_dir, feed, contents, multi_line=False):
    for part, content in enumerate(contents):
        (export_dir / f"part {part:02d}.{feed.format}").write_bytes(content.encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        staged_rows = rows(
            exports.read_export(spark, str(export_dir), feed, multi_line),
            "raw_id",
            *feed.columns,
        )
    records = rows(feed_files.extract_records(files(spark, feed, *contents), feed))
    assert (
        staged_rows
        == [(raw_id, *record[2:]) for raw_id, record in enumerate(records, start=1)]
        != []
    )


def test_csv_exports_support_per_file_headers_and_quoted_newlines(spark, tmp_path):
    rng = random.Random(1)
    contents = [
        f'{BOM}\r\nADDRESS,patient_id\r\n"1 High St\r\n\nFlat 2",P1\r\nO"Neil,"P\n2"\n'
    ]
    contents += ["patient_id,city\nP3,Bern"]
    for _ in range(6):
        buffer = io.StringIO()
        header = rng.sample(PATIENT_FEED.columns[:4], 4)
        csv.writer(buffer).writerows(
            [header, *[[random_text(rng) for _ in header] for _ in range(150)]]
        )
        contents.append(buffer.getvalue())
    assert_export_equals_files(spark, tmp_path, PATIENT_FEED, contents)


def test_json_exports_normalize_keys_per_record(spark, tmp_path):
    content = (
        '[{"admission_id": "A1", "result_value": 4.250},\n {"Admission_ID ": "A2"}]'
    )
    assert_export_equals_files(
        spark, tmp_path, LAB_FEED, [content, "[]", content], multi_line=True
    )


@pytest.mark.parametrize(
    "feed, content",
    [(PATIENT_FEED, 'patient_id\n"P1\nP2'), (LAB_FEED, '{"admission_id": "A')],
)
def test_truncated_export_raises_error_with_file_name(spark, tmp_path, feed, content):
    (tmp_path / "cut_off").write_text(content)
    with pytest.raises(PySparkException, match="cut_off"):
        exports.read_export(spark, str(tmp_path), feed)


def test_feed_status_uses_files_received_within_grace_period(spark, tmp_path):
    def make_upload(name, feed, offset_hours, content):
        return {
            "file_name": name,
            "feed": feed,
            "received_at": start + timedelta(hours=offset_hours),
            "content": content,
        }

    start = datetime(2024, 7, 1)
    uploads = [
        make_upload("a/b/notes", "notes", 0, "hello"),
        make_upload("a/b/p", "patients", 24, "patient_id\nP1\nP2"),
        make_upload("a/b/p", "patients", 3, None),
        make_upload("a/b/a", "admissions", 25, "admission_id\nA1"),
        make_upload("a/b/l", "lab_results", 1, "[]"),
        make_upload("l", "lab_results", 50, "["),
    ]
    report_df = queries.absent_feed_report(
        spark, write_tables(tmp_path, feed_files=uploads)
    )
    assert rows(report_df.drop("first_received_at")) == [
        ("", "admissions", 0, 0, 0, "absent"),
        ("", "lab_results", 1, 0, 0, "unreadable"),
        ("", "patients", 0, 0, 0, "absent"),
        ("a/b", "admissions", 0, 1, 0, "absent"),
        ("a/b", "lab_results", 1, 0, 0, "empty"),
        ("a/b", "patients", 2, 0, 2, "received"),
    ]


def test_large_export_preserves_row_order_across_partitions(spark, tmp_path):
    for part, patient_ids in enumerate([range(1, 3000), range(3000, 3500)]):
        lines = "".join(f'"a ""b""",{patient_id},\n' for patient_id in patient_ids)
        (tmp_path / f"part{part}.csv").write_text(f"City, PATIENT_ID ,phone\n{lines}")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        staged_df = exports.read_export(spark, str(tmp_path), PATIENT_FEED)
    expected = [(i, str(i), 'a "b"', "", None) for i in range(1, 3500)]
    assert rows(staged_df, "raw_id", "patient_id", "city", "phone", "email") == expected
    with pytest.raises(ValueError, match="no admission_id column"):
        exports.read_export(spark, str(tmp_path), ADMISSION_FEED)


@pytest.mark.parametrize("multi_line", [False, True])
def test_json_exports(spark, tmp_path, multi_line):
    records = [
        {"Admission_ID": "A1", "result_value": 12, "result_unit": ""},
        {"Admission_ID": None},
    ]
    text = (
        json.dumps(records, indent=2)
        if multi_line
        else "\n".join(map(json.dumps, records))
    )
    (tmp_path / "labs.json").write_text(text)
    staged_df = exports.read_export(
        spark, str(tmp_path / "labs.json"), LAB_FEED, multi_line
    )
    actual = rows(staged_df, "raw_id", "admission_id", "result_value", "result_unit")
    assert actual == [(1, "A1", "12", ""), (2, None, None, None)]
