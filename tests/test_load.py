"""Warehouse load tests. All patients, admissions, lab results and data quality issues are synthetic."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import localtimestamp

from tests.support import arrow_table, create_df, rows, values, write_tables
from wardlake.plans import queries, staging
from wardlake.plans.etl import Loader
from wardlake.schema import (
    ADMISSION_FEED,
    FEED_FILES,
    FEEDS,
    LAB_FEED,
    PATIENT_FEED,
    WAREHOUSE_TABLES,
)
from wardlake.sources.lineage import RECORD_KEY, as_staged
from wardlake.sources.store import open_tables, shallow_clone
from wardlake.streaming.queries import (
    stream_feed_file_intake,
    stream_patient_risk_scores,
)
from wardlake.warehouse import deletion, integrity, run_log, updates
from wardlake.warehouse.crosswalk import CROSSWALK
from wardlake.warehouse.load import LoadOptions, QuarantineError
from wardlake.warehouse.outcomes import RowCounts


def person(source_id, first_name, **overrides):
    defaults = {"last_name": "Lee", "date_of_birth": "1980-04-15", "gender": "F"}
    return defaults | {"patient_id": source_id, "first_name": first_name} | overrides


def make_admission(source_id, patient_id, **overrides):
    defaults = {
        "doctor_id": "D1",
        "department": "Ward",
        "admission_date": "2024-01-10",
        "primary_diagnosis_code": "I10",
    }
    return defaults | {"admission_id": source_id, "patient_id": patient_id} | overrides


def result(admission_id, **overrides):
    defaults = {
        "test_name": "Sodium",
        "test_date": "2024-01-11",
        "result_value": "1.0005",
    }
    return defaults | {"admission_id": admission_id} | overrides


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("load"),
        departments=[{"department_id": 4, "department_name": "Ward"}],
        doctors=[{"doctor_id": 8, "source_doctor_id": "D1", "department_id": 4}],
        patients=[{"patient_id": 50, "source_patient_id": "P0"}],
        admissions=[
            {
                "admission_id": 70,
                "source_admission_id": "A0",
                "patient_id": 50,
                "doctor_id": 8,
                "department_id": 4,
            }
        ],
        etl_run_log=[{"log_id": 9}],
        patients_raw=[
            person(" P1 ", "Ann"),
            person("P2", "Ann"),
            person("P0", "Bo"),
            person("P3", "Cy", gender="?"),
            person("P4", "Di", zip_code="12345678901"),
            person("P5", "Ed"),
        ],
        admissions_raw=[
            make_admission("A1", "P2", discharge_date="2024-01-13"),
            make_admission("A0", "P0"),
            make_admission("A2", "P3"),
            make_admission("A3", "P5", department="Roof"),
            make_admission("A4", "P5", doctor_id="D2"),
            make_admission("A5", "P5", discharge_date="2199-01-01"),
        ],
        lab_results_raw=[
            result("A1"),
            result("A1"),
            result("A0 "),
            result("A2"),
            result("A1", result_value="1e7"),
        ],
    )
    return open_tables(spark, input_dir)


@pytest.fixture(scope="module")
def delivery(source):
    return {feed.name: source[feed.staged.name] for feed in FEEDS}


@pytest.fixture(scope="module")
def first_load(spark, source, delivery):
    return Loader(shallow_clone(spark, source)).load_staged(delivery)


@pytest.fixture
def loaded_warehouse(spark, first_load):
    return shallow_clone(spark, first_load.published)


def test_new_rows_get_sequential_surrogate_keys_and_resolved_foreign_keys(first_load):
    tables = first_load.published
    assert rows(
        tables["patients"], "patient_id", "source_patient_id", "first_name"
    ) == [
        (50, "P0", "x"),
        (51, "P1", "Ann"),
        (52, "P5", "Ed"),
    ]
    keys = [
        "admission_id",
        "source_admission_id",
        "patient_id",
        "doctor_id",
        "department_id",
    ]
    assert rows(tables["admissions"], *keys) == [
        (70, "A0", 50, 8, 4),
        (71, "A1", 51, 8, 4),
        (72, "A3", 52, 8, 5),
    ]
    assert rows(tables["departments"], "department_id", "department_name") == [
        (4, "Ward"),
        (5, "Unknown"),
    ]
    lab_rows = rows(
        tables["lab_results"], "lab_result_id", "admission_id", "result_value"
    )
    assert lab_rows == [
        (key, admission_id, Decimal("1.001"))
        for key, admission_id in [(1, 71), (2, 71), (3, 70)]
    ]


def test_loaded_warehouse_passes_integrity_checks(first_load):
    tables = first_load.published
    assert integrity.check_foreign_keys(tables).isEmpty()
    assert integrity.check_unique_keys(tables).isEmpty()
    assert integrity.check_required_and_widths(tables).isEmpty()
    assert integrity.check_value_rules(tables, LoadOptions().as_of).isEmpty()


def test_rejected_rows_are_flagged_and_quarantined_with_raw_values(first_load):
    tables = first_load.published
    assert rows(
        tables["patients_quarantine"],
        "raw_id",
        "gender",
        "outcome",
        "rejection_reason",
        "kept_raw_id",
    ) == [
        (2, "F", "duplicate", None, 1),
        (4, "?", "rejected", "Missing or unrecognized gender", None),
        (5, "F", "invalid", "zip_code is too long", None),
    ]
    assert rows(
        tables["admissions_raw"], "raw_id", "is_processed", "rejection_reason"
    ) == [
        (1, True, None),
        (2, True, None),
        (3, True, "source_patient_id is not among the patients"),
        (4, True, None),
        (5, True, "source_doctor_id is not among the doctors"),
        (6, True, "length_of_stay is too large"),
    ]
    quarantined_rows = rows(
        tables["lab_results_quarantine"], "raw_id", "log_id", "outcome"
    )
    assert quarantined_rows == [(4, 10, "orphan"), (5, 10, "invalid")]


def test_load_reports_row_counts_and_writes_run_log(first_load):
    assert first_load.counts == {
        "patients": RowCounts(
            duplicate=1, rejected=1, quarantined=1, skipped=1, loaded=2
        ),
        "admissions": RowCounts(quarantined=3, skipped=1, loaded=2),
        "lab_results": RowCounts(quarantined=2, loaded=3),
    }
    entry = first_load.published["etl_run_log"].filter("log_id = 10").first()
    assert (entry.run_stage, entry.status, entry.error_message) == (
        "FULL",
        "SUCCESS",
        None,
    )
    assert (
        entry.rows_extracted,
        entry.rows_transformed,
        entry.rows_loaded,
        entry.rows_rejected,
    ) == (17, 15, 7, 1)
    assert entry.rejection_rate == Decimal("5.88") and entry.duration_seconds > 0


@pytest.mark.parametrize("from_own_staging", [False, True])
def test_reloading_delivery_is_idempotent(
    loaded_warehouse, first_load, delivery, from_own_staging
):
    staged_feeds = {feed.name: loaded_warehouse[feed.staged.name] for feed in FEEDS}
    rerun = Loader(loaded_warehouse).load_staged(
        staged_feeds if from_own_staging else delivery
    )
    assert rerun.counts["lab_results"] == RowCounts(quarantined=2, skipped=3)
    for name in ("departments", "patients", "admissions", "lab_results"):
        assert rows(loaded_warehouse[name]) == rows(first_load.published[name])
    for name in [
        CROSSWALK,
        *[
            f"{feed.name}_{suffix}"
            for feed in FEEDS
            for suffix in ("quarantine", "outcomes")
        ],
    ]:
        assert (
            rerun.published.tables[name].paths
            == first_load.published.tables[name].paths
        )
    assert values(rerun.outcomes(LAB_FEED), "outcome") == ["exists"] * 3 + [
        "invalid",
        "orphan",
    ]


def test_late_admission_uses_crosswalk_and_resolves_orphaned_lab_results(
    spark, loaded_warehouse, delivery
):
    late_admission_df = create_df(
        spark, ADMISSION_FEED.staged, [make_admission("A2", "P2")]
    )
    empty_df = delivery["patients"].limit(0)
    next_load = Loader(loaded_warehouse).load_staged(
        delivery | {"patients": empty_df, "admissions": late_admission_df}
    )
    assert rows(
        next_load.outcomes(ADMISSION_FEED), "outcome", "admission_id", "patient_id"
    ) == [("inserted", 73, 51)]
    assert next_load.counts["lab_results"] == RowCounts(
        quarantined=1, skipped=3, loaded=1
    )
    assert rows(loaded_warehouse["lab_results_quarantine"], "raw_id", "outcome") == [
        (5, "invalid")
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_incremental_load_writes_only_changed_crosswalk_rows(spark, loaded_warehouse):
    patients = [person("P1", "Ann"), person("P3", "Cy"), person("P6", "Cy")]
    next_load = Loader(loaded_warehouse).load_staged(
        {"patients": create_df(spark, PATIENT_FEED.staged, patients)}
    )
    written_df = spark.read.parquet(next_load.published.tables[CROSSWALK].paths[-1])
    assert rows(written_df) == [("P3", 53, "direct"), ("P6", 53, "duplicate")]
    assert [key for _, key in rows(loaded_warehouse[CROSSWALK].drop("link"))] == [
        50,
        51,
        51,
        53,
        None,
        52,
        53,
    ]


def test_purged_lab_results_do_not_count_as_loaded(loaded_warehouse, delivery):
    deletion.purge(loaded_warehouse, date(2025, 1, 1))
    rerun = Loader(loaded_warehouse).load_staged(
        {"lab_results": delivery["lab_results"]}
    )
    outcomes = [
        outcome for _, outcome in rows(rerun.outcomes(LAB_FEED), "raw_id", "outcome")
    ]
    assert outcomes == ["orphan", "orphan", "exists", "orphan", "invalid"]


def test_stream_reads_warehouse_appends_and_ignores_rewrites(
    spark, loaded_warehouse, store
):
    def get_admission_counts():
        scores_df = stream_patient_risk_scores(spark, loaded_warehouse.root, store.root)
        return rows(scores_df, "patient_id", "total_admissions")

    assert get_admission_counts() == [(50, 1), (51, 1), (52, 1)]
    Loader(loaded_warehouse).load_staged(
        {
            "admissions": create_df(
                spark, ADMISSION_FEED.staged, [make_admission("A7", "P1")]
            )
        }
    )
    updates.refresh_readmission_flags(loaded_warehouse)
    assert get_admission_counts() == [(50, 1), (51, 2), (52, 1)]


def test_reload_after_reset_restarts_surrogate_keys_at_one(loaded_warehouse, delivery):
    deletion.reset(loaded_warehouse)
    assert [loaded_warehouse[table.name].count() for table in WAREHOUSE_TABLES] == [
        2,
        1,
        0,
        0,
        0,
        0,
        0,
        2,
    ]
    Loader(loaded_warehouse).load_staged(delivery)
    assert rows(loaded_warehouse["lab_results"], "lab_result_id", "admission_id") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_failed_load_commits_only_run_log_and_retry_succeeds(
    spark, source, delivery, first_load
):
    def fail_after_patients(table):
        assert table == "patients"
        raise OSError("disk full")

    warehouse = shallow_clone(spark, source)
    with pytest.raises(OSError, match="disk full"):
        Loader(warehouse, on_written=fail_after_patients).load_staged(delivery)
    after = warehouse.snapshot()
    assert [
        name
        for name, table in after.tables.items()
        if table.paths != source.tables[name].paths
    ] == ["etl_run_log"]
    entry = warehouse["etl_run_log"].filter("log_id = 10").first()
    assert (entry.status, entry.error_message) == ("FAILED", "OSError: disk full")
    assert (
        entry.rows_extracted,
        entry.rows_transformed,
        entry.rows_loaded,
        entry.rows_rejected,
    ) == (0, 0, 0, 0)

    for _ in range(2):
        Loader(warehouse).load_staged(delivery)
    runs = rows(
        warehouse["etl_run_log"].filter("log_id > 9"),
        "log_id",
        "status",
        "rows_extracted",
        "rows_loaded",
    )
    assert runs == [
        (10, "FAILED", 0, 0),
        (11, "SUCCESS", 17, 7),
        (12, "SUCCESS", 17, 0),
    ]
    for name in ("patients", "admissions", "lab_results"):
        actual_df, expected_df = (
            t[name].drop("created_at", "updated_at")
            for t in (warehouse, first_load.published)
        )
        assert rows(actual_df) == rows(expected_df)


def test_reloading_directory_inserts_only_rows_from_new_file(
    spark, source, tmp_path, store
):
    def write_and_load(name, *records):
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_text(json.dumps(records))
        return Loader(shallow_clone(spark, source, store.root)).load_files(
            str(tmp_path / "inbox")
        )

    initial_load = write_and_load(
        "lab_results_2.json", result("A0"), result("A0"), result("A8")
    )
    assert initial_load.absent_feeds == ("patients", "admissions")
    long_name = f"{'a' * 240}/lab_results_1.json"
    assert write_and_load(long_name, result("A0")).counts["lab_results"] == RowCounts(
        quarantined=1, skipped=2, loaded=1
    )
    assert (store["lab_results"].count(), store["lab_results_quarantine"].count()) == (
        3,
        1,
    )

    first_entry, truncated_entry = (
        store["etl_run_log"].filter("log_id > 9").orderBy("log_id").collect()
    )
    assert (first_entry.status, first_entry.error_message) == (
        "PARTIAL",
        "No readable file of patients, admissions",
    )
    assert first_entry.source_file == f"{tmp_path}/inbox/lab_results_2.json"
    assert len(
        truncated_entry.source_file
    ) == 255 and truncated_entry.source_file.endswith(run_log.TRUNCATION_SUFFIX)
    logged_sources = rows(
        store[run_log.RUN_SOURCES].filter("log_id = 11"), "position", "source"
    )
    assert logged_sources == [
        (1, f"{tmp_path}/inbox/{long_name}"),
        (2, first_entry.source_file),
    ]

    published = {
        path for table in store.snapshot().tables.values() for path in table.paths
    } | {*store.retired_paths()}
    assert {data_dir.name for data_dir in tmp_path.glob("store/data/*/*/")} <= {
        Path(path).name for path in published
    }


def test_interleaved_ingestion_and_loads_retry_orphans_when_parents_arrive(
    spark, source, tmp_path, store
):
    def upload_and_load(file_id, feed, content):
        (tmp_path / "feed_files.parquet").mkdir(exist_ok=True)
        upload = {
            "file_id": file_id,
            "feed": feed,
            "file_name": feed,
            "content": content,
        }
        pq.write_table(
            arrow_table(FEED_FILES, [upload]),
            tmp_path / "feed_files.parquet" / f"{file_id}.parquet",
        )
        stream_feed_file_intake(spark, str(tmp_path), store.root)
        return Loader(store).load_unprocessed().counts["lab_results"]

    with store.change() as txn:
        txn.tables.update(
            {table.name: source.tables[table.name] for table in WAREHOUSE_TABLES}
        )
    lab_results_json = json.dumps([result("A0"), result("A1")])
    late_admission = make_admission("A1", "P0")
    assert upload_and_load(1, "lab_results", lab_results_json) == RowCounts(
        quarantined=1, loaded=1
    )
    processed_path = store.snapshot().tables["lab_results_raw"].paths[0]
    admission_csv = f"{','.join(late_admission)}\n{','.join(late_admission.values())}"
    assert upload_and_load(2, "admissions", admission_csv) == RowCounts(loaded=1)

    assert (
        processed_path in store.snapshot().tables["lab_results_raw"].paths
        and store["lab_results_quarantine"].isEmpty()
    )
    assert rows(staging.build_processing_report(store.snapshot())) == [
        ("admissions", 1, "inserted", 11, 71),
        ("lab_results", 1, "inserted", 10, 1),
        ("lab_results", 2, "inserted", 11, 2),
    ]
    full_reload = Loader(store).load_staged({"lab_results": store["lab_results_raw"]})
    assert full_reload.counts["lab_results"] == RowCounts(skipped=2)


def test_strict_load_fails_instead_of_quarantining(spark, source, delivery):
    warehouse = shallow_clone(spark, source)
    with pytest.raises(QuarantineError, match="'patients': 1"):
        Loader(warehouse, LoadOptions(strict=True)).load_staged(
            {"patients": delivery["patients"]}
        )
    assert warehouse["patients"].count() == 1


def test_initializes_warehouse_from_directory_after_failed_first_load(store, tmp_path):
    input_dir = tmp_path / "delivery"
    loader = Loader(store, LoadOptions(assign_parents=("doctors",)), placeholders=True)
    with pytest.raises(FileNotFoundError):
        loader.load_files(str(input_dir))
    input_dir.mkdir()
    for feed, record in (
        ("patients", person("P1", "Ann")),
        ("admissions", make_admission("A1", "P1", department="ICU")),
    ):
        (input_dir / f"{feed}_raw.csv").write_text(
            f"{','.join(record)}\n{','.join(record.values())}\n"
        )
    (input_dir / "lab_results_raw.json").write_text(
        json.dumps([result("A1"), result("A9")], indent=2)
    )

    counts = loader.load_files(str(input_dir)).counts
    assert [feed_counts.loaded for feed_counts in counts.values()] == [1, 1, 1]
    assert all(store[table.name].schema == table.struct for table in WAREHOUSE_TABLES)
    assert rows(store["etl_run_log"], "log_id", "status") == [
        (1, "FAILED"),
        (2, "SUCCESS"),
    ]
    assert values(store["lab_results_quarantine"], "source_file") == [
        "lab_results_raw.json"
    ]
    doctors_df = store["doctors"].join(store["departments"], "department_id")
    assert (store["departments"].count(), doctors_df.count()) == (9, 80)
    doctor_rows = rows(
        doctors_df.filter("doctor_id = 32"),
        "specialization",
        "department_name",
        "years_experience",
    )
    assert doctor_rows == [("General Practitioner", "General", 2)]

    lenient_loader = replace(
        loader, options=LoadOptions(assign_parents=("admissions",))
    )
    counts = lenient_loader.load_exports(
        {"lab_results": str(input_dir / "lab_results_raw.json")}, multi_line=True
    ).counts
    assert counts == {"lab_results": RowCounts(skipped=1, loaded=1)}
    assert store["doctors"].count() == 80


def test_record_key_depends_only_on_content_and_position(spark):
    def get_record_keys(df):
        return values(as_staged(df, LAB_FEED), RECORD_KEY)

    variants = [
        {},
        {"raw_id": 2},
        {"test_name": "a"},
        {"test_date": "a"},
        {"test_name": ""},
    ]
    assert (
        len(
            set(
                get_record_keys(
                    create_df(
                        spark,
                        LAB_FEED.staged,
                        [{"raw_id": 1} | record for record in variants],
                    )
                )
            )
        )
        == 5
    )
    lab_results_df = create_df(spark, LAB_FEED.staged, [result("A1"), result("A2")])
    reingested_df = lab_results_df.repartition(2).withColumn(
        "load_timestamp", localtimestamp()
    )
    assert get_record_keys(reingested_df) == get_record_keys(lab_results_df)


def test_staging_adds_lineage_and_overwrites_previous_run(spark, tmp_path, store):
    files = [
        {
            "file_id": 9,
            "feed": "patients",
            "file_name": "late.csv",
            "content": "patient_id\nP3",
        },
        {
            "file_id": 2,
            "feed": "patients",
            "file_name": "early.csv",
            "content": "patient_id\nP1\nP2",
        },
        {
            "file_id": 5,
            "feed": "patients",
            "file_name": "notice.csv",
            "content": "Export stopped",
        },
    ]
    for _ in range(2):
        queries.stage_feed_files(
            spark, write_tables(tmp_path / "in", feed_files=files), store.root
        )
    assert rows(
        store["patients_raw"],
        "raw_id",
        "patient_id",
        "source_file",
        "is_processed",
        "rejection_reason",
    ) == [
        (1, "P1", "early.csv", False, None),
        (2, "P2", "early.csv", False, None),
        (3, "P3", "late.csv", False, None),
    ]
    assert None not in values(store["patients_raw"], "load_timestamp")
    assert rows(store["unreadable_files"], "content", "problem") == [
        ("Export stopped", "No patient_id header")
    ]
