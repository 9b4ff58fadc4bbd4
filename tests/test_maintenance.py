from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import rows, values, write_tables
from wardlake.plans.queries import delivery_to_dashboard
from wardlake.session import create_small_dataframe
from wardlake.sources.store import Draft, TableStore, shallow_clone
from wardlake.warehouse import deletion, integrity, queries, updates
from wardlake.warehouse.crosswalk import CROSSWALK

CUTOFF = date(2022, 1, 1)


@pytest.fixture
def warehouse(spark, awkward_tables):
    return shallow_clone(spark, awkward_tables)


def test_refresh_only_sets_readmission_flags_and_is_idempotent(warehouse):
    original_df = warehouse["admissions"]
    updates.refresh_readmission_flags(warehouse)
    refreshed_df = warehouse["admissions"]
    updates.refresh_readmission_flags(warehouse)
    assert rows(warehouse["admissions"]) == rows(refreshed_df)
    assert rows(refreshed_df.drop("readmission_flag")) == rows(
        original_df.drop("readmission_flag")
    )
    flagged_ids = [
        set(values(df.filter("readmission_flag"), "admission_id"))
        for df in (original_df, refreshed_df)
    ]
    assert flagged_ids[0] < flagged_ids[1]


def test_merge_updates_only_contact_columns_and_is_idempotent(warehouse):
    original_df = warehouse["patients"]
    updates.merge_patient_updates(warehouse, warehouse["patients_raw"])
    merged_df = warehouse["patients"]
    updates.merge_patient_updates(warehouse, warehouse["patients_raw"])
    assert rows(warehouse["patients"]) == rows(merged_df) != rows(original_df)
    mutable_columns = [*updates.CONTACT_COLUMNS, "updated_at"]
    assert rows(merged_df.drop(*mutable_columns)) == rows(
        original_df.drop(*mutable_columns)
    )


def test_purge_matches_reported_counts_and_creates_no_orphans(warehouse):
    before = warehouse.snapshot()
    actions_df = deletion.purge(warehouse, CUTOFF)
    after = warehouse.snapshot()
    totals_df = actions_df.groupBy("table_name", "action").sum("row_count")
    reported_counts = {
        (table, action): count for table, action, count in rows(totals_df)
    }
    for name in (
        "doctors",
        "patients",
        "admissions",
        "diagnoses",
        "medications",
        "lab_results",
    ):
        assert (
            before[name].count() - after[name].count()
            == reported_counts[name, "deleted"]
        )
        assert after[name].schema == before[name].schema
    assert (
        after["medications"].exceptAll(before["medications"]).count()
        == reported_counts["medications", "set_null"]
    )
    join_keys = ["child_table", "key_column", "missing_key"]
    assert (
        integrity.check_foreign_keys(after)
        .join(integrity.check_foreign_keys(before), join_keys, "left_anti")
        .isEmpty()
    )


def test_purge_is_atomic_when_one_table_write_fails(warehouse, monkeypatch):
    original_replace = Draft.replace

    def fail_on_medications(txn, name, table):
        if name == "medications":
            raise OSError("disk full")
        return original_replace(txn, name, table)

    monkeypatch.setattr(Draft, "replace", fail_on_medications)
    with pytest.raises(OSError):
        deletion.purge(warehouse, CUTOFF)
    assert warehouse.version() == 1


def test_purge_removes_deleted_patient_from_crosswalk(spark, tmp_path):
    expired_admission = {"patient_id": 1, "discharge_date": date(2020, 1, 2)}
    warehouse = shallow_clone(
        spark, write_tables(tmp_path, patients=[{}, {}], admissions=[expired_admission])
    )
    mappings = [
        ("P1", 1, "direct"),
        ("P2", 2, "direct"),
        ("P3", 1, "duplicate"),
        ("P4", None, "unresolved"),
    ]
    with warehouse.change() as txn:
        txn.replace(
            CROSSWALK,
            create_small_dataframe(
                spark,
                mappings,
                "source_patient_id string, patient_id long, link string",
            ),
        )
    deletion.purge(warehouse, CUTOFF)
    assert values(warehouse[CROSSWALK], "source_patient_id") == ["P2", "P4"]


@pytest.mark.parametrize(
    "update", [queries.refresh_readmission_flags, queries.merge_patient_updates]
)
def test_update_reads_changed_rows_without_join(spark, awkward_tables, capsys, update):
    update(spark, awkward_tables).explain()
    assert "Join" not in capsys.readouterr().out


def scan_fraction(admissions_df, month: date) -> float:
    """Return the fraction of admissions stored in files whose date range overlaps the month."""
    dates_per_file = [
        pq.read_table(file)["admission_date"].to_pylist()
        for file in admissions_df.inputFiles()
    ]
    overlapping = [
        dates
        for dates in dates_per_file
        if dates and min(dates).replace(day=1) <= month <= max(dates)
    ]
    return sum(map(len, overlapping)) / sum(map(len, dates_per_file))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_daily_pipeline_preserves_date_clustering_and_populates_dashboard(
    spark, sample_tables, tmp_path
):
    monthly_df = delivery_to_dashboard(spark, sample_tables, str(tmp_path))
    warehouse, dashboard = (
        TableStore(spark, str(tmp_path / name)) for name in ("warehouse", "dashboard")
    )
    after_load = warehouse.snapshot(warehouse.version() - 1)
    after_refresh = warehouse.snapshot()
    assert all(
        scan_fraction(tables["admissions"], date(2023, 3, 1)) < 0.3
        for tables in (after_load, after_refresh)
    )
    dashboard_rows = rows(
        dashboard["monthly_running_total"],
        "admission_month",
        "monthly_count",
        "monthly_readmissions",
    )
    assert (
        rows(monthly_df, "admission_month", "total_admissions", "readmissions")
        == dashboard_rows
    )


def test_diagnoses_and_medications_are_validated_and_loaded_idempotently(
    spark, tmp_path, store
):
    diagnoses = [
        {"diagnosis_id": 1, "severity": "Mild"},
        {"diagnosis_id": 1},
        {"diagnosis_id": 2, "severity": "mild"},
        {"diagnosis_id": 3, "admission_id": 9},
        {"diagnosis_id": 4},
        {"diagnosis_id": 4},
        {"diagnosis_id": 5},
        {"diagnosis_id": 6, "icd10_code": "X"},
    ]
    medications = [{}, {"prescribed_by": 1}, {"prescribed_by": 9}]
    input_dir = write_tables(
        tmp_path / "in",
        admissions=[{}],
        doctors=[{}],
        diagnoses=diagnoses,
        medications=medications,
    )
    assert rows(
        queries.load_diagnoses_and_medications(spark, input_dir, store.root)
    ) == [
        ("diagnoses", 1, 2, "conflict", None),
        ("diagnoses", 2, 1, "invalid", None),
        ("diagnoses", 3, 1, "orphan", None),
        ("diagnoses", 4, 2, "inserted", 4),
        ("diagnoses", 5, 1, "exists", 4),
        ("diagnoses", 6, 1, "inserted", 6),
        ("medications", 1, 1, "inserted", 1),
        ("medications", 2, 1, "inserted", 2),
        ("medications", 3, 1, "orphan", None),
    ]
    queries.load_diagnoses_and_medications(spark, input_dir, store.root)
    assert (
        values(store["diagnoses"], "diagnosis_id") == [4, 6]
        and store["medications"].count() == 2
    )
    assert values(store["diagnoses_quarantine"], "diagnosis_id") == [1, 1, 2, 3]
    assert values(store["medications_quarantine"], "rejection_reason") == [
        "prescribed_by is not among the doctors"
    ]
