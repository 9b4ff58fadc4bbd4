"""Edge case tests for the reports, with hand-calculated expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import day, rows, write_tables
from wardlake.analytics import queries
from wardlake.cleaning import queries as cleaning

DEPARTMENT_ROWS = [{"department_name": "East"}, {"department_name": "West"}]
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def make_admission(admitted="2024-01-01", days=None, flag=False, **overrides):
    discharged = None if days is None else day(admitted) + timedelta(days)
    return {
        "admission_date": day(admitted),
        "discharge_date": discharged,
        "readmission_flag": flag,
    } | overrides


def stays(count, flagged_count, **overrides):
    return [make_admission(flag=i < flagged_count, **overrides) for i in range(count)]


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def test_doctor_reports_enforce_minimum_stay_counts_and_rank_ties_equally(report):
    tables = {
        "departments": DEPARTMENT_ROWS,
        "doctors": [{"department_id": 2}, {}, {}],
        "admissions": [
            *stays(20, 5, doctor_id=1),
            *stays(10, 5, doctor_id=2),
            *stays(9, 9, doctor_id=2, department_id=2),
            *stays(12, 6, doctor_id=3),
        ],
    }
    assert rows(report(queries.doctor_performance, **tables)) == [
        (1, "x x", "x", "West", 20, 5, 25.0, None)
    ]
    ranks_df = report(queries.doctor_rank_in_department, **tables)
    assert rows(ranks_df, "doctor_id", "department_id", "rank_in_department") == [
        (1, 1, 3),
        (2, 1, 1),
        (3, 1, 1),
    ]
    (adjusted_row,) = rows(report(queries.case_mix_adjusted_doctor_rates, **tables))
    assert adjusted_row == (
        1,
        "x x",
        20,
        5,
        pytest.approx(20 * 16 / 42),
        pytest.approx(0.65625),
    )


def test_abnormal_lab_tier_boundaries_fall_in_higher_tier(report):
    lab_counts_by_admission = {1: (0, 1), 2: (1, 5), 3: (1, 4), 4: (1, 2), 99: (1, 1)}
    lab_results = [
        {"admission_id": admission_id, "is_abnormal": i < abnormal_count}
        for admission_id, (
            abnormal_count,
            total_count,
        ) in lab_counts_by_admission.items()
        for i in range(total_count)
    ]
    admissions = [*stays(3, 0), *stays(2, 2)]
    assert rows(
        report(
            queries.rate_by_abnormal_lab_tier,
            admissions=admissions,
            lab_results=lab_results,
        )
    ) == [
        ("High Abnormal (>50%)", 1, 1, 100.0),
        ("Low Abnormal (<25%)", 1, 0, 0.0),
        ("Medium Abnormal (25-50%)", 1, 0, 0.0),
        ("No Abnormal Labs", 1, 0, 0.0),
    ]


def test_abnormal_rate_of_50_percent_does_not_exceed_threshold(report):
    measurements = [
        ("Na", "1.000", True),
        ("Na", "1.001", False),
        ("Na", None, True),
        ("na", "-2.000", True),
    ]
    lab_results = [
        {
            "test_name": name,
            "result_value": value and Decimal(value),
            "is_abnormal": is_abnormal,
        }
        for name, value, is_abnormal in measurements
    ]
    expected = [("Na", 2, 1, 50.0, 1.001, False), ("na", 1, 1, 100.0, -2.0, True)]
    assert (
        rows(report(queries.abnormal_rate_by_test, lab_results=lab_results)) == expected
    )


def test_rate_by_insurer_includes_empty_string_and_excludes_null(report):
    patients = [{"insurance_provider": name} for name in ("A", "A", "", None, "B")]
    admissions = [
        make_admission(days=3, flag=True),
        make_admission(days=-2),
        *[make_admission(patient_id=key) for key in (2, 3, 4, 99)],
    ]
    expected = [("", 1, 1, 0, 0.0, None), ("A", 2, 3, 1, 33.33, 0.5)]
    assert (
        rows(report(queries.rate_by_insurer, patients=patients, admissions=admissions))
        == expected
    )


def test_stay_is_counted_once_under_highest_known_severity(report):
    diagnosis_rows = [
        (1, "Severe", "Primary"),
        (1, "Critical", "Comorbidity"),
        (1, "Critical", None),
        (2, "mild", "Primary"),
    ]
    diagnoses = [
        dict(zip(("admission_id", "severity", "diagnosis_type"), row))
        for row in diagnosis_rows
    ]
    expected = [("Critical", True, 1, 1, 100.0), ("Unknown", False, 2, 1, 50.0)]
    assert (
        rows(
            report(
                queries.rate_by_diagnosis_severity,
                admissions=stays(3, 2),
                diagnoses=diagnoses,
            )
        )
        == expected
    )


def test_length_of_stay_excludes_open_stays_and_rounds_half_up(report):
    admissions = [
        *[make_admission(days=days) for days in (-1, 0, 2, 20, None)],
        make_admission(days=5, department_id=9),
    ]
    los_df = report(
        queries.los_by_department_type,
        departments=DEPARTMENT_ROWS,
        admissions=admissions,
    )
    assert rows(los_df) == [("East", "Emergency", 4, 5.3, -1, 20)]


def test_census_includes_earlier_admissions_and_excludes_discharge_day(report):
    admissions = [
        make_admission("2020-12-30", 3, True),
        make_admission("2021-01-02", 0),
        make_admission("2021-01-03"),
        make_admission("2021-01-03", -1),
    ]
    census_df = report(
        queries.daily_department_census,
        departments=DEPARTMENT_ROWS,
        admissions=admissions,
    )
    first_days_df = census_df.filter("department_id = 1 and census_date < '2021-01-05'")
    assert [row[3:] for row in rows(first_days_df)] == [
        (0, 0, 1, 1),
        (1, 2, 0, 0),
        (1, 0, 1, 0),
        (0, 0, 1, 0),
    ]
    assert census_df.count() == 2 * 1277


def test_readmission_curve_censors_stays_at_end_of_follow_up(report):
    admissions = [
        make_admission("2024-01-01", 1, patient_id=1),
        make_admission("2024-01-03", patient_id=1),
        make_admission("2024-01-01", 1, patient_id=2),
        make_admission("2024-01-05", patient_id=2),
        make_admission("2024-06-27", 1, patient_id=3),
        make_admission("2024-07-01", patient_id=3),
        make_admission("2024-01-01", 1, patient_id=4),
    ]
    curve = rows(report(queries.time_to_readmission_curve, admissions=admissions))
    assert [row[2:4] for row in curve[:5]] == [(4, 0), (4, 1), (3, 0), (2, 1), (1, 0)]
    assert [row[4] for row in curve] == pytest.approx([0, 0.25, 0.25, *[0.625] * 28])


def test_readmission_definitions_differ_at_30_day_boundary(report):
    admissions = [
        make_admission("2024-01-01", 1, patient_id=1),
        make_admission("2024-02-01", flag=True, patient_id=1),
        make_admission("2024-01-01", patient_id=2),
        make_admission("2024-01-31", flag=True, patient_id=2),
    ]
    assert rows(
        report(queries.readmission_definitions_compared, admissions=admissions)
    ) == [
        (False, False, True, 1, 1, 25.0),
        (False, True, False, 1, 1, 25.0),
        (True, False, False, 2, 2, 50.0),
    ]


def test_quartiles_assign_remainder_to_first_tier_and_split_ties(report):
    counts_by_patient = {1: (3, 0), 2: (2, 0), 3: (2, 0), 4: (1, 1), 5: (1, 0)}
    admissions = [
        row
        for key, counts in counts_by_patient.items()
        for row in stays(*counts, patient_id=key)
    ]
    assert rows(report(queries.admission_count_tiers, admissions=admissions)) == [
        ("High Risk", 2, 5, 2, 3),
        ("Low Risk", 1, 1, 1, 1),
        ("Medium-High", 1, 2, 2, 2),
        ("Medium-Low", 1, 1, 1, 1),
    ]
    assert rows(report(queries.risk_tier_profile, admissions=admissions)) == [
        ("High Risk", 2, 40.0, 2.0, 0.5, 3.5),
        ("Low Risk", 1, 20.0, 1.0, 0.0, 1.0),
        ("Medium-High", 1, 20.0, 2.0, 0.0, 2.0),
        ("Medium-Low", 1, 20.0, 2.0, 0.0, 2.0),
    ]


def test_newly_flagged_patient_displaces_another_to_lower_tier(report):
    admissions = [
        *[
            make_admission(f"{year}-01-01", 0, patient_id=1)
            for year in (2021, 2022, 2023)
        ],
        *[
            make_admission(admitted, 0, patient_id=2)
            for admitted in ("2024-01-01", "2024-01-11")
        ],
        make_admission(days=0, patient_id=3),
        make_admission(patient_id=4),
    ]
    assert rows(
        report(queries.risk_tier_migration, patients=[{}] * 4, admissions=admissions)
    ) == [
        ("High Risk", "High Risk", 1, 0),
        ("Low Risk", "Low Risk", 1, 0),
        ("Medium-High Risk", "Medium-Low Risk", 1, 0),
        ("Medium-Low Risk", "Medium-High Risk", 1, 1),
    ]


def test_slicer_subtotals_count_distinct_patients(report):
    admissions = [
        make_admission("2024-01-05", 1, True),
        make_admission("2024-02-05", 2),
        make_admission(department_id=9),
    ]
    totals = rows(
        report(
            queries.slicer_totals, departments=DEPARTMENT_ROWS, admissions=admissions
        )
    )
    metrics_by_month = {
        JANUARY: (1, 1, 1, 100.0, 1.0),
        FEBRUARY: (1, 1, 0, 0.0, 2.0),
        None: (1, 2, 1, 50.0, 1.5),
    }
    assert totals == [
        (month, department, admission_type, *metrics)
        for month, metrics in metrics_by_month.items()
        for department in ("East", None)
        for admission_type in ("Emergency", None)
    ]


def test_quality_trend_excludes_unsuccessful_runs_and_keeps_null_counts(report):
    runs = [
        ("SUCCESS", 8, 1),
        ("FAILED", 0, 0),
        ("SUCCESS", None, 3),
        ("SUCCESS", 5, None),
        ("PARTIAL", 2, 1),
    ]
    run_log = [
        dict(zip(("status", "rows_extracted", "rows_rejected"), run)) for run in runs
    ]
    trend = rows(report(queries.data_quality_trend, etl_run_log=run_log))
    assert [row[5:] for row in trend] == [
        (12.5, 87.5, None, None),
        (0.0, 100.0, 12.5, -12.5),
        (None, None, 0.0, None),
    ]
    assert rows(report(queries.run_health_kpis, etl_run_log=run_log)) == [
        (5, 3, 1, 1, datetime(2020, 1, 1), None)
    ]


def test_cleaning_stats_include_rejected_rows_in_code_and_abnormal_counts(report):
    valid_admission = {
        "admission_id": "A1",
        "admission_date": "2024-01-01",
        "primary_diagnosis_code": "I10",
    }
    abnormal_lab = {
        "admission_id": "A1",
        "result_value": "9",
        "reference_range": "1 - 4",
    }
    admissions = [valid_admission, valid_admission, {"admission_id": "A2"}]
    lab_results = [abnormal_lab, abnormal_lab | {"test_date": "2024-01-01"}]
    assert rows(
        report(
            cleaning.cleaning_stats,
            admissions_raw=admissions,
            lab_results_raw=lab_results,
        )
    ) == [
        ("admissions", 3, 1, 1, 1, 33.33, 1, None),
        ("lab_results", 2, 0, 1, 1, 50.0, None, 2),
        ("patients", 0, 0, 0, 0, 0.0, None, None),
    ]


def test_feed_quality_evaluates_all_records_in_file(report):
    record_json = '{"admission_id": "A1", "test_date": "2024-01-01", "test_name": "", "result_value": null}'
    contents = [f"[{record_json}, {record_json}, {{}}]", "[]"]
    files = [{"feed": "lab_results", "content": content} for content in contents]
    expected = [
        (
            1,
            "lab_results",
            "x",
            3,
            1,
            33.33,
            "result_value, result_unit, reference_range",
        )
    ]
    assert rows(report(cleaning.feed_quality_by_file, feed_files=files)) == expected


def test_admission_repairs_include_validation_verdict(report):
    flagged_row = {
        "admission_date": "2024-01-01",
        "primary_diagnosis_code": "I10",
        "readmission_flag": "yes",
    }
    admissions = [
        flagged_row,
        flagged_row,
        flagged_row | {"admission_id": "A2", "primary_diagnosis_code": "?"},
    ]
    repairs_df = report(cleaning.admission_repairs, admissions_raw=admissions)
    assert rows(repairs_df, "raw_id", "verdict") == [
        (1, "accepted"),
        (2, "duplicate"),
        (3, "rejected"),
    ]


def test_monthly_totals_are_upserted_as_admissions_arrive(spark, tmp_path, store):
    admissions = []

    def append_and_upsert(*new_admissions):
        admissions.extend(
            make_admission(admitted, created_at=datetime(created_year, 6, 1))
            for admitted, created_year in new_admissions
        )
        input_dir = write_tables(tmp_path / "in", admissions=admissions)
        totals_df = queries.monthly_totals_late_update(spark, input_dir, store.root)
        return rows(
            totals_df,
            "admission_month",
            "admissions_before",
            "total_admissions",
            "merge_action",
        )

    assert append_and_upsert(("2024-01-01", 2023), ("2024-01-02", 2024)) == [
        (JANUARY, 1, 2, "updated")
    ]
    assert append_and_upsert(("2024-02-01", 2025)) == [
        (JANUARY, 2, 2, "unchanged"),
        (FEBRUARY, 0, 1, "inserted"),
    ]
    backdated = ("2024-01-03", 2020)
    assert append_and_upsert(backdated) == [
        (JANUARY, 2, 3, "updated"),
        (FEBRUARY, 1, 1, "unchanged"),
    ]
    assert append_and_upsert() == [
        (JANUARY, 3, 3, "unchanged"),
        (FEBRUARY, 1, 1, "unchanged"),
    ]
