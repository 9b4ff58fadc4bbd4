"""Report tests on a golden dataset of ten stays for five patients, with hand-calculated expected values."""

from datetime import date

import pytest

from tests.support import day, create_df, rows, values, write_tables
from wardlake.analytics import dashboard, queries, rates, readmissions, risk
from wardlake.plans import reporting
from wardlake.schema import ADMISSIONS, REPORTING_DATE
from wardlake.sources.store import open_tables, shallow_clone

BIRTH_DATES = ["1959-06-30", "1959-07-01", "2006-07-01", "1990-01-01", "1980-02-29"]
STAYS = [
    (1, "2024-01-01", "2024-01-05", "I50.9", False),
    (1, "2024-01-05", "2024-01-10", "I50.9", True),
    (1, "2024-02-04", "2024-02-06", "I10", True),
    (2, "2024-01-10", "2024-01-20", "J18.9", False),
    (2, "2024-02-20", None, "I50.9", True),
    (3, "2024-02-01", None, "I10", False),
    (4, "2024-03-01", "2024-03-01", "I10", False),
    (4, "2024-03-01", "2024-03-03", "I10", False),
    (4, "2024-03-31", "2024-04-01", "I10", False),
    (5, "2024-03-15", "2024-03-16", "J18.9", False),
]
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def admission(
    patient_id, admitted, discharged, diagnosis_code="I10", readmission_flag=False
):
    return {
        "patient_id": patient_id,
        "admission_date": day(admitted),
        "discharge_date": day(discharged),
        "primary_diagnosis_code": diagnosis_code,
        "readmission_flag": readmission_flag,
    }


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("golden"),
        departments=[{"department_name": "Ward"}],
        patients=[{"date_of_birth": day(birth_date)} for birth_date in BIRTH_DATES],
        admissions=[admission(*stay) for stay in STAYS],
    )
    return open_tables(spark, input_dir)


def test_readmission_rates(spark, golden):
    assert rows(queries.overall_readmission_rate(spark, golden)) == [(10, 3, 30.0, 3.1)]
    assert rows(queries.executive_summary(spark, golden)) == [
        (5, 10, 3, 30.0, 3.1, "I50.9")
    ]
    assert queries.rate_by_age_group(spark, golden).collect() == [
        ("65+", 5, 3, 2, 66.67),
        ("50-64", 4, 2, 1, 50.0),
        ("Under 18", 1, 1, 0, 0.0),
        ("18-34", 2, 3, 0, 0.0),
        ("35-49", 3, 1, 0, 0.0),
    ]
    assert rows(queries.rate_65_plus(spark, golden, as_of=date(2024, 7, 1))) == [
        ("65+", 60.0),
        ("Under 65", 0.0),
    ]


def test_pairs_include_days_0_and_30_but_not_day_31_or_same_day_admissions(
    spark, golden
):
    pairs = rows(
        queries.readmission_pairs_30d(spark, golden),
        "first_admission_id",
        "readmission_id",
        "days_between",
    )
    assert pairs == [(1, 2, 0), (1, 3, 30), (2, 3, 25), (7, 9, 30), (8, 9, 28)]


def test_days_since_last_discharge(spark, golden):
    gaps = rows(
        queries.days_since_last_discharge(spark, golden),
        "admission_id",
        "days_since_last_discharge",
    )
    assert [gap for _, gap in gaps] == [None, 0, 25, None, 31, None, None, 0, 28, None]


def test_monthly_running_totals_and_cohorts(spark, golden):
    expected_totals = [
        (JANUARY, 3, 1, 33.33, 3),
        (FEBRUARY, 3, 2, 66.67, 6),
        (MARCH, 4, 0, 0.0, 10),
    ]
    assert queries.monthly_running_total(spark, golden).collect() == expected_totals
    expected_cohorts = [
        (JANUARY, 2, 3, 5.3, 150.0),
        (FEBRUARY, 1, 0, None, 0.0),
        (MARCH, 2, 0, 1.0, 0.0),
    ]
    assert queries.monthly_cohorts(spark, golden).collect() == expected_cohorts


def test_risk_scores(spark, golden):
    assert rows(
        queries.patient_risk_tiers(spark, golden),
        "patient_id",
        "risk_score",
        "risk_tier",
    ) == [
        (1, 10.85, "High Risk"),
        (2, 10.0, "Medium-High Risk"),
        (3, None, "High Risk"),
        (4, 3.5, "Medium-Low Risk"),
        (5, 1.5, "Low Risk"),
    ]
    assert rows(
        queries.patient_risk_tiers_coalesced(spark, golden),
        "patient_id",
        "risk_score",
        "risk_tier",
    ) == [
        (1, 10.83, "High Risk"),
        (2, 7.5, "High Risk"),
        (3, 1.0, "Low Risk"),
        (4, 3.5, "Medium-High"),
        (5, 1.5, "Medium-Low"),
    ]
    frequent_patients = rows(
        queries.frequent_patients(spark, golden),
        "patient_id",
        "admission_count",
        "days_as_patient",
    )
    assert frequent_patients == [(1, 3, 34), (4, 3, 30)]


def test_risk_weights_and_tier_filter_are_configurable(spark, golden):
    count_weighted_df = risk.patient_risk_tiers_coalesced(
        golden["admissions"], risk.RiskWeights(10, 0, 0)
    )
    assert values(count_weighted_df, "risk_score") == [1.0, 1.0, 2.0, 3.0, 3.0]
    lower_tiers_df = queries.risk_tier_drilldown(
        spark, golden, tiers=["Medium-Low Risk", "Low Risk"]
    )
    assert rows(lower_tiers_df, "patient_id", "risk_position") == [(4, 4), (5, 5)]
    with pytest.raises(ValueError, match="Unknown tiers"):
        queries.risk_tier_drilldown(spark, golden, tiers=["High"])


def test_negative_risk_score_rounds_half_away_from_zero(spark):
    stays = [
        admission(1, "2024-03-01", "2024-01-28"),
        *[admission(1, "2024-03-01", None)] * 3,
    ]
    assert values(
        risk.patient_risk_tiers_coalesced(create_df(spark, ADMISSIONS, stays)),
        "risk_score",
    ) == [-0.13]


def test_episodes_may_interleave(spark):
    stays = [
        admission(1, "2024-01-01", "2024-06-01"),
        admission(1, "2024-01-01", "2024-01-02"),
        admission(1, "2024-01-20", "2024-01-21"),
        admission(1, "2024-01-20", None),
        admission(1, "2024-06-15", None),
        admission(1, "2024-01-01", None),
    ]
    episodes = rows(
        readmissions.readmission_episodes(create_df(spark, ADMISSIONS, stays)),
        "admission_id",
        "episode_id",
    )
    assert [episode_id for _, episode_id in episodes] == [1, 2, 2, 2, 1, 6]


def test_sliced_admissions_are_valid_report_input(golden):
    february_df = dashboard.slice_admissions(
        golden["admissions"], golden["departments"], FEBRUARY, date(2024, 2, 20)
    )
    assert rows(rates.overall_readmission_rate(february_df)) == [(3, 2, 66.67, 2.0)]
    assert dashboard.slice_admissions(
        february_df, golden["departments"], names=["Roof"]
    ).isEmpty()


def test_mart_rebuild_overwrites_only_selected_months(spark, golden, store):
    queries.admission_mart(spark, golden, store.root)
    with shallow_clone(spark, golden).change() as filtered_tables:
        filtered_tables.replace(
            "admissions", filtered_tables["admissions"].filter("readmission_flag")
        )
    rebuilt_df = queries.admission_mart(
        spark, filtered_tables, store.root, months=[date(2024, 2, 15)]
    )
    assert values(rebuilt_df, "admission_id") == [1, 2, 3, 4, 5, 7, 8, 9, 10]
    assert values(
        queries.admission_mart(spark, filtered_tables, store.root), "admission_id"
    ) == [2, 3, 5]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_partial_mart_build_matches_full_build(spark, sample_tables):
    tables = open_tables(spark, sample_tables)
    months = [date(2021, 12, 1), FEBRUARY]
    full_mart_df = dashboard.admission_mart(tables, REPORTING_DATE)
    expected = rows(full_mart_df.filter(full_mart_df.admission_month.isin(months)))
    assert (
        expected
        and rows(dashboard.admission_mart(tables, REPORTING_DATE, months)) == expected
    )


def test_merge_monthly_totals_is_idempotent(golden, store):
    first_batch = golden["admissions"].filter("admission_id <= 3")
    second_batch = golden["admissions"].filter("admission_id > 3")
    for batch_df, batch_id in [
        (first_batch, 1),
        (second_batch, 2),
        (second_batch, 2),
        (first_batch, 1),
    ]:
        dashboard.merge_monthly_totals(store, batch_df, batch_id)
    totals = rows(
        store[dashboard.MONTHLY_TOTALS],
        "admission_month",
        "total_admissions",
        "readmissions",
    )
    assert totals == [(JANUARY, 3, 1), (FEBRUARY, 3, 2), (MARCH, 4, 0)]


def test_analytics_summary_uses_refreshed_readmission_flags(spark, golden, store):
    warehouse = shallow_clone(spark, golden)
    steps_df = reporting.run_analytics(warehouse, store, REPORTING_DATE)
    assert set(values(steps_df, "step_name")) - set(store.snapshot().tables) == {
        "refresh_readmission_flags"
    }
    assert values(
        warehouse["admissions"].filter("readmission_flag"), "admission_id"
    ) == [1, 2, 3, 5, 7, 8]
    assert values(store["overall_readmission_rate"], "total_readmissions") == [3]
    assert values(store["executive_summary"], "total_readmissions") == [6]


def test_dashboard_and_exploration_each_publish_in_single_commit(golden, store):
    assert rows(reporting.refresh_dashboard(golden, store, REPORTING_DATE)) == [
        (10, 30.0, 2, 3.13, None)
    ]
    assert (store.version(), len(store.snapshot().tables)) == (1, 10)
    assert sum(values(store["monthly_running_total"], "monthly_count")) == 10
    assert sum(values(store["admissions_by_type"], "total_admissions")) == 10
    assert rows(reporting.run_exploration(golden, store, REPORTING_DATE)) == [
        (30.0, "Ward", 30.0, 2, 3.1)
    ]
    assert store.version() == 2
