"""Named report queries that run against the tables at a given location."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.analytics import (
    dashboard,
    doctors,
    labs,
    profiling,
    rates,
    readmissions,
    risk,
    runs,
    summaries,
    trends,
)
from wardlake.cleaning import feeds
from wardlake.schema import REPORTING_DATE
from wardlake.session import timestamp_literal
from wardlake.sources.store import (
    Location,
    open_tables,
    output_store,
    read_table,
    read_tables,
)


def overall_readmission_rate(spark: SparkSession, location: Location) -> DataFrame:
    """Return the overall readmission rate and mean length of stay."""
    return rates.overall_readmission_rate(read_table(spark, location, "admissions"))


def rate_by_department(spark: SparkSession, location: Location) -> DataFrame:
    """Return the readmission rate per department, flagging those above the mean department rate."""
    return rates.rate_by_department(
        *read_tables(spark, location, "admissions", "departments")
    )


def highest_rate_department(spark: SparkSession, location: Location) -> DataFrame:
    """Return the department with the highest readmission rate."""
    return rates.highest_rate_department(rate_by_department(spark, location))


def rate_by_age_group(
    spark: SparkSession, location: Location, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the readmission rate for each of five age groups."""
    return rates.rate_by_age_group(
        *read_tables(spark, location, "admissions", "patients"), as_of
    )


def rate_65_plus(
    spark: SparkSession, location: Location, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compare the readmission rate of patients aged 65 and over with that of all other patients."""
    return rates.rate_65_plus(
        *read_tables(spark, location, "admissions", "patients"), as_of
    )


def top_diagnoses(
    spark: SparkSession, location: Location, limit: int = 10
) -> DataFrame:
    """Return the primary diagnoses with the highest readmission rates."""
    return rates.top_diagnoses(read_table(spark, location, "admissions"), limit)


def rate_by_insurer(spark: SparkSession, location: Location) -> DataFrame:
    """Return the patient count, readmission rate and mean length of stay per insurance provider."""
    return rates.rate_by_insurer(
        *read_tables(spark, location, "admissions", "patients")
    )


def rate_by_diagnosis_severity(spark: SparkSession, location: Location) -> DataFrame:
    """Return the readmission rate by diagnosis severity and presence of a comorbidity."""
    return rates.rate_by_diagnosis_severity(
        *read_tables(spark, location, "admissions", "diagnoses")
    )


def admissions_by_type(spark: SparkSession, location: Location) -> DataFrame:
    """Return the count and percentage of stays per admission type."""
    return rates.admissions_by_type(read_table(spark, location, "admissions"))


def los_by_department_type(spark: SparkSession, location: Location) -> DataFrame:
    """Return length-of-stay statistics by department and admission type."""
    return rates.los_by_department_type(
        *read_tables(spark, location, "admissions", "departments")
    )


def executive_summary(spark: SparkSession, location: Location) -> DataFrame:
    """Summarize patients, stays, readmission rate, mean length of stay and top readmission diagnosis in one row."""
    return summaries.executive_summary(read_table(spark, location, "admissions"))


def executive_kpis(spark: SparkSession, location: Location) -> DataFrame:
    """Return the dashboard's five executive KPIs."""
    return summaries.executive_kpis(
        *read_tables(spark, location, "admissions", "etl_run_log")
    )


def key_insights(spark: SparkSession, location: Location) -> DataFrame:
    """Summarize the readmission rate, highest-rate department, high-risk patient count and mean length of stay."""
    tables = open_tables(spark, location)
    subqueries = (overall_readmission_rate, rate_by_department, high_risk_count)
    return summaries.key_insights(*[query(spark, tables) for query in subqueries])


def monthly_running_total(spark: SparkSession, location: Location) -> DataFrame:
    """Return monthly admission and readmission counts with a running total."""
    return trends.monthly_running_total(read_table(spark, location, "admissions"))


def monthly_cohorts(spark: SparkSession, location: Location) -> DataFrame:
    """Return readmissions and mean length of stay for patient cohorts defined by month of first admission."""
    return trends.monthly_cohorts(read_table(spark, location, "admissions"))


def daily_department_census(
    spark: SparkSession,
    location: Location,
    first_day: date = date(2021, 1, 1),
    last_day: date = REPORTING_DATE,
) -> DataFrame:
    """Return the daily inpatient census per department, for bed and staff planning."""
    admissions, departments = read_tables(spark, location, "admissions", "departments")
    return trends.daily_department_census(admissions, departments, first_day, last_day)


def doctor_performance(spark: SparkSession, location: Location) -> DataFrame:
    """Return the readmission rate and mean length of stay for each doctor with at least 20 stays."""
    return doctors.doctor_performance(
        *read_tables(spark, location, "admissions", "doctors", "departments")
    )


def doctor_rank_in_department(spark: SparkSession, location: Location) -> DataFrame:
    """Rank doctors by readmission rate within each department where they treated patients."""
    return doctors.doctor_rank_in_department(
        *read_tables(spark, location, "admissions", "doctors", "departments")
    )


def case_mix_adjusted_doctor_rates(
    spark: SparkSession, location: Location
) -> DataFrame:
    """Compare each doctor's observed readmissions with the number expected from their case mix."""
    return doctors.case_mix_adjusted_doctor_rates(
        *read_tables(spark, location, "admissions", "doctors")
    )


def rate_by_abnormal_lab_tier(spark: SparkSession, location: Location) -> DataFrame:
    """Return readmission rates, bucketed by the proportion of abnormal lab results."""
    return labs.rate_by_abnormal_lab_tier(
        *read_tables(spark, location, "lab_results", "admissions")
    )


def abnormal_rate_by_test(spark: SparkSession, location: Location) -> DataFrame:
    """Return the abnormal result rate per lab test."""
    return labs.abnormal_rate_by_test(read_table(spark, location, "lab_results"))


def approx_lab_percentiles(spark: SparkSession, location: Location) -> DataFrame:
    """Return approximate percentiles, including the median, for each lab test."""
    return labs.approx_lab_percentiles(read_table(spark, location, "lab_results"))


def readmission_pairs_30d(spark: SparkSession, location: Location) -> DataFrame:
    """Pair each stay with every readmission of the same patient within 30 days of discharge."""
    return readmissions.readmission_pairs(
        *read_tables(spark, location, "admissions", "patients")
    )


def feeds_to_readmission_pairs(spark: SparkSession, location: Location) -> DataFrame:
    """Find 30-day readmissions directly in the staged feeds, without waiting for a load."""
    raw_admissions, raw_patients = read_tables(
        spark, location, "admissions_raw", "patients_raw"
    )
    return readmissions.feed_readmission_pairs(
        feeds.clean_admissions(raw_admissions), feeds.clean_patients(raw_patients)
    )


def days_since_last_discharge(spark: SparkSession, location: Location) -> DataFrame:
    """Return the days since the patient's previous discharge for each stay."""
    return readmissions.days_since_last_discharge(
        *read_tables(spark, location, "admissions", "patients")
    )


def readmission_definitions_compared(
    spark: SparkSession, location: Location
) -> DataFrame:
    """Compare the reported readmission flag with the discharge-based and admission-based definitions."""
    return readmissions.readmission_definitions_compared(
        read_table(spark, location, "admissions")
    )


def time_to_readmission_curve(
    spark: SparkSession, location: Location, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each department's cumulative readmission rate by days since discharge."""
    return readmissions.time_to_readmission_curve(
        read_table(spark, location, "admissions"), as_of
    )


def readmission_episodes(spark: SparkSession, location: Location) -> DataFrame:
    """Group stays linked by 30-day readmissions into episodes of care."""
    return readmissions.readmission_episodes(read_table(spark, location, "admissions"))


def frequent_patients(
    spark: SparkSession,
    location: Location,
    as_of: date = REPORTING_DATE,
    limit: int = 20,
) -> DataFrame:
    """Return the patients with the most admissions."""
    return risk.frequent_patients(
        *read_tables(spark, location, "admissions", "patients"), as_of, limit
    )


def patient_risk_tiers(
    spark: SparkSession, location: Location, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the care score and risk quartile for each admitted patient."""
    return risk.patient_risk_tiers(
        *read_tables(spark, location, "admissions", "patients"), as_of
    )


def risk_tier_drilldown(
    spark: SparkSession,
    location: Location,
    as_of: date = REPORTING_DATE,
    tiers: Sequence[str] = (risk.HIGH_RISK,),
) -> DataFrame:
    """Return the care manager worklist: patients in the selected risk tiers, with their overall rank."""
    return risk.risk_tier_drilldown(
        *read_tables(spark, location, "admissions", "patients"), as_of, tiers
    )


def patient_risk_tiers_coalesced(spark: SparkSession, location: Location) -> DataFrame:
    """Assign risk quartiles, counting open stays as zero days so that no score is null."""
    return risk.patient_risk_tiers_coalesced(read_table(spark, location, "admissions"))


def risk_tier_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Return the patient count and per-patient averages for each risk tier."""
    return risk.risk_tier_profile(patient_risk_tiers_coalesced(spark, location))


def high_risk_count(spark: SparkSession, location: Location) -> DataFrame:
    """Count the patients in the highest risk tier."""
    return risk.high_risk_count(read_table(spark, location, "admissions"))


def admission_count_tiers(spark: SparkSession, location: Location) -> DataFrame:
    """Return total admissions per patient quartile, from most to least frequently admitted."""
    return risk.admission_count_tiers(read_table(spark, location, "admissions"))


def risk_tier_migration(spark: SparkSession, location: Location) -> DataFrame:
    """Count the risk tier transitions that refreshing the readmission flags would cause."""
    return risk.risk_tier_migration(
        *read_tables(spark, location, "admissions", "patients")
    )


def approx_risk_tiers(spark: SparkSession, location: Location) -> DataFrame:
    """Assign risk tiers from approximate score cut points, which can also be applied to new patients."""
    return risk.approx_risk_tiers(read_table(spark, location, "admissions"))


def run_history(spark: SparkSession, location: Location) -> DataFrame:
    """Return all ETL runs, numbered chronologically, with their rejection rates and errors."""
    return runs.run_history(read_table(spark, location, "etl_run_log"))


def data_quality_trend(spark: SparkSession, location: Location) -> DataFrame:
    """Return the change in rejection rate between consecutive successful ETL runs."""
    return runs.data_quality_trend(read_table(spark, location, "etl_run_log"))


def run_health_kpis(spark: SparkSession, location: Location) -> DataFrame:
    """Return ETL run counts by status and the quality score of the latest successful run."""
    return runs.run_health_kpis(read_table(spark, location, "etl_run_log"))


def table_row_counts(spark: SparkSession, location: Location) -> DataFrame:
    """Return row counts for the five main warehouse tables."""
    tables = open_tables(spark, location)
    table_names = ("patients", "admissions", "lab_results", "doctors", "departments")
    return profiling.table_row_counts(
        {name.replace("_", " ").title(): tables[name] for name in table_names}
    )


def null_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Count missing values per column in the patients and admissions tables."""
    tables = open_tables(spark, location)
    return profiling.null_profile(
        {name: tables[name] for name in ("patients", "admissions")}
    )


def exploration_sample(
    spark: SparkSession, location: Location, size: int = 5000, seed: int = 0
) -> DataFrame:
    """Return a small, reproducible random sample of admissions for local exploration."""
    admissions = read_table(spark, location, "admissions").drop(
        "source_admission_id", "created_at"
    )
    return profiling.deterministic_sample(admissions, "admission_id", size, seed)


def slice_admissions(
    spark: SparkSession,
    location: Location,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2023, 12, 31),
    names: Sequence[str] = ("Emergency North", "Intensive Care", "Heart Centre"),
) -> DataFrame:
    """Filter admissions by date range and department, defaulting to the dashboard's initial selection."""
    admissions, departments = read_tables(spark, location, "admissions", "departments")
    return dashboard.slice_admissions(
        admissions, departments, first_day, last_day, names
    )


def slicer_totals(spark: SparkSession, location: Location) -> DataFrame:
    """Return dashboard metrics for every filter combination of month, department and admission type."""
    return dashboard.slicer_totals(
        *read_tables(spark, location, "admissions", "departments")
    )


def admission_mart(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Write the dashboard's denormalized admission mart, overwriting all month partitions or only those given."""
    partition_months = (
        None if months is None else [month.replace(day=1) for month in months]
    )
    mart = dashboard.admission_mart(
        open_tables(spark, location), as_of, partition_months
    )
    with output_store(spark, output).change() as transaction:
        transaction.replace_partitions(
            "admission_mart", mart, "admission_month", partition_months
        )
    return transaction["admission_mart"]


def approx_distinct_patients(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Write patient sketches per department and month, and estimate distinct patients for all subtotals."""
    admissions = read_table(spark, location, "admissions")
    with output_store(spark, output).change() as transaction:
        sketches = transaction.replace(
            "patient_sketches", dashboard.patient_sketches(admissions)
        )
    return dashboard.approx_distinct_patients(sketches)


def monthly_totals_late_update(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Merge new and late-arriving stays into the monthly department totals, initialized as of a cutoff if missing."""
    admissions = read_table(spark, location, "admissions")
    store = output_store(spark, output)
    if dashboard.MONTHLY_TOTALS not in store.snapshot():
        dashboard.update_monthly_totals(
            store, admissions.filter(col("created_at") < timestamp_literal(cutoff))
        )
    previous_totals = store[dashboard.MONTHLY_TOTALS]
    dashboard.update_monthly_totals(store, admissions)
    return dashboard.compare_monthly_totals(
        previous_totals, store[dashboard.MONTHLY_TOTALS]
    )
