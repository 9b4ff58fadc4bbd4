"""Readmission rates and lengths of stay, overall and by group. Rates use the stored readmission flag."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bool_or, col, count, desc, lit, when

from wardlake.analytics.measures import (
    roll_up_totals,
    department_names,
    order_by_rate_desc,
    mean_length_of_stay,
    rate_columns,
    readmission_rate,
    stay_totals,
)
from wardlake.functions.clinical import length_of_stay
from wardlake.functions.dates import age_on
from wardlake.functions.numbers import basis_points, percent, ratio
from wardlake.functions.text import label_at
from wardlake.schema import SEVERITIES

SENIOR_AGE = 65
# Age group labels, and the inclusive lower bound of each group after the first.
AGE_GROUPS = ("Under 18", "18-34", "35-49", "50-64", "65+")
AGE_GROUP_STARTS = (18, 35, 50, SENIOR_AGE)


def overall_readmission_rate(admissions: DataFrame) -> DataFrame:
    """Return one row with admission and readmission counts, readmission rate and mean length of stay."""
    return stay_totals(admissions).select(
        *rate_columns(flagged="total_readmissions"),
        mean_length_of_stay().alias("avg_length_of_stay"),
    )


def rate_by_department(admissions: DataFrame, departments: DataFrame) -> DataFrame:
    """Return department readmission rates, flagging those strictly above the unweighted mean of the rounded rates."""
    department_totals = stay_totals(admissions, "department_id").join(
        department_names(departments), "department_id"
    )
    rate_bps = basis_points("flagged", "stays")
    global_window = Window.partitionBy()
    rate_bps_sum = F.sum(rate_bps).over(global_window)
    department_count = count("*").over(global_window)
    report = roll_up_totals(department_totals, "department_name").select(
        "department_name",
        *rate_columns(flagged="total_readmissions"),
        (rate_bps_sum / (department_count * 100)).alias("mean_rate_pct"),
        (rate_bps * department_count > rate_bps_sum).alias("above_mean"),
    )
    return order_by_rate_desc(report, "department_name")


def highest_rate_department(department_rates: DataFrame) -> DataFrame:
    """Return the name and rate of the top department in `rate_by_department`, breaking ties by ascending name."""
    ranked = order_by_rate_desc(department_rates, "department_name")
    return ranked.limit(1).select("department_name", "readmission_rate_pct")


def _totals_with_age(
    admissions: DataFrame, patients: DataFrame, as_of: date
) -> DataFrame:
    ages = patients.select("patient_id", age_on("date_of_birth", as_of).alias("age"))
    return stay_totals(admissions, "patient_id").join(ages, "patient_id")


def rate_by_age_group(
    admissions: DataFrame, patients: DataFrame, as_of: date
) -> DataFrame:
    """Return the readmission rate by patient age group on `as_of`; `group_order` runs from youngest to oldest."""
    group_order = (
        sum((col("age") >= min_age).cast("long") for min_age in AGE_GROUP_STARTS) + 1
    )
    totals = roll_up_totals(
        _totals_with_age(admissions, patients, as_of), group_order.alias("group_order")
    )
    report = totals.select(
        label_at(AGE_GROUPS, "group_order").alias("age_group"),
        "group_order",
        *rate_columns(),
    )
    return order_by_rate_desc(report, "group_order")


def rate_65_plus(admissions: DataFrame, patients: DataFrame, as_of: date) -> DataFrame:
    """Return readmission rates for patients aged 65 and over on `as_of` and for all other patients."""
    age_group = when(col("age") >= SENIOR_AGE, f"{SENIOR_AGE}+").otherwise(
        f"Under {SENIOR_AGE}"
    )
    totals = roll_up_totals(
        _totals_with_age(admissions, patients, as_of), age_group.alias("age_group")
    )
    return totals.select("age_group", readmission_rate().alias("readmission_rate_pct"))


def top_diagnoses(
    admissions: DataFrame, limit: int = 10, stay_count_threshold: int = 10
) -> DataFrame:
    """Return the primary diagnosis codes with the highest readmission rates.

    Codes are grouped as stored, and only those with more than `stay_count_threshold` stays are included.
    """
    totals = stay_totals(admissions, "primary_diagnosis_code").filter(
        col("stays") > stay_count_threshold
    )
    report = totals.select("primary_diagnosis_code", *rate_columns())
    return order_by_rate_desc(report, "primary_diagnosis_code").limit(limit)


def rate_by_insurer(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the admitted patient count, readmission rate and mean length of stay per insurance provider.

    Providers are grouped as stored. Nulls are excluded, but a blank provider forms its own group.
    """
    insured = patients.select("patient_id", "insurance_provider").filter(
        col("insurance_provider").isNotNull()
    )
    totals = roll_up_totals(
        stay_totals(admissions, "patient_id").join(insured, "patient_id"),
        "insurance_provider",
    )
    report = totals.select(
        "insurance_provider",
        col("members").alias("total_patients"),
        *rate_columns(),
        mean_length_of_stay().alias("avg_length_of_stay"),
    )
    return order_by_rate_desc(report, "insurance_provider")


def rate_by_diagnosis_severity(
    admissions: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Return readmission rates by each stay's highest diagnosis severity ('Unknown' if none) and comorbidity flag."""
    diagnosis_summary = diagnoses.groupBy("admission_id").agg(
        F.max(array_position(lit(list(SEVERITIES)), col("severity"))).alias("grade"),
        bool_or(col("diagnosis_type") == "Comorbidity").alias("has_comorbidity"),
    )
    stays = admissions.join(diagnosis_summary, "admission_id", "left").fillna(
        {"grade": 0, "has_comorbidity": False}
    )
    return (
        stay_totals(stays, "grade", "has_comorbidity")
        .orderBy("grade", "has_comorbidity")
        .select(
            label_at(("Unknown", *SEVERITIES), col("grade") + 1).alias(
                "worst_severity"
            ),
            "has_comorbidity",
            *rate_columns(),
        )
    )


def admissions_by_type(admissions: DataFrame) -> DataFrame:
    """Return the count and percentage of stays for each stored admission type value."""
    total_stays = admissions.agg(count("*")).scalar()
    counts = admissions.groupBy("admission_type").agg(
        count("*").alias("total_admissions")
    )
    shares = counts.withColumn("all_stays", total_stays).withColumn(
        "share_pct", percent("total_admissions", "all_stays")
    )
    return shares.drop("all_stays").orderBy(desc("total_admissions"), "admission_type")


def los_by_department_type(admissions: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum length of closed stays per department and admission type."""
    closed_stays = admissions.filter(col("discharge_date").isNotNull())
    los_histogram = closed_stays.groupBy(
        "department_id", "admission_type", length_of_stay().alias("length")
    ).count()
    return (
        los_histogram.join(department_names(departments), "department_id")
        .groupBy("department_name", "admission_type")
        .agg(
            F.sum("count").alias("total_admissions"),
            ratio(F.sum(col("count") * col("length")), F.sum("count"), 1).alias(
                "avg_length_of_stay"
            ),
            F.min("length").alias("min_stay"),
            F.max("length").alias("max_stay"),
        )
        .orderBy("department_name", desc("avg_length_of_stay"), "admission_type")
    )
