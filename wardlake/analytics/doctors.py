"""Readmissions by attending doctor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, try_divide

from wardlake.analytics.measures import (
    roll_up_totals,
    department_names,
    order_by_rate_desc,
    mean_length_of_stay,
    rate_columns,
    stay_totals,
)
from wardlake.functions.clinical import code_category
from wardlake.functions.numbers import basis_points
from wardlake.functions.text import full_name
from wardlake.operators.joins import lookup_join
from wardlake.operators.sizing import materialize_if_large


def _select_doctors(doctors: DataFrame, *columns: str) -> DataFrame:
    return doctors.select("doctor_id", full_name().alias("doctor_name"), *columns)


def doctor_performance(
    admissions: DataFrame,
    doctors: DataFrame,
    departments: DataFrame,
    min_admissions: int = 20,
) -> DataFrame:
    """Report readmission rate, mean length of stay and home department per doctor with at least `min_admissions`."""
    doctor_details = _select_doctors(doctors, "specialization", "department_id").join(
        department_names(departments), "department_id"
    )
    report = (
        stay_totals(admissions, "doctor_id")
        .filter(col("stays") >= min_admissions)
        .join(doctor_details, "doctor_id")
        .select(
            "doctor_id",
            "doctor_name",
            "specialization",
            "department_name",
            *rate_columns(),
            mean_length_of_stay().alias("avg_los"),
        )
    )
    return order_by_rate_desc(report, "doctor_id")


def doctor_rank_in_department(
    admissions: DataFrame,
    doctors: DataFrame,
    departments: DataFrame,
    min_admissions: int = 10,
) -> DataFrame:
    """Rank doctors by descending rounded readmission rate in each department where they had at least `min_admissions`.

    Ties share a rank and leave a gap, as in SQL RANK. Ranks are computed over distinct rates (at most 10,001 per
    department) to avoid sorting all doctors of a very large department in a single task.
    """
    doctor_rates = materialize_if_large(
        stay_totals(admissions, "doctor_id", "department_id")
        .filter(col("stays") >= min_admissions)
        .select(
            "doctor_id",
            "department_id",
            "stays",
            basis_points("flagged", "stays").alias("points"),
        )
        .join(_select_doctors(doctors, "specialization"), "doctor_id")
    )
    rank_window = Window.partitionBy("department_id").orderBy(desc("points"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    ranks = (
        doctor_rates.groupBy("department_id", "points")
        .count()
        .select("department_id", "points", rank.alias("rank_in_department"))
        .join(department_names(departments), "department_id")
    )
    return (
        lookup_join(
            doctor_rates, ranks, ["department_id", "points"], row_id="doctor_id"
        )
        .select(
            "doctor_id",
            "department_id",
            "doctor_name",
            "specialization",
            "department_name",
            col("stays").alias("total_admissions"),
            (col("points") / 100).alias("readmission_rate_pct"),
            "rank_in_department",
        )
        .orderBy("department_name", "rank_in_department", "doctor_id")
    )


def case_mix_adjusted_doctor_rates(
    admissions: DataFrame, doctors: DataFrame, min_admissions: int = 20
) -> DataFrame:
    """Compute each doctor's observed-to-expected readmission ratio, adjusted for case mix.

    The expected count assigns each admission the average rate of its case group: its department, admission type and
    ICD-10 category. A ratio above 1 means more readmissions than the doctor's case mix explains.
    """
    case_group_keys = ["department_id", "admission_type", "category"]
    cases = admissions.withColumn("category", code_category("primary_diagnosis_code"))
    caseloads = materialize_if_large(
        stay_totals(cases, "doctor_id", *case_group_keys).select(
            "doctor_id", *case_group_keys, "stays", "flagged"
        )
    )
    group_rates = roll_up_totals(caseloads, *case_group_keys).select(
        *case_group_keys, (col("flagged") / col("stays")).alias("rate")
    )
    doctor_totals = (
        lookup_join(caseloads, group_rates, case_group_keys, row_id="doctor_id")
        .groupBy("doctor_id")
        .agg(
            F.sum("stays").alias("total_admissions"),
            F.sum("flagged").alias("observed_readmissions"),
            F.sum(col("stays") * col("rate")).alias("expected_readmissions"),
        )
        .filter(col("total_admissions") >= min_admissions)
    )
    return (
        _select_doctors(doctors)
        .join(doctor_totals, "doctor_id")
        .withColumn(
            "observed_to_expected",
            try_divide("observed_readmissions", "expected_readmissions"),
        )
    )
