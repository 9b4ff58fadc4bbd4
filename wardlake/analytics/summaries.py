"""Single-row executive summaries. Metrics are combined with scalar subqueries to avoid joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from wardlake.analytics.measures import (
    roll_up_totals,
    mean_length_of_stay,
    readmission_rate,
    stay_totals,
)
from wardlake.analytics.rates import highest_rate_department
from wardlake.analytics.risk import high_risk_count


def executive_summary(admissions: DataFrame) -> DataFrame:
    """Summarize patients, stays, readmission rate, mean length of stay and the most frequent readmission diagnosis.

    The result has one row, or is empty if there are no readmissions.
    """
    diagnosis_counts = (
        admissions.filter("readmission_flag").groupBy("primary_diagnosis_code").count()
    )
    top_diagnosis = (
        diagnosis_counts.orderBy(desc("count"), "primary_diagnosis_code")
        .limit(1)
        .drop("count")
    )
    return (
        roll_up_totals(stay_totals(admissions, "patient_id"))
        .filter(col("flagged") > 0)
        .select(
            col("members").alias("total_patients"),
            col("stays").alias("total_admissions"),
            col("flagged").alias("total_readmissions"),
            readmission_rate().alias("overall_readmission_rate_pct"),
            mean_length_of_stay().alias("avg_length_of_stay"),
            top_diagnosis.scalar().alias("top_readmission_diagnosis"),
        )
    )


def executive_kpis(admissions: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the admission count, readmission rate, high-risk patient count, mean length of stay and last run time.

    `last_run_timestamp` comes from the latest ETL run, regardless of its status.
    """
    return stay_totals(admissions).select(
        col("stays").alias("total_admissions"),
        readmission_rate().alias("readmission_rate_pct"),
        high_risk_count(admissions).scalar().alias("high_risk_patients"),
        mean_length_of_stay(places=2).alias("avg_length_of_stay"),
        run_log.agg(F.max("run_timestamp")).scalar().alias("last_run_timestamp"),
    )


def key_insights(
    overall_rate: DataFrame, department_rates: DataFrame, high_risk: DataFrame
) -> DataFrame:
    """Combine key metrics from `overall_readmission_rate`, `rate_by_department` and `high_risk_count` into one row."""
    top_department = highest_rate_department(department_rates).select(struct("*"))
    return overall_rate.withColumn("top", top_department.scalar()).select(
        "readmission_rate_pct",
        col("top.department_name").alias("top_department"),
        col("top.readmission_rate_pct").alias("top_department_rate_pct"),
        high_risk.scalar().alias("high_risk_patients"),
        "avg_length_of_stay",
    )
