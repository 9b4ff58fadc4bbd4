"""Named queries for the streaming jobs. Each processes all available data at `location` and returns its output table.

A later call with the same `output` resumes from the checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlake.cleaning.quarantine import clean_table_name
from wardlake.schema import (
    ADMISSION_FEED,
    ADMISSIONS,
    FEED_FILES,
    LAB_FEED,
    LAB_RESULTS,
)
from wardlake.sources.store import output_store, read_table
from wardlake.streaming import alerts, feeds, figures
from wardlake.streaming.job import read_stream


def stream_feed_file_intake(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Stage incoming files, skipping duplicate uploads, and return an intake report per feed and file name."""
    job = feeds.file_intake(read_stream(spark, location, FEED_FILES))
    return feeds.build_intake_report(
        job.catch_up(output_store(spark, output)).snapshot()
    )


def stream_clean_lab_results(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Clean incoming lab results, quarantine rejected rows, and return the clean table."""
    job = feeds.lab_cleaning(read_stream(spark, location, LAB_FEED.staged))
    return job.catch_up(output_store(spark, output))[clean_table_name(LAB_FEED)]


def stream_clean_admissions(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Clean and deduplicate incoming admissions, and return the clean table."""
    job = feeds.admission_cleaning(read_stream(spark, location, ADMISSION_FEED.staged))
    return job.catch_up(output_store(spark, output))[clean_table_name(ADMISSION_FEED)]


def stream_feed_quality(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Update the lab feed's daily rejection rate and quality score."""
    job = feeds.lab_feed_quality(read_stream(spark, location, LAB_FEED.staged))
    return job.catch_up(output_store(spark, output))[feeds.DAILY_FEED_QUALITY]


def stream_abnormal_lab_alerts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for the attending doctor per abnormal result, whether the result or its stay arrives first."""
    lab_results = read_stream(spark, location, LAB_RESULTS)
    admissions = read_stream(spark, location, ADMISSIONS)
    job = alerts.abnormal_lab_alerts(lab_results, admissions)
    return job.catch_up(output_store(spark, output))[alerts.ABNORMAL_LAB_ALERTS]


def stream_readmission_alerts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each 30-day readmission as soon as both stays have arrived."""
    job = alerts.readmission_alerts(read_stream(spark, location, ADMISSIONS))
    return job.catch_up(output_store(spark, output))[alerts.READMISSION_ALERTS]


def stream_department_monthly_rates(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Update each department's monthly readmission rate."""
    departments = read_table(spark, location, "departments")
    job = figures.department_monthly_rates(
        read_stream(spark, location, ADMISSIONS), departments
    )
    return job.catch_up(output_store(spark, output))[figures.DEPARTMENT_MONTHLY_RATES]


def stream_patient_risk_scores(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Update each patient's risk score."""
    job = figures.patient_risk_scores(read_stream(spark, location, ADMISSIONS))
    return job.catch_up(output_store(spark, output))[figures.PATIENT_RISK_SCORES]
