"""Named queries that clean and audit the staged feeds at a location."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlake.cleaning import audit
from wardlake.cleaning.feeds import (
    ADMISSION_CLEANER,
    CLEANERS,
    LAB_CLEANER,
    PATIENT_CLEANER,
    Cleaner,
)
from wardlake.cleaning.quarantine import (
    clean_table_name,
    quarantine_table_name,
    write_clean_and_rejected,
    get_quarantine_rows,
)
from wardlake.session import run_concurrently, union_all
from wardlake.sources.store import Location, open_tables, output_store, read_table

DATE_COLUMNS = {
    "patients_raw": ["date_of_birth"],
    "admissions_raw": ["admission_date", "discharge_date"],
    "lab_results_raw": ["test_date"],
}
CODED_COLUMNS = {
    PATIENT_CLEANER: ["gender", "blood_type"],
    ADMISSION_CLEANER: [
        "admission_type",
        "discharge_disposition",
        "readmission_flag",
        "days_to_readmission",
    ],
}
# Columns where a frequent placeholder value would skew the reports.
SKEW_CHECK_COLUMNS = {
    "admissions_raw": ["patient_id", "doctor_id", "primary_diagnosis_code"],
    "lab_results_raw": ["admission_id", "result_value"],
}


def _clean_and_store(
    spark: SparkSession, location: Location, output: str | None, cleaner: Cleaner
) -> DataFrame:
    raw = read_table(spark, location, cleaner.feed.staged.name)
    with output_store(spark, output).change() as txn:
        write_clean_and_rejected(txn, cleaner, cleaner.survivors(raw))
    return txn[clean_table_name(cleaner.feed)]


def clean_patients(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Clean the patient feed, write the clean and rejected tables, and return the accepted rows."""
    return _clean_and_store(spark, location, output, PATIENT_CLEANER)


def clean_admissions(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Clean the admissions feed, write the clean and rejected tables, and return the accepted rows."""
    return _clean_and_store(spark, location, output, ADMISSION_CLEANER)


def clean_lab_results(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Clean the lab feed, write the clean and rejected tables, and return the accepted rows."""
    return _clean_and_store(spark, location, output, LAB_CLEANER)


def split_rejects(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Overwrite each feed's quarantine table with its rejected and duplicate rows, and list them with the reason."""
    tables = open_tables(spark, location)
    with output_store(spark, output).change() as txn:

        def write_quarantine(cleaner: Cleaner) -> DataFrame:
            feed = cleaner.feed
            stored = txn.replace(
                quarantine_table_name(feed),
                get_quarantine_rows(cleaner, tables[feed.staged.name]),
            )
            return stored.select(
                lit(feed.name).alias("feed"),
                "raw_id",
                "verdict",
                "rejection_reason",
                "kept_raw_id",
            )

        return union_all(
            run_concurrently(
                spark, [partial(write_quarantine, cleaner) for cleaner in CLEANERS]
            )
        )


def cleaning_stats(spark: SparkSession, location: Location) -> DataFrame:
    """Reconcile each feed's extracted row count with its duplicate, rejected and accepted counts."""
    tables = open_tables(spark, location)
    return union_all(
        audit.cleaning_stats(cleaner, tables[cleaner.feed.staged.name])
        for cleaner in CLEANERS
    )


def feed_quality_by_file(spark: SparkSession, location: Location) -> DataFrame:
    """Report rejection counts and missing columns per source file, for follow-up with data providers."""
    files = read_table(spark, location, "feed_files")
    return union_all(audit.quality_by_file(cleaner, files) for cleaner in CLEANERS)


def standardize_dates(spark: SparkSession, location: Location) -> DataFrame:
    """Parse every date in the feeds and report which format it matched."""
    tables = open_tables(spark, location)
    return union_all(
        audit.standardize_dates(tables[name], columns)
        for name, columns in DATE_COLUMNS.items()
    )


def validate_icd10(spark: SparkSession, location: Location) -> DataFrame:
    """Validate the format of each diagnosis code in the admissions feed and count its occurrences."""
    return audit.validate_icd10(read_table(spark, location, "admissions_raw"))


def coded_value_mapping(spark: SparkSession, location: Location) -> DataFrame:
    """Map each raw value in the coded columns to its cleaned value, to help find unrecognized values."""
    tables = open_tables(spark, location)
    return union_all(
        audit.coded_value_mapping(cleaner, tables[cleaner.feed.staged.name], columns)
        for cleaner, columns in CODED_COLUMNS.items()
    )


def admission_repairs(spark: SparkSession, location: Location) -> DataFrame:
    """List discharge dates and readmission flags cleared during cleaning, which rejection reports do not show."""
    return audit.admission_repairs(read_table(spark, location, "admissions_raw"))


def split_reference_range(spark: SparkSession, location: Location) -> DataFrame:
    """Parse each lab test's reference ranges into limits, flagging reversed or unparseable ranges."""
    return audit.reference_ranges(read_table(spark, location, "lab_results_raw"))


def unparseable_lab_values(spark: SparkSession, location: Location) -> DataFrame:
    """Count the occurrences of each non-numeric result value per lab test."""
    return audit.unparseable_lab_values(read_table(spark, location, "lab_results_raw"))


def approx_dominant_feed_values(
    spark: SparkSession, location: Location, min_share: float = 0.01
) -> DataFrame:
    """Find frequent values, such as default ids and placeholders, that make up at least `min_share` of a column."""
    tables = open_tables(spark, location)

    def find_frequent_values(name: str) -> DataFrame:
        frequent_values = audit.dominant_values(
            tables[name], SKEW_CHECK_COLUMNS[name], min_share
        )
        return frequent_values.select(lit(name).alias("table_name"), "*")

    return union_all(
        run_concurrently(
            spark, [partial(find_frequent_values, name) for name in SKEW_CHECK_COLUMNS]
        )
    )
