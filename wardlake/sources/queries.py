"""Named queries for reading and exchanging data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when

from wardlake.schema import ADMISSION_FEED, ADMISSIONS, LAB_FEED, PATIENT_FEED, Feed
from wardlake.sources.deliveries import summarize_feed_arrivals
from wardlake.sources.feed_files import extract_records_with_errors, unreadable_files
from wardlake.sources.folders import read_delivered_files
from wardlake.sources.store import Location, output_store, read_table


def _extract(
    spark: SparkSession,
    location: Location,
    output: str | None,
    from_folder: bool,
    feed: Feed,
) -> DataFrame:
    """Write a feed's records and the list of its unreadable files in one pass, and return the records."""
    files = read_delivered_files(spark, location, from_folder)
    parsed_df = extract_records_with_errors(files, feed, keep=["file_id", "file_name"])
    records_table = f"{feed.name}_records"
    errors_table = f"{feed.name}_unreadable_files"
    columns_by_table = {
        records_table: ["file_id", "record_number", *feed.columns],
        errors_table: ["file_id", "file_name", "problem"],
    }
    target_table = when(isnotnull("record_number"), records_table).when(
        isnotnull("problem"), errors_table
    )
    with output_store(spark, output).change() as transaction:
        transaction.route(
            parsed_df.filter(isnotnull(target_table)),
            target_table,
            columns_by_table,
            append=False,
        )
    return transaction[records_table]


def extract_patients_csv(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    from_folder: bool = False,
) -> DataFrame:
    """Extract patient CSV records as strings. Unreadable files are listed in a separate output table."""
    return _extract(spark, location, output, from_folder, PATIENT_FEED)


def extract_admissions_csv(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    from_folder: bool = False,
) -> DataFrame:
    """Extract admission CSV records as strings. Unreadable files are listed in a separate output table."""
    return _extract(spark, location, output, from_folder, ADMISSION_FEED)


def extract_lab_results_json(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    from_folder: bool = False,
) -> DataFrame:
    """Extract lab JSON records as strings. Unreadable files are listed in a separate output table."""
    return _extract(spark, location, output, from_folder, LAB_FEED)


def unreadable_feed_files(
    spark: SparkSession, location: Location, from_folder: bool = False
) -> DataFrame:
    """List the unreadable files that need to be redelivered, with the error for each."""
    files = read_delivered_files(spark, location, from_folder)
    return unreadable_files(files)


def absent_feed_report(
    spark: SparkSession,
    location: Location,
    grace_hours: int = 24,
    from_folder: bool = False,
) -> DataFrame:
    """Report which of each delivery's three feeds were absent, unreadable or empty at the deadline."""
    return summarize_feed_arrivals(
        read_delivered_files(spark, location, from_folder), grace_hours
    )
