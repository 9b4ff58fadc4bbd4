"""Quarantine rejected and duplicate rows so they can be corrected at the source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from wardlake.cleaning.feeds import (
    ACCEPTED,
    STANDARD_CLEANING,
    Cleaner,
    CleaningOptions,
)
from wardlake.schema import Feed
from wardlake.sources.store import Draft


def clean_table_name(feed: Feed) -> str:
    return f"{feed.name}_clean"


def rejected_table_name(feed: Feed) -> str:
    return f"{feed.name}_rejected"


def quarantine_table_name(feed: Feed) -> str:
    return f"{feed.name}_quarantine"


def write_clean_and_rejected(
    txn: Draft, cleaner: Cleaner, deduplicated: DataFrame, append: bool = False
) -> None:
    """Write accepted rows to the feed's clean table and rejected rows, with their reason, to its rejected table."""
    clean_table = clean_table_name(cleaner.feed)
    rejected_table = rejected_table_name(cleaner.feed)
    target_table = when(isnull("rejection_reason"), clean_table).otherwise(
        rejected_table
    )
    columns_by_table = {
        clean_table: cleaner.columns,
        rejected_table: [*cleaner.columns, "rejection_reason"],
    }
    txn.route(deduplicated, target_table, columns_by_table, append)


def get_quarantine_rows(
    cleaner: Cleaner, raw: DataFrame, options: CleaningOptions = STANDARD_CLEANING
) -> DataFrame:
    """Return rejected and duplicate rows with their raw values, `verdict`, `rejection_reason` and `kept_raw_id`."""
    with_raw_values = raw.withColumn(
        "_delivered", struct("raw_id", *cleaner.feed.columns)
    )
    quarantined = cleaner.judged(with_raw_values, options).filter(
        col("verdict") != ACCEPTED
    )
    return quarantined.select(
        "_delivered.*", "verdict", "rejection_reason", "kept_raw_id"
    )
