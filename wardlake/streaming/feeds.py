"""Streaming jobs that stage and clean the feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    sha2,
)

from wardlake.cleaning.feeds import (
    ADMISSION_CLEANER,
    BAD_TEST_DATE,
    LAB_CLEANER,
    NO_ADMISSION_ID,
)
from wardlake.cleaning.quarantine import (
    clean_table_name,
    rejected_table_name,
    write_clean_and_rejected,
)
from wardlake.functions.numbers import quality_score, rejection_basis_points
from wardlake.operators.pruning import prune_by_key_hashes
from wardlake.plans.staging import FILE_LEDGER, stage_files
from wardlake.schema import ADMISSION_FEED
from wardlake.scratch import materialize
from wardlake.session import utc_now
from wardlake.sources.feed_files import UNREADABLE
from wardlake.sources.store import Draft, Snapshot
from wardlake.streaming.job import StreamJob

UPLOADS = "uploads"
DAILY_FEED_QUALITY = "daily_feed_quality"


def file_intake(uploads: DataFrame) -> StreamJob:
    """Append incoming files to the staging tables, deduplicating uploads by feed, file name and content hash."""
    dedup_key = ["feed", "file_name", "digest"]

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        files = materialize(batch)
        existing = txn.get(UPLOADS)
        digest = coalesce(sha2("content", 256), lit("no content"))
        incoming = txn.append(
            UPLOADS, files.withColumn("digest", digest).drop("content")
        )
        new_files = incoming.groupBy(dedup_key).agg(F.min("file_id").alias("file_id"))
        if existing is not None:
            existing_keys = (
                prune_by_key_hashes(existing, incoming, dedup_key)
                .select(dedup_key)
                .distinct()
            )
            new_files = new_files.join(existing_keys, dedup_key, "left_anti")
        stage_files(
            txn,
            files.join(materialize(new_files.select("file_id")), "file_id"),
            utc_now(),
            append=True,
        )

    return StreamJob("file_intake", uploads, process_batch)


def build_intake_report(snapshot: Snapshot) -> DataFrame:
    """Summarize uploads, versions, unreadable versions, staged records and last arrival per feed and file name."""
    file_versions = snapshot[FILE_LEDGER].select("file_id", "status", "record_count")
    return (
        snapshot[UPLOADS]
        .join(file_versions, "file_id", "left")
        .groupBy("feed", "file_name")
        .agg(
            count("*").alias("uploads"),
            count("status").alias("versions"),
            count_if(col("status") == UNREADABLE).alias("unreadable_versions"),
            F.sum("record_count").alias("records_staged"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def lab_cleaning(lab_results_raw: DataFrame) -> StreamJob:
    """Append accepted lab results to the clean table and rejected ones, with their reason, to the rejected table."""

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        write_clean_and_rejected(txn, LAB_CLEANER, batch, append=True)

    return StreamJob(
        "lab_cleaning", LAB_CLEANER.survivors(lab_results_raw), process_batch
    )


def admission_cleaning(admissions_raw: DataFrame) -> StreamJob:
    """Deduplicate by admission id and upsert the row with the lowest `raw_id` into the clean or rejected table.

    That row is held in streaming state, so a late-arriving earlier version replaces it, whichever table it is in.
    """

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        updates = materialize(batch)
        key = ["admission_id"]
        is_rejected = isnotnull("rejection_reason")
        txn.upsert(
            rejected_table_name(ADMISSION_FEED),
            updates.filter(is_rejected),
            key,
            updates.filter(~is_rejected),
        )
        accepted = updates.filter(~is_rejected).drop("rejection_reason")
        txn.upsert(
            clean_table_name(ADMISSION_FEED), accepted, key, updates.filter(is_rejected)
        )

    return StreamJob(
        "admission_cleaning",
        ADMISSION_CLEANER.survivors(admissions_raw),
        process_batch,
        "update",
    )


def lab_feed_quality(lab_results_raw: DataFrame) -> StreamJob:
    """Maintain the lab feed's rejection counts, unparseable value count and quality score per load date."""
    reason = col("rejection_reason")
    rejection_bps = rejection_basis_points(
        col("rejected_date") + col("rejected_admission"), "rows_received"
    )
    daily_metrics = (
        LAB_CLEANER.standardized(lab_results_raw)
        .groupBy(col("load_timestamp").cast("date").alias("load_date"))
        .agg(
            count("*").alias("rows_received"),
            count_if(reason == BAD_TEST_DATE).alias("rejected_date"),
            count_if(reason == NO_ADMISSION_ID).alias("rejected_admission"),
            count_if(reason.isNull() & isnull("result_value")).alias(
                "unparseable_values"
            ),
        )
        .withColumns(
            {
                "rejection_rate_pct": rejection_bps / 100,
                "quality_score_pct": quality_score(rejection_bps),
            }
        )
    )

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        txn.replace(DAILY_FEED_QUALITY, batch)

    return StreamJob("lab_feed_quality", daily_metrics, process_batch, "complete")
