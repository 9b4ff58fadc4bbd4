"""Ingest delivered files into the three staging tables, preserving lineage and delivery order."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    element_at,
    inline,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    when,
)

from wardlake.operators.joins import lookup_join
from wardlake.operators.ordering import with_exclusive_running_total
from wardlake.operators.pruning import prune_by_key_hashes
from wardlake.operators.sizing import will_be_broadcast
from wardlake.schema import ADMISSIONS, FEEDS, LAB_RESULTS, PATIENTS, Feed, Table
from wardlake.scratch import materialize
from wardlake.session import (
    background_jobs,
    run_concurrently,
    timestamp_literal,
    union_all,
)
from wardlake.sources.feed_files import (
    RAW_CONTENT,
    STAGED,
    UNREADABLE,
    build_ledger_from_parsed,
    parse_files,
)
from wardlake.sources.lineage import RECORD_KEY, as_staged, record_key
from wardlake.sources.store import Draft, Snapshot
from wardlake.warehouse.outcomes import (
    EXISTS,
    INSERTED,
    has_outcome,
    outcomes_table_name,
)

FILE_LEDGER = "staged_files"
UNREADABLE_FILES = "unreadable_files"


@dataclass(frozen=True)
class Delivery:
    """The `staged` rows per feed. File deliveries also have a `ledger` and list any feeds with no readable file."""

    staged: dict[str, DataFrame]
    ledger: DataFrame | None = None
    absent_feeds: tuple[str, ...] = ()


def _compute_file_offsets(
    ledger: DataFrame, prior_ledger: DataFrame | None
) -> DataFrame:
    """For each non-empty file, count its feed's preceding records and earlier non-empty uploads of the same name."""

    def counter_struct(name: Column, amount: Column) -> Column:
        return struct(
            struct("feed", name.alias("name")).alias("group"),
            amount.cast("long").alias("amount"),
        )

    files = ledger.filter(col("record_count") > 0)
    counters = array(
        counter_struct(lit(None).cast("string"), col("record_count")),
        counter_struct(col("file_name"), lit(1)),
    )
    increments = files.select("file_id", "feed", "file_name", inline(counters))
    running_totals = with_exclusive_running_total(
        increments, "group", ["file_id"], "amount", "before"
    )
    offsets = running_totals.groupBy("file_id", "feed", "file_name").agg(
        F.max(when(isnull("group.name"), col("before"))).alias("records_before"),
        F.max(when(isnotnull("group.name"), col("before"))).alias("uploads_before"),
    )
    if prior_ledger is not None:
        prior_uploads = prune_by_key_hashes(
            prior_ledger.filter(col("record_count") > 0), files, ["feed", "file_name"]
        )
        offsets = offsets.join(
            prior_uploads.groupBy("feed", "file_name").count(),
            ["feed", "file_name"],
            "left",
        )
        offsets = offsets.withColumn(
            "uploads_before", col("uploads_before") + coalesce("count", lit(0))
        )
    # Materialize the offsets so Spark knows their size and can broadcast them instead of shuffling the records.
    return materialize(offsets.select("file_id", "records_before", "uploads_before"))


def _build_staged_rows(
    parsed: DataFrame, offsets: DataFrame, feed: Feed, staged_before: int, now: datetime
) -> DataFrame:
    records = lookup_join(
        parsed.filter(isnotnull("record_number")),
        offsets,
        "file_id",
        row_id="record_number",
    )
    df = records.select(
        (col("records_before") + col("record_number") + staged_before).alias("raw_id"),
        *feed.columns,
        timestamp_literal(now).alias("load_timestamp"),
        "file_id",
        col("file_name").alias("source_file"),
        record_key(feed, col("record_number"), col("file_name"), col("uploads_before")),
    )
    return as_staged(df if will_be_broadcast(offsets) else materialize(df), feed)


def _get_max_raw_id(draft: Draft, feed: Feed) -> int:
    """Return the staging table's maximum `raw_id`, using its high-water mark when available to avoid a scan."""
    name = feed.staged.name
    if name in draft.marks or name not in draft:
        return draft.marks.get(name, 0)
    return draft[name].agg(F.max("raw_id")).first()[0] or 0


def ingest_files(
    draft: Draft, files: DataFrame, now: datetime, append: bool = False
) -> Delivery:
    """Parse each file once, record it in the ledger, and return its records as staged rows for the caller to write.

    `raw_id` is a gapless sequence ordered by `file_id` and record position; with `append` it continues from the
    existing rows. It is derived from a running total of per-file record counts, so the records are never sorted.
    Unreadable files are quarantined in full without blocking the others.
    """
    parsed = run_concurrently(
        draft.spark, [partial(_parse_and_materialize, files, feed) for feed in FEEDS]
    )
    ledger = materialize(build_ledger_from_parsed(parsed, files))
    prior_ledger = draft.get(FILE_LEDGER) if append else None
    write = draft.append if append else draft.replace
    with background_jobs(draft.spark) as submit:
        submit(write, FILE_LEDGER, ledger.drop("content", RAW_CONTENT))
        submit(
            write,
            UNREADABLE_FILES,
            ledger.filter(col("status") == UNREADABLE).drop("status", "record_count"),
        )
        counts_future = submit(
            ledger.filter(col("status") == STAGED)
            .groupBy("feed")
            .sum("record_count")
            .collect
        )
        offsets = _compute_file_offsets(ledger, prior_ledger)
        max_ids = {
            feed: _get_max_raw_id(draft, feed) if append else 0 for feed in FEEDS
        }
        staged_futures = [
            submit(_build_staged_rows, df, offsets, feed, max_ids[feed], now)
            for feed, df in zip(FEEDS, parsed)
        ]
    counts = dict(counts_future.result())
    draft.marks |= {
        feed.staged.name: max_ids[feed] + counts.get(feed.name, 0) for feed in FEEDS
    }
    staged = {feed.name: future.result() for feed, future in zip(FEEDS, staged_futures)}
    return Delivery(
        staged, ledger, tuple(feed.name for feed in FEEDS if feed.name not in counts)
    )


def _parse_and_materialize(files: DataFrame, feed: Feed) -> DataFrame:
    return materialize(parse_files(files, feed))


def stage_files(
    draft: Draft, files: DataFrame, now: datetime, append: bool = False
) -> None:
    """Write the records from `ingest_files` to the staging tables, overwriting them unless `append` is set."""
    staged = ingest_files(draft, files, now, append).staged
    write = draft.append if append else draft.replace
    run_concurrently(
        draft.spark,
        [partial(write, feed.staged.name, staged[feed.name]) for feed in FEEDS],
    )


def stage_rows(draft: Draft, feed: Feed, df: DataFrame) -> None:
    """Append rows that have a `raw_id` to the feed's staging table. Existing rows keep their processing status."""
    draft.append(feed.staged.name, as_staged(df, feed))
    draft.marks.pop(feed.staged.name, None)


def take_unprocessed(draft: Draft, feed: Feed) -> DataFrame:
    """Remove and return the transaction's unprocessed staged rows, for a load to write back with their new status.

    Fully processed folders are not rewritten, so the write cost does not grow with the table's history.
    """
    name = feed.staged.name
    if name not in draft:
        draft.clear(name, feed.staged.struct)
    table, existing = draft.tables[name], draft[name]
    staged = as_staged(existing, feed)
    processed_paths = []
    if table.paths and existing.columns == staged.columns:
        files = existing.groupBy("_metadata.file_path").agg(
            bool_and("is_processed").alias("is_processed")
        )
        folder = element_at(split("file_path", "/"), -2)
        processed_by_folder = dict(
            files.groupBy(folder).agg(bool_and("is_processed")).collect()
        )
        processed_paths = [
            path
            for path in table.paths
            if processed_by_folder.get(path.rpartition("/")[2])
        ]
        pending_table = table.changed(
            paths=[path for path in table.paths if path not in processed_paths]
        )
        staged = Snapshot(draft.spark, {name: pending_table})[name]
    draft.tables[name] = table.changed(
        schema=staged.schema.jsonValue(), paths=processed_paths
    )
    if not staged.filter("is_processed").isEmpty():
        draft.append(name, staged.filter("is_processed"))
    return staged.filter("not is_processed")


def build_staging_report(tables: Snapshot) -> DataFrame:
    """Return the ledger with each file's first and last `raw_id` from the staging tables."""
    staged = union_all(
        tables[feed.staged.name].select("file_id", "raw_id") for feed in FEEDS
    )
    id_ranges = staged.groupBy("file_id").agg(
        F.min("raw_id").alias("first_raw_id"), F.max("raw_id").alias("last_raw_id")
    )
    return tables[FILE_LEDGER].drop("problem").join(id_ranges, "file_id", "left")


def build_processing_report(tables: Snapshot) -> DataFrame:
    """Return each staged row's latest `outcome`, the run that processed it, and its `warehouse_key` if inserted."""

    def build_feed_report(feed: Feed, table: Table) -> DataFrame:
        inserted = (
            tables[outcomes_table_name(feed)]
            .filter(has_outcome(INSERTED))
            .select("log_id", RECORD_KEY, table.key)
        )
        accepted_outcome = when(isnotnull(table.key), INSERTED).when(
            col("is_processed"), EXISTS
        )
        return (
            tables[feed.staged.name]
            .select("raw_id", RECORD_KEY, "is_processed", "log_id", "outcome")
            .join(inserted, [RECORD_KEY, "log_id"], "left")
            .select(
                lit(feed.name).alias("feed"),
                "raw_id",
                coalesce("outcome", accepted_outcome).alias("outcome"),
                when(col("is_processed"), col("log_id")).alias("processed_in_run"),
                col(table.key).alias("warehouse_key"),
            )
        )

    return union_all(map(build_feed_report, FEEDS, (PATIENTS, ADMISSIONS, LAB_RESULTS)))
