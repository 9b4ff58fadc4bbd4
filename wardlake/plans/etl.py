"""ETL jobs: stage, clean, validate, resolve foreign keys, insert and log.

A run commits its tables and its log row atomically, or writes only a FAILED log entry. It keeps no other state, so
a failed call can simply be retried, and repeating a successful call adds no rows.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from wardlake.cleaning.feeds import DUPLICATE, REJECTED
from wardlake.plans.staging import Delivery, ingest_files, take_unprocessed
from wardlake.schema import FEEDS, Feed
from wardlake.session import background_jobs, run_concurrently, utc_now
from wardlake.sources.exports import read_export
from wardlake.sources.folders import read_folder
from wardlake.sources.store import Draft, Snapshot, TableStore
from wardlake.warehouse.load import LoadOptions, LoadRun, load_delivery
from wardlake.warehouse.outcomes import RowCounts, has_outcome
from wardlake.warehouse.run_log import (
    append_run,
    fits_source_column,
    next_log_id,
    record_sources,
)
from wardlake.warehouse.seeds import create_and_seed

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of a committed run: its `log_id`, row counts per feed, warehouse snapshot and missing feeds.

    `added` holds only the rows that the run appended to each table, so reading it avoids scanning history.
    """

    log_id: int
    counts: dict[str, RowCounts]
    published: Snapshot
    outcomes_by_feed: dict[str, DataFrame]
    absent_feeds: tuple[str, ...]
    added: Snapshot

    def outcomes(self, feed: Feed) -> DataFrame:
        """Return this run's outcome for each of the feed's staged rows."""
        return self.outcomes_by_feed[feed.name]

    def accepted_outcomes(self, feed: Feed) -> DataFrame:
        """Return the feed's `outcomes`, excluding duplicate and rejected rows."""
        return self.outcomes(feed).filter(~has_outcome(DUPLICATE, REJECTED))


def _get_run_sources(
    sources: Sequence[str], delivery: Delivery
) -> DataFrame | Sequence[str]:
    """Return the ledger's file names prefixed with their source folder or table, or `sources` if there is no ledger."""
    if delivery.ledger is None:
        return sources
    source_path = concat(lit(f"{sources[0].rstrip('/')}/"), "file_name")
    return delivery.ledger.select(
        col("file_id").alias("position"), source_path.alias("source")
    )


def _log_progress(table: str) -> None:
    logger.info("Wrote the new rows of %s", table)


@dataclass(frozen=True)
class Loader:
    """Loads deliveries into a warehouse, creating it if necessary.

    `departments` and `doctors` seed those tables if they are empty. If omitted, `placeholders` enables default
    departments and numbered doctors instead. `on_written` is called with each table name once its new rows are written.
    """

    warehouse: TableStore
    options: LoadOptions | None = None
    departments: DataFrame | None = None
    doctors: DataFrame | None = None
    placeholders: bool = False
    on_written: Callable[[str], None] = _log_progress

    def load_files(self, files: DataFrame | str) -> LoadResult:
        """Stage and load delivered files from a `feed_files` DataFrame or a folder path.

        If a feed has no readable file, it is listed in `absent_feeds`, the rest load and the run is logged as PARTIAL.
        """
        is_dataframe = isinstance(files, DataFrame)

        def extract(txn: Draft, now: datetime) -> Delivery:
            return ingest_files(
                txn, files if is_dataframe else read_folder(txn.spark, files), now
            )

        return self._run(["feed_files" if is_dataframe else files], extract)

    def load_exports(
        self, paths: Mapping[str, str], multi_line: bool = False
    ) -> LoadResult:
        """Load bulk exports from file or folder paths keyed by feed name."""
        feeds = {feed.name: feed for feed in FEEDS}

        def extract(txn: Draft, _: datetime) -> Delivery:
            return Delivery(
                {
                    name: read_export(txn.spark, paths[name], feeds[name], multi_line)
                    for name in paths
                }
            )

        return self._run(list(paths.values()), extract)

    def load_staged(self, staged: Mapping[str, DataFrame]) -> LoadResult:
        """Load staged DataFrames, keyed by feed name, as a single delivery."""
        return self._run(
            [f"{name}_raw" for name in staged], lambda *_: Delivery(dict(staged))
        )

    def load_unprocessed(self) -> LoadResult:
        """Load the unprocessed rows of the warehouse's staging tables as a single delivery.

        Other staged rows are retained. Orphan rows stay unprocessed and are retried until their parent records arrive.
        """

        def extract(txn: Draft, _: datetime) -> Delivery:
            unprocessed = run_concurrently(
                txn.spark, [partial(take_unprocessed, txn, feed) for feed in FEEDS]
            )
            return Delivery({feed.name: df for feed, df in zip(FEEDS, unprocessed)})

        return self._run(
            [f"unprocessed {feed.staged.name}" for feed in FEEDS],
            extract,
            keeps_staging=True,
        )

    def _run(
        self,
        sources: Sequence[str],
        extract: Callable[[Draft, datetime], Delivery],
        keeps_staging: bool = False,
    ) -> LoadResult:
        spark = self.warehouse.spark
        started_at = utc_now()
        options = self.options or LoadOptions()
        try:
            with self.warehouse.change() as txn, background_jobs(spark) as submit:
                seed_future = submit(
                    create_and_seed,
                    txn,
                    started_at,
                    self.departments,
                    self.doctors,
                    self.placeholders,
                )
                log_id_future = submit(next_log_id, txn)
                delivery = extract(txn, started_at)
                if options.strict and delivery.absent_feeds:
                    raise FileNotFoundError(
                        f"No readable file of {', '.join(delivery.absent_feeds)}"
                    )
                seed_future.result()
                run = LoadRun(
                    txn, log_id_future.result(), started_at, options, keeps_staging
                )
                source_future = submit(
                    record_sources, txn, run.log_id, _get_run_sources(sources, delivery)
                )
                outcomes, counts = load_delivery(run, delivery.staged, self.on_written)
                total = sum(counts.values(), RowCounts())
                append_run(
                    txn,
                    run.log_id,
                    started_at,
                    source_future.result(),
                    total,
                    absent_feeds=delivery.absent_feeds,
                )
        except Exception as error:
            self._log_failure(started_at, sources, error)
            raise
        logger.info("Run %d published %s", run.log_id, counts)
        if delivery.absent_feeds:
            logger.warning(
                "Run %d had no readable file of %s",
                run.log_id,
                ", ".join(delivery.absent_feeds),
            )
        published = Snapshot(spark, txn.tables, txn.marks)
        added = {
            name: txn.tables[name].changed(paths=paths)
            for name, paths in txn.appended.items()
        }
        return LoadResult(
            run.log_id,
            counts,
            published,
            outcomes,
            delivery.absent_feeds,
            Snapshot(spark, added),
        )

    def _log_failure(
        self, started_at: datetime, sources: Sequence[str], error: Exception
    ) -> None:
        try:
            with self.warehouse.change() as txn:
                log_id = next_log_id(txn)
                source = ", ".join(sources)
                if not fits_source_column(source):
                    record_sources(txn, log_id, sources)
                append_run(
                    txn,
                    log_id,
                    started_at,
                    source,
                    RowCounts(),
                    f"{type(error).__name__}: {error}",
                )
        except Exception:
            # Don't let a logging failure mask the original error.
            logger.exception("The failed run could not be logged")
