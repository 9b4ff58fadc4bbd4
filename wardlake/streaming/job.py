"""File-based streaming sources and exactly-once micro-batch commits."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, try_element_at
from pyspark.sql.streaming import StreamingQuery

from wardlake.filesystem import Folder, literal_pattern
from wardlake.schema import WAREHOUSE_TABLES, Table
from wardlake.session import create_small_dataframe
from wardlake.sources.store import VERSIONS_DIR, Draft, TableStore
from wardlake.task_files import read_parquet_folders

DEFAULT_BATCH_BYTES = 64 * 2**30
DEFAULT_BATCH_VERSIONS = 16
# Compact periodically: every batch adds a folder to each appended table, and later batches have to list them all.
BATCHES_PER_MERGE = 32


def _stream_appended_rows(
    warehouse: TableStore, table: Table, versions_per_batch: int
) -> DataFrame:
    """Stream the rows that each commit appends to a table. Rewrites, such as a flag refresh, do not re-emit rows."""
    if table not in WAREHOUSE_TABLES:
        raise ValueError(
            f"Loads replace or do not keep {table.name}, so it cannot be followed in {warehouse.root}"
        )
    reader = warehouse.spark.readStream.schema("appended map<string, array<string>>")
    manifest_dir = literal_pattern(f"{warehouse.root}/{VERSIONS_DIR}")
    manifests = reader.option("maxFilesPerTrigger", versions_per_batch).json(
        manifest_dir
    )
    folders = manifests.select(
        explode(try_element_at("appended", lit(table.name))).alias("uri")
    )
    return read_parquet_folders(folders, table.struct)


def read_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a warehouse table or `<folder>/<table>.parquet` as a stream with the declared schema.

    A backlog is processed in bounded batches, so a failure only requires reprocessing one batch.
    """
    if (warehouse := TableStore(spark, folder)).version():
        return _stream_appended_rows(
            warehouse, table, files_per_batch or DEFAULT_BATCH_VERSIONS
        )
    if not Folder(spark, folder).has(f"{table.name}.parquet"):
        raise FileNotFoundError(f"{folder} has no {table.name}.parquet to watch")
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": DEFAULT_BATCH_BYTES}
    )
    # The file source accepts a single file only if its path is a glob pattern.
    pattern = f"{literal_pattern(folder)}/{{{table.name}.parquet}}"
    return spark.readStream.schema(table.struct).options(**limit).parquet(pattern)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to the job's tables.

    Writes are committed atomically with the batch id, which makes them idempotent: a batch that Spark replays after
    a failure is either applied for the first time or skipped. Each job needs its own store.
    """

    name: str
    rows: DataFrame
    apply: Callable[[Draft, DataFrame], None]
    output_mode: str = "append"

    def start(self, store: TableStore, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the store's checkpoint.

        With a trigger `interval` such as '1 minute' it runs indefinitely; otherwise it stops once caught up.
        """
        checkpoint = f"_checkpoints/{self.name}"
        if self.name in store.snapshot().marks and not Folder(
            store.spark, store.root
        ).has(checkpoint):
            raise RuntimeError(
                f"{store.root} has lost its checkpoint, so new batches would be taken for replays"
            )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            with store.change() as txn:
                if not txn.advance(self.name, batch_id):
                    # Force evaluation: Spark saves a batch's state only when the batch is computed.
                    batch.write.format("noop").mode("append").save()
                    return
                self.apply(txn, batch)
                if (batch_id + 1) % BATCHES_PER_MERGE == 0:
                    for table_name in txn.tables:
                        txn.merge_small_appends(table_name)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(commit_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{store.root}/{checkpoint}").start()

    def catch_up(self, store: TableStore) -> TableStore:
        """Process all available data, then stop. The job's tables are created even if there is no input."""
        self.start(store).awaitTermination()
        if not store.version():
            with store.change() as txn:
                self.apply(
                    txn, create_small_dataframe(store.spark, [], self.rows.schema)
                )
        return store
