"""Read a folder of delivered files as rows of `feed_files`.

Files are listed, numbered by name and repartitioned before they are read, so their contents are never shuffled.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    lower,
    regexp_extract,
    timestamp_add,
    try_validate_utf8,
    when,
)

from wardlake.filesystem import Folder
from wardlake.operators.ordering import number_rows
from wardlake.operators.sizing import MIN_BYTES_PER_TASK
from wardlake.schema import FEED_FILES, FEEDS
from wardlake.session import union_all
from wardlake.sources.feed_files import RAW_CONTENT, READ_PROBLEM
from wardlake.sources.store import Location, read_table
from wardlake.task_files import resolve_file_system, list_files

UNKNOWN_FEED = "unknown"
NOT_UTF8 = "Not UTF-8"
TOO_LARGE = "Too large to be read whole; load it as an export"
MAX_FILE_BYTES = 1 << 30
BYTES_PER_TASK = 64 << 20


def _with_contents(listing: DataFrame, root: str) -> DataFrame:
    """Add `content`, or the raw bytes and an error for non-UTF-8 files. Files with an existing error are not read."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(root)
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            data = None
            if not row[READ_PROBLEM][0].is_valid:
                with fs.open_input_file(f"{path}/{row['file_name'][0]}") as file:
                    data = file.read()
            yield row.append_column("bytes", pa.array([data], pa.binary()))

    files = listing.mapInArrow(read_files, f"{listing.schema.toDDL()}, bytes binary")
    decoded_df = files.withColumn(
        "content", try_validate_utf8(col("bytes").cast("string"))
    )
    invalid_bytes = when(isnull("content"), col("bytes"))
    error = coalesce(READ_PROBLEM, when(invalid_bytes.isNotNull(), NOT_UTF8))
    return decoded_df.withColumns({RAW_CONTENT: invalid_bytes, READ_PROBLEM: error})


def read_folder(
    spark: SparkSession, folder: str, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Read all files under a folder, including hidden and empty ones, numbered in relative path order.

    The feed is inferred from the file name prefix, ignoring leading underscores, as in `site7/patients_0412.csv`.
    Files that are not valid UTF-8 or exceed `max_file_bytes` have null content and a `READ_PROBLEM`.
    """
    root = Folder(spark, folder)
    feed_names = [feed.name for feed in FEEDS]
    feed = regexp_extract(lower("name"), f"(?:^|/)_*({'|'.join(feed_names)})[^/]*$", 1)
    listing = list_files(spark, root).select(
        col("name").alias("file_name"),
        when(feed == "", UNKNOWN_FEED).otherwise(feed).alias("feed"),
        when(col("size") > max_file_bytes, TOO_LARGE)
        .when(isnull("size"), "Not a file")
        .alias(READ_PROBLEM),
        "size",
        "modified_micros",
    )
    numbered_df = number_rows(listing, ["file_name"], "file_id").rows
    bytes_by_feed = dict(
        numbered_df.filter(isnull(READ_PROBLEM)).groupBy("feed").sum("size").collect()
    )
    received_at = timestamp_add(
        "microsecond", "modified_micros", lit("1970-01-01").cast("timestamp_ntz")
    )

    def read_feed_files(name: str) -> DataFrame:
        size = bytes_by_feed.get(name, 0)
        parallelism = min(
            spark.sparkContext.defaultParallelism, size // MIN_BYTES_PER_TASK
        )
        partitioned_df = numbered_df.filter(col("feed") == name).repartition(
            max(math.ceil(size / BYTES_PER_TASK), parallelism, 1)
        )
        files = _with_contents(partitioned_df, root.uri).withColumns(
            {"feed": lit(name), "received_at": received_at}
        )
        return files.select(*FEED_FILES.columns, READ_PROBLEM, RAW_CONTENT)

    # `feed` is a literal in each union branch, so filtering on one feed prunes the others without reading their files.
    return union_all(read_feed_files(name) for name in [*feed_names, UNKNOWN_FEED])


def read_delivered_files(
    spark: SparkSession, location: Location, from_folder: bool
) -> DataFrame:
    """Read the files under `location` if `from_folder` is set, otherwise its `feed_files` table."""
    return (
        read_folder(spark, location)
        if from_folder
        else read_table(spark, location, FEED_FILES.name)
    )
