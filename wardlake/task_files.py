"""Executor-side file listing and reading using Arrow file systems (local, HDFS and object stores).

Spark's built-in listing goes through the driver and skips empty files and names that start with `_` or `.`.
"""

import re
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.filesystem import Folder
from wardlake.scratch import materialize
from wardlake.session import create_small_dataframe, union_all

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_ENTRY_SCHEMA = "name string, is_folder boolean, size long, modified_micros long"


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Recursively list each file's relative `name`, `size` and `modified_micros`, with one job per directory level."""
    if not folder.has("."):
        raise FileNotFoundError(f"There is no folder {folder.uri}")
    uri = folder.uri
    arrow_schema = to_arrow_schema(StructType.fromDDL(_FILE_ENTRY_SCHEMA))

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(uri)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            entries = file_system.get_file_info(
                fs.FileSelector(f"{root}/{name}".rstrip("/"))
            )
            columns = [
                [f"{name}/{entry.base_name}".lstrip("/") for entry in entries],
                [entry.type == fs.FileType.Directory for entry in entries],
                [entry.size for entry in entries],
                [(entry.mtime_ns or 0) // 1000 for entry in entries],
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    files = []
    folders = create_small_dataframe(spark, [("",)], "name string")
    while not folders.isEmpty():
        entries = materialize(folders.mapInArrow(list_entries, _FILE_ENTRY_SCHEMA))
        files.append(entries.where("not is_folder").drop("is_folder"))
        folders = entries.where("is_folder").repartition(
            spark.sparkContext.defaultParallelism, "name"
        )
    return union_all(files)


def read_parquet_folders(folders: DataFrame, schema: StructType) -> DataFrame:
    """Read the Parquet files at each `uri`, filling missing columns with nulls. Also supports streaming input."""
    arrow_schema = to_arrow_schema(schema)

    def list_part_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            file_system, path = resolve_file_system(uri)
            files = pq.ParquetDataset(path, file_system, arrow_schema).files
            yield pa.record_batch(
                {
                    "uri": pa.array(
                        [uri + file.removeprefix(path) for file in files], pa.string()
                    )
                }
            )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            file_system, path = resolve_file_system(uri)
            for fragment in pq.ParquetDataset(
                path, file_system, arrow_schema
            ).fragments:
                yield from fragment.to_batches(arrow_schema)

    files = folders.mapInArrow(list_part_files, "uri string")
    return files.repartition(
        folders.sparkSession.sparkContext.defaultParallelism, "uri"
    ).mapInArrow(read_files, schema)
