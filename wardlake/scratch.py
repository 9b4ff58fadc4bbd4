"""Intermediate results, kept in the shared folder named by `spark.checkpoint.dir` so that they outlive executors."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardlake.filesystem import ManagedFolder, literal_pattern
from wardlake.session import is_local

# Snappy barely compresses ids. It remains the default for lookup tables, which Spark broadcasts based on file size.
COMPRESSION = "zstd"

_application_folders: dict[tuple[str, str], str] = {}
_application_lock = Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    temp_folder = ManagedFolder(spark, tempfile.gettempdir(), "wardlake")
    temp_folder.remove_at_exit()
    sc.setCheckpointDir(temp_folder.uri)
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    with _application_lock:
        shared_folder = _get_shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, shared_folder)
        if cache_key not in _application_folders:
            folder = ManagedFolder(spark, shared_folder, "wardlake")
            folder.remove_at_exit()
            _application_folders[cache_key] = folder.uri
        return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, cleaned up with the enclosing `scratch_scope` or otherwise at application exit."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so that they do not accumulate in long-running jobs."""
    folder = ManagedFolder(spark, _get_application_folder(spark), "scope")
    token = _scope_folder.set(folder.uri)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, computing it once and truncating its lineage.

    Unlike a cache, the result survives executor loss. Unlike an RDD checkpoint, it supports column pruning and gives
    the planner accurate size statistics. Pass a `path` from an outer scope to keep the result after the current scope
    exits. `compression` defaults to the session's codec.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "rows")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(literal_pattern(path))


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the job's output and delete its intermediate results."""
    path = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        return materialize(job(), path)
