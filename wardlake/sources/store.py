"""Parquet tables with atomic multi-table commits.

Spark commits one write at a time, but a load or a dashboard refresh changes many tables and readers must see all
of those changes or none. Jobs therefore write only to new folders and then commit one small manifest that lists the
folders of every table. Committed files are immutable, which also makes appends and clones cheap.

    root/_versions/0000000007.json
    root/data/change-<id>/<table>-<id>/part-*.parquet
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from wardlake.filesystem import Folder, ManagedFolder, literal_pattern
from wardlake.operators.dedup import last_per_key
from wardlake.schema import ALL_TABLES
from wardlake.scratch import COMPRESSION, new_scratch_path, scratch_scope
from wardlake.session import create_small_dataframe, union_all

VERSIONS_DIR = "_versions"
MAX_UNMERGED_UPSERTS = 16
SMALL_FOLDER_BYTES = 128 * 2**20
ROW_INDEX_COLUMN = "_row_index"
_REMOVED = "_removed"


class ConcurrentChangeError(RuntimeError):
    """Another job committed first. None of this transaction's writes are visible, and it is safe to retry."""


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry: its schema and data folders, oldest first.

    With a `key`, later folders hold newer versions of rows. With a `partition_column`, `superseded` lists for each
    folder the partitions that a later folder has overwritten.
    """

    schema: dict
    paths: Sequence[str] = ()
    key: Sequence[str] = ()
    partition_column: str | None = None
    superseded: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def changed(self, **changes) -> "StoredTable":
        return replace(self, **changes)


class Snapshot:
    """A point-in-time view of tables; `snapshot["admissions"]` is a DataFrame. `marks` holds progress markers."""

    def __init__(
        self,
        spark: SparkSession,
        tables: dict[str, StoredTable],
        marks: dict[str, int] | None = None,
    ):
        self.spark = spark
        self.tables = dict(tables)
        self.marks = dict(marks or {})

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"There is no table {name!r}, only {sorted(self.tables)}")
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        if not table.paths:
            return create_small_dataframe(self.spark, [], schema)
        if table.partition_column:
            return self._current_partitions(table, schema)
        if table.key and len(table.paths) > 1:
            return self._current_versions(table, schema)
        return self._scan(schema, *table.paths)

    def get(self, name: str) -> DataFrame | None:
        """Return the table, or None if it does not exist."""
        return self[name] if name in self else None

    def with_row_index(self, name: str) -> DataFrame:
        """Return an unkeyed, unpartitioned table with `ROW_INDEX_COLUMN` added.

        The index is each row's position in its file, which distinguishes otherwise identical rows.
        """
        row_index = (
            col("_metadata.row_index")
            if self.tables[name].paths
            else lit(0).cast("long")
        )
        return self[name].withColumn(ROW_INDEX_COLUMN, row_index)

    def _scan(self, schema: StructType, *paths: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(literal_pattern, paths))

    def _current_partitions(self, table: StoredTable, schema: StructType) -> DataFrame:
        partition = col(table.partition_column).cast("string")
        return union_all(
            self._scan(schema, path).filter(
                partition.isNull() | ~partition.isin(*table.superseded.get(path, ()))
            )
            for path in table.paths
        ).select(schema.names)

    def _current_versions(self, table: StoredTable, schema: StructType) -> DataFrame:
        read_schema = StructType([*schema, StructField(_REMOVED, BooleanType())])
        base, *deltas = [
            self._scan(read_schema, path).withColumn("_key", struct(*table.key))
            for path in table.paths
        ]
        changes = union_all(
            delta.withColumn("_age", lit(index)) for index, delta in enumerate(deltas)
        )
        latest = (
            last_per_key(changes, ["_key"], "_age")
            .filter(f"{_REMOVED} is not true")
            .select(schema.names)
        )
        return (
            base.join(changes, "_key", "left_anti")
            .select(schema.names)
            .unionByName(latest)
        )


class Draft(Snapshot):
    """An open transaction. It reads its own writes, which are invisible to other readers until it commits.

    `appended` lists each table's folders of newly added (not rewritten) rows, for streaming readers to consume.
    """

    def __init__(self, base: Snapshot, folder: str):
        super().__init__(base.spark, base.tables, base.marks)
        self._folder = folder
        self.appended: dict[str, list[str]] = {}

    def new_path(self, prefix: str) -> str:
        """Return a unique path that is kept on commit and deleted on rollback."""
        return f"{self._folder}/{prefix}-{uuid4().hex[:8]}"

    def _write(self, prefix: str, rows: DataFrame, *partition_by: str) -> str:
        path = self.new_path(prefix)
        rows.write.parquet(
            path, partitionBy=list(partition_by), compression=COMPRESSION
        )
        return path

    def _add_folder(
        self, name: str, schema: StructType, path: str | None, append: bool
    ) -> None:
        table = (
            self.tables[name]
            if append and name in self
            else StoredTable(schema.jsonValue())
        )
        if table.key or table.partition_column:
            raise ValueError(
                f"Table {name!r} is keyed or partitioned; use upsert or replace_partitions"
            )
        self._require_schema(name, table, schema)
        self.tables[name] = table.changed(
            paths=[*table.paths, path] if path else table.paths
        )
        if append and path:
            self.appended.setdefault(name, []).append(path)

    @staticmethod
    def _require_schema(name: str, table: StoredTable, schema: StructType) -> None:
        stored_schema = StructType.fromJson(table.schema).simpleString()
        if stored_schema != schema.simpleString():
            raise ValueError(
                f"Table {name!r} is {stored_schema}, but the new rows are {schema.simpleString()}"
            )

    def advance(self, marker_name: str, batch_id: int) -> bool:
        """Advance a progress marker to `batch_id`. Return False if the batch has already been applied."""
        if marker_name in self.marks and batch_id <= self.marks[marker_name]:
            return False
        self.marks[marker_name] = batch_id
        return True

    def clear(self, name: str, schema: StructType | None = None) -> None:
        """Truncate the table, keeping its current schema unless `schema` is given."""
        self.tables[name] = StoredTable(
            schema.jsonValue() if schema else self.tables[name].schema
        )

    def replace(
        self, name: str, rows: DataFrame, hidden: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table, omitting `hidden` columns from its schema, and return the written rows."""
        path = self._write(name, rows)
        self._add_folder(name, rows.drop(*hidden).schema, path, append=False)
        return self._scan(rows.schema, path)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append to the table, creating it if needed, and return the written rows."""
        path = self._write(name, rows)
        self._add_folder(name, rows.schema, path, append=True)
        return self._scan(rows.schema, path)

    def append_apart(
        self, name: str, rows: DataFrame, flag: str, hidden: Sequence[str] = ()
    ) -> DataFrame:
        """Append in one pass, partitioning by whether `flag` is true, and return the written rows."""
        # The partition column determines the folder names, which must be unique within a table.
        part_col = f"part_{uuid4().hex[:8]}"
        output = Folder(
            self.spark,
            self._write(
                name, rows.withColumn(part_col, col(flag).eqNullSafe(True)), part_col
            ),
        )
        paths = [
            f"{output.uri}/{folder}"
            for folder in (f"{part_col}=true", f"{part_col}=false")
            if output.has(folder)
        ]
        for path in paths:
            self._add_folder(name, rows.drop(*hidden).schema, path, append=True)
        return self._scan(rows.schema, *paths or [output.uri])

    def route(
        self,
        rows: DataFrame,
        target: Column,
        columns: Mapping[str, Sequence[str]],
        append: bool,
    ) -> None:
        """Write several tables in one pass. `target` names each row's table; `columns` lists each table's columns."""
        output = Folder(
            self.spark,
            self._write("routed", rows.withColumn("target", target), "target"),
        )
        for name, table_columns in columns.items():
            path = (
                f"{output.uri}/target={name}" if output.has(f"target={name}") else None
            )
            self._add_folder(
                name,
                StructType([rows.schema[column] for column in table_columns]),
                path,
                append,
            )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        deletes: DataFrame | None = None,
    ) -> None:
        """Upsert `rows` by `key` and delete the keys in `deletes`. Keys must be unique across both inputs.

        Only the changes are written (merge-on-read). The table is compacted once too many upserts accumulate.
        """
        table = self.tables.get(name, StoredTable(rows.schema.jsonValue()))
        if len(table.paths) > 1 and list(table.key) != list(key):
            raise ValueError(
                f"Table {name!r} is not keyed by {list(key)}; compact it before the first upsert"
            )
        self._require_schema(name, table, rows.schema)
        if deletes is not None and table.paths:
            rows = union_all([rows, deletes.select(*key, lit(True).alias(_REMOVED))])
        self.tables[name] = table.changed(
            key=list(key), paths=[*table.paths, self._write(name, rows)]
        )
        if len(table.paths) > MAX_UNMERGED_UPSERTS:
            self.compact(name)

    def replace_partitions(
        self, name: str, rows: DataFrame, column: str, only: Iterable | None = None
    ) -> None:
        """Overwrite a table partitioned by `column`, either in full or for the partition values listed in `only`."""
        table = StoredTable(rows.schema.jsonValue(), partition_column=column)
        if only is not None:
            values = list(only)
            rows = rows.filter(col(column).isin(values))
            table = self.tables.get(name, table)
            if table.partition_column != column:
                raise ValueError(f"Table {name!r} is not partitioned by {column!r}")
            self._require_schema(name, table, rows.schema)
            superseded = {
                path: sorted({*table.superseded.get(path, ()), *map(str, values)})
                for path in table.paths
            }
            table = table.changed(superseded=superseded)
        # Rebalance to limit the number of files per partition and split skewed partitions across tasks.
        path = self._write(name, rows.hint("rebalance", column), column)
        self.tables[name] = table.changed(paths=[*table.paths, path])

    def merge_small_appends(self, name: str) -> None:
        """Compact the latest small folders of an unkeyed, unpartitioned table without rewriting earlier large ones."""
        table = self.tables[name]
        if table.key or table.partition_column:
            return
        to_merge = list(
            takewhile(
                lambda path: Folder(self.spark, path).size() < SMALL_FOLDER_BYTES,
                table.paths[::-1],
            )
        )
        if len(to_merge) > 1:
            merged_path = self._write(
                name,
                self._scan(StructType.fromJson(table.schema), *to_merge).hint(
                    "rebalance"
                ),
            )
            self.tables[name] = table.changed(
                paths=[*table.paths[: -len(to_merge)], merged_path]
            )

    def compact(self, name: str, sort_by: Sequence[str] = ()) -> None:
        """Compact a fragmented table into one folder of evenly sized files.

        Sorting enables data skipping: filters on the leading sort columns can skip most files using min/max statistics.
        """
        table, rows = self.tables[name], self[name]
        if table.partition_column and sort_by:
            raise ValueError(
                f"Table {name!r} is already laid out by {table.partition_column!r}"
            )
        if table.partition_column:
            self.replace_partitions(name, rows, table.partition_column)
            return
        # Use the key (the first column) as a tiebreaker so that skewed values are split across files.
        repartitioned = (
            rows.orderBy(*sort_by, rows.columns[0])
            if sort_by
            else rows.hint("rebalance")
        )
        self.tables[name] = table.changed(paths=[self._write(name, repartitioned)])


class TableStore:
    """A versioned set of tables under one root folder: a warehouse, or the output of a report run or stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    @staticmethod
    def _manifest(version: int) -> str:
        return f"{VERSIONS_DIR}/{version:010d}.json"

    def version(self) -> int:
        """Return the latest committed version (0 if none), using exponential search to avoid listing all manifests."""
        latest, step = 0, 1
        while self._folder.has(self._manifest(latest + step)):
            latest, step = latest + step, step * 2
        while step := step // 2:
            if self._folder.has(self._manifest(latest + step)):
                latest += step
        return latest

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest commit."""
        version = self.version() if version is None else version
        if version == 0:
            return Snapshot(self.spark, {})
        manifest = json.loads(self._folder.read_text(self._manifest(version)))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, tables, manifest["marks"])

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Open a transaction that commits if the block exits normally and rolls back if it raises.

        Intermediate results created inside the block are cleaned up on exit.
        """
        version = self.version()
        folder = ManagedFolder(self.spark, f"{self.root}/data", "change")
        txn = Draft(self.snapshot(version), folder.uri)
        try:
            with scratch_scope(self.spark):
                yield txn
            tables = {name: asdict(table) for name, table in txn.tables.items()}
            manifest = {"tables": tables, "marks": txn.marks, "appended": txn.appended}
            folder.write_text("manifest.json", json.dumps(manifest))
        except BaseException:
            folder.remove()
            raise
        if not self._folder.rename_if_absent(
            f"{folder.uri}/manifest.json", self._manifest(version + 1)
        ):
            folder.remove()
            raise ConcurrentChangeError(
                f"Version {version + 1} of {self.root} was published by another job"
            )

    def retired_paths(self, keep_versions: int = 1) -> list[str]:
        """Return this store's folders that are referenced only by versions older than the last `keep_versions`.

        Committed data is never deleted here, because a reader or a shallow clone may still use an old version. Pass
        this list to the process that enforces retention.
        """
        if keep_versions < 1:
            raise ValueError("The current version must be kept")

        def get_referenced_paths(versions: range) -> set[str]:
            snapshots = (self.snapshot(version) for version in versions)
            return {
                path
                for snapshot in snapshots
                for table in snapshot.tables.values()
                for path in table.paths
            }

        versions = range(1, self.version() + 1)
        expired = get_referenced_paths(
            versions[:-keep_versions]
        ) - get_referenced_paths(versions[-keep_versions:])
        return sorted(path for path in expired if path.startswith(f"{self.root}/data/"))


Location = str | Snapshot


def open_tables(spark: SparkSession, location: Location) -> Snapshot:
    """Return a snapshot of `location`: a store root, a folder of `<table>.parquet` files, or an existing snapshot."""
    if isinstance(location, Snapshot):
        return location
    store = TableStore(spark, location)
    if version := store.version():
        return store.snapshot(version)
    folder = Folder(spark, location)
    parquet_tables = {
        table.name: StoredTable(
            table.struct.jsonValue(), [f"{folder.uri}/{table.name}.parquet"]
        )
        for table in ALL_TABLES
        if folder.has(f"{table.name}.parquet")
    }
    if not parquet_tables:
        raise FileNotFoundError(f"There are no tables at {folder.uri}")
    return Snapshot(spark, parquet_tables)


def read_tables(
    spark: SparkSession, location: Location, *names: str
) -> list[DataFrame]:
    """Read the named tables from a single consistent snapshot of `location`."""
    snapshot = open_tables(spark, location)
    return [snapshot[name] for name in names]


def read_table(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """Read one table from `location`."""
    return open_tables(spark, location)[name]


def output_store(spark: SparkSession, root: str | None) -> TableStore:
    """Return the store at `root`, or a new one in the shared scratch folder if no root is given."""
    return TableStore(spark, root or new_scratch_path(spark, "output"))


def shallow_clone(
    spark: SparkSession, location: Location, root: str | None = None
) -> TableStore:
    """Clone the warehouse at `location` into a store that can be modified without affecting the source.

    No data is copied: the clone references the source's files. An existing store at `root` is reopened.
    """
    store = output_store(spark, root)
    if not store.version():
        source = open_tables(spark, location)
        with store.change() as txn:
            txn.tables.update(source.tables)
            txn.appended.update(
                {name: list(table.paths) for name, table in source.tables.items()}
            )
    return store
