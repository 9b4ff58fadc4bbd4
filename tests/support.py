"""Helpers for building small test tables and comparing results. All people and records in the tests are synthetic."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardlake.operators import joins
from wardlake.schema import (
    ALL_TABLES,
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    TEXT,
    TIMESTAMP,
    Field,
    Table,
)

_DEFAULTS_BY_TYPE = {
    BIGINT: 1,
    INT: 1,
    TEXT: "x",
    BOOLEAN: False,
    DATE: date(2020, 1, 1),
    TIMESTAMP: datetime(2020, 1, 1),
}


def day(text: str | None) -> date | None:
    return text and date.fromisoformat(text)


def _default_value(field: Field):
    if not field.required:
        return None
    return field.allowed[0] if field.allowed else _DEFAULTS_BY_TYPE[field.type]


def arrow_table(table: Table, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, defaulting the key to the row number and other required columns to a valid value."""
    defaults = {field.name: _default_value(field) for field in table.fields}
    filled_records = [
        defaults | {table.key: row_number} | dict(record)
        for row_number, record in enumerate(records, start=1)
    ]
    assert all(record.keys() == defaults.keys() for record in filled_records)
    return pa.Table.from_pylist(filled_records, to_arrow_schema(table.struct))


def create_df(
    spark: SparkSession, table: Table, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, records), table.struct)


def write_tables(folder: Path, **records_by_table: Iterable[Mapping]) -> str:
    """Write every table to `folder` as Parquet and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        data = arrow_table(table, records_by_table.pop(table.name, []))
        stored_columns = [name for name in table.columns if name != "rejection_rate"]
        pq.write_table(data.select(stored_columns), folder / f"{table.name}.parquet")
    assert not records_by_table
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def sort_rows(records: Iterable[Iterable]) -> list[tuple]:
    """Return the records as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, records),
        key=lambda record: [(value is None, value) for value in record],
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns or df.columns).collect())


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def assert_same_rows(
    actual: Iterable[Iterable], expected: Iterable[Iterable], tolerance: float = 0
) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)

    def apply_tolerance(value):
        return (
            pytest.approx(value, rel=tolerance, abs=tolerance)
            if isinstance(value, float)
            else value
        )

    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == (
            tuple(map(apply_tolerance, expected_row)) if tolerance else expected_row
        )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def plans_for_large_tables(spark: SparkSession) -> Iterator[None]:
    """Force large-table plans: disable auto-broadcast and partition coalescing, and sample all rows for hot keys."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides), mock.patch.object(joins, "SAMPLE_FRACTION", 1.0):
        yield


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call `run_case` concurrently with the `name` parameter of each selected test that uses the requesting fixture.

    Small Spark jobs spend most of their time waiting, so this is several times faster than running them
    sequentially. An exception is re-raised in the test that retrieves that future's result.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(run_case, name) for name in names}
