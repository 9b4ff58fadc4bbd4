"""Tests for load shuffle and write costs when tables are too large to broadcast. All records are synthetic."""

import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from threading import Lock
from typing import NamedTuple
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import plans_for_large_tables, rows, settings, write_tables
from tests.test_load import person, result, make_admission
from wardlake.operators import pruning
from wardlake.operators.sizing import get_largest_input_bytes
from wardlake.plans import queries, staging
from wardlake.plans.etl import Loader
from wardlake.schema import FEEDS
from wardlake.scratch import materialize
from wardlake.session import utc_now
from wardlake.sources.lineage import RECORD_KEY
from wardlake.sources.store import open_tables, shallow_clone
from wardlake.warehouse.load import LabLoad, LoadOptions, LoadRun
from wardlake.warehouse.outcomes import RowCounts


class Write(NamedTuple):
    path: str
    columns: list[str]
    shuffles: list[set[str]]


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def watched_writes(spark) -> Iterator[list[Write]]:
    """Record every Parquet write and the input columns of each shuffle in its plan."""
    writes = []
    original_parquet = DataFrameWriter.parquet
    stdout_lock = Lock()

    def record_write(writer, path, **options):
        with stdout_lock:
            inputs = re.findall(
                r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)",
                get_query_plan(writer._df),
                re.MULTILINE,
            )
        writes.append(
            Write(
                path,
                writer._df.columns,
                [set(re.findall(r"(\w+)#", names)) for names in inputs],
            )
        )
        original_parquet(writer, path, **options)

    with plans_for_large_tables(spark), mock.patch.object(
        DataFrameWriter, "parquet", record_write
    ):
        yield writes


def count_shuffles(writes: list[Write], *columns: str) -> int:
    return sum(
        set(columns) <= shuffle for write in writes for shuffle in write.shuffles
    )


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("costs"),
        departments=[{"department_name": "Ward"}],
        doctors=[{"source_doctor_id": "D1"}],
        patients=[{"source_patient_id": "P0"}],
        admissions=[{"source_admission_id": "A0"}],
        lab_results=[{"lab_result_id": 40}],
        patients_raw=[person("P1", "Ann"), person("P2", "Ann")],
        admissions_raw=[make_admission("A1", "P2"), make_admission("A2", "P9")],
        lab_results_raw=[result("A1"), result("A2"), result("A0")],
    )
    return open_tables(spark, input_dir)


@pytest.fixture(scope="module")
def delivery(source):
    return {feed.name: source[feed.staged.name] for feed in FEEDS}


@pytest.fixture(scope="module")
def first_load(spark, source, delivery):
    with watched_writes(spark) as writes:
        return Loader(shallow_clone(spark, source)).load_staged(delivery), writes


def test_reload_shuffles_payload_columns_once(spark, first_load, delivery):
    initial_load, _ = first_load
    with watched_writes(spark) as writes:
        rerun = Loader(shallow_clone(spark, initial_load.published)).load_staged(
            delivery
        )
    assert rerun.counts["lab_results"] == RowCounts(quarantined=1, skipped=2)
    assert rows(rerun.published["lab_results_quarantine"]) == rows(
        initial_load.published["lab_results_quarantine"]
    )
    assert [
        count_shuffles(writes, "raw_id", column)
        for column in ("address", "admission_type", "test_name")
    ] == [1, 1, 1]
    assert count_shuffles(writes, RECORD_KEY, "load_timestamp") == 0


def test_keys_above_broadcast_threshold_are_not_materialized(spark):
    history_df = spark.range(1_000_000)
    with watched_writes(spark) as writes, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "50kb"}
    ):
        assert (
            pruning.prune_by_keys(history_df, spark.range(100_000), "id") is history_df
        )
        assert not writes
        assert rows(
            pruning.prune_by_keys(
                history_df, history_df.selectExpr("id % 2 as id"), "id"
            )
        ) == [(0,), (1,)]


def test_failed_load_does_not_process_downstream_feeds(spark, source, delivery):
    loader = Loader(
        shallow_clone(spark, source),
        on_written=mock.Mock(side_effect=OSError("disk full")),
    )
    with watched_writes(spark) as writes, pytest.raises(OSError, match="disk full"):
        loader.load_staged(delivery)
    assert writes and not any(
        "source_admission_id" in write.columns for write in writes
    )


def test_updated_staging_rows_are_written_once(spark, source):
    with watched_writes(spark) as writes:
        tables = Loader(shallow_clone(spark, source)).load_unprocessed().published
    assert (
        sum({"test_name", "is_processed"} <= set(write.columns) for write in writes)
        == 1
    )
    processed_df, pending_df = [
        spark.read.parquet(path) for path in tables.tables["lab_results_raw"].paths
    ]
    assert (rows(processed_df, "raw_id"), rows(pending_df, "raw_id")) == (
        [(1,), (3,)],
        [(2,)],
    )
    report = rows(
        staging.build_processing_report(tables)
        .filter("feed = 'lab_results'")
        .drop("feed")
    )
    assert report == [
        (1, "inserted", 1, 41),
        (2, "orphan", None, None),
        (3, "inserted", 1, 42),
    ]


def test_reading_loaded_lab_results_skips_preexisting_files(spark, source, first_load):
    with mock.patch.object(Loader, "load_staged", return_value=first_load[0]):
        loaded_df = queries.load_lab_results(spark, source)
    assert rows(loaded_df, "raw_id", "lab_result_id", "admission_id") == [
        (1, 41, 2),
        (2, None, None),
        (3, 42, 1),
    ]
    assert not set(loaded_df.inputFiles()) & set(source["lab_results"].inputFiles())


def test_validated_rows_use_less_scratch_space_than_default_materialization(
    spark, source
):
    raw_df = (
        source["lab_results_raw"]
        .drop("raw_id")
        .limit(1)
        .crossJoin(spark.range(20_000).toDF("raw_id"))
    )
    with shallow_clone(spark, source).change() as txn:
        validated_df = LabLoad(LoadRun(txn, 1, utc_now(), LoadOptions()), raw_df).rows
        assert validated_df.count() == 20_000
        assert get_largest_input_bytes(validated_df) < 0.8 * get_largest_input_bytes(
            materialize(validated_df)
        )


def test_deduplication_does_not_shuffle_validation_only_columns(first_load):
    initial_load, writes = first_load
    assert initial_load.counts["patients"] == RowCounts(duplicate=1, loaded=1)
    assert count_shuffles(writes, "email") == 1
    assert count_shuffles(writes, "raw_id", "primary_diagnosis_code") == 1
