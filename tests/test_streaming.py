"""Test that streaming queries match their reference SQL regardless of arrival order and restarts."""

import random
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    arrow_table,
    assert_same_rows,
    connect_duckdb,
    plans_for_large_tables,
    rows,
    run_cases_concurrently,
    values,
)
from wardlake.catalog import get_reference_sql
from wardlake.schema import (
    ADMISSION_FEED,
    ADMISSIONS,
    ALL_TABLES,
    DEPARTMENTS,
    FEEDS,
    LAB_FEED,
    LAB_RESULTS,
)
from wardlake.streaming import alerts, feeds, figures, queries
from wardlake.streaming.job import read_stream

STREAMS = [name for name in vars(queries) if name.startswith("stream_")]
PARTS = 3


def land_batch(source_dir: str, landing_dir: Path, part: int) -> None:
    """Write one random split of each table to `landing_dir`. The static departments table is all in part 0."""
    for table in ALL_TABLES:
        source_table = pq.read_table(f"{source_dir}/{table.name}.parquet")
        permutation = random.Random(table.name).sample(
            range(len(source_table)), len(source_table)
        )
        indices = (
            permutation[part::PARTS]
            if table is not DEPARTMENTS
            else permutation if part == 0 else []
        )
        (landing_dir / f"{table.name}.parquet").mkdir(parents=True, exist_ok=True)
        if indices:
            pq.write_table(
                source_table.take(indices),
                landing_dir / f"{table.name}.parquet" / f"{part}.parquet",
            )


def delete_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch is committed to the store but before Spark records it in the checkpoint."""
    (commits_dir,) = output_dir.glob("_checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_tables, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def run_stream(name):
        landing_dir = base_dir / name / "landing [1]"
        output_dir = base_dir / name / "output"
        for part in range(PARTS):
            land_batch(awkward_tables, landing_dir, part)
            result = getattr(queries, name)(spark, str(landing_dir), str(output_dir))
            if part == 1:
                delete_last_checkpoint_commit(output_dir)
        return result.collect()

    with plans_for_large_tables(spark), mock.patch(
        "wardlake.streaming.job.BATCHES_PER_MERGE", 2
    ):
        return run_cases_concurrently(request, run_stream)


@pytest.mark.parametrize("name", STREAMS)
def test_matches_reference_sql_with_out_of_order_input_restarts_and_replay(
    interrupted_runs, awkward_tables, name
):
    assert_same_rows(
        interrupted_runs[name].result(),
        connect_duckdb(awkward_tables).sql(get_reference_sql(name)).fetchall(),
    )


def test_batch_failing_after_write_is_rolled_back_and_reprocessed(
    spark, awkward_tables, tmp_path, store
):
    for part in range(PARTS):
        land_batch(awkward_tables, tmp_path / "landing", part)
    job = feeds.lab_cleaning(
        read_stream(
            spark, str(tmp_path / "landing"), LAB_FEED.staged, files_per_batch=1
        )
    )

    def fail_in_second_batch(txn, batch_df):
        job.apply(txn, batch_df)
        if txn.marks[job.name] == 1:
            raise OSError("disk full")

    def get_stored_ids():
        return sorted(
            values(store["lab_results_clean"], "raw_id")
            + values(store["lab_results_rejected"], "raw_id")
        )

    with pytest.raises(StreamingQueryException):
        replace(job, apply=fail_in_second_batch).catch_up(store)
    assert len(get_stored_ids()) == 200
    job.catch_up(store)
    assert get_stored_ids() == values(
        spark.read.parquet(f"{awkward_tables}/lab_results_raw.parquet"), "raw_id"
    )
    assert None not in values(store["lab_results_rejected"], "rejection_reason")


def test_ingestion_assigns_consecutive_raw_ids_across_batches(
    spark, awkward_tables, tmp_path, store
):
    for part in range(2):
        land_batch(awkward_tables, tmp_path / "landing", part)
        report = queries.stream_feed_file_intake(
            spark, str(tmp_path / "landing"), store.root
        )
    staged_counts = dict(rows(report.groupBy("feed").sum("records_staged")))
    for feed in FEEDS:
        assert values(store[feed.staged.name], "raw_id") == list(
            range(1, staged_counts[feed.name] + 1)
        )


def test_late_arriving_first_version_moves_admission_between_clean_and_rejected(
    spark, tmp_path, store
):
    def ingest_versions(*versions):
        columns = ("raw_id", "admission_id", "primary_diagnosis_code")
        records = [
            dict(zip(columns, version), admission_date="2024-01-10")
            for version in versions
        ]
        (landing_dir := tmp_path / "admissions_raw.parquet").mkdir(exist_ok=True)
        pq.write_table(
            arrow_table(ADMISSION_FEED.staged, records),
            landing_dir / f"{versions[0][0]}.parquet",
        )
        queries.stream_clean_admissions(spark, str(tmp_path), store.root)
        return [
            values(store[name], "raw_id")
            for name in ("admissions_clean", "admissions_rejected")
        ]

    assert ingest_versions((7, "A1", "I10"), (8, None, "?"), (9, "A3", "I10")) == [
        [7, 9],
        [8],
    ]
    assert ingest_versions((1, "A1", "?"), (2, None, "I10"), (10, "A3", "?")) == [
        [2, 9],
        [1],
    ]


def test_running_stream_alerts_on_pending_lab_result_when_admission_arrives(
    spark, tmp_path, store
):
    def land_records(table, records):
        pq.write_table(arrow_table(table, records), tmp_path / "next")
        (tmp_path / "next").rename(tmp_path / f"{table.name}.parquet" / "0.parquet")

    for table in (LAB_RESULTS, ADMISSIONS):
        (tmp_path / f"{table.name}.parquet").mkdir()
    job = alerts.abnormal_lab_alerts(
        *[
            read_stream(spark, str(tmp_path), table)
            for table in (LAB_RESULTS, ADMISSIONS)
        ]
    )
    query = job.start(store, interval="100 milliseconds")
    try:
        land_records(
            LAB_RESULTS,
            [
                {"admission_id": admission_id, "is_abnormal": True}
                for admission_id in (1, 2)
            ]
            + [{"admission_id": 1}],
        )
        query.processAllAvailable()
        assert store[alerts.ABNORMAL_LAB_ALERTS].isEmpty()
        land_records(ADMISSIONS, [{"admission_id": 1, "doctor_id": 7}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store[alerts.ABNORMAL_LAB_ALERTS], "lab_result_id", "doctor_id") == [
        (1, 7)
    ]
    assert values(store[alerts.WAITING_RESULTS], "lab_result_id") == [2]


def test_start_fails_when_checkpoint_is_missing_for_committed_batches(
    spark, awkward_tables, store
):
    job = figures.patient_risk_scores(read_stream(spark, awkward_tables, ADMISSIONS))
    with store.change() as txn:
        txn.advance(job.name, 5)
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        job.start(store)


def test_output_tables_are_created_before_any_input_arrives(spark, tmp_path, store):
    with pytest.raises(FileNotFoundError):
        read_stream(spark, str(tmp_path), ADMISSIONS)
    (tmp_path / "admissions.parquet").mkdir()
    figures.patient_risk_scores(read_stream(spark, str(tmp_path), ADMISSIONS)).catch_up(
        store
    )
    assert store[figures.PATIENT_RISK_SCORES].isEmpty()
