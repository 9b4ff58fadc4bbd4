from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, input_file_name, lit, when

from tests.support import sort_rows, rows, values
from wardlake import scratch
from wardlake.session import run_concurrently, create_small_dataframe
from wardlake.sources import store as stores
from wardlake.sources.store import ConcurrentChangeError, open_tables, shallow_clone


def local(uri: str) -> Path:
    return Path(urlsplit(uri).path)


def list_files(uri: str) -> set[Path]:
    return {path for path in local(uri).rglob("*") if path.is_file()}


def test_multi_table_commit_is_atomic(spark, store):
    with store.change() as txn:
        txn.replace("a", spark.range(2))
        txn.append("b", spark.range(3))
        assert values(txn["a"], "id") == [0, 1]
        assert "a" not in store.snapshot()
    assert (store["a"].count(), store["b"].count(), store.version()) == (2, 3, 1)


def test_failed_transaction_rolls_back(spark, store):
    with store.change() as txn:
        txn.replace("a", spark.range(2))
    files_before = list_files(store.root)
    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.replace("a", spark.range(5))
        raise ZeroDivisionError
    assert (store["a"].count(), list_files(store.root)) == (2, files_before)


def test_readers_keep_snapshot_when_table_is_overwritten_from_itself(spark, store):
    with store.change() as txn:
        txn.replace("a", spark.range(2))
    snapshot_df = store["a"]
    with store.change() as txn:
        txn.replace("a", txn["a"].select((col("id") + 10).alias("id")))
    assert values(snapshot_df, "id") == values(store.snapshot(1)["a"], "id") == [0, 1]
    assert values(store["a"], "id") == [10, 11]
    assert store.retired_paths() == store.snapshot(1).tables["a"].paths
    assert store.retired_paths(keep_versions=2) == []


def test_concurrent_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(ConcurrentChangeError), store.change() as slow_txn:
        slow_txn.replace("a", spark.range(1))
        with store.change() as fast_txn:
            fast_txn.replace("a", spark.range(2))
    assert store["a"].count() == 2


def test_resolves_latest_version_across_many_commits(spark, store):
    for version in range(1, 21):
        with store.change() as txn:
            assert txn.advance("batch", version) and not txn.advance("batch", version)
        assert (store.version(), store.snapshot().marks) == (
            version,
            {"batch": version},
        )


def test_append_enforces_schema_and_clear_preserves_it(spark, store):
    with store.change() as txn:
        txn.append("a", spark.range(2))
        with pytest.raises(ValueError, match="new rows"):
            txn.append("a", spark.range(2).select(col("id").cast("string")))
        txn.clear("a")
    assert (store["a"].dtypes, store["a"].count()) == ([("id", "bigint")], 0)


def test_upsert_replaces_rows_by_key_including_null_keys(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "MAX_UNMERGED_UPSERTS", 3)
    expected = {}
    for batch, keys in enumerate(
        [["a", "b", None], ["a"], [None, "c"], ["a", "c"], ["d"], ["b"]]
    ):
        with store.change() as txn:
            txn.upsert(
                "t",
                create_small_dataframe(
                    spark, [(key, batch) for key in keys], "key string, batch long"
                ),
                ["key"],
            )
        expected |= dict.fromkeys(keys, batch)
        assert rows(store["t"]) == sort_rows(expected.items())
    assert len(store.snapshot().tables["t"].paths) == 2


def test_selective_partition_overwrite_and_partition_pruning(spark, store):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))

    def create_df(*records):
        return create_small_dataframe(spark, records, "month date, note string")

    with store.change() as txn:
        txn.replace_partitions(
            "t", create_df((january, "old"), (february, "old"), (march, "old")), "month"
        )
    with store.change() as txn:
        txn.replace_partitions(
            "t",
            create_df((january, "new"), (february, "new")),
            "month",
            only=[february, march],
        )
    assert rows(store["t"]) == [(january, "old"), (february, "new")]
    with store.change() as txn:
        txn.compact("t")
    for file in list_files(store.root):
        if f"month={january}" in str(file) and file.suffix == ".parquet":
            # Corrupt January's files to verify that reading February never opens them.
            file.write_bytes(b"damaged")
    assert rows(store["t"].filter(col("month") == february)) == [(february, "new")]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sorted_compaction_range_partitions_files(spark, store):
    with store.change() as txn:
        txn.append("t", spark.range(4000).withColumn("day", col("id") % 40))
        txn.compact("t", sort_by=["day"])
    assert (store["t"].count(), len(store["t"].inputFiles())) == (4000, 8)
    assert (
        store["t"].filter("day = 7").select(input_file_name()).distinct().count() <= 2
    )


def test_merges_small_appends_and_skips_large_ones(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "SMALL_FOLDER_BYTES", 100_000)
    with store.change() as txn:
        for start, end in [
            (0, 100_000),
            (100_000, 100_010),
            (100_010, 100_020),
            (100_020, 100_030),
        ]:
            txn.append("t", spark.range(start, end))
        large_append_path = txn.tables["t"].paths[0]
        txn.merge_small_appends("t")
    assert txn.tables["t"].paths[:-1] == [large_append_path]
    assert values(store["t"], "id") == list(range(100_030))


def test_route_writes_multiple_tables_in_one_pass(spark, store):
    source_df = spark.range(4).withColumn("note", lit("n"))
    with store.change() as txn:
        target_table = when(col("id") < 3, "low").otherwise("high")
        txn.route(
            source_df,
            target_table,
            {"low": ["id"], "high": ["id", "note"], "unused": ["id"]},
            append=False,
        )
    assert [rows(store[name]) for name in ("low", "high", "unused")] == [
        [(0,), (1,), (2,)],
        [(3, "n")],
        [],
    ]


def test_shallow_clone_copies_no_data_and_leaves_source_unchanged(
    spark, sample_tables, tmp_path
):
    clone = shallow_clone(spark, sample_tables, str(tmp_path / "a copy"))
    assert not any(file.suffix == ".parquet" for file in list_files(clone.root))
    with clone.change() as txn:
        txn.append("departments", txn["departments"])
        txn.clear("doctors")
    original = open_tables(spark, sample_tables)
    assert (
        open_tables(spark, clone.root)["departments"].count()
        == 2 * original["departments"].count()
    )
    assert not original["doctors"].isEmpty() and clone.retired_paths() == []


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(3))]
        )
        files = [local(df.inputFiles()[0]) for df in (unscoped_df, scoped_df)]
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )
    assert [file.exists() for file in files] == [True, False]


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "rows")
