import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    desc_nulls_first,
    lit,
    ntile,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from tests.support import assert_same_rows, create_df, rows, settings
from wardlake.operators import (
    components,
    dedup,
    joins,
    ordering,
    pruning,
    returns,
    sizing,
)
from wardlake.schema import ADMISSIONS
from wardlake.session import create_small_dataframe

ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id") % 5000)
    return spark.range(ROWS).select(
        "id", key.cast("long").alias("key"), (col("id") * 37 % 11).alias("value")
    )


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def assert_equal_frames(actual, expected):
    assert actual.columns == expected.columns
    assert Counter(actual.collect()) == Counter(expected.collect())


def test_sampling_detects_only_hot_keys(spark, skewed):
    hot_keys = joins.find_hot_keys(skewed, ["key"])
    hot_rows_df = joins.with_splits(skewed, ["key"], hot_keys).filter(
        col(joins.SPLITS_COLUMN) > 1
    )
    assert rows(hot_rows_df.select("key").distinct()) == [(7,), (None,)]
    assert sum(hot_keys.values()) <= joins.SPLITS_PER_PARTITION * 8
    assert (
        joins.find_hot_keys(spark.range(ROWS), ["id"])
        == joins.find_hot_keys(spark.range(0), ["id"])
        == {}
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 4000, 7).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    assert_equal_frames(
        joins.lookup_join(skewed, lookup_df, "key", how, row_id="id"),
        skewed.join(lookup_df, "key", how),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lookup_join_distributes_hot_keys_across_partitions(skewed):
    lookup_df = skewed.groupBy("key").count()
    assert largest_partition_share(skewed.join(lookup_df, "key")) > 0.4
    assert (
        largest_partition_share(
            joins.lookup_join(skewed, lookup_df, "key", row_id="id")
        )
        < 0.25
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_many_to_many_join_handles_skew_on_either_or_both_sides(spark):
    def make_join_input(id_column, key_counts):
        keys = [key for key, count in key_counts.items() for _ in range(count)]
        return create_small_dataframe(
            spark, enumerate(keys), f"{id_column} long, key string"
        )

    left_df = make_join_input(
        "left_id", {"left": 300, "right": 2, "both": 200, "neither": 3, "alone": 100}
    )
    right_df = make_join_input(
        "right_id", {"left": 2, "right": 300, "both": 200, "neither": 3}
    )
    joined_df = joins.many_to_many_join(
        left_df, right_df, ["key"], left_id="left_id", right_id="right_id"
    )
    assert_equal_frames(joined_df, left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.25


def test_many_to_many_join_distributes_high_fanout_of_small_inputs(spark):
    left_df = create_small_dataframe(
        spark, [(i, 1) for i in range(3000)], "left_id long, key long"
    )
    right_df = left_df.withColumnRenamed("left_id", "right_id")
    profile = joins.profile_keys(left_df, ["key"])
    joined_df = joins.many_to_many_join(
        left_df,
        right_df,
        ["key"],
        left_id="left_id",
        right_id="right_id",
        profile=profile,
    )
    assert (
        sizing.is_small(left_df)
        and joined_df.count() == 3000**2
        and largest_partition_share(joined_df) < 0.4
    )


def test_size_estimate_selects_small_or_large_table_strategy(spark, sample_tables):
    admissions_df = spark.read.parquet(f"{sample_tables}/admissions.parquet")
    assert (
        sizing.is_small(admissions_df)
        and sizing.materialize_if_large(admissions_df) is admissions_df
    )
    assert not sizing.is_small(
        admissions_df.join(spark.range(10**9), col("id") == col("patient_id"))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert not sizing.is_small(admissions_df) and not sizing.will_be_broadcast(
            admissions_df
        )
        assert (
            sizing.repartition_if_small(admissions_df, "admission_id") is admissions_df
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_deduplication_treats_null_keys_as_equal(skewed):
    window = Window.partitionBy("key", "value")
    bounds_df = skewed.withColumns(
        {"first": F.min("id").over(window), "last": F.max("id").over(window)}
    )
    keys = ["key", "value"]
    assert_equal_frames(
        dedup.first_per_key(skewed, keys, "id"),
        bounds_df.filter("id = first").select(skewed.columns),
    )
    assert_equal_frames(
        dedup.last_per_key(skewed, keys, "id"),
        bounds_df.filter("id = last").select(skewed.columns),
    )
    expected = bounds_df.select(*skewed.columns, nullif("first", "id").alias("kept"))
    assert_equal_frames(dedup.mark_duplicates(skewed, keys, "id", "kept"), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("count", [0, 1, 3, 4, 7, 10_002])
def test_row_numbers_and_ntiles_match_global_window(skewed, count):
    df = skewed.filter(col("id") < count)
    order_by = [desc_nulls_first("key"), "id"]
    numbered_df, total = ordering.number_rows(df, order_by, "position")
    global_window = Window.orderBy(*order_by)
    expected = df.withColumns(
        {
            "position": row_number().over(global_window),
            "tile": ntile(4).over(global_window),
        }
    )
    assert total == count
    assert_equal_frames(
        numbered_df.withColumn(
            "tile", ordering.ntile_from_position("position", total, 4)
        ),
        expected,
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_row_numbering_is_distributed_and_supports_64_bit_values(skewed):
    numbered_df, _ = ordering.number_rows(
        skewed, ["key", "id"], "position", start=2**40
    )
    assert largest_partition_share(numbered_df) < 0.3
    assert tuple(numbered_df.agg(F.min("position"), F.max("position")).first()) == (
        2**40,
        2**40 + ROWS - 1,
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_running_totals_carry_across_partitions(skewed):
    df = skewed.fillna(-1)
    running_total = F.sum("value").over(Window.partitionBy("key").orderBy("id"))
    actual = ordering.with_exclusive_running_total(df, "key", ["id"], "value", "before")
    assert_equal_frames(actual, df.withColumn("before", running_total - col("value")))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("group", [["key"], []])
def test_with_lag_matches_window_lag_without_partition_skew(skewed, group):
    df = skewed.withColumn("payload", when(col("id") % 5 > 0, col("id")))
    lag = F.lag("payload").over(Window.partitionBy(*group).orderBy("value", "id"))
    actual = ordering.with_lag(df, group, ["value", "id"], "payload", "previous")
    assert_equal_frames(actual, df.withColumn("previous", lag))
    assert largest_partition_share(actual) < 0.25


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("window_days", [0, 7, 30, 400])
def test_readmission_pairs_match_brute_force(spark, window_days):
    rng = random.Random(window_days)
    stays = []
    for stay_id in range(400):
        admitted = date(1969, 6, 1) + timedelta(days=rng.randrange(500))
        length_of_stay = rng.choice([None, -45, -1, 0, 0, 1, 3, 20, 200])
        discharged = (
            None
            if length_of_stay is None
            else admitted + timedelta(days=length_of_stay)
        )
        stays.append(
            (stay_id, rng.choice([1, 1, 2, rng.randrange(40)]), admitted, discharged)
        )
    expected = [
        (admission_id, readmission_id, (readmitted - discharged).days)
        for admission_id, patient_id, admitted, discharged in stays
        for readmission_id, other_patient_id, readmitted, _ in stays
        if patient_id == other_patient_id and discharged and readmitted > admitted
        if 0 <= (readmitted - discharged).days <= window_days
    ]
    stays_df = create_df(
        spark, ADMISSIONS, [dict(zip(returns.STAY_COLUMNS, stay)) for stay in stays]
    )
    pairs_df = returns.pair_with_returns(
        returns.stays_with_returns(stays_df, stays_df, window_days), stays_df
    )
    assert expected
    assert_same_rows(
        rows(pairs_df, "admission_id", "readmission_id", "days_between"), expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_readmission_pairing_avoids_quadratic_join_on_duplicate_stays(spark):
    """A naive self-join of these duplicates would require 90 billion comparisons."""
    num_duplicates = 300_000
    admitted = date_add(
        lit(date(2024, 1, 1)), when(col("id") == num_duplicates, 9).otherwise(0)
    )
    stays_df = (
        spark.range(num_duplicates + 1)
        .select("id", lit(1), admitted, admitted + 2)
        .toDF(*returns.STAY_COLUMNS)
    )
    pairs_df = returns.pair_with_returns(
        returns.stays_with_returns(stays_df, stays_df), stays_df
    )
    assert rows(pairs_df.groupBy("readmission_id", "days_between").count()) == [
        (num_duplicates, 7, num_duplicates)
    ]
    assert largest_partition_share(pairs_df) < 0.3


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "keys", [[], [None], [5], [3, 9990, 9995, None], [-(2**63), 7, 2**63 - 1]]
)
def test_range_pruning_keeps_all_matches_with_few_false_positives(spark, keys):
    batch_df = create_small_dataframe(spark, [(key,) for key in keys], "id long")
    retained_ids = {
        row.id
        for row in pruning.prune_by_key_ranges(
            spark.range(10_000), batch_df, "id"
        ).collect()
    }
    assert set(keys) & set(range(10_000)) <= retained_ids and len(retained_ids) < 10


def test_key_pruning_applies_only_when_keys_can_be_broadcast(spark):
    history_df = spark.range(1_000_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50kb"}):
        assert rows(pruning.prune_by_keys(history_df, spark.range(-1, 2), "id")) == [
            (0,),
            (1,),
        ]
        assert (
            pruning.prune_by_keys(history_df, spark.range(100_000), "id") is history_df
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hash_pruning_avoids_shuffle_and_is_skipped_above_broadcast_limit(
    spark, monkeypatch, capsys
):
    history_df = spark.range(1000)
    batch_df = spark.range(-1, 2)
    pruned_df = pruning.prune_by_key_hashes(history_df, batch_df, ["id"])
    pruned_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out and rows(pruned_df) == [
        (0,),
        (1,),
    ]
    monkeypatch.setattr(pruning, "MAX_BROADCAST_HASHES", 2)
    assert pruning.prune_by_key_hashes(history_df, batch_df, ["id"]) is history_df


@pytest.mark.parametrize("edges_in_a_task", [20, 1000])
def test_components_are_labelled_by_min_node(spark, monkeypatch, edges_in_a_task):
    monkeypatch.setattr(components, "MAX_EDGES_IN_A_TASK", edges_in_a_task)
    edges = [(i * 37 % 211, (i + 1) * 37 % 211) for i in range(200) if i % 50] + [
        (300, 300)
    ]
    actual = components.connected_components_by_min_node(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    assert rows(actual) == sorted(
        (node, min(members))
        for members in brute_force_components(edges)
        for node in members
    )


def brute_force_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(members) for members in component_by_node.values()}


def group_by_component_label(node_labels) -> dict:
    nodes_by_label = {}
    for node, label in node_labels:
        nodes_by_label.setdefault(label, set()).add(node)
    return nodes_by_label


@pytest.fixture(scope="module")
def edges():
    """Return a long path, a star with a high-ID hub, a sparse random graph, a self-loop and a duplicate edge."""
    rng = random.Random(3)
    random_edges = [
        (rng.randrange(-900, -500), rng.randrange(-900, -500)) for _ in range(220)
    ]
    return [
        *((n, n + 1) for n in range(300)),
        *((2000, n) for n in range(1000, 1300)),
        *random_edges,
        (-1, -1),
        (0, 1),
    ]


def test_connected_components(spark, edges):
    actual = group_by_component_label(
        components.connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert {
        frozenset(members) for members in actual.values()
    } == brute_force_components(edges)
    assert all(label in members for label, members in actual.items())
    assert components.connected_components(
        create_small_dataframe(spark, [], "a long, b long")
    ).isEmpty()


def test_per_group_components_span_arrow_batches(spark, edges):
    graphs = {
        group: edges[group::step] for group, step in enumerate([1, 2, 3, 5, 400] * 6)
    }
    edges_df = create_small_dataframe(
        spark,
        [(g, a, b) for g, graph in graphs.items() for a, b in graph],
        "g long, a long, b long",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        node_labels = components.connected_components_per_group(edges_df, "g").collect()
    for group, graph in graphs.items():
        actual = group_by_component_label(
            (node, label) for g, node, label in node_labels if g == group
        )
        assert actual == {
            min(members): members for members in brute_force_components(graph)
        }
