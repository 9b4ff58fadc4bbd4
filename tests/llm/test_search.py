import math

import numpy as np
import pytest

from tests.llm.support import table
from tests.support import rows
from wardlake.llm import search


def create_vectors_df(spark, records, element_type="long"):
    return table(spark, records, f"vec_id long, embedding array<{element_type}>")


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("kind", ["long", "double"])
def test_top_k_matches_brute_force_with_ties_across_tiles_blocks_and_merges(
    spark, monkeypatch, kind
):
    for setting, value in {
        "TILE_QUERIES": 4,
        "TILE_CANDIDATES": 9,
        "HOPEFULS_PER_PLACE": 1,
        "MERGE_FAN_IN": 3,
    }.items():
        monkeypatch.setattr(search, setting, value)
    matrix = np.random.default_rng(0).integers(-2, 3, (300, 3))
    matrix[::3] = 2
    candidates_df = create_vectors_df(spark, enumerate(matrix.tolist()), kind)
    result_df = search.top_k(
        candidates_df.filter("vec_id < 70"), candidates_df, k=5, block_bytes=30 * 3 * 8
    )
    expected = []
    for query_id in range(70):
        ranked = sorted(
            (-int(matrix[query_id] @ vector), vec_id)
            for vec_id, vector in enumerate(matrix)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:5], start=1)
        ]
    assert rows(result_df) == expected


def test_handles_invalid_short_and_duplicate_vectors(spark):
    invalid_records = [
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    records = [
        (0, [0.5, -0.1]),
        (0, [0.5, -0.1]),
        (5, [1.0]),
        (5, [1.0]),
        (6, []),
        (7, [0.0, 1.0]),
        *invalid_records,
    ]
    scaled_df = create_vectors_df(spark, records, "float").select(
        "vec_id", search.to_fixed_point("embedding", 4).alias("embedding")
    )
    expected = [(0, 1, 5, 8), (0, 2, 5, 8), (0, 3, 6, 0), (0, 4, 7, -4)]
    assert rows(search.top_k(scaled_df.filter("vec_id < 5"), scaled_df)) == expected


def test_scores_are_exact_beyond_double_precision_and_clamped_on_bigint_overflow(spark):
    candidates_df = create_vectors_df(
        spark, [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [-(2**62), 0])]
    )
    actual = rows(
        search.top_k(candidates_df.filter("vec_id = 0"), candidates_df),
        "rank",
        "vec_id",
        "score",
    )
    assert actual == [(1, 2, 2**60 + 2), (2, 1, 2**60 + 1), (3, 3, -(2**63) + 1)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = create_vectors_df(spark, [(1, [1]), (2, [2])])
    empty_df = create_vectors_df(spark, [])
    assert (
        search.top_k(vectors_df, empty_df).isEmpty()
        and search.top_k(empty_df, vectors_df).isEmpty()
    )
