"""Exact top-k inner product search using tiled matrix multiplication.

Queries are partitioned into blocks and candidates into shards, both of bounded size, and each (block, shard) pair is
processed in one task. Nothing is broadcast, so the query set can be as large as the candidate set. A task multiplies
one tile at a time and selects each query's top k without sorting the tile; once a query has k results, a single
comparison prunes nearly all remaining scores. The per-shard results are then merged by tree reduction.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from wardlake.scratch import materialize

BLOCK_BYTES = 16 << 20
TILE_QUERIES, TILE_CANDIDATES = 128, 4096
# Maximum average number of candidate scores per top-k slot to merge directly. Tiles with more are first pruned to k.
HOPEFULS_PER_PLACE = 4
MERGE_FAN_IN = 64

_MAX_SCORE = np.iinfo(np.int64).max

Vectors = tuple[np.ndarray, np.ndarray]


def _is_finite(component: Column) -> Column:
    return coalesce(F.abs(component.cast("double")) < math.inf, lit(False))


def to_fixed_point(vector_col: str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x) so scores are exact integers. Non-finite components become null."""
    return transform(
        vector_col, lambda x: when(_is_finite(x), floor(x.cast("double") * scale))
    )


def _filter_valid_vectors(rows: DataFrame, kind: str) -> DataFrame:
    vector = col("embedding").cast(f"array<{kind}>")
    vectors = rows.select(
        col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    return vectors.filter(col("id").isNotNull() & forall("vector", _is_finite))


def _to_padded_matrix(rows: pa.Table, dimensions: int) -> Vectors:
    """Return the ids in ascending order and a matrix of their zero-padded vectors."""
    rows = rows.sort_by("id")
    vectors = rows["vector"].combine_chunks()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(rows), dimensions), components.dtype)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        components
    )
    return rows["id"].to_numpy(), matrix


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integers use much faster float64 arithmetic when all sums stay exact."""
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    if queries.dtype == np.float64:
        return np.nan_to_num(left @ right.T)
    if np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max() < 2**52:
        return (left @ right.T).astype(np.int64)
    return (
        (queries.astype(object) @ candidates.astype(object).T)
        .clip(-_MAX_SCORE, _MAX_SCORE)
        .astype(np.int64)
    )


def _get_min_score(kind: np.dtype) -> float | int:
    return -np.inf if kind == np.float64 else -_MAX_SCORE - 1


def _select_tile_top_k(
    scores: np.ndarray, is_excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top k non-excluded scores. Ties go to the earlier column."""
    scores = np.where(is_excluded, _get_min_score(scores.dtype), scores)
    kth = max(scores.shape[1] - k, 0)
    cutoff = np.partition(scores, kth, axis=1)[:, [kth]]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        (
            is_above
            | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
        )
        & ~is_excluded
    )


def _search_query_tile(
    queries: Vectors, candidates: Vectors, k: int, exclude_self: bool
) -> pa.Table:
    """Find the top k candidates for each query in a tile. Candidates are sorted by id, so ties go to the smaller id."""
    (query_ids, query_matrix), (vec_ids, candidate_matrix) = queries, candidates
    top_matches = np.zeros(0, np.int64), vec_ids[:0], candidate_matrix[:0, 0]
    cutoffs = np.full((len(query_matrix), 1), _get_min_score(candidate_matrix.dtype))
    for start in range(0, len(candidate_matrix), TILE_CANDIDATES):
        tile = slice(start, start + TILE_CANDIDATES)
        ids = vec_ids[tile]
        scores = _inner_products(query_matrix, candidate_matrix[tile])
        exceeds_cutoff = scores > cutoffs
        if np.count_nonzero(exceeds_cutoff) > HOPEFULS_PER_PLACE * k * len(
            query_matrix
        ):
            row, column = _select_tile_top_k(
                scores, (query_ids[:, None] == ids) & exclude_self, k
            )
        else:
            row, column = np.divmod(np.flatnonzero(exceeds_cutoff), len(ids))
            is_allowed = ~((query_ids[row] == ids[column]) & exclude_self)
            row, column = row[is_allowed], column[is_allowed]
        row, vec_id, score = map(
            np.concatenate, zip(top_matches, (row, ids[column], scores[row, column]))
        )
        order = np.lexsort((vec_id, -score, row))
        rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
        top_indices = order[rank < k]
        kth_indices = order[rank == k - 1]
        top_matches = row[top_indices], vec_id[top_indices], score[top_indices]
        cutoffs[row[kth_indices], 0] = score[kth_indices]
    return pa.table(
        {
            "query_id": query_ids[top_matches[0]],
            "vec_id": top_matches[1],
            "score": top_matches[2],
        }
    )


def _search_shard(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int, exclude_self: bool
) -> pa.Table:
    """Return the top k candidates in one shard for each query in one block."""
    (query_ids, query_matrix), shard = _to_padded_matrix(
        queries, dimensions
    ), _to_padded_matrix(candidates, dimensions)
    tiles = [
        slice(start, start + TILE_QUERIES)
        for start in range(0, max(len(query_matrix), 1), TILE_QUERIES)
    ]
    return pa.concat_tables(
        _search_query_tile(
            (query_ids[tile], query_matrix[tile]), shard, k, exclude_self
        )
        for tile in tiles
    )


def _merge_top_k(matches: DataFrame, num_shards: int, k: int) -> DataFrame:
    """Merge each query's per-shard results into a global top k, `MERGE_FAN_IN` shards at a time."""
    rank_window = Window.partitionBy("query_id", "shard").orderBy(
        desc("score"), "vec_id"
    )
    while True:
        matches = matches.withColumn("shard", expr(f"shard div {MERGE_FAN_IN}"))
        matches = matches.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )
        num_shards = math.ceil(num_shards / MERGE_FAN_IN)
        if num_shards == 1:
            return matches.select("query_id", "rank", "vec_id", "score")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each query's top k candidates by inner product. Both inputs need `vec_id` and an array column `embedding`.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`. If both arrays hold integers, scores are exact bigints
    clamped to that type's range; otherwise they are doubles. With `exclude_self`, a query never matches its own id.

    Ties go to the smaller id, and all candidates are returned if there are fewer than k. Rows with a null id, a null
    vector, or a null or non-finite component are dropped. Shorter vectors, including empty ones, are zero-padded.
    Duplicate candidates are preserved; queries are deduplicated by id, keeping the smallest vector. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    element_types = [
        df.select("embedding").schema[0].dataType.elementType
        for df in (queries, candidates)
    ]
    score_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries = materialize(
        _filter_valid_vectors(queries, score_type)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = _filter_valid_vectors(candidates, score_type)

    stats = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    ]
    dimensions = max(max_length or 1 for _, max_length in stats)
    num_blocks, num_shards = (
        max(math.ceil(count * dimensions * 8 / block_bytes), 1) for count, _ in stats
    )
    num_shards = max(
        num_shards,
        min(
            queries.sparkSession.sparkContext.defaultParallelism,
            stats[1][0] // TILE_CANDIDATES,
        ),
    )

    def explode_range(size: int) -> Column:
        return explode(sequence(lit(0), lit(size - 1)))

    def search_group(
        group_key: tuple[pa.Scalar, ...], block: pa.Table, shard: pa.Table
    ) -> pa.Table:
        top_matches = _search_shard(block, shard, dimensions, k, exclude_self)
        return top_matches.append_column(
            "shard", pa.repeat(group_key[1], len(top_matches))
        )

    query_blocks = queries.select(
        "*", pmod(F.hash("id"), lit(num_blocks)).alias("block")
    ).withColumn("shard", explode_range(num_shards))
    shard_id = pmod(F.hash("id", "vector", spark_partition_id()), lit(num_shards))
    candidate_shards = candidates.select("*", shard_id.alias("shard")).withColumn(
        "block", explode_range(num_blocks)
    )
    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        candidate_shards.groupBy("block", "shard")
    )
    return _merge_top_k(
        cogrouped.applyInArrow(
            search_group, f"query_id long, vec_id long, score {score_type}, shard int"
        ),
        num_shards,
        k,
    )
