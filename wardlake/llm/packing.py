"""Order-preserving packing of documents into training sequences using dynamic programming.

Documents are concatenated into one token stream. A sequence may end at a document boundary at no cost, or at a sentence
boundary with a penalty. The cuts that minimize padding plus penalties are found in linear time.

The stream is split into shards of consecutive rows with roughly equal byte sizes, which are tokenized and packed
independently after a single shuffle. Each shard adds at most one partially filled sequence.
"""

import os
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    octet_length,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType
from tokenizers import Tokenizer

from wardlake.llm.tokenizing import Encoder
from wardlake.llm.words import sizes_to_offsets, concat_ranges, slice_text_batches
from wardlake.operators.ordering import with_exclusive_running_total

SHARD_BYTES = 4 << 20
# Caps the broadcast list of shard boundaries. Shards grow past their target size if needed to stay within this limit.
MAX_SHARDS = 1 << 22
# Per-row overhead added to the text size when sizing shards.
ROW_BYTES = 32
SEQUENCES_PER_SHARD = 1 << 32

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Each penalty is the number of padding tokens worth adding to avoid that type of cut.

    A sentence longer than `long_sentence` tokens may also be cut at every `long_sentence`-th token.
    """

    window: int = 2048
    end_id: int = 1
    sentence_penalty: int = 64
    truncation_penalty: int = 256
    long_sentence: int = 64


def choose_cuts(positions: list[int], penalties: list[int], window: int) -> list[int]:
    """Select minimum-cost cuts at most `window` apart from ascending `positions`, including the first and last.

    The token count is fixed, so padding depends only on the number of sequences: each costs a full window plus the
    penalty of the cut that ends it. A cut's best predecessor is therefore the cheapest one within the window, which is
    the head of a monotonic queue.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += window + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _find_candidate_cuts(
    is_boundary: np.ndarray, doc_offsets: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the allowed cut positions and their penalties, given sentence boundaries and document offsets."""
    boundaries = np.flatnonzero(is_boundary)
    step = min(config.long_sentence, config.window)
    truncations = (np.diff(boundaries) - 1) // step
    is_candidate = is_boundary.copy()
    is_candidate[
        np.repeat(boundaries[:-1], truncations)
        + step * concat_ranges(np.ones_like(truncations), truncations)
    ] = True
    positions = np.flatnonzero(is_candidate)
    penalties = np.where(
        is_boundary[positions], config.sentence_penalty, config.truncation_penalty
    )
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions.tolist(), penalties.tolist()


def _pack_shard(
    documents: pa.Table, encoder: Encoder, config: PackingConfig
) -> pa.Table:
    documents = documents.sort_by(
        [(name, "ascending") for name in ("place", "doc_id", "text")]
    )
    encoded = (
        encoder.encode(batch["text"])
        for batch in slice_text_batches(documents.to_batches())
    )
    ids, ends_sentence, token_counts = map(np.concatenate, zip(*encoded))
    text_ends = np.cumsum(token_counts)
    ids = np.insert(ids, text_ends, config.end_id).astype("<u4", copy=False)
    doc_offsets = sizes_to_offsets(token_counts + 1)

    # A document's last sentence boundary goes after its EOS token, not before it.
    is_boundary = np.concatenate([[True], np.insert(ends_sentence, text_ends, True)])
    is_boundary[doc_offsets[1:][token_counts > 0] - 1] = False
    cuts = np.array(
        choose_cuts(
            *_find_candidate_cuts(is_boundary, doc_offsets, config), config.window
        )
    )

    piece_offsets = np.union1d(cuts, doc_offsets)
    starts = piece_offsets[:-1]
    doc_index = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_index = np.searchsorted(cuts, starts, "right") - 1
    buffers = [None, pa.py_buffer(4 * piece_offsets), pa.py_buffer(ids)]
    return pa.table(
        {
            "doc_id": documents["doc_id"].take(doc_index),
            "start": starts - doc_offsets[doc_index],
            "length": np.diff(piece_offsets),
            "ids": pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
                pa.binary()
            ),
            "doc_tokens": token_counts[doc_index] + 1,
            "sequence_id": documents["shard"][0].as_py() * SEQUENCES_PER_SHARD
            + sequence_index,
            "offset": starts - cuts[sequence_index],
        }
    )


def _compute_shard_boundaries(documents: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the sort key (`place`) at which each shard after the first starts.

    A key that fills several shards is listed once for each.
    """
    sizes = documents.groupBy("place").agg(
        F.sum(octet_length("text").cast("long") + ROW_BYTES).alias("bytes")
    )
    running_totals = with_exclusive_running_total(
        sizes.withColumn("stream", lit(0)), "stream", ["place"], "bytes", "before"
    )
    total_bytes = running_totals.agg(F.sum("bytes")).first()[0] or 0
    shard_size = max(shard_bytes, -(-total_bytes // MAX_SHARDS))
    num_boundaries = expr(
        f"int((before + bytes - 1) div {shard_size} - (before - 1) div {shard_size})"
    )
    return np.sort(
        running_totals.select(explode(array_repeat("place", num_boundaries)))
        .toArrow()
        .column(0)
        .to_numpy()
    )


def _with_stream_position(documents: DataFrame, order: str) -> DataFrame:
    """Select `doc_id`, `text` and the sort key `place`. Rows with a missing `order` value sort last."""
    sort_key = col(order)
    is_integer = isinstance(documents.select(sort_key).schema[0].dataType, IntegralType)
    max_key = lit(np.iinfo(np.int64).max if is_integer else np.inf)
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
        least(sort_key, max_key).alias("place"),
    )


def _partition_by_shard(documents: DataFrame, shard_bytes: int) -> DataFrame:
    """Add a `shard` column that increases with `place`, and distribute the shards evenly across partitions.

    Rows of a skewed key that fills several shards are salted by content hash. Identical rows are assigned round-robin,
    so a retried task produces the same shards regardless of row order.
    """
    spark = documents.sparkSession
    boundaries = spark.sparkContext.broadcast(
        _compute_shard_boundaries(documents, shard_bytes)
    )

    @arrow_udf("int")
    def assign_shards(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        salt_counts = Counter()
        for sort_keys, salts in batches:
            first_shard, shard = (
                np.searchsorted(boundaries.value, sort_keys.to_numpy(), side)
                for side in ("left", "right")
            )
            for row in np.flatnonzero(shard - first_shard > 1):
                salt_counts[salt := salts[row].as_py()] += 1
                shard[row] -= (salt + salt_counts[salt]) % int(
                    shard[row] - first_shard[row]
                )
            yield pa.array(shard, pa.int32())

    salted = documents.withColumn(
        "salt", xxhash64("doc_id", "text", spark_partition_id())
    )
    sharded = salted.select(
        *documents.columns, assign_shards("place", "salt").alias("shard")
    )
    num_partitions = min(
        len(boundaries.value) + 1, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return sharded.repartitionById(num_partitions, "shard")


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    shard_bytes: int = SHARD_BYTES,
    order: str = "doc_id",
) -> DataFrame:
    """Tokenize each `text`, append the EOS token, and pack into sequences sorted by the numeric column `order`.

    Returns one row per document piece: `doc_id`, `start` (token offset in the document), `length`, `ids` (unsigned
    32-bit, little-endian), `doc_tokens`, `sequence_id` and `offset` in that sequence. Each token belongs to exactly one
    piece. Sequence ids increase in stream order, with gaps between shards. Only the driver reads the tokenizer file.

    A null, empty or blank text yields only the EOS token, and a long text spans as many sequences as needed. Rows with
    equal `order` values, including duplicates, are all packed consecutively. Null and NaN values sort last. Ties
    between equal-cost layouts are broken by filling earlier sequences first. Other columns are ignored, and empty
    input produces an empty result.
    """
    # Each worker reuses one copy of a broadcast variable across its tasks, so they share the token cache.
    encoder_state = documents.sparkSession.sparkContext.broadcast(
        (Tokenizer.from_file(tokenizer_path), {})
    )

    def pack(shard: pa.Table) -> pa.Table:
        # Each task has one core, so tokenizer threads would only contend for it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return _pack_shard(shard, Encoder(*encoder_state.value), config)

    return (
        _partition_by_shard(_with_stream_position(documents, order), shard_bytes)
        .groupBy("shard")
        .applyInArrow(pack, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = PackingConfig.window, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `ids` padded to `window`, `n_tokens` and the piece `offsets`."""
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * window, lit(padding_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )
