"""Prune a large history table to the rows that a small batch can match."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, isnotnull, xxhash64

from wardlake.operators.sizing import has_few_keys, is_small, will_be_broadcast
from wardlake.scratch import materialize

MAX_RANGES = 64
MAX_BROADCAST_HASHES = 1_000_000


def prune_by_keys(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Semi-join `history` to the batch's keys if they can be broadcast; otherwise return all rows.

    A daily delivery then needs only one scan of the stored ids and avoids shuffling them.
    """
    if is_small(history) or not has_few_keys(batch, key):
        return history
    keys = materialize(batch.select(key).distinct())
    return (
        history.join(keys, key, "left_semi").select(history.columns)
        if will_be_broadcast(keys)
        else history
    )


def prune_by_key_hashes(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `history` to the batch's key hashes, or return all rows if there are too many to broadcast.

    Each hash is eight bytes regardless of key width, so the row count bounds the broadcast size.
    """
    if is_small(history) or batch.count() > MAX_BROADCAST_HASHES:
        return history
    hashes = broadcast(batch.select(xxhash64(*keys).alias("_key_hash")))
    return (
        history.withColumn("_key_hash", xxhash64(*keys))
        .join(hashes, "_key_hash", "left_semi")
        .drop("_key_hash")
    )


def prune_by_key_ranges(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter `history` to a few ranges of an integer key that together cover all of the batch's values.

    Keys increase over time and history is appended in time order, so pushing these ranges down to the scan lets Spark
    skip most files using their statistics. A single min-to-max range would not, because nearly every batch
    references a very old catch-all key.
    """
    if is_small(history):
        return history
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return history.limit(0)
    bucket = floor(
        (col(key).cast("double") - min_key) / ((max_key - min_key + 1) / MAX_RANGES)
    )
    ranges = (
        batch.filter(isnotnull(key))
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return history.filter(
        reduce(or_, [col(key).between(low, high) for _, low, high in ranges])
    )
