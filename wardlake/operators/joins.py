"""Skew-aware joins that salt hot keys to distribute them across tasks.

Source feeds use placeholder IDs, so one patient or stay can account for a third of a table. Adaptive query execution
handles this skew only when both join inputs come directly from a shuffle, which a pre-aggregated lookup does not.
These joins detect hot keys by sampling and salt only those. Sampling affects partitioning, never the join result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wardlake.operators.sizing import is_small, materialize_if_large, will_be_broadcast
from wardlake.session import create_small_dataframe

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS_PER_SPLIT = 5
SPLITS_PER_PARTITION = 4
# Many-to-many output is quadratic in a key's row count, so also split per this many rows, regardless of table size.
ROWS_PER_PAIRING_SPLIT = 500
SPLITS_COLUMN = "_splits"

_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class KeyProfile:
    """Counts of the most frequent `keys`, indexed by hash, in a sample of `sampled` rows.

    A split is a quarter of an average shuffle partition, so for any data there are at most four splits (`pieces`),
    and therefore four hot keys, per partition. A profile can be reused by any join whose join keys include `keys`.
    """

    keys: Sequence[str]
    counts: dict[int, int]
    sampled: int
    pieces: int

    def lookup_splits(self) -> dict[int, int]:
        """Map each hot key's hash to the number of splits its rows need in a lookup join."""
        split_size = max(MIN_SAMPLED_ROWS_PER_SPLIT, self.sampled // self.pieces)
        return {
            key_hash: count // split_size
            for key_hash, count in self.counts.items()
            if count >= 2 * split_size
        }

    def pairing_splits(self) -> dict[int, int]:
        """Map each frequent key's hash to its number of splits on one side of a many-to-many join."""
        rows_per_split = max(
            MIN_SAMPLED_ROWS_PER_SPLIT, round(ROWS_PER_PAIRING_SPLIT * SAMPLE_FRACTION)
        )
        splits = {
            key_hash: min(count // rows_per_split, isqrt(self.pieces))
            for key_hash, count in self.counts.items()
        }
        return {
            key_hash: num_splits
            for key_hash, num_splits in splits.items()
            if num_splits > 1
        }


def profile_keys(rows: DataFrame, keys: Sequence[str]) -> KeyProfile:
    """Sample the rows once and count their most frequent keys."""
    max_splits = SPLITS_PER_PARTITION * _get_shuffle_partitions(rows)
    sample = rows.select(xxhash64(*keys).alias("key_hash")).sample(
        SAMPLE_FRACTION, seed=0
    )
    # The rollup's grand total has the largest count and a null hash, so it sorts first.
    counts = dict(
        sample.rollup("key_hash")
        .count()
        .orderBy(desc("count"), "key_hash")
        .take(max_splits + 1)
    )
    sample_size = counts.pop(None, 0)
    return KeyProfile(keys, counts, sample_size, max_splits)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Detect hot keys by sampling and return a mapping from key hash to number of splits."""
    return profile_keys(rows, keys).lookup_splits()


def with_splits(
    rows: DataFrame, keys: Sequence[str], hot_keys: dict[int, int]
) -> DataFrame:
    """Add `SPLITS_COLUMN` with the number of splits for each row's key, which is 1 unless the key is hot."""
    splits = create_small_dataframe(
        rows.sparkSession, hot_keys.items(), f"_key_hash long, {SPLITS_COLUMN} long"
    )
    hashed = rows.withColumn("_key_hash", xxhash64(*keys))
    return (
        hashed.join(broadcast(splits), "_key_hash", "left")
        .drop("_key_hash")
        .fillna(1, [SPLITS_COLUMN])
    )


def _salt(
    skewed: DataFrame,
    replicated: DataFrame,
    keys: Sequence[str],
    hot_keys: dict[int, int],
    row_id: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each hot-key row in `skewed` and explode the matching `replicated` rows across all salts."""
    # Hashing the row ID keeps the salt deterministic across stage retries, which a random salt would not.
    row_salt = pmod(xxhash64(row_id), col(SPLITS_COLUMN))
    all_salts = explode(sequence(lit(0).cast("long"), col(SPLITS_COLUMN) - 1))
    return (
        with_splits(skewed, keys, hot_keys)
        .withColumn(salt_col, row_salt)
        .drop(SPLITS_COLUMN),
        with_splits(replicated, keys, hot_keys)
        .withColumn(salt_col, all_salts)
        .drop(SPLITS_COLUMN),
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    row_id: str,
    sample_from: DataFrame | None = None,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a `lookup` table with few rows per key.

    `row_id` is a column that identifies each row. `sample_from` is a DataFrame with a similar key distribution
    that is cheaper to scan than `rows`, typically its source table. Passing a `profile` skips sampling.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"A lookup join is one of {_LOOKUP_JOIN_TYPES}, not {how!r}")
    keys = [keys] if isinstance(keys, str) else list(keys)
    if profile is None:
        sample_source = rows if sample_from is None else sample_from
        profile = (
            None
            if is_small(sample_source) or will_be_broadcast(lookup)
            else profile_keys(sample_source, keys)
        )
    if (
        profile is None
        or not (hot_keys := profile.lookup_splits())
        or will_be_broadcast(lookup)
    ):
        return rows.join(lookup, keys, how)
    rows, lookup = _salt(rows, lookup, profile.keys, hot_keys, row_id, "_salt")
    return rows.join(lookup, [*keys, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_id: str,
    right_id: str,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Inner join two DataFrames, either of which may be skewed. Keys that are hot on both sides are salted on both.

    Salting depends on key frequencies, because input size does not predict output size. If both sides come from
    one table whose `profile` shows no frequent keys, sampling is skipped. The number of replicated rows is small
    relative to the join output.
    """
    if profile is not None and not (
        profile.pairing_splits() or profile.lookup_splits()
    ):
        return left.join(right, list(keys))
    left = materialize_if_large(left)
    profiles = [profile_keys(df, keys) for df in (left, right)]
    left_hot_keys, right_hot_keys = [
        p.pairing_splits() | p.lookup_splits() for p in profiles
    ]
    salt_cols = []
    if left_hot_keys:
        left, right = _salt(left, right, keys, left_hot_keys, left_id, "_left_salt")
        salt_cols.append("_left_salt")
    if right_hot_keys:
        right, left = _salt(right, left, keys, right_hot_keys, right_id, "_right_salt")
        salt_cols.append("_right_salt")
    # Repartition explicitly: Spark plans by input size and would generate all pairs of small inputs in a single task.
    repartitioned = left.repartition(_get_shuffle_partitions(left), *keys, *salt_cols)
    return repartitioned.join(right.hint("merge"), [*keys, *salt_cols]).drop(*salt_cols)
