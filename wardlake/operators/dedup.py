"""Deduplicate rows by key using an explicit ordering. Key comparison is null-safe.

These operators use aggregations rather than windows to benefit from map-side partial aggregation: a key with millions
of duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, when

from wardlake.functions import ColumnOrName
from wardlake.operators.joins import lookup_join


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    payload = struct(*[column for column in df.columns if column not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_fn(payload).alias("_chosen"))
        .select(*keys, "_chosen.*")
        .select(df.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the smallest `order_by` value for each key."""
    return _deduplicate_by_key(df, keys, lambda payload: min_by(payload, order_by))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the largest `order_by` value for each key."""
    return _deduplicate_by_key(df, keys, lambda payload: max_by(payload, order_by))


def mark_duplicates(
    df: DataFrame, keys: Sequence[ColumnOrName], row_id: str, output_col: str
) -> DataFrame:
    """Add `output_col`, which points each duplicate to its key's smallest `row_id` and is null for that first row."""
    keyed = df.withColumn("_key", struct(*keys))
    key_stats = keyed.groupBy("_key").agg(
        F.min(row_id).alias(output_col), count("*").alias("_copies")
    )
    duplicate_keys = key_stats.filter(col("_copies") > 1).drop("_copies")
    marked = lookup_join(keyed, duplicate_keys, "_key", "left", row_id=row_id)
    return marked.select(
        *df.columns,
        when(col(output_col) != col(row_id), col(output_col)).alias(output_col)
    )
