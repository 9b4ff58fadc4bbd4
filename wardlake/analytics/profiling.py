"""Data profiling for warehouse tables: row counts, null counts and sampling."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, xxhash64

from wardlake.session import union_all


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table, labeled with its key in `tables`."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls in each column that has any, scanning each table once. Blank strings do not count as null."""

    def count_nulls(name: str, df: DataFrame) -> DataFrame:
        null_counts = [count_if(isnull(column)).alias(column) for column in df.columns]
        counts = df.agg(count("*").alias("row_count"), *null_counts)
        unpivoted = counts.unpivot("row_count", df.columns, "column_name", "null_count")
        return unpivoted.select(
            lit(name).alias("table_name"), "column_name", "null_count", "row_count"
        )

    return union_all(count_nulls(name, df) for name, df in tables.items()).filter(
        col("null_count") > 0
    )


def deterministic_sample(
    df: DataFrame, key: str, size: int, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of `size` rows determined by the unique `key` values and seed, not by partitioning.

    Selects the rows with the smallest key hashes. Rows whose hash is more than ten standard deviations above the
    expected cutoff are filtered out first, so that tasks do not each emit `size` candidates.
    """
    key_hash = xxhash64(lit(seed).cast("long"), key)
    fraction = (size + 10 * math.sqrt(size) + 100) / max(df.count(), 1)
    candidates = (
        df.filter(key_hash <= int((2 * fraction - 1) * 2**63)) if fraction < 1 else df
    )
    return candidates.orderBy(key_hash, key).limit(size)
