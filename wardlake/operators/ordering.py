"""Distributed row numbers, ntiles, running totals and lags for data too large to sort in one task.

An unpartitioned window moves every row to a single task. These operators range-partition and sort the rows, then
combine just one summary row per partition. Every ordering must be total, so end it with a unique tiebreaker column.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from wardlake.functions import ColumnOrName, as_column
from wardlake.operators.joins import SPLITS_COLUMN, find_hot_keys, with_splits
from wardlake.scratch import materialize


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def _sort_into_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort, adding `_slice` (ordered partition ID) and `_row` (consecutive within a partition)."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries are resampled for every query, so materialize the result to keep partitions stable across reads.
    return materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> NumberedRows:
    """Number the rows consecutively from `start` in the given order."""
    sorted_df = _sort_into_slices(df, order_by)
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_row"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = start + total - first_row_id
        total += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_slice]")
    return NumberedRows(
        sorted_df.withColumn(output_col, col("_row") + offset).drop("_slice", "_row"),
        total,
    )


def compute_ntile_boundaries(num_rows: int, num_tiles: int) -> list[int]:
    """Return the last row position of each tile. As in SQL's NTILE, the first tiles each take one remainder row."""
    tile_size, remainder = divmod(num_rows, num_tiles)
    return [tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles + 1)]


def ntile_from_position(
    position: ColumnOrName, num_rows: int, num_tiles: int
) -> Column:
    """Return the 1-based tile number for a 1-based `position` among `num_rows` rows."""
    past_boundary = [
        (as_column(position) > end).cast("int")
        for end in compute_ntile_boundaries(num_rows, num_tiles)[:-1]
    ]
    return sum(past_boundary, lit(1))


def with_exclusive_running_total(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over preceding rows in the same group. `group_col` must not be null."""
    sorted_df = _sort_into_slices(df, [group_col, *order_by])

    def sum_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value_col).over(window), lit(0))

    partition_totals = sorted_df.groupBy(group_col, "_slice").agg(
        F.sum(value_col).alias(value_col)
    )
    offsets = partition_totals.select(
        group_col, "_slice", sum_preceding([group_col], "_slice").alias("_carried")
    )
    running_total = col("_carried") + sum_preceding([group_col, "_slice"], "_row")
    return sorted_df.join(offsets, [group_col, "_slice"]).select(
        *df.columns, running_total.alias(output_col)
    )


def _lag_by_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    numbered = number_rows(df, [*group_cols, *order_by], "_position").rows

    def build_join_key(offset: int) -> Column:
        return struct(*group_cols, (col("_position") + offset).alias("_position"))

    previous = numbered.select(
        build_join_key(1).alias("_place"), col(value_col).alias(output_col)
    )
    return (
        numbered.withColumn("_place", build_join_key(0))
        .join(previous, "_place", "left")
        .select(*df.columns, output_col)
    )


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the previous row's `value_col` within each group, or null for the group's first row.

    Non-skewed groups use one shuffle and a window. Hot groups, or the whole table if `group_cols` is empty, use
    distributed row numbering and a self-join on adjacent row numbers instead.
    """
    if not group_cols:
        return _lag_by_position(df, group_cols, order_by, value_col, output_col)
    lagged = lag(value_col).over(Window.partitionBy(*group_cols).orderBy(*order_by))
    hot_keys = find_hot_keys(df, group_cols)
    if not hot_keys:
        return df.withColumn(output_col, lagged)
    marked = with_splits(df, group_cols, hot_keys)
    non_skewed_df = marked.filter(col(SPLITS_COLUMN) == 1).drop(SPLITS_COLUMN)
    skewed_df = marked.filter(col(SPLITS_COLUMN) > 1).drop(SPLITS_COLUMN)
    return non_skewed_df.withColumn(output_col, lagged).unionByName(
        _lag_by_position(skewed_df, group_cols, order_by, value_col, output_col)
    )
