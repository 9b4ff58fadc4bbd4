"""Size checks that let small inputs skip optimizations meant for large ones. They never affect results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct

from wardlake.scratch import materialize

# Below this compressed input size, task startup takes longer than the parsing itself.
MIN_BYTES_PER_TASK = 256 * 1024
# Minimum size of a single-column row in a broadcast.
BYTES_PER_KEY = 16


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def get_largest_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the plan's largest input, or a very large value if it is unknown."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        inputs.apply(index).stats().sizeInBytes() for index in range(inputs.size())
    )


def is_small(df: DataFrame) -> bool:
    """Whether each input of the plan is within `spark.sql.autoBroadcastJoinThreshold`. Unknown sizes are not."""
    return get_largest_input_bytes(df) <= _get_broadcast_threshold(df)


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the plan's inputs and Spark's output size estimate are all within the broadcast threshold."""
    return is_small(
        df
    ) and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= _get_broadcast_threshold(
        df
    )


def has_few_keys(df: DataFrame, key: str) -> bool:
    """Estimate whether the distinct values of `key` fit in a broadcast, in one scan and without shuffling them."""
    if is_small(df):
        return True
    threshold = _get_broadcast_threshold(df)
    return (
        threshold > 0
        and df.agg(approx_count_distinct(key)).first()[0] * BYTES_PER_KEY <= threshold
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that will be read twice, unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)


def repartition_if_small(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a small input before costly parsing. Large inputs have enough partitions and are not shuffled."""
    if df.isStreaming or not is_small(df):
        return df
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        get_largest_input_bytes(df) // MIN_BYTES_PER_TASK,
    )
    return df.repartition(num_partitions, partition_col) if num_partitions > 1 else df
