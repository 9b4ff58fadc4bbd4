"""Corpus schema conventions and row-handling helpers shared by the operators.

A corpus has a bigint `doc_id` column and a `text` column. Both may contain duplicates and nulls. Operators select the
columns they need before adding their own, so other input columns cannot cause name collisions.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    min_by,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.filesystem import literal_pattern
from wardlake.llm.words import ROW_BYTES, SLICE_BYTES
from wardlake.operators.sizing import MIN_BYTES_PER_TASK, get_largest_input_bytes

ROWS_PER_CONVERSION = 256


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_pattern(f"{location}/{name}.parquet"))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition input that fits in one file split to parallelize expensive work. Larger input is not shuffled."""
    spark = df.sparkSession
    input_bytes = get_largest_input_bytes(df)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, input_bytes // MIN_BYTES_PER_TASK
    )
    max_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and input_bytes <= max_split_bytes
        else df
    )


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows, in order, through `transform` as tuples. Input and output use Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_CONVERSION):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, ROWS_PER_CONVERSION).columns
                    )
                )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in transform(iter_rows(batches)):
            buffer.append(row)
            buffer_size += ROW_BYTES + sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if buffer_size >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def unpack_row(df: DataFrame, added_cols: list[str]) -> DataFrame:
    """Flatten the `row` struct and append `added_cols`, which replace any fields with the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in input_cols], *added_cols
    )


def row_key() -> Column:
    """Return a 128-bit hash of `doc_id` and `text`. Unlike a row number, it is stable across task retries."""
    key_cols = [
        coalesce(col(name).cast("string"), lit("")) for name in ("doc_id", "text")
    ]
    return substring(unhex(sha2(concat_ws(":", *key_cols), 256)), 1, 16).alias(
        "row_key"
    )


def filter_by_verdicts(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the documents marked as kept in `verdicts` (`row_key`, `n_rows`, `kept`), preserving all columns.

    Rows with the same id and text are deduplicated to the one whose JSON sorts first. Only the keys of dropped and
    duplicate rows are joined to the corpus, so Spark can avoid shuffling it when there are few of them.
    """
    keyed = documents.select(row_key(), struct("*").alias("row"))
    unique_rows = keyed.join(
        verdicts.where("not kept or n_rows > 1").select("row_key"),
        "row_key",
        "left_anti",
    )
    duplicate_keys = verdicts.where("kept and n_rows > 1").select("row_key")
    if duplicate_keys.isEmpty():
        return unique_rows.select("row.*")
    first_row = min_by("row", to_json("row")).alias("row")
    return unique_rows.union(
        keyed.join(duplicate_keys, "row_key").groupBy("row_key").agg(first_row)
    ).select("row.*")
