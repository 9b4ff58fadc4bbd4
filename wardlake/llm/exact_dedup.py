"""Exact deduplication using deterministic block ids, implemented entirely with DataFrame operations.

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer id (a "name" in Karp, Miller
and Rosenberg, 1972). Adjacent ids are paired and assigned new ids in the same way, level by level, until each document
has a single id. Two texts end with the same level and id if and only if they are equal: hashes are used only for
partitioning, never to test equality. The text is shuffled once, in rows no larger than a block, and each subsequent
level is half the size of the previous one.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc,
    explode,
    get,
    greatest,
    isnull,
    length,
    lit,
    lower,
    pmod,
    replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from wardlake.llm.corpus import filter_by_verdicts, row_key, select_texts
from wardlake.llm.words import WHITE_SPACE
from wardlake.operators.joins import lookup_join
from wardlake.scratch import materialize, materialize_and_clean_up
from wardlake.session import union_all

BLOCK_BYTES = 2048
SORT_BINS = 1 << 24
# To avoid skew, the most frequent values in a sample get their ids from a broadcast lookup table.
# Sampling affects only how an id is assigned, not which values compare equal.
COMMON_VALUES = 8192
SAMPLE_FRACTION = 0.01

_DOCUMENT_COLUMNS = ("row_key", "doc_id", "n_chars", "digest")


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Remove whitespace and explode each text into one row per block. An empty text produces one empty block."""
    stripped = reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, col("text")
    )
    keyed = texts.select(
        row_key(),
        "doc_id",
        length("text").alias("n_chars"),
        stripped.cast("binary").alias("dense"),
    )
    starts = sequence(lit(1), greatest(length("dense"), lit(1)), lit(block_bytes))
    exploded = keyed.withColumn("digest", unhex(sha2("dense", 256))).withColumn(
        "position", explode(starts)
    )
    block = substring("dense", col("position"), block_bytes)
    return exploded.select(
        *_DOCUMENT_COLUMNS, lit(1).alias("n_rows"), "position", block.alias("value")
    )


def _pair_adjacent_ids(level: DataFrame) -> DataFrame:
    """Return one row per non-overlapping pair of adjacent ids. A trailing unpaired id is padded with null."""
    exploded = level.withColumn(
        "position", explode(sequence(lit(1), size("names"), lit(2)))
    )
    pair = struct(
        get("names", col("position") - 1).alias("left"),
        get("names", "position").alias("right"),
    )
    return exploded.select(
        *_DOCUMENT_COLUMNS, "n_rows", "position", pair.alias("value")
    )


def _assign_value_ids(items: DataFrame, sample: DataFrame) -> DataFrame:
    """Assign a unique id to each distinct value and return one row per document with its ordered ids in `names`."""
    frequent = (
        sample.groupBy("value")
        .count()
        .filter("count > 1")
        .orderBy(desc("count"), "value")
        .limit(COMMON_VALUES)
    )
    common_ids = frequent.select(
        "value", (-row_number().over(Window.orderBy("value"))).alias("common_name")
    )

    is_rare = col("common_name").isNull()
    bin_hash = when(is_rare, xxhash64("value")).otherwise(
        xxhash64("row_key", "position", spark_partition_id())
    )
    binned = items.join(broadcast(common_ids), "value", "left").withColumns(
        {"bin": pmod(bin_hash, lit(SORT_BINS)), "value": when(is_rare, col("value"))}
    )
    rank = (
        dense_rank()
        .over(Window.partitionBy("bin").orderBy(asc_nulls_last("value")))
        .cast("long")
    )
    with_ids = binned.withColumn(
        "name", coalesce("common_name", rank * SORT_BINS + col("bin"))
    )
    ordered_ids = sort_array(collect_set(struct("position", "name")))["name"]
    n_rows = F.sum(when(col("position") == 1, col("n_rows")))
    return with_ids.groupBy(*_DOCUMENT_COLUMNS).agg(
        ordered_ids.alias("names"), n_rows.alias("n_rows")
    )


def _compute_content_ids(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per document with its `identity`: the level at which it reduces to a single id, and that id."""
    sample = texts.sample(SAMPLE_FRACTION, seed=0)
    level = materialize(
        _assign_value_ids(
            _split_into_blocks(texts, block_bytes),
            _split_into_blocks(sample, block_bytes),
        )
    )
    resolved = []
    for depth in count():
        identity = struct(lit(depth).alias("level"), col("names")[0].alias("name"))
        resolved.append(
            level.filter(size("names") == 1).select(
                *_DOCUMENT_COLUMNS, "n_rows", identity.alias("identity")
            )
        )
        pending = level.filter(size("names") > 1)
        if pending.isEmpty():
            return union_all(resolved)
        level = materialize(
            _assign_value_ids(
                _pair_adjacent_ids(pending),
                _pair_adjacent_ids(pending.sample(SAMPLE_FRACTION, seed=0)),
            )
        )


def _select_canonical_documents(content_ids: DataFrame) -> DataFrame:
    sort_key = struct(-col("n_chars"), isnull("doc_id"), "doc_id", "row_key")
    groups = content_ids.groupBy("identity").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    return lookup_join(content_ids, groups, "identity", row_id="row_key").select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("row_key") == col("best.row_key")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
        "n_rows",
    )


def exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts match after removing ASCII whitespace, and select one canonical document per group.

    The document with the most code points is kept, with ties broken by smallest id. Returns `doc_id`, `keep_id`,
    `group_size`, `kept`, `text_sha256` (of the text without whitespace), `row_key` and `n_rows` for every document.

    Null, empty and blank texts form one group. Rows with the same id and text are one document, counted in `n_rows`;
    rows with the same id and different texts are separate documents. Null ids sort last in ties. Texts are compared in
    full regardless of length, other columns are ignored, and empty input produces an empty result.
    """
    texts = select_texts(documents)
    return materialize_and_clean_up(
        texts.sparkSession,
        lambda: _select_canonical_documents(_compute_content_ids(texts, block_bytes)),
    )


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep one row per `exact_duplicates` group, preserving all columns."""
    return filter_by_verdicts(documents, exact_duplicates(documents, block_bytes))
