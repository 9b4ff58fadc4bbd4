"""Queries that run the operators with production settings on a directory of `<table>.parquet` tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wardlake.llm import (
    exact_dedup,
    labels,
    mixing,
    near_dedup,
    packing,
    quality,
    search,
    toxicity,
)
from wardlake.llm.corpus import read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def get_default_tokenizer_path() -> str:
    """Return the path of the production tokenizer in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def mixed_documents(
    spark: SparkSession, location: str, target: mixing.MixTarget = mixing.MixTarget()
) -> DataFrame:
    """Resample the corpus to a near-uniform source mix with the same token count and at most two epochs per source."""
    return mixing.mix_sources(read_table(spark, location, "documents"), target)


def near_duplicate_documents(
    spark: SparkSession, location: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_dedup.find_near_duplicates(
        read_table(spark, location, "documents"), threshold
    ).drop("row_key", "n_rows")


def nearest_embeddings(
    spark: SparkSession, location: str, k: int = 10, every: int = 100, scale: int = 1024
) -> DataFrame:
    """Return exact nearest neighbours as ground truth for approximate indexes.

    The queries are the embeddings whose `vec_id` is a multiple of `every`.
    """
    embeddings = read_table(spark, location, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.to_fixed_point("embedding", scale).alias("embedding")
    )
    return search.top_k(vectors.filter(col("vec_id") % every == 0), vectors, k)


def exact_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace differences."""
    return exact_dedup.exact_duplicates(read_table(spark, location, "documents")).drop(
        "row_key", "n_rows"
    )


def document_quality(
    spark: SparkSession, location: str, threshold: float = quality.KEEP_THRESHOLD
) -> DataFrame:
    """Train a quality model, excluding held-out labels, and return each document's score."""
    documents = read_table(spark, location, "documents")
    train_labels = labels.training_labels(
        read_table(spark, location, "labels"), "quality"
    )
    model = quality.train_quality_model(documents, train_labels)
    return labels.predictions(quality.score_quality(documents, model), threshold)


def document_toxicity(
    spark: SparkSession, location: str, threshold: float = 0.5
) -> DataFrame:
    """Train a toxicity model, excluding held-out labels, and return each document's probability of being toxic."""
    documents = read_table(spark, location, "documents")
    train_labels = labels.training_labels(
        read_table(spark, location, "labels"), "toxic"
    )
    model = toxicity.train_toxicity_model(documents, train_labels)
    return labels.predictions(toxicity.score_toxicity(documents, model), threshold)


def packed_documents(
    spark: SparkSession, location: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's position in 2048-token sequences, with a checksum in place of its token ids."""
    pieces = packing.pack_documents(
        read_table(spark, location, "documents"),
        tokenizer_path or get_default_tokenizer_path(),
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
