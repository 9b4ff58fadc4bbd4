"""Pipeline from raw documents to training sequences: quality filtering, exact and near deduplication, mixing, packing.

Every stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except packing
return a subset of the input rows with all columns unchanged, including any extra columns. Texts are never truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, struct

from wardlake.llm import exact_dedup, mixing, near_dedup, packing, quality
from wardlake.llm.corpus import read_table
from wardlake.llm.labels import training_labels
from wardlake.llm.queries import get_default_tokenizer_path
from wardlake.scratch import materialize

# Upsampling would reintroduce duplicates right after deduplication. Instead, the mix drops 20% of the tokens,
# mostly from the largest sources, and samples each document at most once.
MIX = mixing.MixTarget(budget=0.8, max_epochs=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the `labels` table. Drops null and blank texts, keeps duplicates."""
    labels = training_labels(read_table(spark, sf_dir, "labels"), "quality")
    return quality.drop_low_quality(docs, quality.train_quality_model(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest (the first on ties). Null texts count as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (similarity >= 0.8). Rows with no words or no id are kept."""
    return near_dedup.drop_near_duplicates(docs, threshold=0.8, width=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources within the `MIX` limits. Null is its own source; duplicates are kept or dropped together."""
    nested_df = docs.select("doc_id", "text", "source", struct("*").alias("document"))
    return mixing.mix_sources(nested_df, MIX).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the chunks with their token ids. Null text gives only EOS."""
    chunks_df = packing.pack_documents(docs, get_default_tokenizer_path())
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
