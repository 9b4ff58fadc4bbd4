"""Training samples and held-out rows for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, xxhash64

from wardlake.llm.corpus import select_texts
from wardlake.scratch import materialize

FOLDS = 5


def is_held_out() -> Column:
    """Flag the fifth of all ids whose labels are held out for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(0)


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select `doc_id` and `label_col`, aliased to `label`, from the rows that are not held out."""
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` labelled documents, returning the full `text`, `label` and sampling hash `draw`.

    Labels other than 0 and 1, and labels with no matching document, are skipped. Texts are deduplicated per label so
    that a large group of duplicates cannot dominate the sample.
    """
    texts = select_texts(documents)
    valid_labels = (
        labels.select("doc_id", col("label").cast("int").alias("label"))
        .filter("label in (0, 1)")
        .distinct()
    )
    matched_labels = valid_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        xxhash64("doc_id"), "doc_id", "label"
    ).limit(max_documents)
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )
    sample = materialize(examples.withColumn("draw", xxhash64("text", "label")))
    # Reapply the limit, since the join fans out when many texts share one id.
    (max_hash,) = (
        sample.select("draw")
        .orderBy("draw")
        .limit(max_documents)
        .agg(F.max("draw"))
        .first()
    )
    return sample.filter(col("draw") <= lit(max_hash))


def predictions(scores: DataFrame, threshold: float) -> DataFrame:
    """Return `doc_id`, `held_out`, `score` and `predicted`, which is 1 when the score is at least `threshold`."""
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
