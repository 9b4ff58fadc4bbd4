"""A toxicity classifier: gradient-boosted trees over dense features, calibrated by isotonic regression."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, collect_set, count, lit, pmod, size, when

from wardlake.llm.corpus import repartition_if_small, select_texts
from wardlake.llm.labels import labelled_sample
from wardlake.llm.toxicity_features import (
    Lexicon,
    learn_lexicon,
    extract_toxicity_features,
)
from wardlake.llm.words import matrix_to_list_array, slice_text_batches
from wardlake.scratch import materialize, scratch_scope
from wardlake.session import create_small_dataframe

# Seed terms for the lexicon: common insults in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch cretin dumbass idiot imbecile jerk moron scumbag stupid
    arschloch dummkopf trottel vollidiot
    abruti connard crétin imbécile
    estúpido gilipollas idiota imbécil
""".split()
TREES, TREE_DEPTH, STEP_SIZE = 20, 3, 0.2
# One in every N examples is held out from training for calibration.
CALIBRATION_SHARE = 4
EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. If training lacked either class, `trees` is None and every text scores `base_rate`."""

    lexicon: Lexicon
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _with_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace `text` with `features`. Rows with a `label` are assumed to be the lexicon's training data."""
    passthrough_schema = texts.drop("text").schema

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            labels = (
                batch["label"].to_numpy()
                if "label" in passthrough_schema.names
                else None
            )
            features = matrix_to_list_array(
                extract_toxicity_features(batch["text"], lexicon, labels)
            )
            yield batch.select(passthrough_schema.names).append_column(
                "features", features
            )

    features_df = texts.mapInArrow(
        featurize, f"{passthrough_schema.toDDL()}, features array<double>"
    )
    return features_df.withColumn("features", array_to_vector("features"))


def _with_raw_score(df: DataFrame, gbt_model: GBTClassificationModel) -> DataFrame:
    return gbt_model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("vote")
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_terms: int = 20_000,
    seed_terms: Iterable[str] = INSULTS,
) -> ToxicityModel:
    """Train a toxicity classifier on `text` using `labels` (`doc_id`, `label`: 1 for toxic, 0 for non-toxic).

    Samples at most `max_documents` full documents. The lexicon is shipped to every task and holds at most `max_terms`
    words and stems, taken from `seed_terms` and the toxic terms learned from the sample. Null labels are skipped, and
    duplicates count once per label. With no labels, every text scores 0.
    """
    spark = documents.sparkSession
    with scratch_scope(spark):
        sample = repartition_if_small(labelled_sample(documents, labels, max_documents))
        lexicon = learn_lexicon(sample, seed_terms, max_terms)
        examples = materialize(_with_features(sample, lexicon))
        is_holdout = pmod("draw", lit(CALIBRATION_SHARE)) == 0
        class_count = size(collect_set(when(~is_holdout, col("label"))))
        n_rows, base_rate, n_classes = examples.agg(
            count("*"), avg("label"), class_count
        ).first()
        if n_classes < 2:
            return ToxicityModel(lexicon, base_rate or 0.0)

        # Boosting makes one pass per tree level, so use a few sorted partitions to keep it fast and deterministic.
        train_df = (
            examples.filter(~is_holdout)
            .coalesce(n_rows // EXAMPLES_PER_TASK + 1)
            .sortWithinPartitions("draw")
        )
        classifier = GBTClassifier(
            maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=STEP_SIZE, maxBins=128, seed=0
        )
        gbt_model = (
            classifier.setMinInstancesPerNode(3).setCheckpointInterval(-1).fit(train_df)
        )

        # Anchor both endpoints so the calibration curve still increases if the holdout set is small or single-class.
        anchors = create_small_dataframe(
            spark, [(0.0, 0), (1.0, 1)], "vote double, label int"
        )
        raw_scores = (
            _with_raw_score(examples.filter(is_holdout), gbt_model)
            .select("vote", "label")
            .union(anchors)
        )
        rates = raw_scores.groupBy("vote").agg(
            avg("label").alias("label"), count("*").alias("examples")
        )
        calibration = IsotonicRegression(
            featuresCol="vote", weightCol="examples", predictionCol="score"
        ).fit(rates)
        return ToxicityModel(lexicon, base_rate, gbt_model, calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score`, the calibrated toxicity probability based only on `text`, for every row.

    Null text is scored as empty text, whose features are all zero. Texts are never truncated, and identical texts get
    identical scores. Duplicate rows and null IDs are preserved, other columns are ignored, and empty input returns an
    empty result.
    """
    texts = select_texts(documents)
    if model.trees is None:
        return texts.select("doc_id", lit(model.base_rate).alias("score"))
    raw_scores = _with_raw_score(
        _with_features(repartition_if_small(texts), model.lexicon), model.trees
    )
    return model.calibration.transform(raw_scores).select("doc_id", "score")
