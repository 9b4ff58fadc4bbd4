"""Predict 30-day readmission probability from features available on the day of discharge."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, log1p, unix_date

from wardlake.analytics.labs import lab_counts
from wardlake.functions.clinical import length_of_stay
from wardlake.models.training import (
    ADMISSION_FEATURES,
    build_feature_hasher,
    save_model,
    with_admission_features,
)
from wardlake.operators.joins import lookup_join
from wardlake.operators.returns import has_return, with_return_dates
from wardlake.scratch import materialize
from wardlake.session import create_small_dataframe
from wardlake.sources.store import Draft

MODEL_NAME = "readmission_risk_model"
SCORES_TABLE = "readmission_risk_scores"
FEATURES = (
    *ADMISSION_FEATURES,
    "discharge_disposition",
    "log_length",
    "abnormal_share",
    "log_earlier_stays",
    "log_recent_stays",
)
RECENT_DAYS = 180
# Ridge penalty expressed as a prior on each coefficient. It shrinks rare diagnoses toward zero unless well supported.
PRIOR_STANDARD_DEVIATION = 0.3


def _count_prior_stays(admissions: DataFrame) -> DataFrame:
    """Compute log counts of prior stays per patient and admission date. The window runs over daily aggregates."""
    daily_counts = admissions.groupBy("patient_id", "admission_date").count()
    window = Window.partitionBy("patient_id").orderBy(unix_date("admission_date"))
    lookbacks = {
        "log_earlier_stays": Window.unboundedPreceding,
        "log_recent_stays": -RECENT_DAYS,
    }
    log_counts = {
        name: log1p(F.sum("count").over(window.rangeBetween(start, -1)))
        for name, start in lookbacks.items()
    }
    return daily_counts.withColumns(log_counts).drop("count")


def _compute_abnormal_lab_rates(
    lab_results: DataFrame, closed_stays: DataFrame
) -> DataFrame:
    daily_counts = lab_counts(lab_results, "test_date").join(
        closed_stays.select("admission_id", "discharge_date"), "admission_id"
    )
    # Smooth the rate by adding 1 to the denominator, so a single abnormal test scores lower than many.
    abnormal_rate = F.sum("abnormal_lab_count") / (F.sum("lab_count") + 1)
    counts_through_discharge = daily_counts.filter(
        col("test_date") <= col("discharge_date")
    )
    return counts_through_discharge.groupBy("admission_id").agg(
        abnormal_rate.alias("abnormal_share")
    )


def build_discharge_features(
    admissions: DataFrame, patients: DataFrame, lab_results: DataFrame
) -> DataFrame:
    """Build `FEATURES` and the `readmitted` label for closed stays with a matching patient.

    To avoid leakage, no feature uses the reported readmission flag or days, later stays, or post-discharge lab results.
    """
    closed_stays = admissions.filter(col("discharge_date") >= col("admission_date"))
    labelled = with_return_dates(closed_stays, admissions).withColumn(
        "readmitted", has_return()
    )
    history = _count_prior_stays(admissions)
    stays = lookup_join(
        labelled,
        history,
        ["patient_id", "admission_date"],
        row_id="admission_id",
        sample_from=closed_stays,
    )
    return (
        with_admission_features(stays, patients, sample_from=closed_stays)
        .join(
            _compute_abnormal_lab_rates(lab_results, closed_stays),
            "admission_id",
            "left",
        )
        .withColumn("log_length", log1p(length_of_stay()))
        .select("admission_id", "discharge_date", "readmitted", *FEATURES)
    )


def fit(train_df: DataFrame) -> PipelineModel | None:
    """Fit a ridge logistic regression on `build_discharge_features` output. Return None if either class is missing."""
    num_stays, num_readmissions = train_df.agg(
        count("*"), count_if("readmitted")
    ).first()
    if not 0 < num_readmissions < num_stays:
        return None
    penalty = 1 / (num_stays * PRIOR_STANDARD_DEVIATION**2)
    regression = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=60, tol=1e-5
    )
    labelled = train_df.withColumn("label", col("readmitted").cast("double"))
    return Pipeline(stages=[build_feature_hasher(FEATURES), regression]).fit(labelled)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return the predicted `probability` and the outcome observed to date for `build_discharge_features` output."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(features).select(
        "admission_id", "readmitted", probability.alias("probability")
    )


def train_and_score(
    txn: Draft, features: DataFrame, train_before: date, first_day: date, last_day: date
) -> DataFrame:
    """Train on discharges before `train_before`, score a later period, and save the scores, model and metrics."""
    features = materialize(features)
    discharge_date = col("discharge_date")
    model = fit(features.filter(discharge_date < train_before))
    if model is None:
        return create_small_dataframe(
            txn.spark, [], "admission_id long, readmitted boolean, probability double"
        )
    scores = txn.replace(
        SCORES_TABLE,
        score(model, features.filter(discharge_date.between(first_day, last_day))),
    )
    labelled = scores.withColumn("label", col("readmitted").cast("double"))
    metrics = labelled.agg(
        count("*").alias("scored_stays"),
        avg("label").alias("observed_rate"),
        avg("probability").alias("predicted_rate"),
        avg((col("probability") - col("label")) ** 2).alias("brier_score"),
    ).first()
    roc_auc = None
    if metrics.scored_stays and 0 < metrics.observed_rate < 1:
        roc_auc = BinaryClassificationEvaluator(
            rawPredictionCol="probability"
        ).evaluate(labelled)
    save_model(txn, MODEL_NAME, model, metrics.asDict() | {"area_under_roc": roc_auc})
    return scores
