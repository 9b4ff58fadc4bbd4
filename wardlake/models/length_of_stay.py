"""Predict length of stay from features available on the day of admission."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, greatest, lit, log1p, median

from wardlake.functions.clinical import length_of_stay
from wardlake.models.training import (
    ADMISSION_FEATURES,
    build_feature_hasher,
    save_model,
    with_admission_features,
)
from wardlake.scratch import materialize
from wardlake.session import create_small_dataframe
from wardlake.sources.store import Draft

MODEL_NAME = "length_of_stay_model"
PREDICTIONS_TABLE = "length_of_stay_predictions"
# Ridge penalty, expressed as the number of stays at which a diagnosis or department effect is shrunk by half.
SHRINKAGE_STAYS = 10


def build_admission_features(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Build features and `actual_days` per stay, excluding unmatched patients and negative lengths of stay."""
    actual_days = length_of_stay()
    valid_stays = admissions.filter(actual_days.isNull() | (actual_days >= 0))
    return with_admission_features(valid_stays, patients).select(
        "admission_id",
        "admission_date",
        "discharge_date",
        actual_days.alias("actual_days"),
        *ADMISSION_FEATURES
    )


def fit(train_df: DataFrame, num_stays: int) -> PipelineModel:
    """Fit a ridge regression on log-transformed length of stay.

    Length of stay is right-skewed. On the log scale the model approximates the median, which minimises absolute error.
    Stays with identical features are pre-aggregated into one weighted row, so the full training set is scanned once.
    """
    aggregated = train_df.groupBy(*ADMISSION_FEATURES).agg(
        avg(log1p("actual_days")).alias("label"), count("*").alias("stays")
    )
    regression = LinearRegression(
        weightCol="stays",
        regParam=SHRINKAGE_STAYS / num_stays,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    return Pipeline(stages=[build_feature_hasher(ADMISSION_FEATURES), regression]).fit(
        materialize(aggregated)
    )


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return `predicted_days` and `actual_days` for the output of `build_admission_features`."""
    predicted_days = greatest(expm1("prediction"), lit(0.0))
    return model.transform(features).select(
        "admission_id", "actual_days", predicted_days.alias("predicted_days")
    )


def train_and_predict(txn: Draft, features: DataFrame, split_day: date) -> DataFrame:
    """Train on discharges before `split_day`, predict admissions on or after it, and save the predictions and model.

    The model's mean absolute error is recorded along with that of a baseline that always predicts the training median.
    """
    features = materialize(features)
    train_df = features.filter(col("discharge_date") < split_day)
    # The exact median needs only one counter per distinct length of stay.
    num_stays, median_days = train_df.agg(count("*"), median("actual_days")).first()
    if not num_stays:
        return create_small_dataframe(
            txn.spark, [], "admission_id long, actual_days long, predicted_days double"
        )
    model = fit(train_df, num_stays)
    predictions = txn.replace(
        PREDICTIONS_TABLE,
        predict(model, features.filter(col("admission_date") >= split_day)),
    )

    def mean_absolute_error(predicted: Column) -> Column:
        return avg(F.abs(predicted - col("actual_days")))

    metrics = predictions.agg(
        count("actual_days").alias("closed_stays"),
        mean_absolute_error(col("predicted_days")).alias("mean_absolute_error"),
        mean_absolute_error(lit(median_days)).alias("baseline_error"),
    ).first()
    save_model(txn, MODEL_NAME, model, metrics.asDict())
    return predictions
