"""Shared helpers for the predictive models: admission features and model persistence with evaluation metrics."""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, greatest, least, lit, max_by

from wardlake.functions.clinical import code_category
from wardlake.functions.dates import age_on
from wardlake.operators.joins import lookup_join
from wardlake.session import create_small_dataframe, utc_now
from wardlake.sources.store import Draft, Snapshot

ADMISSION_FEATURES = (
    "scaled_age",
    "age_decade",
    "admission_type",
    "department",
    "category",
)
NUM_HASHED_FEATURES = 2**13


def with_admission_features(
    stays: DataFrame, patients: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add `ADMISSION_FEATURES`, all available on the day of admission. Stays with no matching patient are dropped."""
    birth_dates = patients.select("patient_id", "date_of_birth")
    matched_stays = lookup_join(
        stays, birth_dates, "patient_id", row_id="admission_id", sample_from=sample_from
    )
    # Clamp the age so that a mistyped birth year cannot cause an extreme prediction.
    age = least(
        greatest(age_on("date_of_birth", col("admission_date")), lit(0)), lit(100)
    )
    features = {
        "scaled_age": (age - 50) / 25,
        "age_decade": floor(age / 10).cast("string"),
        "department": col("department_id").cast("string"),
        "category": code_category("primary_diagnosis_code"),
    }
    return matched_stays.withColumns(features)


def build_feature_hasher(columns: Sequence[str]) -> FeatureHasher:
    """Build a feature hasher. It needs no vocabulary pass, fixes the model size and handles nulls and unseen values."""
    return FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )


def save_model(
    txn: Draft, name: str, model: PipelineModel, metrics: Mapping[str, float | None]
) -> None:
    """Save the model and append its path and evaluation metrics to the `<name>_versions` table."""
    path = txn.new_path(name)
    model.save(path)
    schema = ", ".join(
        [
            "trained_at timestamp_ntz",
            "model_path string",
            *[f"{metric} double" for metric in metrics],
        ]
    )
    txn.append(
        f"{name}_versions",
        create_small_dataframe(
            txn.spark, [(utc_now(), path, *metrics.values())], schema
        ),
    )


def load_model(snapshot: Snapshot, name: str) -> PipelineModel:
    """Load the latest saved version of the named model."""
    return PipelineModel.load(
        snapshot[f"{name}_versions"].agg(max_by("model_path", "trained_at")).first()[0]
    )
