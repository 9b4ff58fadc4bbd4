"""Named queries that each fit a model. Predictive models are also saved to `output` for later use."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.models import factor_odds, length_of_stay, readmission_risk, segments
from wardlake.operators.sizing import materialize_if_large
from wardlake.schema import REPORTING_DATE
from wardlake.sources.store import Location, output_store, read_table, read_tables

TRAINING_CUTOFF = date(2023, 7, 1)


def readmission_risk_model(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    train_before: date = TRAINING_CUTOFF,
    first_day: date = date(2023, 8, 1),
    last_day: date = date(2024, 5, 31),
) -> DataFrame:
    """Train a 30-day readmission model on earlier discharges and score the discharges of a later period.

    The scoring period starts once all training labels are known and ends 30 days before the end of the data.
    """
    tables = read_tables(spark, location, "admissions", "patients", "lab_results")
    features = readmission_risk.build_discharge_features(*tables)
    with output_store(spark, output).change() as txn:
        return readmission_risk.train_and_score(
            txn, features, train_before, first_day, last_day
        )


def length_of_stay_model(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    split_day: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a length-of-stay model on earlier stays and predict later stays from their admission-day features."""
    features = length_of_stay.build_admission_features(
        *read_tables(spark, location, "admissions", "patients")
    )
    with output_store(spark, output).change() as txn:
        return length_of_stay.train_and_predict(txn, features, split_day)


def readmission_factor_odds(
    spark: SparkSession, location: Location, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute adjusted readmission odds ratios for age, emergency admission, long stay, ICU and abnormal labs."""
    tables = read_tables(
        spark, location, "admissions", "patients", "departments", "lab_results"
    )
    return factor_odds.compute_odds_ratios(
        factor_odds.build_factor_table(*tables, as_of)
    )


def patient_segments(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Cluster patients into four segments. Segment 1 has the most admissions per patient."""
    measures = materialize_if_large(
        segments.compute_patient_measures(read_table(spark, location, "admissions"))
    )
    model = segments.fit(measures)
    with output_store(spark, output).change() as txn:
        txn.replace(segments.SEGMENT_MODEL, model.to_table(spark))
    return model.assign(measures)
