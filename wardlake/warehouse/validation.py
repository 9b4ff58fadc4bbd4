"""Clean staged rows, map them to the warehouse schema and validate them against its constraints.

Each validator returns every staged row, with a null `outcome` for rows that are valid for insertion.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from wardlake.cleaning.feeds import (
    ACCEPTED,
    ADMISSION_CLEANER,
    LAB_CLEANER,
    LAB_NUMBERS,
    PATIENT_CLEANER,
    CleaningOptions,
)
from wardlake.functions.clinical import length_of_stay
from wardlake.functions.numbers import to_decimal
from wardlake.functions.text import first_matching_label, strip
from wardlake.schema import ADMISSIONS, LAB_RESULTS, LAB_VALUE, PATIENT_FEED, PATIENTS
from wardlake.warehouse.constraints import constraint_violation_conditions
from wardlake.warehouse.outcomes import INVALID, ROW_COLUMNS, reject_with_reason

# Day counts are exchanged with databases as 16-bit integers.
MAX_DAYS = 32767


def _build_validation_result(
    cleaned_df: DataFrame, columns: list[str], rejection_reason: Column
) -> DataFrame:
    df = cleaned_df.withColumn(
        "outcome", when(col("verdict") != ACCEPTED, col("verdict"))
    )
    return reject_with_reason(df, INVALID, rejection_reason).select(
        *ROW_COLUMNS, *columns
    )


def _missing_id_condition(column: str) -> dict[str, Column]:
    return {f"{column} is missing": isnull(column) | (col(column) == "")}


def validate_patients(
    raw_df: DataFrame, cleaning_options: CleaningOptions, as_of: date
) -> DataFrame:
    """Validate that each patient has an ID, first and last names, a valid birth date, and values within column limits."""
    attribute_columns = list(PATIENT_FEED.columns[1:])
    violations = _missing_id_condition(
        "source_patient_id"
    ) | constraint_violation_conditions(PATIENTS, attribute_columns, as_of)
    df = raw_df.withColumn("source_patient_id", strip("patient_id"))
    cleaned_df = PATIENT_CLEANER.judged(
        df, cleaning_options, {"fault": first_matching_label(violations)}
    )
    return _build_validation_result(
        cleaned_df, ["source_patient_id", *attribute_columns], col("fault")
    )


def validate_admissions(
    raw_df: DataFrame, cleaning_options: CleaningOptions, as_of: date
) -> DataFrame:
    """Validate that each admission has an ID, and a diagnosis code and day counts within column limits.

    The cleaning step handles dates and coded values. Inconsistent readmission flags and day counts are left to the audit.
    """
    id_columns = {
        "source_admission_id": strip("admission_id"),
        "source_patient_id": strip("patient_id"),
        "source_doctor_id": strip("doctor_id"),
        "department_name": strip("department"),
    }
    attribute_columns = [
        "admission_date",
        "discharge_date",
        "admission_type",
        "discharge_disposition",
        "primary_diagnosis_code",
        "readmission_flag",
        "days_to_readmission",
    ]
    violations = _missing_id_condition(
        "source_admission_id"
    ) | constraint_violation_conditions(ADMISSIONS, ["primary_diagnosis_code"], as_of)
    violations["days_to_readmission is too large"] = (
        col("days_to_readmission") > MAX_DAYS
    )
    violations["length_of_stay is too large"] = length_of_stay() > MAX_DAYS
    derived_columns = {
        "length_of_stay": length_of_stay(),
        "fault": first_matching_label(violations),
    }
    cleaned_df = ADMISSION_CLEANER.judged(
        raw_df.withColumns(id_columns), cleaning_options, derived_columns
    )
    return _build_validation_result(
        cleaned_df, [*id_columns, *attribute_columns, "length_of_stay"], col("fault")
    )


def validate_lab_results(
    raw_df: DataFrame, cleaning_options: CleaningOptions, as_of: date
) -> DataFrame:
    """Validate that each result has a test name, ordered reference bounds, and rounded values within column limits.

    `is_abnormal` keeps the value computed before rounding.
    """
    rounded_columns = {
        name: when(isnotnull(name), to_decimal(f"{name}_text", LAB_VALUE))
        for name in LAB_NUMBERS
    }
    not_null_flags = {f"_had_{name}": isnotnull(name) for name in LAB_NUMBERS}
    attribute_columns = [
        "test_name",
        "test_date",
        "result_unit",
        *LAB_NUMBERS,
        "is_abnormal",
    ]
    violations = constraint_violation_conditions(LAB_RESULTS, attribute_columns, as_of)
    violations |= {
        f"{name} is too large": col(f"_had_{name}") & isnull(name)
        for name in LAB_NUMBERS
    }
    cleaned_df = LAB_CLEANER.judged(raw_df, cleaning_options)
    cleaned_df = cleaned_df.withColumns(
        not_null_flags
        | rounded_columns
        | {"source_admission_id": strip("admission_id")}
    )
    return _build_validation_result(
        cleaned_df,
        ["source_admission_id", *attribute_columns],
        first_matching_label(violations),
    )
