"""Cleaning rules for the patient, admission and lab feeds.

Each row is standardized and tagged with the first validation rule it fails. Deduplication then keeps the earliest
row per key, even if that row is rejected, so a later duplicate never silently replaces it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from wardlake.functions.clinical import (
    canonical_code,
    gender_code,
    is_abnormal,
    is_icd10,
    parse_flag,
    extract_range_limits,
)
from wardlake.functions.dates import DATE_FORMATS, parse_date
from wardlake.functions.numbers import extract_numeric_string, to_count, to_double
from wardlake.functions.text import first_matching_label, fold, in_domain, strip_to_null
from wardlake.operators.dedup import first_per_key, mark_duplicates
from wardlake.operators.sizing import repartition_if_small
from wardlake.schema import (
    ADMISSION_FEED,
    ADMISSION_TYPES,
    BLOOD_TYPES,
    DISPOSITIONS,
    LAB_FEED,
    PATIENT_FEED,
    Feed,
)

# Rejection reasons.
BAD_BIRTH_DATE = "Missing or unparseable date_of_birth"
BAD_GENDER = "Missing or unrecognized gender"
BAD_ADMISSION_DATE = "Missing or unparseable admission_date"
BAD_CODE = "Invalid ICD-10 code"
BAD_TEST_DATE = "Missing or unparseable test_date"
NO_ADMISSION_ID = "Missing admission_id"

# Placeholders that source systems export for a missing insurance id.
INSURANCE_ID_PLACEHOLDERS = ("nan", "None")
DEFAULT_ADMISSION_TYPE = "Elective"
LAB_NUMBERS = ("result_value", "reference_min", "reference_max")

ACCEPTED = "accepted"
REJECTED = "rejected"
DUPLICATE = "duplicate"


@dataclass(frozen=True)
class CleaningOptions:
    """Cleaning rules that can be configured per site."""

    date_formats: Sequence[str] = DATE_FORMATS
    # Whether deduplication matches names exactly, so 'ANN' and 'Ann' are different patients.
    exact_names: bool = True
    # Whether to clear the readmission flag when days to readmission is missing.
    repair_flags: bool = True
    # Whether to trim and uppercase diagnosis codes instead of storing the raw value.
    canonical_codes: bool = False


STANDARD_CLEANING = CleaningOptions()


def standardize_patients(
    raw: DataFrame, options: CleaningOptions = STANDARD_CLEANING
) -> DataFrame:
    """Standardize birth date, gender, blood type and insurance id, and add `rejection_reason`."""
    parsed_columns = {
        "date_of_birth": parse_date("date_of_birth", options.date_formats),
        "gender": gender_code("gender"),
        "blood_type": in_domain("blood_type", BLOOD_TYPES),
        "insurance_id": strip_to_null("insurance_id", INSURANCE_ID_PLACEHOLDERS),
    }
    reject_rules = {
        BAD_BIRTH_DATE: isnull("date_of_birth"),
        BAD_GENDER: isnull("gender"),
    }
    return raw.withColumns(parsed_columns).withColumn(
        "rejection_reason", first_matching_label(reject_rules)
    )


def standardize_admissions(
    raw: DataFrame, options: CleaningOptions = STANDARD_CLEANING
) -> DataFrame:
    """Standardize dates, coded values and flags, null out discharges before admission, and add `rejection_reason`."""
    parsed_columns = {
        "admission_date": parse_date("admission_date", options.date_formats),
        "discharge_date": parse_date("discharge_date", options.date_formats),
        "admission_type": in_domain(
            "admission_type", ADMISSION_TYPES, DEFAULT_ADMISSION_TYPE
        ),
        "discharge_disposition": in_domain("discharge_disposition", DISPOSITIONS),
        "readmission_flag": parse_flag("readmission_flag"),
        "days_to_readmission": to_count("days_to_readmission"),
    }
    if options.canonical_codes:
        parsed_columns["primary_diagnosis_code"] = canonical_code(
            "primary_diagnosis_code"
        )
    discharge = col("discharge_date")
    repairs = {
        "discharge_date": when(discharge < col("admission_date"), None).otherwise(
            discharge
        )
    }
    if options.repair_flags:
        repairs["readmission_flag"] = col("readmission_flag") & isnotnull(
            "days_to_readmission"
        )
    reject_rules = {
        BAD_ADMISSION_DATE: isnull("admission_date"),
        BAD_CODE: ~is_icd10("primary_diagnosis_code"),
    }
    df = raw.withColumn(
        "days_to_readmission", extract_numeric_string("days_to_readmission")
    )
    return df.withColumns(parsed_columns).withColumns(
        repairs | {"rejection_reason": first_matching_label(reject_rules)}
    )


def with_reference_limits(df: DataFrame) -> DataFrame:
    """Add `reference_min` and `reference_max` from `reference_range`; both are null unless both are numeric."""
    names = ("reference_min", "reference_max")
    text_columns = {
        f"{name}_text": extract_numeric_string(text)
        for name, text in zip(names, extract_range_limits("reference_range"))
    }
    parsed_columns = {name: to_double(f"{name}_text") for name in names}
    has_both_limits = isnotnull("reference_min") & isnotnull("reference_max")
    return (
        df.withColumns(text_columns)
        .withColumns(parsed_columns)
        .withColumns({name: when(has_both_limits, col(name)) for name in names})
    )


def standardize_lab_results(
    raw: DataFrame, options: CleaningOptions = STANDARD_CLEANING
) -> DataFrame:
    """Parse the test date, result value and reference range, and add `is_abnormal` and `rejection_reason`.

    A non-numeric result such as 'PENDING' becomes null and its row is kept. The result and both limits are also
    retained as strings in `_text` columns so they can be rounded as decimals downstream.
    """
    df = with_reference_limits(raw).withColumn(
        "result_value_text", extract_numeric_string("result_value")
    )
    parsed_columns = {
        "test_date": parse_date("test_date", options.date_formats),
        "result_value": to_double("result_value_text"),
    }
    reject_rules = {
        BAD_TEST_DATE: isnull("test_date"),
        NO_ADMISSION_ID: isnull(strip_to_null("admission_id")),
    }
    status_columns = {
        "is_abnormal": is_abnormal("result_value", "reference_min", "reference_max"),
        "rejection_reason": first_matching_label(reject_rules),
    }
    return df.withColumns(parsed_columns).withColumns(status_columns)


def _patient_dedup_key(options: CleaningOptions) -> list[Column]:
    to_name_key = col if options.exact_names else fold
    return [to_name_key("first_name"), to_name_key("last_name"), col("date_of_birth")]


def _admission_dedup_key(_: CleaningOptions) -> list[Column]:
    return [col("admission_id")]


@dataclass(frozen=True)
class Cleaner:
    """Cleaning pipeline for one feed, defined by its row-level rules, deduplication key and output columns."""

    feed: Feed
    standardize: Callable[[DataFrame, CleaningOptions], DataFrame]
    repeat_key: Callable[[CleaningOptions], list[Column]] | None
    columns: tuple[str, ...]

    def standardized(
        self, raw: DataFrame, options: CleaningOptions = STANDARD_CLEANING
    ) -> DataFrame:
        """Return all rows with standardized values and a `rejection_reason` column."""
        return self.standardize(repartition_if_small(raw, "raw_id"), options)

    def survivors(
        self, raw: DataFrame, options: CleaningOptions = STANDARD_CLEANING
    ) -> DataFrame:
        """Return the standardized rows after deduplication, including rejected rows."""
        df = self.standardized(raw, options).select(*self.columns, "rejection_reason")
        if self.repeat_key is None:
            return df
        keyed = df.withColumn("_key", struct(*self.repeat_key(options)))
        return first_per_key(keyed, ["_key"], "raw_id").drop("_key")

    def accepted(
        self, raw: DataFrame, options: CleaningOptions = STANDARD_CLEANING
    ) -> DataFrame:
        """Return the deduplicated rows that pass validation."""
        return (
            self.survivors(raw, options)
            .filter(isnull("rejection_reason"))
            .drop("rejection_reason")
        )

    def judged(
        self,
        raw: DataFrame,
        options: CleaningOptions = STANDARD_CLEANING,
        derived: dict[str, Column] | None = None,
    ) -> DataFrame:
        """Return all standardized rows with a `verdict`; duplicates get `kept_raw_id` instead of a rejection reason.

        `derived` columns are added before duplicate detection so their source columns need not be shuffled.
        """
        df = self.standardized(raw.drop("kept_raw_id"), options)
        if derived:
            df = df.withColumns(derived)
        if self.repeat_key is None:
            df = df.withColumn("kept_raw_id", lit(None).cast("long"))
        else:
            df = mark_duplicates(df, self.repeat_key(options), "raw_id", "kept_raw_id")
        is_duplicate = isnotnull("kept_raw_id")
        status = (
            when(is_duplicate, DUPLICATE)
            .when(isnotnull("rejection_reason"), REJECTED)
            .otherwise(ACCEPTED)
        )
        return df.withColumns(
            {
                "verdict": status,
                "rejection_reason": when(~is_duplicate, col("rejection_reason")),
            }
        )


PATIENT_CLEANER = Cleaner(
    PATIENT_FEED,
    standardize_patients,
    _patient_dedup_key,
    ("raw_id", *PATIENT_FEED.columns),
)
ADMISSION_CLEANER = Cleaner(
    ADMISSION_FEED,
    standardize_admissions,
    _admission_dedup_key,
    ("raw_id", *ADMISSION_FEED.columns),
)
LAB_CLEANER = Cleaner(
    LAB_FEED,
    standardize_lab_results,
    None,
    (
        "raw_id",
        "admission_id",
        "test_name",
        "test_date",
        "result_value",
        "result_unit",
        "reference_min",
        "reference_max",
        "is_abnormal",
    ),
)
CLEANERS = (PATIENT_CLEANER, ADMISSION_CLEANER, LAB_CLEANER)


def clean_patients(
    raw: DataFrame, options: CleaningOptions = STANDARD_CLEANING
) -> DataFrame:
    """Return the first record per name and birth date, if its birth date and gender are valid."""
    return PATIENT_CLEANER.accepted(raw, options)


def clean_admissions(
    raw: DataFrame, options: CleaningOptions = STANDARD_CLEANING
) -> DataFrame:
    """Return the first record per admission id, if its admission date and diagnosis code are valid."""
    return ADMISSION_CLEANER.accepted(raw, options)


def clean_lab_results(
    raw: DataFrame, options: CleaningOptions = STANDARD_CLEANING
) -> DataFrame:
    """Return results with a valid date and an admission id. Tests can be repeated, so rows are not deduplicated."""
    return LAB_CLEANER.accepted(raw, options)
