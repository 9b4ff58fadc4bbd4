"""Column expressions for clinical fields: gender, flags, diagnosis codes, lab reference ranges and length of stay."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_extract, substring

from wardlake.functions import ColumnOrName, as_column
from wardlake.functions.dates import days_between
from wardlake.functions.text import SPACE_PATTERN, fold, normalize_spelling, strip

# Maps source feed values to standard gender codes.
GENDER_SPELLINGS = {
    "m": "M",
    "male": "M",
    "man": "M",
    "f": "F",
    "female": "F",
    "woman": "F",
    "o": "O",
    "other": "O",
    "non-binary": "O",
}
# Source feed values that are parsed as true.
TRUE_SPELLINGS = ("true", "1", "yes", "y", "t")
# ICD-10 code format: a category such as I50, optionally followed by a dot and a subcategory.
ICD10_PATTERN = r"^[A-Z][0-9]{2}(\.[A-Z0-9]{1,4})?$"
# Captures the lower and upper limits of a lab reference range, e.g. '3.5 - 5.0' or '3.5 to 5.0'.
RANGE_PATTERN = rf"([0-9.]+){SPACE_PATTERN}*[-to]+{SPACE_PATTERN}*([0-9.]+)"


def gender_code(text: ColumnOrName) -> Column:
    """Normalize a gender value to M, F or O. Unrecognized values become null."""
    return normalize_spelling(text, GENDER_SPELLINGS)


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a boolean flag: true if the normalized text is in `TRUE_SPELLINGS`, otherwise false, including for null."""
    return coalesce(fold(text).isin(*TRUE_SPELLINGS), lit(False))


def canonical_code(code: ColumnOrName) -> Column:
    """Trim and uppercase a diagnosis code."""
    return F.upper(strip(code))


def code_category(code: ColumnOrName) -> Column:
    """Return the three-character ICD-10 category of a diagnosis code."""
    return substring(canonical_code(code), 1, 3)


def is_icd10(code: ColumnOrName) -> Column:
    """Check whether the code matches the ICD-10 format, ignoring case and surrounding whitespace. Never null."""
    return coalesce(canonical_code(code).rlike(ICD10_PATTERN), lit(False))


def extract_range_limits(text: ColumnOrName) -> tuple[Column, Column]:
    """Extract the lower and upper limits of the first range as strings. Both are '' if no range is found."""
    return regexp_extract(text, RANGE_PATTERN, 1), regexp_extract(
        text, RANGE_PATTERN, 2
    )


def is_abnormal(
    value: ColumnOrName, lower: ColumnOrName, upper: ColumnOrName
) -> Column:
    """Check whether the value is strictly outside a non-null limit. Returns false for a null value."""
    value = as_column(value)
    return coalesce((value < as_column(lower)) | (value > as_column(upper)), lit(False))


def length_of_stay() -> Column:
    """Return the days from `admission_date` to `discharge_date`, or null if the patient is not yet discharged."""
    return days_between("admission_date", "discharge_date")
