"""The data model: delivered files, the three feeds and the eight warehouse tables with their constraints."""

from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The last day of the reporting period, and the default as-of date for ages and follow-up in named queries.
REPORTING_DATE = date(2024, 6, 30)
READMISSION_WINDOW_DAYS = 30

# Allowed values for each coded column.
DEPARTMENT_TYPES = (
    "ICU",
    "Emergency",
    "General",
    "Surgical",
    "Cardiology",
    "Neurology",
    "Oncology",
    "Pediatrics",
    "Orthopedics",
)
GENDERS = ("M", "F", "O")
BLOOD_TYPES = ("A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-")
ADMISSION_TYPES = ("Emergency", "Elective", "Urgent", "Newborn")
DISPOSITIONS = ("Home", "Transfer", "AMA", "Expired", "Rehab", "SNF")
DIAGNOSIS_TYPES = ("Primary", "Secondary", "Comorbidity")
SEVERITIES = ("Mild", "Moderate", "Severe", "Critical")
RUN_STAGES = ("EXTRACT", "TRANSFORM", "LOAD", "FULL")
RUN_STATUSES = ("SUCCESS", "FAILED", "PARTIAL")

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
LAB_VALUE = DecimalType(10, 3)


@dataclass(frozen=True)
class Field:
    """A column with its constraints; `width` is the maximum length in characters."""

    name: str
    type: DataType = TEXT
    required: bool = False
    width: int | None = None
    allowed: tuple[str, ...] = ()
    default: bool | int | str | None = None


@dataclass(frozen=True)
class Table:
    """A table whose first column is its primary key. `unique` lists additional unique constraints."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


@dataclass(frozen=True)
class ForeignKey:
    """A child column that references its parent table's primary key, with its ON DELETE action."""

    child: Table
    column: str
    parent: Table
    on_delete: Literal["restrict", "cascade", "set_null"]


@dataclass(frozen=True)
class Feed:
    """A source feed's file format and columns. All columns are strings, and CSV files must include the first."""

    name: str
    format: Literal["csv", "json"]
    columns: tuple[str, ...]

    @property
    def staged(self) -> Table:
        """The feed's staging table, in which `raw_id` follows delivery order."""
        payload = [Field(column) for column in self.columns]
        fields = (
            Field("raw_id", BIGINT, required=True),
            *payload,
            Field("load_timestamp", TIMESTAMP),
        )
        return Table(f"{self.name}_raw", fields)


FEED_FILES = Table(
    "feed_files",
    (
        Field("file_id", BIGINT, required=True),
        Field("feed", required=True),
        Field("file_name", required=True),
        Field("received_at", TIMESTAMP, required=True),
        Field("content"),
    ),
)

PATIENT_FEED = Feed(
    "patients",
    "csv",
    (
        "patient_id",
        "first_name",
        "last_name",
        "date_of_birth",
        "gender",
        "blood_type",
        "phone",
        "email",
        "address",
        "city",
        "state",
        "zip_code",
        "insurance_provider",
        "insurance_id",
    ),
)
ADMISSION_FEED = Feed(
    "admissions",
    "csv",
    (
        "admission_id",
        "patient_id",
        "doctor_id",
        "department",
        "admission_date",
        "discharge_date",
        "admission_type",
        "discharge_disposition",
        "primary_diagnosis_code",
        "readmission_flag",
        "days_to_readmission",
    ),
)
LAB_FEED = Feed(
    "lab_results",
    "json",
    (
        "admission_id",
        "test_name",
        "test_date",
        "result_value",
        "result_unit",
        "reference_range",
    ),
)
FEEDS = (PATIENT_FEED, ADMISSION_FEED, LAB_FEED)

_CREATED_AT = Field("created_at", TIMESTAMP, required=True)

DEPARTMENTS = Table(
    "departments",
    (
        Field("department_id", BIGINT, required=True),
        Field("department_name", required=True, width=100),
        Field("department_type", required=True, width=50, allowed=DEPARTMENT_TYPES),
        Field("floor_number", INT, required=True),
        Field("total_beds", INT, required=True),
        _CREATED_AT,
    ),
    unique=(("department_name",),),
)

DOCTORS = Table(
    "doctors",
    (
        Field("doctor_id", BIGINT, required=True),
        Field("source_doctor_id"),
        Field("first_name", required=True, width=50),
        Field("last_name", required=True, width=50),
        Field("specialization", required=True, width=100),
        Field("department_id", BIGINT, required=True),
        Field("years_experience", INT, required=True),
        Field("email", required=True, width=150),
        Field("phone", width=20),
        Field("is_active", BOOLEAN, required=True, default=True),
        _CREATED_AT,
    ),
    unique=(("email",), ("source_doctor_id",)),
)

PATIENTS = Table(
    "patients",
    (
        Field("patient_id", BIGINT, required=True),
        Field("source_patient_id"),
        Field("first_name", required=True, width=50),
        Field("last_name", required=True, width=50),
        Field("date_of_birth", DATE, required=True),
        Field("gender", required=True, width=1, allowed=GENDERS),
        Field("blood_type", width=5, allowed=BLOOD_TYPES),
        Field("phone", width=20),
        Field("email", width=150),
        Field("address"),
        Field("city", width=100),
        Field("state", width=50),
        Field("zip_code", width=10),
        Field("insurance_provider", width=100),
        Field("insurance_id", width=50),
        _CREATED_AT,
        Field("updated_at", TIMESTAMP, required=True),
    ),
    unique=(("source_patient_id",),),
)

ADMISSIONS = Table(
    "admissions",
    (
        Field("admission_id", BIGINT, required=True),
        Field("source_admission_id"),
        Field("patient_id", BIGINT, required=True),
        Field("doctor_id", BIGINT, required=True),
        Field("department_id", BIGINT, required=True),
        Field("admission_date", DATE, required=True),
        Field("discharge_date", DATE),
        Field(
            "admission_type",
            required=True,
            width=20,
            allowed=ADMISSION_TYPES,
            default="Elective",
        ),
        Field("discharge_disposition", width=50, allowed=DISPOSITIONS),
        Field("primary_diagnosis_code", required=True, width=10, default="UNKNOWN"),
        Field("readmission_flag", BOOLEAN, required=True, default=False),
        Field("days_to_readmission", INT),
        _CREATED_AT,
    ),
    unique=(("source_admission_id",),),
)

DIAGNOSES = Table(
    "diagnoses",
    (
        Field("diagnosis_id", BIGINT, required=True),
        Field("admission_id", BIGINT, required=True),
        Field("icd10_code", required=True, width=10),
        Field("icd10_description", required=True, width=255),
        Field("diagnosis_type", required=True, width=20, allowed=DIAGNOSIS_TYPES),
        Field("diagnosis_date", DATE, required=True),
        Field("severity", width=10, allowed=SEVERITIES),
        _CREATED_AT,
    ),
    unique=(("admission_id", "icd10_code"),),
)

MEDICATIONS = Table(
    "medications",
    (
        Field("medication_id", BIGINT, required=True),
        Field("admission_id", BIGINT, required=True),
        Field("medication_name", required=True, width=150),
        Field("dosage", required=True, width=50),
        Field("frequency", required=True, width=50),
        Field("start_date", DATE, required=True),
        Field("end_date", DATE),
        Field("prescribed_by", BIGINT),
        _CREATED_AT,
    ),
)

LAB_RESULTS = Table(
    "lab_results",
    (
        Field("lab_result_id", BIGINT, required=True),
        Field("admission_id", BIGINT, required=True),
        Field("test_name", required=True, width=100, default="Unknown"),
        Field("test_date", DATE, required=True),
        Field("result_value", LAB_VALUE),
        Field("result_unit", width=30),
        Field("reference_min", LAB_VALUE),
        Field("reference_max", LAB_VALUE),
        Field("is_abnormal", BOOLEAN, required=True, default=False),
        _CREATED_AT,
    ),
)

# External logs may lack `rejection_rate`; it then reads as null, and reports derive it from the counts.
RUN_LOG = Table(
    "etl_run_log",
    (
        Field("log_id", BIGINT, required=True),
        Field("run_timestamp", TIMESTAMP, required=True),
        Field("run_stage", required=True, width=20, allowed=RUN_STAGES),
        Field("source_file", width=255),
        Field("rows_extracted", BIGINT, default=0),
        Field("rows_transformed", BIGINT, default=0),
        Field("rows_loaded", BIGINT, default=0),
        Field("rows_rejected", BIGINT, default=0),
        Field("rejection_rate", DecimalType(5, 2)),
        Field("status", required=True, width=10, allowed=RUN_STATUSES),
        Field("error_message"),
        Field("duration_seconds", DecimalType(8, 2)),
        _CREATED_AT,
    ),
)

# In dependency order: parent tables come before their children.
WAREHOUSE_TABLES = (
    DEPARTMENTS,
    DOCTORS,
    PATIENTS,
    ADMISSIONS,
    DIAGNOSES,
    MEDICATIONS,
    LAB_RESULTS,
    RUN_LOG,
)

FOREIGN_KEYS = (
    ForeignKey(DOCTORS, "department_id", DEPARTMENTS, "restrict"),
    ForeignKey(ADMISSIONS, "patient_id", PATIENTS, "restrict"),
    ForeignKey(ADMISSIONS, "doctor_id", DOCTORS, "restrict"),
    ForeignKey(ADMISSIONS, "department_id", DEPARTMENTS, "restrict"),
    ForeignKey(DIAGNOSES, "admission_id", ADMISSIONS, "cascade"),
    ForeignKey(MEDICATIONS, "admission_id", ADMISSIONS, "cascade"),
    ForeignKey(MEDICATIONS, "prescribed_by", DOCTORS, "set_null"),
    ForeignKey(LAB_RESULTS, "admission_id", ADMISSIONS, "cascade"),
)

ALL_TABLES = (FEED_FILES, *[feed.staged for feed in FEEDS], *WAREHOUSE_TABLES)
