"""Create the warehouse tables and seed departments and doctors, which have no source feed."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from wardlake.functions.text import label_at
from wardlake.schema import DEPARTMENTS, DOCTORS, WAREHOUSE_TABLES, Table
from wardlake.session import create_small_dataframe
from wardlake.sources.store import Draft
from wardlake.warehouse.constraints import conform_to_schema

# Default departments as (name, floor, bed count). There is one per department type, named after that type.
STANDARD_DEPARTMENTS = (
    ("ICU", 2, 20),
    ("Emergency", 1, 50),
    ("General", 3, 40),
    ("Surgical", 4, 30),
    ("Cardiology", 5, 25),
    ("Neurology", 6, 20),
    ("Oncology", 7, 15),
    ("Pediatrics", 8, 30),
    ("Orthopedics", 9, 25),
)
# Specialization by department type. Placeholder doctors are assigned round-robin in this order.
SPECIALISTS = {
    "Cardiology": "Cardiologist",
    "Neurology": "Neurologist",
    "ICU": "Intensivist",
    "Emergency": "Emergency Physician",
    "General": "General Practitioner",
    "Surgical": "Surgeon",
    "Oncology": "Oncologist",
    "Pediatrics": "Pediatrician",
    "Orthopedics": "Orthopedic Surgeon",
}
PLACEHOLDER_DOCTORS = 80
MAX_PLACEHOLDER_EXPERIENCE = 30


def build_standard_departments(spark: SparkSession) -> DataFrame:
    """Build the default departments used when none are provided."""
    rows = [
        (department_id, name, name, floor, beds)
        for department_id, (name, floor, beds) in enumerate(STANDARD_DEPARTMENTS, 1)
    ]
    return create_small_dataframe(spark, rows, DEPARTMENTS.struct[:5])


def build_placeholder_doctors(
    departments: DataFrame, count: int = PLACEHOLDER_DOCTORS
) -> DataFrame:
    """Build the numbered doctors used when none are provided, excluding those with no matching department type."""
    index = col("id")
    specialist_position = index % len(SPECIALISTS) + 1
    doctors = departments.sparkSession.range(count).select(
        (index + 1).alias("doctor_id"),
        lit("Doctor").alias("first_name"),
        format_string("No. %d", index + 1).alias("last_name"),
        label_at(list(SPECIALISTS.values()), specialist_position).alias(
            "specialization"
        ),
        label_at(list(SPECIALISTS), specialist_position).alias("department_type"),
        (index % MAX_PLACEHOLDER_EXPERIENCE + 1).alias("years_experience"),
        format_string("doctor%d@hospital.example", index + 1).alias("email"),
    )
    department_lookup = departments.groupBy("department_type").agg(
        F.min("department_id").alias("department_id")
    )
    return doctors.join(department_lookup, "department_type")


def create_and_seed(
    draft: Draft,
    now: datetime,
    departments: DataFrame | None,
    doctors: DataFrame | None,
    placeholders: bool,
) -> None:
    """Create any missing tables, and seed departments and doctors only if they are empty."""
    for table in WAREHOUSE_TABLES:
        if table.name not in draft:
            draft.clear(table.name, table.struct)

    def seed_if_empty(
        table: Table, seed_df: DataFrame | None, build_default: Callable[[], DataFrame]
    ) -> None:
        if (seed_df is not None or placeholders) and draft[table.name].isEmpty():
            draft.append(
                table.name,
                conform_to_schema(
                    build_default() if seed_df is None else seed_df, table, now
                ),
            )

    seed_if_empty(
        DEPARTMENTS, departments, lambda: build_standard_departments(draft.spark)
    )
    seed_if_empty(
        DOCTORS, doctors, lambda: build_placeholder_doctors(draft[DEPARTMENTS.name])
    )
