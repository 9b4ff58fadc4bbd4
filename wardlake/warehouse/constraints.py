"""Row-level schema constraints, expressed as conditions that are true when a row violates them.

A condition that evaluates to null because of a null input counts as passing. Loads and audits share these definitions.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, length, lit

from wardlake.schema import (
    ADMISSIONS,
    DEPARTMENTS,
    DOCTORS,
    LAB_RESULTS,
    MEDICATIONS,
    PATIENTS,
    TIMESTAMP,
    Field,
    Table,
)
from wardlake.session import timestamp_literal

EARLIEST_BIRTH_DATE = date(1900, 1, 1)


def missing_value_conditions(table: Table) -> dict[str, Column]:
    """Return a null check for each required column."""
    return {field.name: isnull(field.name) for field in table.fields if field.required}


def overlong_value_conditions(table: Table) -> dict[str, Column]:
    """Return a maximum character length check for each column with a declared width."""
    return {
        field.name: length(field.name) > field.width
        for field in table.fields
        if field.width
    }


def _out_of_bounds_conditions(table: Table, as_of: date) -> dict[str, Column]:
    if table is DEPARTMENTS:
        return {
            "floor_number": col("floor_number") <= 0,
            "total_beds": col("total_beds") <= 0,
        }
    if table is DOCTORS:
        return {"years_experience": col("years_experience") < 0}
    if table is PATIENTS:
        return {
            "date_of_birth": ~col("date_of_birth").between(EARLIEST_BIRTH_DATE, as_of)
        }
    if table is ADMISSIONS:
        return {
            "days_to_readmission": col("days_to_readmission") < 0,
            "discharge_date": col("discharge_date") < col("admission_date"),
            "readmission_flag": col("readmission_flag")
            != isnotnull("days_to_readmission"),
        }
    if table is MEDICATIONS:
        return {"end_date": col("end_date") < col("start_date")}
    if table is LAB_RESULTS:
        return {"reference_min": col("reference_min") > col("reference_max")}
    return {}


def disallowed_value_conditions(table: Table, as_of: date) -> dict[str, Column]:
    """Return the allowed-value, range and cross-column consistency checks, keyed by column."""
    enum_checks = {
        field.name: ~col(field.name).isin(*field.allowed)
        for field in table.fields
        if field.allowed
    }
    return enum_checks | _out_of_bounds_conditions(table, as_of)


def constraint_violation_conditions(
    table: Table, columns: list[str], as_of: date
) -> dict[str, Column]:
    """Return all violation conditions for the given columns, keyed by error message."""
    conditions_by_template = {
        "{} is missing": missing_value_conditions(table),
        "{} is too long": overlong_value_conditions(table),
        "{} has a value that is not allowed": disallowed_value_conditions(table, as_of),
    }
    return {
        template.format(column): condition
        for template, conditions in conditions_by_template.items()
        for column, condition in conditions.items()
        if column in columns
    }


def conform_to_schema(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Select and cast the table's columns. Missing columns get their default value, or `now` for timestamps."""

    def get_column_or_default(field: Field) -> Column:
        if field.name in df.columns:
            return col(field.name)
        return timestamp_literal(now) if field.type == TIMESTAMP else lit(field.default)

    return df.select(
        *[
            get_column_or_default(field).cast(field.type).alias(field.name)
            for field in table.fields
        ]
    )
