"""Data quality audits and maintenance operations exposed as named queries.

Queries that modify tables run on a shallow clone, persisted at `output` if provided. The source location is unchanged.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from wardlake.schema import REPORTING_DATE, WAREHOUSE_TABLES
from wardlake.sources.store import Location, Snapshot, open_tables, shallow_clone
from wardlake.warehouse import deletion, details, integrity, updates
from wardlake.warehouse.keys import summarize_table_growth


def check_value_rules(
    spark: SparkSession, location: Location, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report stored rows that violate allowed-value, range or date-order constraints."""
    return integrity.check_value_rules(open_tables(spark, location), as_of)


def check_required_and_widths(spark: SparkSession, location: Location) -> DataFrame:
    """Report stored rows with missing required values or strings that exceed their column width."""
    return integrity.check_required_and_widths(open_tables(spark, location))


def check_unique_keys(spark: SparkSession, location: Location) -> DataFrame:
    """Report uniqueness violations in keys, names, email addresses and source IDs."""
    return integrity.check_unique_keys(open_tables(spark, location))


def check_foreign_keys(spark: SparkSession, location: Location) -> DataFrame:
    """Report foreign key values that reference missing parent rows."""
    return integrity.check_foreign_keys(open_tables(spark, location))


def refresh_readmission_flags(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Flag admissions followed by a readmission within 30 days, and return the previous and updated flags."""
    admissions = updates.refresh_readmission_flags(
        shallow_clone(spark, location, output)
    )
    return admissions.select(
        "admission_id",
        "patient_id",
        "admission_date",
        "previous_flag",
        "readmission_flag",
        "days_to_readmission",
    )


def merge_patient_updates(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Merge contact and insurance updates from the feed, and return patients with a `changed` flag."""
    source = open_tables(spark, location)
    patients = updates.merge_patient_updates(
        shallow_clone(spark, source, output), source["patients_raw"]
    )
    return patients.select(
        "patient_id", *updates.CONTACT_COLUMNS, "updated_at", "changed"
    )


def load_diagnoses_and_medications(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load unvalidated diagnoses and medications with constraints enforced, and return the outcome for each key."""
    source = open_tables(spark, location)
    detail_dfs = {table.name: source[table.name] for table in details.DETAIL_TABLES}
    base_snapshot = Snapshot(
        spark,
        {
            name: table
            for name, table in source.tables.items()
            if name not in detail_dfs
        },
    )
    return details.load_details(
        shallow_clone(spark, base_snapshot, output), detail_dfs, as_of
    )


def delete_with_dependants(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    discharged_before: date = date(2022, 1, 1),
) -> DataFrame:
    """Purge old admissions and their child rows, patients left without admissions, and inactive doctors with none."""
    return deletion.purge(shallow_clone(spark, location, output), discharged_before)


def reset_patient_tables(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Truncate patients and all dependent tables, and return each table's row counts and next key."""
    warehouse = shallow_clone(spark, location, output)
    before = warehouse.snapshot()
    deletion.reset(warehouse)
    table_stats = summarize_table_growth(before, warehouse.snapshot(), WAREHOUSE_TABLES)
    return table_stats.withColumn("next_key", coalesce("largest_key", lit(0)) + 1).drop(
        "largest_key"
    )
