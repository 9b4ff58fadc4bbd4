"""Updates to existing rows. Each update atomically commits a new version of its table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, struct, when

from wardlake.analytics.readmissions import with_refreshed_flags
from wardlake.functions.text import strip_to_null
from wardlake.operators.dedup import last_per_key
from wardlake.operators.joins import lookup_join
from wardlake.schema import ADMISSIONS, PATIENTS, READMISSION_WINDOW_DAYS
from wardlake.sources.store import TableStore
from wardlake.warehouse.layout import sort_for_write

CONTACT_COLUMNS = (
    "phone",
    "email",
    "address",
    "city",
    "state",
    "zip_code",
    "insurance_provider",
)


def refresh_readmission_flags(
    warehouse: TableStore, window_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Flag every stored admission followed by a readmission within the window. Existing flags are never cleared.

    Returns the persisted admissions, sorted by date, with their `previous_flag`.
    """
    with warehouse.change() as transaction:
        admissions = transaction[ADMISSIONS.name]
        refreshed = with_refreshed_flags(admissions, window_days).select(
            *admissions.columns, "previous_flag"
        )
        return transaction.replace(
            ADMISSIONS.name,
            sort_for_write(ADMISSIONS.name, refreshed),
            hidden=["previous_flag"],
        )


def with_patient_updates(patients: DataFrame, patients_raw: DataFrame) -> DataFrame:
    """Apply contact and insurance details from each patient's latest registration, if loaded after `updated_at`.

    Blank feed values never overwrite stored values, and `updated_at` advances only when `changed` is true.
    """
    registrations = patients_raw.select(
        strip_to_null("patient_id").alias("source_patient_id"),
        "load_timestamp",
        "raw_id",
        *[strip_to_null(column).alias(f"new_{column}") for column in CONTACT_COLUMNS],
    ).dropna(subset=["source_patient_id", "load_timestamp"])
    latest = last_per_key(
        registrations, ["source_patient_id"], struct("load_timestamp", "raw_id")
    )
    is_newer = col("updated_at") < col("load_timestamp")
    merged_columns = {
        column: coalesce(when(is_newer, col(f"new_{column}")), column)
        for column in CONTACT_COLUMNS
    }
    has_changed = array(*merged_columns.values()) != array(*CONTACT_COLUMNS)
    updated_at = when(has_changed, col("load_timestamp")).otherwise(col("updated_at"))
    joined = lookup_join(
        patients, latest, "source_patient_id", "left", row_id="patient_id"
    )
    updated = joined.withColumns(
        merged_columns | {"updated_at": updated_at, "changed": has_changed}
    )
    return updated.select(*patients.columns, "changed")


def merge_patient_updates(warehouse: TableStore, patients_raw: DataFrame) -> DataFrame:
    """Persist the result of `with_patient_updates` and return the stored rows. The merge is idempotent."""
    with warehouse.change() as transaction:
        updated = with_patient_updates(transaction[PATIENTS.name], patients_raw)
        return transaction.replace(PATIENTS.name, updated, hidden=["changed"])
