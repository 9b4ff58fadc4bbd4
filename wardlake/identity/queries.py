"""Named queries for patient matching."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.identity.clusters import identity_clusters
from wardlake.identity.matching import PHONE_DIGITS, propose_merges
from wardlake.identity.merging import merge_duplicates
from wardlake.sources.store import (
    Location,
    output_store,
    read_table,
    read_tables,
    shallow_clone,
)


def patient_identity_clusters(spark: SparkSession, location: Location) -> DataFrame:
    """Cluster patient feed registrations by person, allowing for changes in case, last name and ID."""
    return identity_clusters(read_table(spark, location, "patients_raw"))


def fuzzy_patient_matching(
    spark: SparkSession,
    location: Location,
    output_path: str | None = None,
    min_probability: float = 0.5,
    phone_digits: int = PHONE_DIGITS,
) -> DataFrame:
    """Fuzzy-match feed and warehouse records to find likely duplicates, then write and return the merge proposals."""
    patients_raw, patients = read_tables(spark, location, "patients_raw", "patients")
    with output_store(spark, output_path).change() as txn:
        proposals, parameters = propose_merges(
            patients_raw, patients, min_probability, phone_digits
        )
        txn.replace("match_model", parameters)
        return txn.replace("merge_proposals", proposals)


def merge_duplicate_patients(
    spark: SparkSession, location: Location, output_path: str | None = None
) -> DataFrame:
    """Merge duplicate patients in a shallow clone of the warehouse and report the newly identified readmissions."""
    return merge_duplicates(shallow_clone(spark, location, output_path))
