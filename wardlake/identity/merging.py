"""Merging of duplicate patient records in the warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct

from wardlake.functions.text import fold
from wardlake.operators.joins import lookup_join
from wardlake.operators.returns import RETURN_DATES, stays_with_returns
from wardlake.schema import ADMISSIONS, PATIENTS
from wardlake.scratch import materialize
from wardlake.session import run_concurrently, union_all
from wardlake.sources.store import Draft, TableStore
from wardlake.warehouse.crosswalk import CROSSWALK, resolve_links
from wardlake.warehouse.layout import sort_for_write

MERGED_PATIENTS = "merged_patients"
MERGE_LOG = "patient_merge_log"


def duplicate_patients(patients: DataFrame) -> DataFrame:
    """Map each `patient_id` sharing a birth date and normalized names to its group's lowest ID, `kept_patient_id`."""
    normalized_names = [fold(name).alias(name) for name in ("first_name", "last_name")]
    keyed_patients = patients.select(
        "patient_id", struct("date_of_birth", *normalized_names).alias("person")
    )
    keyed_patients = keyed_patients.filter(
        "person.first_name != '' and person.last_name != '' and person.date_of_birth is not null"
    )
    groups = keyed_patients.groupBy("person").agg(
        F.min("patient_id").alias("kept_patient_id"), count("*").alias("members")
    )
    members = lookup_join(
        keyed_patients, groups.filter("members > 1"), "person", row_id="patient_id"
    )
    return members.select("patient_id", "kept_patient_id")


def _compute_merge_impact(members: DataFrame, admissions: DataFrame) -> DataFrame:
    """Count each group member's stays before and after the merge, and the readmissions newly linked to its stays.

    New readmissions are the group's admissions on each readmission date minus the member's own, which avoids building
    admission pairs.
    """
    stays = lookup_join(
        admissions, members, "patient_id", row_id="admission_id"
    ).select(
        "admission_id",
        col("patient_id").alias("member"),
        col("kept_patient_id").alias("patient_id"),
        "admission_date",
        "discharge_date",
    )
    stays = materialize(stays)
    readmission_dates = stays_with_returns(stays, stays).select(
        "member", "patient_id", explode(RETURN_DATES).alias("day")
    )
    readmissions = readmission_dates.groupBy(readmission_dates.columns).agg(
        count("*").alias("discharges")
    )
    for key, name in (("patient_id", "of_group"), ("member", "of_member")):
        daily_admissions = stays.groupBy(key, col("admission_date").alias("day")).agg(
            count("*").alias(name)
        )
        readmissions = readmissions.join(daily_admissions, [key, "day"], "left")
    new_pair_count = col("discharges") * (
        col("of_group") - coalesce("of_member", lit(0))
    )

    metrics = {
        "stays_before": stays.select("member", lit(1)),
        "stays_after": stays.select("patient_id", lit(1)),
        "new_readmission_pairs": readmissions.select("member", new_pair_count),
    }
    combined = union_all(
        [members, *[df.toDF("patient_id", name) for name, df in metrics.items()]]
    )
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in metrics]
    return combined.groupBy("patient_id").agg(
        F.max("kept_patient_id").alias("kept_patient_id"), *totals
    )


def _remap_patient_ids(df: DataFrame, id_mapping: DataFrame, row_id: str) -> DataFrame:
    joined = lookup_join(df, id_mapping, "patient_id", "left", row_id=row_id)
    return joined.withColumn(
        "patient_id", coalesce("kept_patient_id", "patient_id")
    ).select(df.columns)


def _write_merged_tables(txn: Draft, id_mapping: DataFrame) -> None:
    patients = txn[PATIENTS.name]
    survivors = patients.join(id_mapping, "patient_id", "left_anti")
    crosswalk = (
        txn[CROSSWALK]
        if CROSSWALK in txn
        else patients.select("source_patient_id", "patient_id")
    )
    tables = {
        PATIENTS.name: survivors,
        ADMISSIONS.name: sort_for_write(
            ADMISSIONS.name,
            _remap_patient_ids(txn[ADMISSIONS.name], id_mapping, ADMISSIONS.key),
        ),
        CROSSWALK: resolve_links(
            {
                "direct": survivors,
                "merged": _remap_patient_ids(
                    crosswalk, id_mapping, "source_patient_id"
                ),
            }
        ),
    }
    run_concurrently(
        txn.spark, [partial(txn.replace, name, df) for name, df in tables.items()]
    )


def merge_duplicates(warehouse: TableStore) -> DataFrame:
    """Reassign the admissions of `duplicate_patients` to the surviving record and delete the rest, in one transaction.

    Deleted records are archived in `merged_patients` with the survivor's key, and the crosswalk maps their source IDs to
    the survivor. Returns the merge impact per group member, which is also appended to `patient_merge_log`.
    """
    with warehouse.change() as txn:
        members = materialize(duplicate_patients(txn[PATIENTS.name]))
        id_mapping = members.filter("patient_id != kept_patient_id")
        merge_impact = txn.append(
            MERGE_LOG, _compute_merge_impact(members, txn[ADMISSIONS.name])
        )
        if not txn.append(
            MERGED_PATIENTS, txn[PATIENTS.name].join(id_mapping, "patient_id")
        ).isEmpty():
            _write_merged_tables(txn, id_mapping)
        return merge_impact
