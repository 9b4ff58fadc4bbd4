"""Tables that back the dashboard and its month, department and admission type slicers."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    last_day,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from wardlake.analytics.labs import lab_counts
from wardlake.analytics.measures import (
    roll_up_totals,
    admission_month,
    department_names,
    mean_length_of_stay,
    rate_columns,
    stay_totals,
)
from wardlake.functions.clinical import length_of_stay
from wardlake.functions.dates import age_on
from wardlake.operators.joins import lookup_join
from wardlake.operators.pruning import prune_by_key_ranges
from wardlake.session import timestamp_literal
from wardlake.sources.store import Draft, Snapshot, TableStore

MONTHLY_TOTALS = "monthly_department_totals"
_MONTHLY_KEY = ["admission_month", "department_id"]
_WATERMARK_KEY = f"{MONTHLY_TOTALS}_created_until"

# A sketch with 2^14 entries is exact up to 16,384 patients and has a standard error of 0.8% above that.
SKETCH_SIZE_LOG2 = 14


def slice_admissions(
    admissions: DataFrame,
    departments: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Filter admissions by inclusive date range and department names. The result can be passed to any report."""
    filtered = admissions
    if start_date is not None:
        filtered = filtered.filter(col("admission_date") >= start_date)
    if end_date is not None:
        filtered = filtered.filter(col("admission_date") <= end_date)
    if names is not None:
        # Collect the few IDs as literals to enable predicate pushdown and avoid a join skewed by a large department.
        department_rows = (
            departments.filter(col("department_name").isin(list(names)))
            .select("department_id")
            .collect()
        )
        filtered = filtered.filter(
            col("department_id").isin([row.department_id for row in department_rows])
        )
    return filtered


def slicer_totals(admissions: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute exact metrics for every combination of month, department and admission type, where null means "all".

    A cube with a distinct count would shuffle up to eight rows per admission. Instead, admissions are pre-aggregated
    by patient, month, department and type, repartitioned by patient, and exploded into the eight grouping sets within
    each partition.
    """
    dimensions = ["admission_month", "department_name", "admission_type"]
    base_totals = stay_totals(
        admissions, "patient_id", admission_month(), "department_id", "admission_type"
    )
    enriched = lookup_join(
        base_totals,
        department_names(departments),
        "department_id",
        row_id="patient_id",
        sample_from=admissions,
    )
    grouping_sets = [
        struct(
            *[
                when(lit(included), col(name)).alias(name)
                for name, included in zip(dimensions, mask)
            ]
        )
        for mask in product((True, False), repeat=len(dimensions))
    ]
    exploded = enriched.repartition("patient_id").withColumn(
        "cell", explode(array(*grouping_sets))
    )
    patient_totals = roll_up_totals(
        exploded, "patient_id", *[col("cell")[name].alias(name) for name in dimensions]
    )
    return roll_up_totals(patient_totals, *dimensions).select(
        *dimensions,
        col("members").alias("total_patients"),
        *rate_columns(),
        mean_length_of_stay(places=2).alias("avg_length_of_stay"),
    )


def admission_mart(
    tables: Snapshot, as_of: date, months: Sequence[date] | None = None
) -> DataFrame:
    """Enrich each admission with patient, doctor and department attributes and lab, diagnosis and medication counts.

    A missing dimension row leaves only that dimension's columns null. Duplicate diagnosis and medication rows count
    once. If `months` is given (as month start dates), only those months are built and the large tables are pruned to
    the matching key ranges.
    """
    admissions = tables["admissions"]
    if months is not None:
        month_filters = [
            col("admission_date").between(month, last_day(lit(month)))
            for month in months
        ]
        admissions = admissions.filter(reduce(or_, month_filters, lit(False)))

    def read_detail_table(table: str) -> DataFrame:
        return (
            tables[table]
            if months is None
            else prune_by_key_ranges(tables[table], admissions, "admission_id")
        )

    def count_distinct_per_admission(
        table: str, key: str, output_column: str
    ) -> DataFrame:
        return (
            read_detail_table(table)
            .groupBy("admission_id")
            .agg(count_distinct(key).alias(output_column))
        )

    age = age_on("date_of_birth", as_of).alias("age")
    dimensions = {
        "department_id": department_names(tables["departments"]),
        "doctor_id": tables["doctors"].select("doctor_id", "specialization"),
        "patient_id": tables["patients"].select(
            "patient_id", age, "insurance_provider"
        ),
    }
    detail_counts = [
        lab_counts(read_detail_table("lab_results")),
        count_distinct_per_admission("diagnoses", "diagnosis_id", "diagnosis_count"),
        count_distinct_per_admission(
            "medications", "medication_id", "medication_count"
        ),
    ]
    enriched = admissions
    for join_key, dimension in dimensions.items():
        enriched = lookup_join(
            enriched,
            dimension,
            join_key,
            "left",
            row_id="admission_id",
            sample_from=admissions,
        )
    for counts in detail_counts:
        enriched = enriched.join(counts, "admission_id", "left")
    count_columns = [
        "lab_count",
        "abnormal_lab_count",
        "diagnosis_count",
        "medication_count",
    ]
    return enriched.fillna(0, count_columns).select(
        "admission_id",
        admission_month(),
        "patient_id",
        "age",
        "insurance_provider",
        "department_name",
        "specialization",
        length_of_stay().alias("length_of_stay"),
        "readmission_flag",
        *count_columns,
    )


def patient_sketches(admissions: DataFrame) -> DataFrame:
    """Compute the admission count and a mergeable sketch of distinct patients per department and month.

    Theta sketches are used because their estimate depends only on the set of patients, not on row order.
    """
    return admissions.groupBy("department_id", admission_month()).agg(
        count("*").alias("total_admissions"),
        theta_sketch_agg("patient_id", SKETCH_SIZE_LOG2).alias("patients"),
    )


def approx_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients by department and month, with all subtotals, from any subset of `patient_sketches`."""
    return sketches.cube("department_id", "admission_month").agg(
        F.sum("total_admissions").alias("total_admissions"),
        theta_sketch_estimate(theta_union_agg("patients", SKETCH_SIZE_LOG2)).alias(
            "approx_patients"
        ),
    )


def _add_to_monthly_totals(txn: Draft, new_admissions: DataFrame) -> None:
    totals = stay_totals(new_admissions, admission_month(), "department_id")
    if MONTHLY_TOTALS in txn:
        totals = totals.join(txn[MONTHLY_TOTALS], _MONTHLY_KEY, "left").withColumns(
            {
                "stays": col("stays") + coalesce("total_admissions", lit(0)),
                "flagged": col("flagged") + coalesce("readmissions", lit(0)),
            }
        )
    txn.upsert(
        MONTHLY_TOTALS, totals.select(*_MONTHLY_KEY, *rate_columns()), _MONTHLY_KEY
    )


def merge_monthly_totals(
    store: TableStore, new_admissions: DataFrame, batch_id: int
) -> None:
    """Merge a batch of admissions into the stored department totals by admission month.

    Batch IDs must increase monotonically. The ID is committed with the totals, which makes the merge idempotent.
    """
    with store.change() as txn:
        if txn.advance(MONTHLY_TOTALS, batch_id):
            _add_to_monthly_totals(txn, new_admissions)


def update_monthly_totals(store: TableStore, admissions: DataFrame) -> None:
    """Incrementally update the stored monthly totals with admissions created since the last run.

    The latest `created_at` is committed with the totals as a watermark. If the updated totals do not reconcile with
    the source table, because admissions were backdated, purged or flagged later, they are fully rebuilt.
    """
    microsecond = timedelta(microseconds=1)
    max_created_at, *source_totals = admissions.agg(
        F.max("created_at"), count("*"), count_if("readmission_flag")
    ).first()
    with store.change() as txn:
        if _WATERMARK_KEY not in txn.marks:
            _add_to_monthly_totals(txn, admissions)
        elif max_created_at and max_created_at > (
            watermark := datetime.min + txn.marks[_WATERMARK_KEY] * microsecond
        ):
            _add_to_monthly_totals(
                txn, admissions.filter(col("created_at") > timestamp_literal(watermark))
            )
        txn.marks[_WATERMARK_KEY] = (
            (max_created_at or datetime.min) - datetime.min
        ) // microsecond

        stored_totals = (
            txn[MONTHLY_TOTALS]
            .agg(F.sum("total_admissions"), F.sum("readmissions"))
            .first()
        )
        if [total or 0 for total in stored_totals] != source_totals:
            txn.clear(MONTHLY_TOTALS)
            _add_to_monthly_totals(txn, admissions)


def compare_monthly_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the monthly totals after a merge, with each row labeled as inserted, updated or unchanged."""
    previous_totals = before.select(
        *_MONTHLY_KEY, col("total_admissions").alias("earlier")
    )
    merge_action = (
        when(col("earlier").isNull(), "inserted")
        .when(col("total_admissions") != col("earlier"), "updated")
        .otherwise("unchanged")
    )
    return after.join(previous_totals, _MONTHLY_KEY, "left").select(
        *_MONTHLY_KEY,
        coalesce("earlier", lit(0)).alias("admissions_before"),
        "total_admissions",
        "readmissions",
        "readmission_rate_pct",
        merge_action.alias("merge_action"),
    )
