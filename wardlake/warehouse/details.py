"""Validate and load diagnoses and medications, which arrive with their own keys but without constraint checks."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from wardlake.operators.joins import lookup_join
from wardlake.operators.pruning import prune_by_keys
from wardlake.operators.sizing import materialize_if_large
from wardlake.schema import DIAGNOSES, FOREIGN_KEYS, MEDICATIONS, Table
from wardlake.scratch import materialize, new_scratch_path
from wardlake.session import run_concurrently, union_all
from wardlake.sources.store import Draft, TableStore
from wardlake.warehouse.constraints import constraint_violation_conditions
from wardlake.warehouse.outcomes import (
    EXISTS,
    INSERTED,
    INVALID,
    ORPHAN,
    has_outcome,
    reject_on_violations,
)

DETAIL_TABLES = (DIAGNOSES, MEDICATIONS)
CONFLICT = "conflict"


def _versions(given: DataFrame, existing: DataFrame, table: Table) -> DataFrame:
    """Deduplicate incoming rows, add `row_count` and `is_stored`, and flag keys with conflicting versions."""
    tagged_dfs = [
        given.select(*table.columns, lit(False).alias("is_stored")),
        prune_by_keys(existing, given, table.key).select(
            *table.columns, lit(True).alias("is_stored")
        ),
    ]
    aggregates = count_if(~col("is_stored")).alias("row_count"), bool_or(
        "is_stored"
    ).alias("is_stored")
    salt = xxhash64(*table.columns).alias("salt")
    versions = materialize(
        union_all(tagged_dfs).groupBy(table.columns).agg(*aggregates, salt)
    )
    conflicting_keys = versions.groupBy(table.key).count().filter("count > 1")
    joined = lookup_join(
        versions.filter("row_count > 0"),
        conflicting_keys,
        table.key,
        "left",
        row_id="salt",
    )
    pending = joined.withColumns(
        dict.fromkeys(("outcome", "rejection_reason"), lit(None).cast("string"))
    )
    return reject_on_violations(
        pending, CONFLICT, {f"{table.key} has differing rows": isnotnull("count")}
    ).drop("count")


def _assign_outcomes(
    draft: Draft, given: DataFrame, table: Table, as_of: date
) -> DataFrame:
    """Return the `_versions` rows with an `outcome` and, if accepted, the surviving row's key as `kept_row_id`."""
    existing = draft[table.name]
    df = reject_on_violations(
        _versions(given, existing, table),
        INVALID,
        constraint_violation_conditions(table, table.columns, as_of),
    )
    for fk in (fk for fk in FOREIGN_KEYS if fk.child is table):
        parent_keys = draft[fk.parent.name].select(
            col(fk.parent.key).alias(fk.column), lit(True).alias("found")
        )
        df = lookup_join(
            df,
            parent_keys.distinct(),
            fk.column,
            "left",
            row_id="salt",
            sample_from=given,
        )
        is_orphan = isnotnull(fk.column) & isnull("found")
        df = reject_on_violations(
            df, ORPHAN, {f"{fk.column} is not among the {fk.parent.name}": is_orphan}
        ).drop("found")

    surviving_key = col(table.key)
    if table.unique:
        (unique_key,) = table.unique
        df = materialize_if_large(df)
        candidates = [
            prune_by_keys(existing, given, unique_key[0]).select(
                *unique_key, surviving_key.alias("stored_id")
            ),
            df.filter(isnull("outcome")).select(
                *unique_key, surviving_key.alias("given_id")
            ),
        ]
        survivor = coalesce(F.min("stored_id"), F.min("given_id")).alias("holder")
        df = lookup_join(
            df,
            union_all(candidates).groupBy(*unique_key).agg(survivor),
            unique_key,
            "left",
            row_id="salt",
        )
        surviving_key = col("holder")
    is_new = (surviving_key == col(table.key)) & ~col("is_stored")
    outcome = coalesce("outcome", when(is_new, INSERTED).otherwise(EXISTS))
    return df.withColumns(
        {"kept_row_id": when(isnull("outcome"), surviving_key), "outcome": outcome}
    )


def _load_detail_table(
    draft: Draft, given: DataFrame, table: Table, as_of: date, scratch: str
) -> DataFrame:
    if table.name not in draft:
        draft.clear(table.name, table.struct)
    classified = materialize(
        _assign_outcomes(draft, given, table, as_of), f"{scratch}/{table.name}"
    )
    draft.append(
        table.name, classified.filter(has_outcome(INSERTED)).select(table.columns)
    )
    rejected = classified.filter(~has_outcome(INSERTED, EXISTS)).select(
        *table.columns, "outcome", "rejection_reason"
    )
    quarantine = f"{table.name}_quarantine"
    draft.append(
        quarantine,
        rejected.subtract(draft[quarantine]) if quarantine in draft else rejected,
    )
    return classified.groupBy(
        lit(table.name).alias("table_name"), col(table.key).alias("row_id")
    ).agg(
        F.sum("row_count").alias("row_count"),
        *[F.min(name).alias(name) for name in ("outcome", "kept_row_id")],
    )


def load_details(
    warehouse: TableStore, given: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Load diagnoses and medications, keyed by table name, in one transaction and return the outcome per row key.

    Outcomes in order of precedence are `conflict` (rows with the same key differ), `invalid`, `orphan`, `exists` (the
    row is already stored, or another diagnosis has the same admission and code) and `inserted`. Exact duplicates are
    inserted once. Rows with the first three outcomes go to `<table>_quarantine` with their rejection reason.
    The load is idempotent for both the target and quarantine tables.
    """
    scratch = new_scratch_path(warehouse.spark, "details")
    with warehouse.change() as txn:
        loads = [
            partial(_load_detail_table, txn, given[table.name], table, as_of, scratch)
            for table in DETAIL_TABLES
        ]
        return union_all(run_concurrently(warehouse.spark, loads))
