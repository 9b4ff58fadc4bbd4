"""Load one delivery of staged feeds within a warehouse transaction.

Outcomes and keys are computed from ids only. The full rows are shuffled once, to be staged with their decisions,
and the lineage and quarantine tables are derived from those files. Records are identified by `record_key`, so
deliveries may repeat or overlap: only new records and changed outcomes are added to the warehouse, lineage or
quarantine tables. `record_key` does not compress, so steps use `raw_id` instead wherever possible.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when, xxhash64

from wardlake.cleaning.feeds import (
    STANDARD_CLEANING,
    CleaningOptions,
    standardize_admissions,
    standardize_patients,
)
from wardlake.cleaning.quarantine import quarantine_table_name
from wardlake.functions.text import strip
from wardlake.operators.joins import lookup_join
from wardlake.operators.ordering import number_rows
from wardlake.operators.pruning import prune_by_keys
from wardlake.operators.sizing import is_small, materialize_if_large
from wardlake.schema import (
    ADMISSION_FEED,
    ADMISSIONS,
    DEPARTMENTS,
    DOCTORS,
    LAB_FEED,
    LAB_RESULTS,
    PATIENT_FEED,
    PATIENTS,
    Feed,
    Table,
)
from wardlake.scratch import COMPRESSION, materialize
from wardlake.session import (
    background_jobs,
    run_concurrently,
    create_small_dataframe,
    union_all,
)
from wardlake.sources.lineage import RECORD_KEY, as_staged
from wardlake.sources.store import Draft
from wardlake.warehouse.constraints import conform_to_schema
from wardlake.warehouse.crosswalk import CROSSWALK, update_crosswalk
from wardlake.warehouse.keys import (
    assign_missing_parents,
    classify_inserts,
    next_key_expr,
    get_min_key_per_source_id,
    next_key,
)
from wardlake.warehouse.layout import sort_for_write
from wardlake.warehouse.outcomes import (
    DECISION_COLUMNS,
    EXISTS,
    INSERTED,
    ORPHAN,
    RowCounts,
    has_outcome,
    outcomes_table_name,
    reject_on_violations,
)
from wardlake.warehouse.validation import (
    validate_admissions,
    validate_lab_results,
    validate_patients,
)

# Fallback for admissions with an unmatched department: name, type, floor and beds.
UNKNOWN_DEPARTMENT = ("Unknown", "General", 1, 1)

_DECISION_COLUMNS_WITH_ID = ["raw_id", *DECISION_COLUMNS]
# Prefix for the hidden columns that store each row's outcome and keys in the staging files.
_DECISION_PREFIX = "_decided_"


class QuarantineError(RuntimeError):
    """Raised when a strict load finds rows that violate a constraint or have no parent."""


@dataclass(frozen=True)
class LoadOptions:
    cleaning: CleaningOptions = STANDARD_CLEANING
    # Latest valid date of birth.
    as_of: date = field(default_factory=date.today)
    # Whether a missing feed, or an invalid or orphaned row, fails the whole load.
    strict: bool = False
    # Parent tables for which unmatched ids are assigned an arbitrary existing parent; see `assign_missing_parents`.
    assign_parents: tuple[str, ...] = ()


@dataclass(frozen=True)
class LoadRun:
    """Context shared by all feeds in a run. The caller commits or rolls back the transaction."""

    draft: Draft
    log_id: int
    now: datetime
    options: LoadOptions
    # Whether rows are appended to persistent staging tables, where orphans stay pending until their parents arrive.
    keeps_staging: bool = False


def _record_status_columns() -> dict[str, Column]:
    """Return expressions for a record's key and status, treating `inserted` and `exists` as the same status."""
    outcome = when(has_outcome(INSERTED), EXISTS).otherwise(col("outcome"))
    return {
        "_known_key": col(RECORD_KEY),
        "_known_outcome": outcome,
        "_known_reason": col("rejection_reason"),
    }


def _join_on_record_status(df: DataFrame, existing: DataFrame, how: str) -> DataFrame:
    # Spark sorts plain columns much faster than a struct of them.
    conditions = [
        value.eqNullSafe(col(name)) for name, value in _record_status_columns().items()
    ]
    return df.join(
        existing.withColumns(_record_status_columns()).select(
            *_record_status_columns()
        ),
        conditions,
        how,
    )


class FeedLoad(ABC):
    """Base class for loading one feed: validate on construction, `decide` and `mark`, then `insert` and `record`."""

    feed: ClassVar[Feed]
    table: ClassVar[Table]

    def __init__(self, run: LoadRun, raw: DataFrame):
        self.run = run
        self.draft = run.draft
        self.raw = raw
        self.stored = run.draft[self.table.name]
        self.first_key = next_key(self.stored, self.table.key)
        self.history = run.draft.get(outcomes_table_name(self.feed))
        validated = self.validate(
            as_staged(raw, self.feed), run.options.cleaning, run.options.as_of
        )
        self.rows = materialize(validated, compression=COMPRESSION)

    @abstractmethod
    def validate(
        self, staged: DataFrame, cleaning: CleaningOptions, as_of: date
    ) -> DataFrame:
        """Validate the staged rows and select only the columns needed downstream."""

    @abstractmethod
    def decide(self) -> DataFrame:
        """Assign each row's outcome and keys. New parent rows must already be inserted."""

    @abstractmethod
    def _new_rows(self, inserted: DataFrame) -> DataFrame:
        """Return the cleaned values and keys of the rows marked for insert."""

    def mark(self, decisions: DataFrame) -> DataFrame:
        """Write the staged rows as processed and return them as written, with their decisions in hidden columns."""
        table_name = self.feed.staged.name
        hidden_names = {
            column: _DECISION_PREFIX + column
            for column in decisions.columns
            if column != "raw_id"
        }
        # Force a sort-merge join: ids compress so well that Spark would otherwise broadcast millions of rows.
        joined = self.raw.join(
            decisions.withColumnsRenamed(hidden_names).hint("merge"), "raw_id", "left"
        )
        outcome = col(hidden_names["outcome"])
        status_columns = {
            column: when(~outcome.isin(INSERTED, EXISTS), col(hidden_names[column]))
            for column in DECISION_COLUMNS
        }
        should_retry = outcome.eqNullSafe(ORPHAN) & lit(self.run.keeps_staging)
        status_columns |= {
            "is_processed": ~should_retry,
            "log_id": lit(self.run.log_id).cast("long"),
        }
        processed = as_staged(
            joined, self.feed, keep=list(hidden_names.values())
        ).withColumns(status_columns)
        if self.run.keeps_staging:
            # Write pending rows to a separate partition, the only one that the next run has to rewrite.
            return self.draft.append_apart(
                table_name, processed, "is_processed", list(hidden_names.values())
            )
        self.draft.marks.pop(table_name, None)
        return self.draft.replace(table_name, processed, list(hidden_names.values()))

    def insert(self, processed: DataFrame) -> None:
        df = self._new_rows(processed.filter(_decision_column("outcome") == INSERTED))
        self.draft.append(
            self.table.name,
            sort_for_write(
                self.table.name, conform_to_schema(df, self.table, self.run.now)
            ),
        )

    def record(self, outcomes: DataFrame) -> None:
        """Append new and changed outcomes to the lineage table."""
        table_name = outcomes_table_name(self.feed)
        if self.history is None:
            self.draft.append(table_name, outcomes)
            return
        candidates = self._comparable(outcomes.filter(~has_outcome(INSERTED)))
        existing = self._comparable(self.history)
        changed = _join_on_record_status(
            candidates, prune_by_keys(existing, candidates, RECORD_KEY), "left_anti"
        )
        self._append_any(
            table_name,
            outcomes.filter(has_outcome(INSERTED)).union(materialize(changed)),
        )

    def _comparable(self, outcomes: DataFrame) -> DataFrame:
        """Return the outcomes that must be compared with the lineage table to detect changes."""
        return outcomes

    def quarantine(self, processed: DataFrame) -> None:
        """Upsert raw rejected records into quarantine with their latest reason, and remove those now loaded."""
        table_name = quarantine_table_name(self.feed)
        columns = [
            "log_id",
            *self.feed.staged.columns,
            "source_file",
            RECORD_KEY,
            *DECISION_COLUMNS,
        ]
        rejected = processed.filter(isnotnull("outcome")).select(columns)
        if table_name not in self.draft:
            self.draft.append(table_name, rejected)
            return
        joined = _join_on_record_status(
            rejected,
            prune_by_keys(self.draft[table_name], processed, RECORD_KEY),
            "full",
        )
        unmatched = joined.filter(isnull("outcome") | isnull("_known_outcome"))
        differences = materialize(
            unmatched.select("raw_id", col("_known_key").alias(RECORD_KEY))
        )
        unmatched_keys, new_ids = (
            differences.select(column).dropna() for column in (RECORD_KEY, "raw_id")
        )
        if not unmatched_keys.isEmpty():
            stale_keys = materialize(
                processed.select(RECORD_KEY).join(
                    unmatched_keys, RECORD_KEY, "left_semi"
                )
            )
            if not stale_keys.isEmpty():
                self.draft.replace(
                    table_name,
                    self.draft[table_name]
                    .join(stale_keys, RECORD_KEY, "left_anti")
                    .select(columns),
                )
        if not new_ids.isEmpty():
            self.draft.append(
                table_name,
                rejected.join(new_ids.hint("merge"), "raw_id", "left_semi").select(
                    columns
                ),
            )

    def _append_any(self, table_name: str, df: DataFrame) -> None:
        if not df.isEmpty():
            self.draft.append(table_name, df)

    def _link(
        self,
        df: DataFrame,
        parent_keys: DataFrame,
        parent: Table,
        sample_source: DataFrame,
    ) -> DataFrame:
        """Look up the parent key by source id (the first column of `parent_keys`) and mark unmatched rows as orphans.

        `sample_source` is a materialized DataFrame with the same source ids as `df`.
        """
        source_id = parent_keys.columns[0]
        parent_keys = prune_by_keys(parent_keys, sample_source, source_id)
        joined = lookup_join(
            df,
            parent_keys,
            source_id,
            "left",
            row_id="raw_id",
            sample_from=sample_source,
        )
        if parent.name in self.run.options.assign_parents:
            joined = assign_missing_parents(
                joined, self.draft[parent.name], parent.key, xxhash64(source_id)
            )
        return reject_on_violations(
            joined,
            ORPHAN,
            {f"{source_id} is not among the {parent.name}": isnull(parent.key)},
        )


def _select_decisions(classified: DataFrame, *extra_columns: str | Column) -> DataFrame:
    reason = when(~has_outcome(EXISTS), col("rejection_reason"))
    return classified.withColumn("rejection_reason", reason).select(
        *_DECISION_COLUMNS_WITH_ID, *extra_columns
    )


def _decision_column(column: str) -> Column:
    return col(_DECISION_PREFIX + column)


def _outcomes(processed: DataFrame) -> DataFrame:
    """Project processed staging rows to the lineage table's schema."""
    names = [
        column.removeprefix(_DECISION_PREFIX)
        for column in processed.columns
        if column.startswith(_DECISION_PREFIX)
    ]
    return processed.select(
        "log_id",
        "raw_id",
        RECORD_KEY,
        *[_decision_column(name).alias(name) for name in names],
    )


def _null_unless_inserted(*columns: str) -> list[Column]:
    is_inserted = has_outcome(INSERTED)
    return [when(is_inserted, col(column)).alias(column) for column in columns]


class PatientLoad(FeedLoad):
    """Inserts patients with a new source id and updates the crosswalk."""

    feed = PATIENT_FEED
    table = PATIENTS

    def validate(
        self, staged: DataFrame, cleaning: CleaningOptions, as_of: date
    ) -> DataFrame:
        return validate_patients(staged, cleaning, as_of).select(
            *_DECISION_COLUMNS_WITH_ID, "source_patient_id"
        )

    def decide(self) -> DataFrame:
        classified = classify_inserts(
            self.rows, self.stored, "source_patient_id", "patient_id", self.first_key
        )
        return _select_decisions(classified, "source_patient_id", "patient_id")

    def _new_rows(self, inserted: DataFrame) -> DataFrame:
        keys = {
            name: _decision_column(name) for name in ("source_patient_id", "patient_id")
        }
        return standardize_patients(inserted, self.run.options.cleaning).withColumns(
            keys
        )

    def insert(self, processed: DataFrame) -> None:
        crosswalk_task = partial(
            update_crosswalk, self.draft, self.stored, _outcomes(processed)
        )
        run_concurrently(
            self.draft.spark, [partial(super().insert, processed), crosswalk_task]
        )


class AdmissionLoad(FeedLoad):
    """Inserts admissions that have a new source id and reference an existing patient and doctor."""

    feed = ADMISSION_FEED
    table = ADMISSIONS

    def __init__(self, run: LoadRun, raw: DataFrame):
        super().__init__(run, raw)
        existing_id = F.min(
            when(col("department_name") == UNKNOWN_DEPARTMENT[0], col("department_id"))
        )
        fallback_exprs = [
            coalesce(existing_id, next_key_expr("department_id")),
            isnull(existing_id),
        ]
        self.fallback_id, self.fallback_is_new = (
            self.draft[DEPARTMENTS.name].agg(*fallback_exprs).first()
        )

    def validate(
        self, staged: DataFrame, cleaning: CleaningOptions, as_of: date
    ) -> DataFrame:
        ids = [
            "source_admission_id",
            "source_patient_id",
            "source_doctor_id",
            "department_name",
        ]
        return validate_admissions(staged, cleaning, as_of).select(
            *_DECISION_COLUMNS_WITH_ID, *ids, "length_of_stay"
        )

    def decide(self) -> DataFrame:
        if CROSSWALK in self.draft:
            patient_keys = self.draft[CROSSWALK].drop("link")
        else:
            patient_keys = get_min_key_per_source_id(
                self.draft[PATIENTS.name], "source_patient_id", "patient_id"
            )
        doctor_keys = get_min_key_per_source_id(
            self.draft[DOCTORS.name], "source_doctor_id", "doctor_id"
        )
        department_keys = get_min_key_per_source_id(
            self.draft[DEPARTMENTS.name], "department_name", "department_id"
        )
        df = self._link(
            self._link(self.rows, patient_keys, PATIENTS, self.rows),
            doctor_keys,
            DOCTORS,
            self.rows,
        )
        df = lookup_join(
            df,
            department_keys,
            "department_name",
            "left",
            row_id="raw_id",
            sample_from=self.rows,
        )
        extra_columns = ["patient_id", "doctor_id", "department_id", "length_of_stay"]
        df = df.withColumn(
            "department_id", coalesce("department_id", lit(self.fallback_id))
        )
        df = materialize_if_large(
            df.select(*_DECISION_COLUMNS_WITH_ID, "source_admission_id", *extra_columns)
        )
        classified = classify_inserts(
            df, self.stored, "source_admission_id", "admission_id", self.first_key
        )
        return _select_decisions(
            classified, *_null_unless_inserted("admission_id", *extra_columns)
        )

    def _new_rows(self, inserted: DataFrame) -> DataFrame:
        keys = {
            name: _decision_column(name)
            for name in ("admission_id", "patient_id", "doctor_id", "department_id")
        }
        admissions = standardize_admissions(inserted, self.run.options.cleaning)
        return admissions.withColumn(
            "source_admission_id", strip("admission_id")
        ).withColumns(keys)

    def insert(self, processed: DataFrame) -> None:
        def add_fallback_if_used() -> None:
            if (
                self.fallback_is_new
                and not processed.filter(
                    _decision_column("department_id") == self.fallback_id
                ).isEmpty()
            ):
                df = create_small_dataframe(
                    self.draft.spark,
                    [(self.fallback_id, *UNKNOWN_DEPARTMENT)],
                    DEPARTMENTS.struct[:5],
                )
                self.draft.append(
                    DEPARTMENTS.name, conform_to_schema(df, DEPARTMENTS, self.run.now)
                )

        run_concurrently(
            self.draft.spark, [partial(super().insert, processed), add_fallback_if_used]
        )


class LabLoad(FeedLoad):
    """Appends lab results that reference an existing admission.

    Lab results have no source id and can legitimately repeat, so a result is marked `exists` only if an earlier load
    inserted the same `record_key`.
    """

    feed = LAB_FEED
    table = LAB_RESULTS

    def validate(
        self, staged: DataFrame, cleaning: CleaningOptions, as_of: date
    ) -> DataFrame:
        # Keep the value columns because they are small and expensive to parse.
        df = validate_lab_results(staged, cleaning, as_of)
        return df.drop(RECORD_KEY) if self.history is None else df

    def decide(self) -> DataFrame:
        df = self.rows
        if self.history is not None:
            loaded_records = prune_by_keys(
                self.history.filter(has_outcome(INSERTED)), df, RECORD_KEY
            )
            loaded_records = (
                loaded_records.select(RECORD_KEY)
                .distinct()
                .withColumn("_loaded", lit(EXISTS))
            )
            df = df.join(loaded_records, RECORD_KEY, "left").withColumn(
                "outcome", coalesce("outcome", "_loaded")
            )
            source_admission_id = when(
                isnull("outcome"), col("source_admission_id")
            ).alias("source_admission_id")
            df = materialize_if_large(
                df.select(*_DECISION_COLUMNS_WITH_ID, source_admission_id)
            )
        resolved = df.filter(isnotnull("outcome"))
        pending = df.filter(isnull("outcome"))
        admission_keys = get_min_key_per_source_id(
            self.draft[ADMISSIONS.name], "source_admission_id", "admission_id"
        )
        joined = self._link(pending, admission_keys, ADMISSIONS, pending).select(
            *_DECISION_COLUMNS_WITH_ID, "admission_id"
        )
        # Sort inserted rows first so that they get consecutive keys. The other rows' numbers are discarded.
        sort_order = [when(isnull("outcome"), col("raw_id")).asc_nulls_last(), "raw_id"]
        numbered = number_rows(
            joined, sort_order, "lab_result_id", self.first_key
        ).rows.fillna({"outcome": INSERTED})
        classified = union_all([numbered, resolved.select(_DECISION_COLUMNS_WITH_ID)])
        return _select_decisions(
            classified, *_null_unless_inserted("lab_result_id", "admission_id")
        )

    def _new_rows(self, inserted: DataFrame) -> DataFrame:
        keys = _outcomes(inserted).select("raw_id", "lab_result_id", "admission_id")
        # Short-circuit when there is nothing to insert, or Spark would shuffle all the values for an empty join.
        valid = (
            self.rows.limit(0)
            if keys.isEmpty()
            else self.rows.filter(isnull("outcome"))
        )
        return valid.join(keys.hint("merge"), "raw_id")

    def _comparable(self, outcomes: DataFrame) -> DataFrame:
        # For lab results, `exists` is derived from the lineage table, so it needs no comparison.
        return outcomes.filter(~has_outcome(INSERTED, EXISTS))


def load_delivery(
    run: LoadRun, staged: Mapping[str, DataFrame], on_written: Callable[[str], None]
) -> tuple[dict[str, DataFrame], dict[str, RowCounts]]:
    """Load staged feeds in dependency order and return their outcomes and row counts, all keyed by feed name.

    `on_written` is called with each table's name after that table is written.
    """
    loader_classes = {
        cls.feed.name: cls for cls in (PatientLoad, AdmissionLoad, LabLoad)
    }
    if unknown_feeds := sorted(set(staged) - set(loader_classes)):
        raise ValueError(
            f"Unknown feeds {unknown_feeds}; there are {list(loader_classes)}"
        )
    outcomes_by_feed, count_futures = {}, {}
    with background_jobs(run.draft.spark) as submit:
        feed_names = [name for name in loader_classes if name in staged]
        # Validate only small feeds up front. A large feed saturates the cluster on its own, and deferring it avoids
        # wasted work if the run fails earlier.
        loader_futures = {
            name: submit(loader_classes[name], run, staged[name])
            for name in feed_names
            if is_small(staged[name])
        }
        for name in feed_names:
            loader = (
                loader_futures[name].result()
                if name in loader_futures
                else loader_classes[name](run, staged[name])
            )
            processed = loader.mark(loader.decide())
            outcomes = outcomes_by_feed[name] = _outcomes(processed)
            submit(loader.record, outcomes)
            submit(loader.quarantine, processed)
            count_futures[name] = submit(RowCounts.of, outcomes)
            loader.insert(processed)
            on_written(loader.table.name)
    counts = {name: future.result() for name, future in count_futures.items()}
    quarantined_counts = {
        name: totals.quarantined
        for name, totals in counts.items()
        if totals.quarantined
    }
    if run.options.strict and quarantined_counts:
        raise QuarantineError(
            f"Rows break a constraint or lack a parent: {quarantined_counts}"
        )
    return outcomes_by_feed, counts
