"""Delete rows according to the schema's ON DELETE rules to preserve referential integrity."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from wardlake.operators.joins import lookup_join
from wardlake.operators.sizing import materialize_if_large
from wardlake.schema import (
    ADMISSIONS,
    DOCTORS,
    FEEDS,
    FOREIGN_KEYS,
    LAB_FEED,
    LAB_RESULTS,
    PATIENTS,
    ForeignKey,
    Table,
)
from wardlake.scratch import materialize
from wardlake.session import run_concurrently, union_all
from wardlake.sources.store import ROW_INDEX_COLUMN, Draft, TableStore
from wardlake.warehouse.crosswalk import CROSSWALK
from wardlake.warehouse.layout import sort_for_write
from wardlake.warehouse.outcomes import outcomes_table_name

DELETED = "deleted"
BLOCKED = "blocked"
SET_NULL = "set_null"
DELETION_LOG = "deletion_log"

# Lineage tables that track each table's keys. Deleted keys must be removed from them, or later loads would
# reference the deleted rows or skip reloading them.
_LINEAGE_TABLES = {
    PATIENTS.name: CROSSWALK,
    LAB_RESULTS.name: outcomes_table_name(LAB_FEED),
}


class DeletionBatch:
    """A batch of deletes, each applied to the result of the previous ones. `store` rewrites each changed table once."""

    def __init__(self, txn: Draft):
        self._draft = txn
        self._remaining: dict[str, DataFrame] = {}
        self._actions: list[DataFrame] = []

    def delete_where(self, table: Table, condition: Column) -> None:
        """Delete rows matching `condition`, except those still referenced by a RESTRICT foreign key."""
        df = self._rows(table.name)
        if _get_referencing_foreign_keys(table, "restrict"):
            self.delete_keys(table, df.filter(condition))
            return
        self._remaining[table.name] = df.filter(~coalesce(condition, lit(False)))
        self._note(table, df.filter(condition), lit(DELETED))
        self._propagate(
            table,
            materialize_if_large(df.filter(condition).select(table.key).distinct()),
        )

    def delete_keys(self, table: Table, keys: DataFrame) -> None:
        """Delete rows whose key is in `keys`, except those still referenced by a RESTRICT foreign key."""
        key, df = table.key, self._rows(table.name)
        referenced_keys = [
            self._rows(fk.child.name).select(
                col(fk.column).alias(key), lit(True).alias("in_use")
            )
            for fk in _get_referencing_foreign_keys(table, "restrict")
        ]
        requested_keys = (
            union_all([keys.select(key, lit(False).alias("in_use")), *referenced_keys])
            .groupBy(key)
            .agg(
                bool_or("in_use").alias("blocked"),
                bool_or(~col("in_use")).alias("requested"),
            )
            .filter("requested")
        )
        candidates = materialize(
            df.select(key).join(requested_keys, key).select(key, "blocked")
        )
        self._note(table, candidates, when(col("blocked"), BLOCKED).otherwise(DELETED))
        deleted_keys = candidates.filter(~col("blocked")).select(key).distinct()
        self._remaining[table.name] = df.join(deleted_keys, key, "left_anti")
        self._propagate(table, deleted_keys)

    def store(self) -> DataFrame:
        """Write the changed tables in the transaction and append each row's action to the deletion log."""
        log = (
            union_all(self._actions)
            .groupBy("table_name", "row_id", "action")
            .agg(count("*").alias("row_count"))
        )
        writes = [
            partial(
                self._draft.replace,
                name,
                sort_for_write(name, df.drop(ROW_INDEX_COLUMN)),
            )
            for name, df in self._remaining.items()
        ]
        return run_concurrently(
            self._draft.spark, [partial(self._draft.append, DELETION_LOG, log), *writes]
        )[0]

    def _rows(self, name: str) -> DataFrame:
        return (
            self._remaining[name]
            if name in self._remaining
            else self._draft.with_row_index(name)
        )

    def _note(self, table: Table, df: DataFrame, action: Column) -> None:
        id_columns = [
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
        ]
        self._actions.append(df.select(*id_columns, action.alias("action")))

    def _propagate(self, table: Table, deleted_keys: DataFrame) -> None:
        is_parent_deleted = isnotnull("_parent_deleted")

        def flag_orphaned_rows(name: str, column: str) -> DataFrame:
            df = self._rows(name)
            parents = deleted_keys.select(
                col(table.key).alias(column), lit(True).alias("_parent_deleted")
            )
            joined = lookup_join(
                df,
                parents,
                column,
                "left",
                row_id=ROW_INDEX_COLUMN,
                sample_from=self._draft[name],
            )
            return joined.select(*df.columns, "_parent_deleted")

        for fk in _get_referencing_foreign_keys(table, "cascade", "set_null"):
            child = fk.child
            df = flag_orphaned_rows(child.name, fk.column)
            if fk.on_delete == "cascade":
                self._note(child, df.filter(is_parent_deleted), lit(DELETED))
                self._propagate(
                    child, df.filter(is_parent_deleted).select(child.key).distinct()
                )
                df = df.filter(~is_parent_deleted)
            else:
                self._note(child, df.filter(is_parent_deleted), lit(SET_NULL))
                df = df.withColumn(fk.column, when(~is_parent_deleted, col(fk.column)))
            self._remaining[child.name] = df.drop("_parent_deleted")
        if (lineage_table := _LINEAGE_TABLES.get(table.name)) in self._draft:
            lineage = self._remaining.get(lineage_table, self._draft[lineage_table])
            retained = lineage.filter(isnotnull(table.key)).join(
                deleted_keys, table.key, "left_anti"
            )
            self._remaining[lineage_table] = lineage.filter(
                isnull(table.key)
            ).unionByName(retained)


def _get_referencing_foreign_keys(
    parent: Table, *delete_rules: str
) -> list[ForeignKey]:
    return [
        fk
        for fk in FOREIGN_KEYS
        if fk.parent is parent and fk.on_delete in delete_rules
    ]


def purge(warehouse: TableStore, discharged_before: date) -> DataFrame:
    """Delete expired admissions, then their patients, then inactive doctors, and return the action taken per row.

    Patients and doctors that still have admissions are retained and logged as blocked. The other deletes proceed.
    """
    with warehouse.change() as txn:
        is_expired = col("discharge_date") < discharged_before
        batch = DeletionBatch(txn)
        batch.delete_where(ADMISSIONS, is_expired)
        batch.delete_keys(PATIENTS, txn[ADMISSIONS.name].filter(is_expired))
        batch.delete_where(DOCTORS, ~col("is_active"))
        return batch.store()


def get_table_and_dependants(table: Table) -> list[Table]:
    """Return the table and all tables that reference it, directly or transitively."""
    tables = [table]
    for parent in tables:
        tables.extend(
            fk.child
            for fk in FOREIGN_KEYS
            if fk.parent is parent and fk.child not in tables
        )
    return tables


def reset(warehouse: TableStore, table: Table = PATIENTS) -> None:
    """Truncate a table and its dependants for a reload, restarting their surrogate keys. No data is read or written.

    Their lineage tables are also truncated so that the same delivery can be loaded again.
    """
    table_names = [dependant.name for dependant in get_table_and_dependants(table)]
    lineage_tables = [
        outcomes_table_name(feed) for feed in FEEDS if feed.name in table_names
    ]
    if PATIENTS.name in table_names:
        lineage_tables.append(CROSSWALK)
    with warehouse.change() as txn:
        for name in [*table_names, *lineage_tables]:
            if name in txn:
                txn.clear(name)
