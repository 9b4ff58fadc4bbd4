"""Generate surrogate keys and map source system ids to them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
)

from wardlake.operators.joins import lookup_join
from wardlake.operators.ordering import number_rows
from wardlake.operators.pruning import prune_by_keys
from wardlake.schema import Table
from wardlake.session import union_all
from wardlake.sources.store import Snapshot
from wardlake.warehouse.outcomes import EXISTS, INSERTED, ORPHAN


def next_key_expr(key: str) -> Column:
    """Return an aggregate expression for the next surrogate key."""
    return coalesce(F.max(key), lit(0)) + 1


def next_key(existing: DataFrame, key: str) -> int:
    return existing.agg(next_key_expr(key)).first()[0]


def summarize_table_growth(
    before: Snapshot, after: Snapshot, tables: Sequence[Table]
) -> DataFrame:
    """Compare two snapshots and return each table's `rows_before`, `rows_after` and final `largest_key`."""

    def get_table_stats(table: Table) -> list[DataFrame]:
        table_name = lit(table.name).alias("table_name")
        row_count = count("*")
        return [
            before[table.name].agg(table_name, row_count.alias("rows_before")),
            after[table.name].agg(
                table_name,
                row_count.alias("rows_after"),
                F.max(table.key).alias("largest_key"),
            ),
        ]

    stats = union_all(df for table in tables for df in get_table_stats(table))
    return stats.groupBy("table_name").agg(
        *[F.max(column).alias(column) for column in stats.columns[1:]]
    )


def get_min_key_per_source_id(
    existing: DataFrame, source_id: str, key: str
) -> DataFrame:
    """Return the minimum surrogate key for each source id, ignoring null and empty ids."""
    return (
        existing.filter(col(source_id) != "")
        .groupBy(source_id)
        .agg(F.min(key).alias(key))
    )


def _resolve_surrogate_keys(
    df: DataFrame, existing: DataFrame, source_id: str, key: str, first_key: int
) -> DataFrame:
    """Map each source id in `df` to its existing `key`, or to a new key with the `raw_id` to insert in `_claim`."""
    id_dfs = [
        prune_by_keys(existing, df, source_id).select(source_id, key),
        df.select(
            source_id,
            "raw_id",
            when(isnull("outcome"), col("raw_id")).alias("fit_raw_id"),
        ),
    ]
    ids = (
        union_all(id_dfs)
        .groupBy(source_id)
        .agg(*[F.min(column).alias(column) for column in (key, "raw_id", "fit_raw_id")])
        .filter(isnotnull("raw_id"))
        .select(
            source_id,
            key,
            "raw_id",
            when(isnull(key), col("fit_raw_id")).alias("_claim"),
        )
    )
    numbered = number_rows(
        ids, [asc_nulls_last("_claim"), "raw_id"], "_number", first_key
    ).rows
    resolved_key = when(isnotnull("_claim"), col("_number")).otherwise(col(key))
    return numbered.select(source_id, resolved_key.alias(key), "_claim")


def classify_inserts(
    df: DataFrame, existing: DataFrame, source_id: str, key: str, first_key: int
) -> DataFrame:
    """Identify new rows and assign them consecutive surrogate keys in `raw_id` order.

    Rows with a null `outcome` are eligible for insert. For each source id not in `existing`, the first eligible row is
    marked `inserted`. Eligible rows and orphans whose id is already stored, or was inserted by an earlier row, are
    marked `exists` and get that row's `key`. All other rows keep their outcome and get a null key.
    """
    outcome = col("outcome")
    insert_raw_id = col("_claim")
    is_pending = outcome.isNull() | (outcome == ORPHAN)
    key_mapping = _resolve_surrogate_keys(
        df.filter(is_pending), existing, source_id, key, first_key
    )
    key_exists = isnotnull(key) & (
        insert_raw_id.isNull() | (insert_raw_id < col("raw_id"))
    )
    decision = (
        when(insert_raw_id == col("raw_id"), INSERTED)
        .when(is_pending & key_exists, EXISTS)
        .otherwise(outcome)
    )
    classified = lookup_join(
        df, key_mapping, source_id, "left", row_id="raw_id"
    ).withColumn("outcome", decision)
    return classified.withColumn(key, when(outcome.isin(INSERTED, EXISTS), col(key)))


def assign_missing_parents(
    df: DataFrame, parents: DataFrame, key: str, parent_index: Column
) -> DataFrame:
    """Fill null values of `key` with the parent at `parent_index` modulo the parent count, in key order.

    The resulting foreign keys are synthetic. Use this for demo warehouses and placeholder rosters, where every row
    should load.
    """
    numbered, parent_count = number_rows(
        parents.select(col(key).alias("_parent")), ["_parent"], "_slot", start=0
    )
    if not parent_count:
        return df
    indexed = df.withColumn("_slot", pmod(parent_index, lit(parent_count)))
    joined = lookup_join(indexed, numbered, "_slot", "left", row_id="raw_id")
    return joined.withColumn(key, coalesce(key, "_parent")).select(df.columns)
