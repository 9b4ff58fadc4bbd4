"""Check stored tables against the schema. Parquet enforces no constraints, and some tables bypass the load."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from wardlake.functions.text import first_matching_label
from wardlake.operators.joins import lookup_join
from wardlake.schema import FOREIGN_KEYS, WAREHOUSE_TABLES, ForeignKey, Table
from wardlake.scratch import materialize
from wardlake.session import union_all
from wardlake.sources.store import ROW_INDEX_COLUMN, Snapshot
from wardlake.warehouse.constraints import (
    disallowed_value_conditions,
    missing_value_conditions,
    overlong_value_conditions,
)


def _find_violations(
    snapshot: Snapshot, table: Table, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per table row and matching condition. Valid rows are filtered out before the explode."""
    invalid = snapshot[table.name].filter(isnotnull(first_matching_label(conditions)))
    violation = explode(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    id_columns = [lit(table.name).alias("table_name"), col(table.key).alias("row_id")]
    return invalid.select(*id_columns, violation.alias("finding")).filter(
        isnotnull("finding")
    )


def _count_violations(violations: Sequence[DataFrame]) -> DataFrame:
    return (
        union_all(violations)
        .groupBy("table_name", "row_id", "finding")
        .agg(count("*").alias("violations"))
    )


def check_value_rules(snapshot: Snapshot, as_of: date) -> DataFrame:
    """Find rows that violate an allowed-value, range or cross-column rule. Each rule is named after its column."""
    violations = [
        _find_violations(snapshot, table, disallowed_value_conditions(table, as_of))
        for table in WAREHOUSE_TABLES
    ]
    return _count_violations(violations).withColumnRenamed("finding", "rule")


def check_required_and_widths(snapshot: Snapshot) -> DataFrame:
    """Find nulls in required columns and strings that exceed their column's maximum length."""

    def build_conditions(table: Table) -> dict[str, Column]:
        checks = {
            "null": missing_value_conditions(table),
            "too_long": overlong_value_conditions(table),
        }
        return {
            f"{column} {check}": expr
            for check, conditions in checks.items()
            for column, expr in conditions.items()
        }

    parts = split("finding", " ")
    return _count_violations(
        [
            _find_violations(snapshot, table, build_conditions(table))
            for table in WAREHOUSE_TABLES
        ]
    ).select(
        "table_name",
        "row_id",
        parts[0].alias("column_name"),
        parts[1].alias("problem"),
        "violations",
    )


def _get_unique_keys(table: Table) -> list[tuple[str, ...]]:
    return [(table.key,), *table.unique]


def _with_key_hashes(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return one row per table row and unique key, with `key_number` and `key_hash`. Keys with a null are skipped."""
    hashes = [
        when(reduce(and_, map(isnotnull, key)), xxhash64(lit(index), *key))
        for index, key in enumerate(_get_unique_keys(table))
    ]
    df = snapshot.with_row_index(table.name).select(
        "*", posexplode(array(*hashes)).alias("key_number", "key_hash")
    )
    return df.filter(isnotnull("key_hash"))


def _count_row_versions(
    snapshot: Snapshot, table: Table, duplicate_hashes: DataFrame
) -> DataFrame:
    """Count the occurrences of each distinct row whose key hash is in `duplicate_hashes`."""

    def build_key_struct(key: tuple[str, ...]) -> Column:
        value = concat_ws("|", *[col(column).cast("string") for column in key])
        labels = {"table_name": table.name, "key_name": "|".join(key)}
        return struct(
            *[lit(label).alias(name) for name, label in labels.items()],
            value.alias("key_value"),
        )

    candidates = lookup_join(
        _with_key_hashes(snapshot, table),
        duplicate_hashes,
        "key_hash",
        "left_semi",
        row_id=ROW_INDEX_COLUMN,
    )
    key = get(array(*map(build_key_struct, _get_unique_keys(table))), "key_number")
    return (
        candidates.groupBy("key_number", *table.columns)
        .count()
        .withColumn("key", key)
        .select("key.*", "count")
    )


def check_unique_keys(snapshot: Snapshot) -> DataFrame:
    """Find duplicate key values, with the total and distinct row counts for each.

    The first pass shuffles only a hash per key. Actual key values and full rows are compared only for duplicate hashes.
    """
    hashes = union_all(
        _with_key_hashes(snapshot, table).select(
            lit(index).alias("table_number"), "key_hash"
        )
        for index, table in enumerate(WAREHOUSE_TABLES)
    )
    duplicate_hashes = materialize(
        hashes.groupBy(hashes.columns).count().filter(col("count") > 1).drop("count")
    )
    table_indices = sorted(
        index
        for (index,) in duplicate_hashes.select("table_number").distinct().collect()
    )
    version_counts = [
        _count_row_versions(
            snapshot,
            WAREHOUSE_TABLES[index],
            duplicate_hashes.filter(col("table_number") == index),
        )
        # If there are no duplicates, use the first table so that the empty result still has a schema.
        for index in table_indices or [0]
    ]
    return (
        union_all(version_counts)
        .groupBy("table_name", "key_name", "key_value")
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .filter(col("row_count") > 1)
    )


def check_foreign_keys(snapshot: Snapshot) -> DataFrame:
    """Find foreign key values with no matching parent row. Null keys are ignored."""

    def find_orphans(fk: ForeignKey) -> DataFrame:
        referenced_keys = (
            snapshot[fk.child.name]
            .filter(isnotnull(fk.column))
            .groupBy(col(fk.column).alias("missing_key"))
            .agg(
                count("*").alias("orphan_rows"),
                F.min(fk.child.key).alias("first_row_id"),
            )
        )
        parent_keys = snapshot[fk.parent.name].select(
            col(fk.parent.key).alias("missing_key")
        )
        return referenced_keys.join(parent_keys, "missing_key", "left_anti").select(
            lit(fk.child.name).alias("child_table"),
            lit(fk.column).alias("key_column"),
            "missing_key",
            lit(fk.parent.name).alias("parent_table"),
            "orphan_rows",
            "first_row_id",
        )

    return union_all(find_orphans(fk) for fk in FOREIGN_KEYS)
