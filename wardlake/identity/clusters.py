"""Clustering of patient registrations using deterministic match rules that need no manual review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    lower,
    when,
)

from wardlake.cleaning.feeds import INSURANCE_ID_PLACEHOLDERS
from wardlake.functions.dates import parse_date
from wardlake.functions.text import strip_to_null
from wardlake.operators.components import connected_components
from wardlake.operators.dedup import mark_duplicates
from wardlake.operators.joins import lookup_join
from wardlake.scratch import materialize

# Two registrations belong to the same person if they match on all columns of any one rule.
MATCH_RULES = (
    ("source_id",),
    ("birth_date", "first_name", "last_name"),
    ("birth_date", "insurance_id"),
)


def policy_number() -> Column:
    """Return the trimmed insurance ID, or null if it is blank or a placeholder shared by many patients."""
    return strip_to_null("insurance_id", (*INSURANCE_ID_PLACEHOLDERS, "N/A"))


def _build_match_edges(registrations: DataFrame) -> DataFrame:
    """Build an edge from each row to the first row with the same match key, to avoid generating all pairs."""

    def build_match_key(rule_index: int, columns: tuple[str, ...]) -> Column:
        return when(isnotnull(concat(*columns)), array(lit(str(rule_index)), *columns))

    keys = explode(
        array(
            *[
                build_match_key(rule_index, columns)
                for rule_index, columns in enumerate(MATCH_RULES)
            ]
        )
    )
    keyed_records = registrations.select(
        col("raw_id").alias("b"), keys.alias("key")
    ).filter(isnotnull("key"))
    return mark_duplicates(keyed_records, ["key"], "b", "a").filter(isnotnull("a"))


def identity_clusters(patients_raw: DataFrame) -> DataFrame:
    """Assign every registration, including rejected ones, to a cluster by applying `MATCH_RULES` transitively.

    `cluster_id` is the cluster's lowest `raw_id`, and `source_ids` is its number of distinct source patient IDs.
    """
    registrations = materialize(
        patients_raw.select(
            "raw_id",
            strip_to_null("patient_id").alias("source_id"),
            parse_date("date_of_birth").cast("string").alias("birth_date"),
            lower(strip_to_null("first_name")).alias("first_name"),
            lower(strip_to_null("last_name")).alias("last_name"),
            policy_number().alias("insurance_id"),
        )
    )
    components = connected_components(
        _build_match_edges(registrations)
    ).withColumnRenamed("node", "raw_id")
    linked = materialize(
        registrations.select("raw_id", "source_id").join(components, "raw_id")
    )
    clusters = linked.groupBy("component").agg(
        F.min("raw_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_distinct("source_id").alias("source_ids"),
    )
    singletons = registrations.join(linked, "raw_id", "left_anti").select(
        "raw_id",
        col("raw_id").alias("cluster_id"),
        lit(1).cast("long").alias("cluster_size"),
        isnotnull("source_id").cast("long").alias("source_ids"),
    )
    return singletons.unionByName(
        lookup_join(linked, clusters, "component", row_id="raw_id").select(
            singletons.columns
        )
    )
