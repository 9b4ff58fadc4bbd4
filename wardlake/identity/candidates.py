"""Candidate pair generation for patient matching, using blocking to bound the number of pairs per record.

Records share a block if their primary match fields (names and birth date) are equal or one typo apart, or if they share
a phone, email, address or insurance ID, regardless of those fields. Small blocks are compared pairwise. In large blocks,
every record is paired with the lowest-ranked one, and the block is also split into sub-blocks on other shared fields.
The result is independent of input order.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlake.operators.joins import lookup_join
from wardlake.scratch import materialize
from wardlake.session import union_all

PRIMARY_MATCH_FIELDS = ("first_name", "last_name", "birth_date")
IDENTIFIER_FIELDS = ("phone", "email", "address", "insurance_id")
EVIDENCE_FIELDS = ("gender", "blood_type", *IDENTIFIER_FIELDS)

MAX_PAIRWISE_BLOCK_SIZE = 16
# Maximum Levenshtein distance per field that is treated as a typo. A transposition counts as two edits.
MAX_EDITS = 2


def _day_month_invariant_key(birth_date: Column) -> Column:
    """Build a date key that is unchanged when day and month are swapped, since feeds use both orders."""
    year = birth_date.substr(1, 4)
    month = birth_date.substr(5, 2)
    day = birth_date.substr(7, 2)
    return concat(year, lit("/"), least(month, day), greatest(month, day))


def _typo_blocking_keys(field: Column, text: Column, context: Column) -> Column:
    """Build hashed blocking keys that overlap for field values with the same context and at most one typo between them.

    Deleting at most one character from each value covers a substitution, deletion, insertion or transposition.
    """
    variants = transform(
        sequence(lit(1), length(text) + 1), lambda pos: overlay(text, lit(""), pos, 1)
    )
    variants = when(
        field == "birth_date", array_append(variants, _day_month_invariant_key(text))
    ).otherwise(variants)
    return array_distinct(
        transform(variants, lambda variant: xxhash64(context, field, variant))
    )


def _filter_shared_values(df: DataFrame, column: str, row_id: str) -> DataFrame:
    """Keep rows whose `column` value occurs more than once, adding the occurrence count as `size`."""
    shared_values = df.groupBy(column).agg(count("*").alias("size")).filter("size > 1")
    return lookup_join(df, shared_values, column, row_id=row_id)


def _hash_fields(*fields: str) -> Column:
    return xxhash64(*[concat_ws("=", lit(field), field) for field in fields])


def _build_primary_blocks(records: DataFrame) -> DataFrame:
    """Return `rank` and `block` for records whose primary match fields are equal or differ by one typo in one field."""

    def build_field_struct(name: str) -> Column:
        context = _hash_fields(
            *[other for other in PRIMARY_MATCH_FIELDS if other != name]
        )
        return struct(
            lit(name).alias("part"), col(name).alias("text"), context.alias("context")
        )

    keyed_records = records.select(
        "rank",
        *PRIMARY_MATCH_FIELDS,
        _hash_fields(*PRIMARY_MATCH_FIELDS).alias("spelling"),
    )
    key_counts = materialize(
        keyed_records.groupBy("spelling", *PRIMARY_MATCH_FIELDS).count()
    )
    field_values = key_counts.select(
        "spelling", inline(array(*map(build_field_struct, PRIMARY_MATCH_FIELDS)))
    )
    typo_key = explode(_typo_blocking_keys(col("part"), col("text"), col("context")))
    typo_blocks = materialize(
        _filter_shared_values(field_values, "context", "spelling").select(
            "spelling", typo_key.alias("block")
        )
    )
    exact_blocks = key_counts.filter("count > 1").select(
        "spelling", col("spelling").alias("block")
    )
    blocks = (
        _filter_shared_values(typo_blocks, "block", "spelling")
        .drop("size")
        .unionByName(exact_blocks)
    )
    return lookup_join(keyed_records, blocks, "spelling", row_id="rank").select(
        "rank", "block"
    )


def _detail_blocking_keys(*context_cols: str) -> Column:
    keys = [
        when(isnotnull(field), xxhash64(*context_cols, lit(field), field))
        for field in IDENTIFIER_FIELDS
    ]
    return array_compact(array(*keys))


def _refine_blocks(members: DataFrame) -> DataFrame:
    """Split blocks into sub-blocks on each identifier, on gender and blood type, and on all evidence fields together.

    Identifier-based blocks are also split on each primary match field, allowing one typo.
    """
    evidence_keys = array(
        xxhash64("block", "gender", "blood_type"), xxhash64("block", *EVIDENCE_FIELDS)
    )
    typo_keys = [
        when(
            col("by_detail"), _typo_blocking_keys(lit(field), col(field), col("block"))
        )
        for field in PRIMARY_MATCH_FIELDS
    ]
    keys = flatten(
        array_compact(array(_detail_blocking_keys("block"), evidence_keys, *typo_keys))
    )
    return members.select("rank", explode(array_distinct(keys)).alias("block"))


def _pair_within_blocks(members: DataFrame) -> DataFrame:
    """Return rank pairs (`a`, `b`): all pairs in a small block, and the lowest rank with each other in a large one."""
    small_blocks = members.filter(col("size") <= MAX_PAIRWISE_BLOCK_SIZE)
    large_blocks = members.filter(col("size") > MAX_PAIRWISE_BLOCK_SIZE)
    anchors = small_blocks.select("block", col("rank").alias("a")).union(
        large_blocks.groupBy("block").agg(F.min("rank"))
    )
    return (
        lookup_join(members, anchors, "block", row_id="rank")
        .filter("a < rank")
        .select("a", col("rank").alias("b"))
    )


def _is_plausible_match() -> Column:
    """Check if typos, nulls or a last name change explain the differences. Rejects relatives who share identifiers."""

    def is_similar(field: str) -> Column:
        left = col(f"kept.{field}")
        right = col(f"other.{field}")
        distance = levenshtein(left, right, MAX_EDITS)
        is_close = (distance >= 0) & (
            2 * distance <= greatest(length(left), length(right)) + 1
        )
        return (
            is_close
            | (_day_month_invariant_key(left) == _day_month_invariant_key(right))
            if field == "birth_date"
            else is_close
        )

    def count_true(conditions: list[Column]) -> Column:
        return sum(coalesce(condition.cast("int"), lit(0)) for condition in conditions)

    first_name_match, _, birth_date_match = field_matches = [
        is_similar(field) for field in PRIMARY_MATCH_FIELDS
    ]
    is_compatible = reduce(
        and_, [coalesce(match, lit(True)) for match in field_matches]
    ) | (first_name_match & birth_date_match)
    shared_id_count = count_true(
        [col(f"kept.{field}") == col(f"other.{field}") for field in IDENTIFIER_FIELDS]
    )
    return is_compatible & ((count_true(field_matches) >= 2) | (shared_id_count >= 2))


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Return candidate pairs of ranked records as the structs `kept` (lower rank) and `other` (higher rank)."""
    identifier_blocks = records.select(
        "rank",
        explode(_detail_blocking_keys()).alias("block"),
        lit(True).alias("by_detail"),
    )
    members = materialize(
        _filter_shared_values(
            materialize(union_all([identifier_blocks, _build_primary_blocks(records)])),
            "block",
            "rank",
        )
    )
    large_blocks = members.filter(col("size") > MAX_PAIRWISE_BLOCK_SIZE).join(
        records, "rank"
    )
    sub_blocks = materialize(
        _filter_shared_values(
            materialize(_refine_blocks(large_blocks)), "block", "rank"
        )
    )
    rank_pairs = materialize(
        _pair_within_blocks(members).union(_pair_within_blocks(sub_blocks)).distinct()
    )

    record_struct = struct(*records.columns)
    with_kept = lookup_join(
        rank_pairs,
        records.select(col("rank").alias("a"), record_struct.alias("kept")),
        "a",
        row_id="b",
    )
    pairs = with_kept.join(
        records.select(col("rank").alias("b"), record_struct.alias("other")), "b"
    )
    return pairs.filter(_is_plausible_match()).drop("a", "b")
