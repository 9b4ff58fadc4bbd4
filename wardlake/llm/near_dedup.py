"""Near-duplicate detection with MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are deduplicated first, so the cost of a duplicate group is linear in its size.
2. Each bucket member is compared with a single hub, using their full shingle sets: n members produce n - 1 pairs.
3. Two members may be similar to each other but not to their hub. Buckets that still span several connected components
   therefore go through an exact similarity join, which also uses hubs and is keyed on the rarest shared shingles.

No bucket is capped or collected into one task. A similar pair is missed only if its sets match in no LSH band.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from wardlake.llm.corpus import (
    filter_by_verdicts,
    row_key,
    repartition_if_small,
    select_texts,
)
from wardlake.llm.minhash import banding_for, full_shingle_sets, compute_sketches
from wardlake.operators.components import connected_components_by_min_node
from wardlake.operators.joins import lookup_join
from wardlake.scratch import materialize, materialize_and_clean_up

# Initial number of hubs per shingle in the exact search. It is multiplied on each pass until no candidates remain.
FIRST_STARS = 64
HUB_GROWTH_FACTOR = 16


def _link_exact_duplicates(sketches: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the smallest `doc_id` with the same shingle set."""
    representatives = distinct_sets.filter("copies > 1").select(
        "set_key", col("doc_id").alias("b")
    )
    doc_keys = sketches.select("set_key", col("doc_id").alias("a"))
    return (
        lookup_join(doc_keys, representatives, "set_key", row_id="a")
        .filter("a != b")
        .select("a", "b")
    )


def _get_bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Return `bucket`, `size` and `doc_id` for buckets with at least two members.

    The `company` column is the total size of all such buckets that contain the document.
    """
    members = distinct_sets.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    members = lookup_join(members, shared_buckets, "bucket", row_id="doc_id")
    return members.withColumn(
        "company", F.sum("size").over(Window.partitionBy("doc_id"))
    )


def _pair_with_bucket_hubs(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's `hub`: the member with the highest `company`, usually the original."""
    hubs = members.groupBy("bucket").agg(
        F.max(struct("company", "doc_id"))["doc_id"].alias("hub")
    )
    pairs = lookup_join(members, hubs, "bucket", row_id="doc_id")
    return pairs.filter("doc_id != hub").select("doc_id", "hub").distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return an edge for each (`doc_id`, `hub`) pair whose exact Jaccard similarity meets the threshold."""
    pairs = materialize(pairs)
    hub_sets = shingle_sets.select(
        col("doc_id").alias("hub"), col("shingles").alias("hub_shingles")
    )
    with_doc_set = pairs.join(shingle_sets.select("doc_id", "shingles"), "doc_id")
    with_both_sets = lookup_join(
        with_doc_set, hub_sets, "hub", row_id="doc_id", sample_from=pairs
    )
    overlap = F.size(array_intersect("shingles", "hub_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("hub_shingles")
    is_similar = (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    return with_both_sets.filter(is_similar).select(
        col("doc_id").alias("a"), col("hub").alias("b")
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.drop("component").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return `doc_id` and `component` for members of buckets where an unchecked pair could merge two components."""
    eligible = members.filter("size > 2").select("bucket", "doc_id")
    labelled = _with_component(eligible, components)
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = lookup_join(
        labelled,
        mixed_buckets,
        "bucket",
        "left_semi",
        row_id="doc_id",
        sample_from=eligible,
    )
    return unresolved.select("doc_id", "component").distinct()


def _build_prefix_postings(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of the shingles that could be the rarest one a set shares with a similar set.

    The overlap is then limited to that shingle and the more frequent ones, so `reach` is an upper bound on the size of
    a matching set. This is the prefix and positional filter of Xiao, Wang, Lin and Yu (2008): it has no false
    negatives and prunes documents that share only boilerplate.
    """
    size = F.size("shingles").cast("long").alias("size")
    shingles = shingle_sets.select(
        "doc_id", "set_key", "component", size, explode("shingles").alias("shingle")
    )
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id", "set_key").orderBy(
        desc("count"), "shingle"
    )
    overlap = row_number().over(frequency_window).cast("long")
    ranked = lookup_join(
        shingles, shared_shingles, "shingle", row_id="doc_id"
    ).withColumn("overlap", overlap)
    max_match_size = expr(
        f"overlap * {threshold.numerator + threshold.denominator} div {threshold.numerator} - size"
    )
    postings = ranked.select(
        "shingle", "doc_id", "component", "size", max_match_size.alias("reach")
    )
    return postings.filter(
        col("reach") * threshold.denominator >= col("size") * threshold.numerator
    )


def _with_hubs(postings: DataFrame, num_hubs: int) -> DataFrame:
    """Keep shingles that span multiple components and flag about `num_hubs` documents per shingle with `is_hub`.

    Hubs are sampled from the documents outside the shingle's largest component, which `strays` counts. `is_last` is
    true when all of those documents have been selected as hubs.
    """
    component_stats = postings.groupBy("shingle", "component").agg(
        count("*").alias("members"), F.min("size").alias("smallest")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("members", "component"))["component"].alias("largest"),
        (F.sum("members") - F.max("members")).alias("strays"),
        F.min("smallest").alias("smallest"),
    )
    joined = lookup_join(
        postings, shingle_stats.filter("strays > 0"), "shingle", row_id="doc_id"
    ).filter("reach >= smallest")
    is_sampled = pmod(xxhash64("doc_id", lit(num_hubs)), col("strays")) < num_hubs
    is_hub = (col("component") != col("largest")) & is_sampled
    return joined.select(
        *postings.columns,
        is_hub.alias("is_hub"),
        (col("strays") <= num_hubs).alias("is_last"),
    )


def _pair_with_shingle_hubs(postings: DataFrame) -> DataFrame:
    """Pair each hub with documents in other components that share its shingle and satisfy the size bounds."""
    hubs = postings.filter("is_hub").select(
        "shingle", struct("doc_id", "component", "size", "reach").alias("hub")
    )
    pairs = lookup_join(postings, hubs, "shingle", row_id="doc_id").filter(
        "not is_hub or doc_id > hub.doc_id"
    )
    pairs = pairs.filter(
        "component != hub.component and size <= hub.reach and hub.size <= reach"
    )
    return pairs.select("doc_id", col("hub.doc_id").alias("hub")).distinct()


def _merge_linked_components(
    components: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Merge components linked by any pair of similar sets. Each pass skips pairs that are already connected."""
    postings = materialize(_build_prefix_postings(shingle_sets, threshold))
    num_hubs = FIRST_STARS
    while not postings.isEmpty():
        postings = materialize(_with_hubs(postings, num_hubs))
        edges = materialize(
            _verify_candidate_pairs(
                _pair_with_shingle_hubs(postings), shingle_sets, threshold
            )
        )
        if not edges.isEmpty():
            components = connected_components_by_min_node(
                edges.union(components.select("node", "component"))
            )
        remaining = postings.filter("not is_hub and not is_last").drop(
            "is_hub", "is_last"
        )
        if remaining.isEmpty():
            break
        postings = materialize(_with_component(remaining, components))
        num_hubs = num_hubs * HUB_GROWTH_FACTOR
    return components


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    dedup_aggs = (
        F.min("doc_id").alias("doc_id"),
        first("buckets").alias("buckets"),
        count("*").alias("copies"),
    )
    distinct_sets = materialize(valid_sketches.groupBy("set_key").agg(*dedup_aggs))
    members = materialize(_get_bucket_members(distinct_sets))

    # Recomputing shingles for the few candidates is cheaper than storing the shingle sets of all documents.
    candidates = materialize(members.select("doc_id").distinct())
    shingle_sets = full_shingle_sets(
        repartition_if_small(texts).join(candidates, "doc_id", "left_semi"), width
    )
    shingle_sets = materialize(shingle_sets.dropDuplicates(["doc_id", "set_key"]))

    edges = _link_exact_duplicates(valid_sketches, distinct_sets).union(
        _verify_candidate_pairs(
            _pair_with_bucket_hubs(members), shingle_sets, threshold
        )
    )
    components = connected_components_by_min_node(edges)
    return _merge_linked_components(
        components,
        materialize(
            shingle_sets.join(_find_unresolved_members(members, components), "doc_id")
        ),
        threshold,
    )


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    miss_probability: float = 1e-5,
) -> DataFrame:
    """Group documents that are linked, directly or transitively, by a Jaccard similarity of at least `threshold`.

    Documents are compared on their distinct shingles of `width` words, with A-Z lowercased; a shorter text is a single
    shingle. `miss_probability` is the false negative rate for a pair exactly at the threshold; the rate drops sharply
    at higher similarities. For each document, returns `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    group), `kept`, `row_key` and `n_rows`.

    Null or blank texts have no shingles and match nothing. Rows with a null id also match nothing and are kept with a
    null `component_id`. Rows with the same id and text are reported once and counted in `n_rows`; different texts with
    the same id are reported separately and share a group. Texts are never truncated, the threshold is inclusive, other
    columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    texts = select_texts(documents)

    def build_result() -> DataFrame:
        banding = banding_for(threshold, miss_probability)
        sketches = materialize(
            compute_sketches(
                repartition_if_small(texts).select("*", row_key()), width, banding
            )
        )
        components = _find_duplicate_components(
            texts, sketches, width, Fraction(threshold).limit_denominator()
        )
        row_counts = sketches.groupBy("row_key", "doc_id", "n_shingles").agg(
            count("*").alias("n_rows")
        )
        is_kept = col("doc_id").eqNullSafe(col("component")).alias("kept")
        return _with_component(row_counts, components).select(
            "doc_id",
            "n_shingles",
            col("component").alias("component_id"),
            is_kept,
            "row_key",
            "n_rows",
        )

    return materialize_and_clean_up(texts.sparkSession, build_result)


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicates` group, preserving all columns."""
    return filter_by_verdicts(
        documents, find_near_duplicates(documents, threshold, width)
    )
