"""Temperature mixing: reweight the sources of a corpus and sample from them up to a token budget.

A source with a fraction p of all tokens gets a weight proportional to p ** exponent. An exponent of 1 preserves the
original distribution and 0 weights all sources equally, so lowering it increases both the entropy of the weights and
how often the smallest source is repeated.

Each source is hash-partitioned into blocks, which are read in a new permutation every epoch until its quota is reached.
Planning uses only token counts, and no step collects a whole source, or the list of sources, in one place.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from wardlake.llm.corpus import repartition_if_small, unpack_row
from wardlake.llm.words import WHITE_SPACE
from wardlake.operators.joins import lookup_join
from wardlake.operators.ordering import with_exclusive_running_total
from wardlake.scratch import materialize

BLOCK_TOKENS = 1 << 14
# Each pass over the sources evaluates every midpoint that this many bisection steps could need.
HALVINGS_PER_PASS = 8
BISECTION_PASSES = 3


@dataclass(frozen=True)
class MixTarget:
    """Target size and constraints for a data mix.

    `budget` is the output size as a multiple of the corpus token count. `entropy` is the minimum entropy of the
    weights, relative to uniform weights; 1 requests the most uniform mix that `max_epochs` allows. `max_epochs` caps
    the number of passes over a source and takes precedence over `entropy`.
    """

    budget: float = 1.0
    entropy: float = 0.999
    max_epochs: float = 2.0

    def __post_init__(self):
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("The budget must be positive and cannot exceed max_epochs")
        if not 0 <= self.entropy <= 1:
            raise ValueError("The entropy is a share between 0 and 1")


def word_count() -> Column:
    """Count the words in `text` to approximate the token count without a tokenizer."""
    return regexp_count("text", lit(f"[^{WHITE_SPACE}]+"))


def _outcomes(totals: DataFrame, low: float, step: float, n_steps: int) -> list[Row]:
    """Compute the weight `entropy`, smallest source's `epochs` and number of `sources` for evenly spaced exponents."""
    grid = totals.withColumn("point", explode(sequence(lit(0), lit(n_steps))))
    exponent = low + col("point") * step
    mass = F.pow("total", exponent)
    outcomes = grid.groupBy("point").agg(
        (log(F.sum(mass)) - F.sum(mass * log(mass)) / F.sum(mass)).alias("entropy"),
        (F.max(mass / col("total")) / F.sum(mass) * F.sum("total")).alias("epochs"),
        count("*").alias("sources"),
    )
    return sorted(outcomes.collect())


def _bisect_exponent(
    totals: DataFrame, predicate: Callable[[Row], bool]
) -> list[tuple[float, Row]]:
    """Return the (exponent, outcome) pairs that bracket the point where `predicate` becomes false.

    If the predicate is always false or always true, return only the pair at 0 or 1, respectively.
    """
    low, step, n_steps = 0.0, 1.0, 1 << HALVINGS_PER_PASS
    for _ in range(BISECTION_PASSES):
        step /= n_steps
        outcomes = _outcomes(totals, low, step, n_steps)
        boundary = next(
            (outcome.point for outcome in outcomes if not predicate(outcome)),
            n_steps + 1,
        )
        bracket = [
            (low + outcome.point * step, outcome)
            for outcome in outcomes[max(boundary - 1, 0) : boundary + 1]
        ]
        if len(bracket) < 2:
            break
        low = bracket[0][0]
    return bracket


def choose_exponent(totals: DataFrame, target: MixTarget) -> float:
    """Return the largest exponent up to 1 that meets the entropy target, increased as needed to satisfy `max_epochs`.

    `totals` has one row per source, with a positive token count in `total`.
    """

    # Round away floating-point error, which depends on summation order.
    def exceeds_max_epochs(outcome: Row) -> bool:
        return round(outcome.epochs * target.budget - target.max_epochs, 12) > 0

    def meets_entropy_target(outcome: Row) -> bool:
        return (
            round(outcome.entropy - target.entropy * math.log(outcome.sources), 12) >= 0
        )

    bracket = _bisect_exponent(
        totals,
        lambda outcome: exceeds_max_epochs(outcome) or meets_entropy_target(outcome),
    )
    return next(
        (exponent for exponent, outcome in bracket if not exceeds_max_epochs(outcome)),
        1.0,
    )


def _compute_quotas(
    totals: DataFrame, exponent: float, target: MixTarget, block_tokens: int
) -> DataFrame:
    """Add each source's `source_weight`, token `quota` and number of `blocks`."""
    mass = F.pow("total", lit(exponent))
    total_mass, total_tokens = totals.agg(
        F.sum(mass.cast("decimal(28, 10)")).cast("double"), F.sum("total")
    ).first()
    weight = mass / lit(total_mass).cast("double")
    quota = F.round(weight * (target.budget * (total_tokens or 0))).cast("long")
    # Include the row count so that large numbers of empty rows cannot produce oversized blocks.
    n_blocks = ceil((col("total") + col("n_rows")) / block_tokens)
    return totals.select(
        "*",
        weight.alias("source_weight"),
        quota.alias("quota"),
        n_blocks.alias("blocks"),
    )


def _with_block(df: DataFrame, quotas: DataFrame, token_counts: DataFrame) -> DataFrame:
    with_quotas = lookup_join(
        df, quotas, "source", row_id="draw", sample_from=token_counts
    )
    return with_quotas.withColumn("block", pmod("draw", "blocks"))


def _build_epoch_schedule(
    token_counts: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Return the blocks to read in each epoch. A block that crosses the quota is read only up to `last_draw`."""
    bucketed = _with_block(token_counts, quotas, token_counts)
    blocks = (
        bucketed.groupBy("source", "block", "quota", "total")
        .agg(F.sum("tokens").alias("tokens"))
        .filter("quota > 0")
    )
    schedule = blocks.withColumn(
        "epoch", explode(sequence(lit(0), expr("int((quota - 1) div total)")))
    )
    schedule = schedule.withColumn(
        "turn", xxhash64(lit(seed), "source", "epoch", "block")
    )
    schedule = with_exclusive_running_total(
        schedule, "source", ["epoch", "turn", "block"], "tokens", "before"
    )
    block_quota = least("tokens", col("quota") - col("before"))
    position = (col("before") + block_quota / 2) / col("quota")
    schedule = materialize(
        schedule.filter("before <= quota").withColumns(
            {"room": block_quota, "mix_position": position}
        )
    )

    key_cols = ["source", "block", "epoch", "mix_position"]
    partial_blocks = bucketed.join(
        schedule.filter("room < tokens").select(*key_cols, "room"), ["source", "block"]
    )
    tokens_by_hash = partial_blocks.groupBy(*key_cols, "room", "draw").agg(
        F.sum("tokens").alias("tokens")
    )
    running_total = F.sum("tokens").over(Window.partitionBy(*key_cols).orderBy("draw"))
    within_quota = tokens_by_hash.withColumn("spent", running_total).filter(
        "spent <= room"
    )
    cutoffs = within_quota.groupBy(*key_cols).agg(F.max("draw").alias("last_draw"))
    return (
        schedule.filter("room = tokens")
        .select(*key_cols)
        .unionByName(cutoffs, allowMissingColumns=True)
    )


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Sample a data mix from documents with `doc_id`, `text` and `source`.

    `tokens` is the per-row token count and defaults to the word count.

    Returns one row each time a document is sampled: its input columns, then `epoch` (zero-based), `mix_position`,
    `source_weight` and `exponent`, which replace input columns of the same name. Sorting by `mix_position` (0 to 1)
    interleaves the blocks so that every range follows the target weights. A source never exceeds its quota and falls
    short by less than one document; within a source, document repeat counts differ by at most one.

    A null source is treated as a separate source. Null, empty and blank texts count as zero tokens and are sampled with
    their block; a source with no tokens gets no weight. Rows with the same id and text, including nulls, are all
    counted and sampled together. Documents are never truncated, so one that exceeds its source's quota is not sampled.
    Sources of equal size get equal weights, and empty input produces an empty result.
    """
    source = struct(col("source").alias("name")).alias("source")
    row_hash = xxhash64(lit(seed), "doc_id", "text").alias("draw")
    n_tokens = greatest(word_count() if tokens is None else tokens, lit(0)).cast("long")
    token_counts = materialize(
        repartition_if_small(documents).select(
            source, row_hash, n_tokens.alias("tokens")
        )
    )
    totals = token_counts.groupBy("source").agg(
        F.sum("tokens").alias("total"), count("*").alias("n_rows")
    )
    totals = materialize(totals.filter("total > 0"))
    exponent = choose_exponent(totals, target)
    quotas = materialize(_compute_quotas(totals, exponent, target, block_tokens))
    schedule = materialize(
        _build_epoch_schedule(token_counts, quotas, seed)
    ).withColumn("exponent", lit(exponent))

    bucketed = _with_block(
        documents.select(source, row_hash, struct("*").alias("row")),
        quotas,
        token_counts,
    )
    sampled = bucketed.join(schedule, ["source", "block"]).filter(
        "last_draw is null or draw <= last_draw"
    )
    return unpack_row(sampled, ["epoch", "mix_position", "source_weight", "exponent"])
