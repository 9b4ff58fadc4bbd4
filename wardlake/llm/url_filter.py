"""URL filtering with allow/block rules and logistic regression, using only DataFrame operations.

Features are hashed character n-grams of a URL's host and path. Spark computes the features, loss and gradient; the
application holds only the fixed-size weight vector. Inference is a projection and requires no shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    inline,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from wardlake.llm.corpus import unpack_row
from wardlake.scratch import materialize

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
FEATURE_BUCKETS = 1 << 14
# Training has converged when no gradient component exceeds this in absolute value.
GRADIENT_TOLERANCE = 1e-3
MAX_EVALUATIONS = 200

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` up to `/`, `?` or `#`; empty if there is none."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def _hash_url_features(host: Column, path: Column, buckets: int) -> Column:
    def hash_ngrams(namespace: str, text: Column) -> Column:
        padded = concat(lit("^"), text, lit("$"))
        ngrams = concat(
            *[
                regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))"))
                for n in GRAM_LENGTHS
            ]
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(namespace), ngram), lit(buckets))
        )

    return array_distinct(
        concat(hash_ngrams("host", host), hash_ngrams("path", lower(path)))
    )


def _feature_value(features: Column) -> Column:
    """Return the per-feature value that L2-normalises a URL's feature vector, regardless of URL length."""
    return 1 / sqrt(greatest(size(features), lit(1)))


def _margin(features: Column, weights: np.ndarray) -> Column:
    # Sending one string to the JVM is much faster than sending thousands of literals, and Spark constant-folds it.
    coefficients = split(
        lit(",".join(f"{weight:.9g}" for weight in weights[:-1])), ","
    ).cast("array<double>")
    total = aggregate(
        features, lit(0.0), lambda acc, feature: acc + coefficients[feature]
    )
    return total * _feature_value(features) + float(weights[-1])


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: one per feature bucket, followed by the intercept."""

    weights: np.ndarray


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray
) -> np.ndarray:
    """Minimise `objective` by L-BFGS with backtracking line search, in far fewer passes than gradient descent."""
    loss, gradient = objective(weights)
    history, direction = [], -gradient
    for _ in range(MAX_EVALUATIONS):
        if np.abs(gradient).max() <= GRADIENT_TOLERANCE:
            return weights
        new_loss, new_gradient = objective(weights + direction)
        if new_loss > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
            continue
        history = [*history[-9:], (direction, new_gradient - gradient)]
        weights = weights + direction
        loss = new_loss
        gradient = new_gradient
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = direction + step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )
    raise ArithmeticError(f"The URL model did not converge in {MAX_EVALUATIONS} passes")


def train_url_model(
    labelled_df: DataFrame, buckets: int = FEATURE_BUCKETS, l2_penalty: float = 1e-4
) -> UrlModel:
    """Fit an L2-regularised logistic regression on all rows of a DataFrame with `url` and boolean `blocked` columns.

    Unlabelled rows are skipped, and rows are not deduplicated. With no labels, every URL scores 0.5 and is allowed.
    """
    url, features, label, margin = map(col, ("url", "features", "label", "margin"))
    encoded = _hash_url_features(extract_host(url), extract_path(url), buckets).alias(
        "features"
    )
    examples = materialize(
        labelled_df.select(
            encoded, col("blocked").cast("double").alias("label")
        ).dropna()
    )
    n_rows = max(examples.count(), 1)

    # Each row contributes to the gradient of its features and the intercept. An extra slot accumulates the loss.
    error = _sigmoid(margin) - label
    row_loss = greatest(margin, lit(0.0)) - margin * label + log1p(exp(-F.abs(margin)))
    slots = concat(features, array(lit(buckets), lit(buckets + 1)))
    terms = concat(
        array_repeat(error * _feature_value(features), size(features)),
        array(error, row_loss),
    )
    contributions = inline(arrays_zip(slots.alias("slot"), terms.alias("term")))
    # Decimal sums are independent of row order, which keeps training deterministic.
    exact_sum = F.sum(col("term").cast("decimal(24, 14)")).cast("double")

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scored = examples.withColumn("margin", _margin(features, weights))
        means = np.zeros(buckets + 2)
        for slot, total in (
            scored.select(contributions).groupBy("slot").agg(exact_sum).collect()
        ):
            means[slot] = total / n_rows
        return (
            means[-1] + l2_penalty / 2 * weights @ weights,
            means[:-1] + l2_penalty * weights,
        )

    return UrlModel(_minimise_lbfgs(objective, np.zeros(buckets + 1)))


def _match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return a struct with the longest matching `rule` and its `verdict`, or null if no rule matches."""
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] == ALLOW, rule)
    ):
        domain, slash, prefix = rule.partition("/")
        if not domain or rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule maps host/path to {ALLOW} or {BLOCK}, not {rule!r} to {rules[rule]!r}"
            )
        is_match = concat(lit("."), host).endswith(
            f".{domain.lower()}"
        ) & path.startswith(slash + prefix)
        cases.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """Classify each `url` by the longest matching rule; if none matches, block it when it scores above `threshold`.

    `rules` maps a host and path prefix, such as `example.org/es/`, to `allow` or `block`. Rules also match subdomains,
    and `block` takes precedence among rules of equal length. Returns the input with `host`, `path`, `rule` (nullable),
    `verdict` and `block_score` added, overwriting any existing columns with those names.

    A null URL, or one without `://`, has an empty host and path, matches no rule and is scored by the intercept alone.
    URLs are never truncated, duplicate rows are preserved, and empty input returns an empty result.
    """
    url, host, path = map(col, ("url", "host", "path"))
    parsed = pages.select(
        struct("*").alias("row"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    encoded = parsed.withColumns(
        {
            "features": _hash_url_features(host, path, len(model.weights) - 1),
            "match": _match_longest_rule(host, path, rules),
        }
    )
    scored = encoded.withColumn(
        "block_score", _sigmoid(_margin(col("features"), model.weights))
    )
    prediction = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    classified = scored.withColumns(
        {"rule": col("match.rule"), "verdict": coalesce("match.verdict", prediction)}
    )
    return unpack_row(classified, ["host", "path", "rule", "verdict", "block_score"])
