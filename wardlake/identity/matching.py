"""Probabilistic record linkage that proposes merges for records with typos in their names or birth dates.

Candidate pairs have similar names and birth dates. Each pair is scored on its evidence fields with an unsupervised
Fellegi-Sunter model (1969). The u-probabilities (agreement among non-matches) come from value frequencies, and
the m-probabilities (agreement among matches) are estimated by expectation maximization (EM).
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_format,
    exp,
    isnull,
    lit,
    lower,
    regexp_replace,
    right,
    struct,
    try_to_date,
    when,
    xxhash64,
)

from wardlake.cleaning.feeds import PATIENT_CLEANER
from wardlake.functions.text import first_matching_label, strip_to_null
from wardlake.identity.candidates import (
    EVIDENCE_FIELDS,
    PRIMARY_MATCH_FIELDS,
    candidate_pairs,
)
from wardlake.identity.clusters import policy_number
from wardlake.operators.ordering import number_rows
from wardlake.scratch import materialize
from wardlake.session import create_small_dataframe

DIFFERENCES = (*PRIMARY_MATCH_FIELDS, "several", "none")
# Number of trailing phone digits to compare, which excludes the country code. Use 0 to compare all digits.
PHONE_DIGITS = 10

MAX_ITERATIONS = 50_000
_TOLERANCE = 1e-8


def normalize_records(
    patients_raw: DataFrame, patients: DataFrame, phone_digits: int = PHONE_DIGITS
) -> DataFrame:
    """Union feed and warehouse records, normalizing case, whitespace and phone format. Invalid birth dates become null.

    `rank` orders records by content, with warehouse patients and complete primary match fields first. IDs only break ties.
    """
    digits = regexp_replace("phone", "[^0-9]+", "")

    def normalize(
        df: DataFrame, from_feed: bool, record_id_col: str, source_id_col: str
    ) -> DataFrame:
        return df.select(
            struct(
                lit(from_feed).alias("from_feed"), col(record_id_col).alias("id")
            ).alias("record"),
            strip_to_null(source_id_col).alias("source_id"),
            date_format("date_of_birth", "yyyyMMdd").alias("birth_date"),
            *[
                lower(strip_to_null(name)).alias(name)
                for name in ("first_name", "last_name", "email", "address")
            ],
            strip_to_null(
                right(digits, lit(phone_digits)) if phone_digits else digits
            ).alias("phone"),
            policy_number().alias("insurance_id"),
            "gender",
            "blood_type",
        )

    warehouse_records = normalize(patients, False, "patient_id", "source_patient_id")
    feed_records = normalize(
        PATIENT_CLEANER.standardized(patients_raw), True, "raw_id", "patient_id"
    )
    null_count = sum(isnull(field).cast("int") for field in PRIMARY_MATCH_FIELDS)
    sort_keys = [
        "record.from_feed",
        null_count,
        *PRIMARY_MATCH_FIELDS,
        xxhash64(*EVIDENCE_FIELDS),
        "source_id",
        "record.id",
    ]
    return number_rows(
        materialize(warehouse_records.unionByName(feed_records)), sort_keys, "rank"
    ).rows


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Label which primary match field differs and flag agreement per evidence field (null if either value is null)."""
    mismatches = {
        field: ~col(f"kept.{field}").eqNullSafe(col(f"other.{field}"))
        for field in PRIMARY_MATCH_FIELDS
    }
    differences = {
        "several": sum(mismatch.cast("int") for mismatch in mismatches.values()) > 1,
        **mismatches,
    }
    agreements = {
        field: col(f"kept.{field}") == col(f"other.{field}")
        for field in EVIDENCE_FIELDS
    }
    return pairs.withColumns(
        agreements
        | {"difference": coalesce(first_matching_label(differences), lit("none"))}
    )


def chance_agreement(records: DataFrame) -> dict[str, float]:
    """Estimate each evidence field's u-probability: the smoothed probability that two random records agree on it."""
    value_counts = (
        records.unpivot([], list(EVIDENCE_FIELDS), "detail", "value")
        .dropna()
        .groupBy("detail", "value")
        .count()
    )
    frequency = col("count").cast("double")
    totals = (
        value_counts.groupBy("detail")
        .agg(F.sum(frequency * (frequency - 1)), F.sum(frequency))
        .collect()
    )
    return dict.fromkeys(EVIDENCE_FIELDS, 0.5) | {
        field: (equal_pairs + 1) / (n * (n - 1) + 2) for field, equal_pairs, n in totals
    }


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter model with a match `prior` per difference type and m- and u-probabilities per evidence field."""

    prior: dict[str, float]
    match_agreement: dict[str, float]
    chance_agreement: dict[str, float]

    @classmethod
    def fit(
        cls, comparisons: DataFrame, u_probabilities: dict[str, float]
    ) -> "MatchModel":
        """Count candidate pairs per agreement pattern in Spark, then run EM on the driver (fewer than 4,000 patterns)."""
        patterns = sorted(
            comparisons.groupBy("difference", *EVIDENCE_FIELDS).count().collect(),
            key=str,
        )

        def build_indicator_matrix(predicate, labels) -> np.ndarray:
            indicators = [
                [predicate(row, label) for label in labels] for row in patterns
            ]
            return np.array(indicators, float).reshape(-1, len(labels))

        diff_type = build_indicator_matrix(
            lambda row, difference: row.difference == difference, DIFFERENCES
        )
        agree = build_indicator_matrix(
            lambda row, field: row[field] is True, EVIDENCE_FIELDS
        )
        disagree = build_indicator_matrix(
            lambda row, field: row[field] is False, EVIDENCE_FIELDS
        )
        counts = np.array([row["count"] for row in patterns], float)
        u = np.array([u_probabilities[field] for field in EVIDENCE_FIELDS])
        prior = np.full(len(DIFFERENCES), 0.5)
        m = np.full(len(EVIDENCE_FIELDS), 0.9)
        for _ in range(MAX_ITERATIONS):
            log_odds = (
                diff_type @ np.log(prior / (1 - prior))
                + agree @ np.log(m / u)
                + disagree @ np.log((1 - m) / (1 - u))
            )
            expected_matches = counts / (1 + np.exp(-log_odds))
            previous_params = np.concatenate([prior, m])
            # Smooth with one pseudo-observation at the initial values so rare patterns never reach probability 0 or 1.
            prior = (expected_matches @ diff_type + 0.5) / (counts @ diff_type + 1)
            m = (expected_matches @ agree + 0.9) / (
                expected_matches @ (agree + disagree) + 1
            )
            if np.abs(np.concatenate([prior, m]) - previous_params).max() < _TOLERANCE:
                return cls(
                    dict(zip(DIFFERENCES, prior.tolist())),
                    dict(zip(EVIDENCE_FIELDS, m.tolist())),
                    u_probabilities,
                )
        raise ArithmeticError(
            f"The match model did not converge in {MAX_ITERATIONS} iterations"
        )

    def probability(self) -> Column:
        """Return the match probability for each row produced by `compare_pairs`."""
        prior_log_odds = [
            when(col("difference") == diff_type, math.log(p / (1 - p)))
            for diff_type, p in self.prior.items()
        ]
        log_odds = coalesce(*prior_log_odds)
        for field in EVIDENCE_FIELDS:
            m = self.match_agreement[field]
            u = self.chance_agreement[field]
            agrees = col(field)
            log_odds += (
                when(agrees, math.log(m / u))
                .when(~agrees, math.log((1 - m) / (1 - u)))
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))

    def parameters(self) -> list[tuple[str, str, float]]:
        return [
            (name, subject, value)
            for name, values in vars(self).items()
            for subject, value in values.items()
        ]


def propose_merges(
    patients_raw: DataFrame,
    patients: DataFrame,
    min_probability: float,
    phone_digits: int = PHONE_DIGITS,
) -> tuple[DataFrame, DataFrame]:
    """Return merge proposals for manual review, along with the fitted model parameters.

    Feed rows that repeat a record's source ID, names and birth date are used to fit the model but need no review.
    """
    records = normalize_records(patients_raw, patients, phone_digits)
    comparisons = materialize(compare_pairs(candidate_pairs(records)))
    model = MatchModel.fit(comparisons, chance_agreement(records))

    def build_output_columns(side: str) -> list[Column]:
        record = col(side)
        return [
            when(record.record.from_feed, "patients_raw")
            .otherwise("patients")
            .alias(f"{side}_table"),
            record.record.id.alias(f"{side}_id"),
            concat_ws(" ", record.first_name, record.last_name).alias(f"{side}_name"),
            try_to_date(record.birth_date, "yyyyMMdd").alias(f"{side}_birth_date"),
        ]

    same_source_id = col("kept.source_id").eqNullSafe(col("other.source_id"))
    is_redelivery = (
        same_source_id & col("other.record.from_feed") & (col("difference") == "none")
    )
    proposals = comparisons.filter(~is_redelivery).select(
        *build_output_columns("kept"),
        *build_output_columns("other"),
        "difference",
        concat_ws(", ", *[when(col(field), field) for field in EVIDENCE_FIELDS]).alias(
            "agreeing_details"
        ),
        model.probability().alias("match_probability"),
    )
    parameters = create_small_dataframe(
        records.sparkSession,
        model.parameters(),
        "parameter string, subject string, value double",
    )
    return proposals.filter(col("match_probability") >= min_probability), parameters
