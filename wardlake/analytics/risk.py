"""Patient risk scores and tiers.

A score is a weighted sum of a patient's stay count, readmission count and mean length of stay. The care score uses
the rounded mean length of closed stays, so it is null for patients with only open stays; nulls rank first. The
coalesced score counts open stays as zero days, so it is never null.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    rint,
    struct,
)

from wardlake.analytics.measures import mean_length_of_stay, stay_measures, stay_totals
from wardlake.analytics.readmissions import with_refreshed_flags
from wardlake.functions.dates import age_on, days_between
from wardlake.functions.numbers import percent, ratio, scaled_ratio, integer_divide
from wardlake.functions.text import full_name, label_at
from wardlake.operators.ordering import (
    number_rows,
    compute_ntile_boundaries,
    ntile_from_position,
)
from wardlake.operators.sizing import materialize_if_large

# Tier labels from highest to lowest risk: CARE_TIERS for the care score, TIERS for all other rankings.
CARE_TIERS = ("High Risk", "Medium-High Risk", "Medium-Low Risk", "Low Risk")
TIERS = ("High Risk", "Medium-High", "Medium-Low", "Low Risk")
HIGH_RISK = TIERS[0]


@dataclass(frozen=True)
class RiskWeights:
    """Score weights in tenths of a point. Integer arithmetic keeps scores, ties and tiers exact."""

    per_stay: int = 10
    per_readmission: int = 30
    per_mean_day: int = 5

    def tenths_for_counts(self, readmissions_col: str = "flagged") -> Column:
        return (
            col("stays") * self.per_stay + col(readmissions_col) * self.per_readmission
        )


STANDARD_WEIGHTS = RiskWeights()


def care_score(
    weights: RiskWeights = STANDARD_WEIGHTS, readmissions_col: str = "flagged"
) -> Column:
    """Compute the care score from aggregated stay totals."""
    mean_los_tenths = scaled_ratio("days", "closed_stays", 1)
    return (
        weights.tenths_for_counts(readmissions_col) * 10
        + mean_los_tenths * weights.per_mean_day
    ) / 100


def history_columns() -> list[Column]:
    """Return the score's component columns, derived from aggregated stay totals."""
    return [
        col("stays").alias("total_admissions"),
        col("flagged").alias("total_readmissions"),
        mean_length_of_stay().alias("avg_los"),
    ]


def _coalesced_scores(admissions: DataFrame, weights: RiskWeights) -> DataFrame:
    """Return each patient's score, both exact (integer `tenths` + `fraction` of a tenth) and rounded (`hundredths`)."""
    stay_count = col("stays")
    weighted_days = coalesce("days", lit(0)) * weights.per_mean_day
    remainder = pmod(weighted_days, stay_count)
    score_parts = stay_totals(admissions, "patient_id").withColumns(
        {
            "tenths": weights.tenths_for_counts()
            + integer_divide(weighted_days - remainder, stay_count),
            "remainder": remainder,
        }
    )
    # Round negative scores relative to the next higher tenth so that halves still round away from zero.
    negative_offset = (col("tenths") < 0).cast("long")
    hundredths = (col("tenths") + negative_offset) * 10 + scaled_ratio(
        col("remainder") - negative_offset * stay_count, stay_count, 1
    )
    return score_parts.select(
        "patient_id",
        *history_columns(),
        "tenths",
        (col("remainder") / stay_count).alias("fraction"),
        hundredths.alias("hundredths"),
    )


def _rounded_score() -> Column:
    return (col("hundredths") / 100).alias("risk_score")


def _with_tiers(
    scored: DataFrame, order_by: Sequence[Column], labels: Sequence[str]
) -> DataFrame:
    """Add `risk_position` and `risk_tier`, using equal-sized tiers and breaking ties by ascending patient id."""
    ranked, row_count = number_rows(scored, [*order_by, "patient_id"], "risk_position")
    return ranked.withColumn(
        "risk_tier",
        label_at(labels, ntile_from_position("risk_position", row_count, len(labels))),
    )


def _select_demographics(
    patients: DataFrame, as_of: date, *extra_cols: str
) -> DataFrame:
    age = age_on("date_of_birth", as_of)
    return patients.select(
        "patient_id", full_name().alias("patient_name"), age.alias("age"), *extra_cols
    )


def _care_ranking(
    admissions: DataFrame, patients: DataFrame, as_of: date, weights: RiskWeights
) -> DataFrame:
    totals = stay_totals(admissions, "patient_id").join(
        _select_demographics(patients, as_of), "patient_id"
    )
    patient_cols = ["patient_id", "patient_name", "age"]
    scored = totals.select(
        *patient_cols,
        *history_columns(),
        care_score(weights).alias("risk_score"),
        "last_admission",
    )
    ranked = _with_tiers(scored, [desc_nulls_first("risk_score")], CARE_TIERS)
    return ranked.select(
        *scored.columns[:-1], "risk_tier", "last_admission", "risk_position"
    )


def patient_risk_tiers(
    admissions: DataFrame,
    patients: DataFrame,
    as_of: date,
    weights: RiskWeights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Return the care score and risk quartile for each admitted patient in `patients`."""
    return _care_ranking(admissions, patients, as_of, weights).drop("risk_position")


def risk_tier_drilldown(
    admissions: DataFrame,
    patients: DataFrame,
    as_of: date,
    tiers: Sequence[str] = (HIGH_RISK,),
    weights: RiskWeights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Return the `patient_risk_tiers` rows in the selected tiers, with each patient's overall rank."""
    if unknown := sorted(set(tiers) - set(CARE_TIERS)):
        raise ValueError(f"Unknown tiers {unknown}; choose from {CARE_TIERS}")
    return _care_ranking(admissions, patients, as_of, weights).filter(
        col("risk_tier").isin(*tiers)
    )


def _coalesced_ranking(admissions: DataFrame, weights: RiskWeights) -> DataFrame:
    return _with_tiers(
        _coalesced_scores(admissions, weights),
        [desc("tenths"), desc("fraction")],
        TIERS,
    )


def patient_risk_tiers_coalesced(
    admissions: DataFrame, weights: RiskWeights = STANDARD_WEIGHTS
) -> DataFrame:
    """Return the coalesced score and risk quartile for each patient id. Quartiles use the unrounded score."""
    return _coalesced_ranking(admissions, weights).select(
        "patient_id",
        "total_admissions",
        "total_readmissions",
        "avg_los",
        _rounded_score(),
        "risk_tier",
    )


def _order_by_tier(report: DataFrame) -> DataFrame:
    return report.orderBy(array_position(lit(list(TIERS)), col("risk_tier")))


def risk_tier_profile(patient_tiers: DataFrame) -> DataFrame:
    """Summarize `patient_risk_tiers_coalesced` by tier: patient count, share, and mean stays, readmissions and score."""
    totals = patient_tiers.groupBy("risk_tier").agg(
        count("*").alias("patient_count"),
        F.sum("total_admissions").alias("stays"),
        F.sum("total_readmissions").alias("flagged"),
        F.sum(rint(col("risk_score") * 100).cast("long")).alias("hundredths"),
    )
    global_window = Window.partitionBy()  # At most four rows, one per tier.
    report = totals.select(
        "risk_tier",
        "patient_count",
        percent(
            "patient_count", F.sum("patient_count").over(global_window), places=1
        ).alias("share_pct"),
        ratio("stays", "patient_count", 2).alias("mean_admissions"),
        ratio("flagged", "patient_count", 2).alias("mean_readmissions"),
        (scaled_ratio("hundredths", "patient_count", 0) / 100).alias("mean_risk_score"),
    )
    return _order_by_tier(report)


def high_risk_count(admissions: DataFrame) -> DataFrame:
    """Count top-tier patients. This is a quarter of admitted patients, rounded up, so no ranking is needed."""
    patient_count = count_distinct("patient_id")
    return admissions.agg(
        integer_divide(patient_count + len(TIERS) - 1, lit(len(TIERS))).alias(
            "high_risk_patients"
        )
    )


def admission_count_tiers(admissions: DataFrame) -> DataFrame:
    """Split patients into quartiles by admission count and return the totals for each quartile.

    Patients with equal counts are interchangeable here, so the quartiles are computed from a histogram of the counts.
    For N stays, the histogram has fewer than sqrt(2 N) rows.
    """
    per_patient = admissions.groupBy("patient_id").agg(count("*").alias("stays"))
    histogram = materialize_if_large(
        per_patient.groupBy("stays").agg(count("*").alias("patients"))
    )
    boundaries = compute_ntile_boundaries(
        histogram.agg(F.sum("patients")).first()[0] or 0, len(TIERS)
    )
    last_position = col("last_position")
    tier_overlaps = [
        struct(
            lit(tier).alias("risk_tier"),
            (
                least(last_position, lit(end))
                - greatest(last_position - col("patients"), lit(start))
            ).alias("in_tier"),
        )
        for tier, start, end in zip(TIERS, [0, *boundaries], boundaries)
    ]
    report = (
        histogram.withColumn(
            "last_position", F.sum("patients").over(Window.orderBy(desc("stays")))
        )
        .select("stays", inline(array(*tier_overlaps)))
        .filter(col("in_tier") > 0)
        .groupBy("risk_tier")
        .agg(
            F.sum("in_tier").alias("patient_count"),
            F.sum(col("in_tier") * col("stays")).alias("total_admissions"),
            F.min("stays").alias("min_admissions"),
            F.max("stays").alias("max_admissions"),
        )
    )
    return _order_by_tier(report)


def frequent_patients(
    admissions: DataFrame,
    patients: DataFrame,
    as_of: date,
    limit: int = 20,
    min_stays: int = 3,
) -> DataFrame:
    """Return the most frequently admitted patients in `patients`, with the days from first to last admission."""
    return (
        stay_totals(admissions, "patient_id")
        .filter(col("stays") >= min_stays)
        .join(_select_demographics(patients, as_of, "insurance_provider"), "patient_id")
        .select(
            "patient_id",
            "patient_name",
            "age",
            "insurance_provider",
            col("stays").alias("admission_count"),
            col("flagged").alias("total_readmissions"),
            "first_admission",
            "last_admission",
            days_between("first_admission", "last_admission").alias("days_as_patient"),
        )
        .orderBy(desc("admission_count"), "patient_id")
        .limit(limit)
    )


def risk_tier_migration(
    admissions: DataFrame, patients: DataFrame, weights: RiskWeights = STANDARD_WEIGHTS
) -> DataFrame:
    """Count patients by their care tier before and after the readmission flags are refreshed."""
    totals = (
        with_refreshed_flags(admissions)
        .groupBy("patient_id")
        .agg(*stay_measures(), count_if("previous_flag").alias("flagged_before"))
        .join(patients, "patient_id", "left_semi")
    )
    scored = totals.select(
        "patient_id",
        care_score(weights, "flagged_before").alias("score_before"),
        care_score(weights).alias("score_after"),
        (col("flagged") - col("flagged_before")).alias("newly_flagged"),
    )
    for suffix in ("before", "after"):
        ranked = _with_tiers(scored, [desc_nulls_first(f"score_{suffix}")], CARE_TIERS)
        scored = ranked.withColumnRenamed("risk_tier", f"tier_{suffix}").drop(
            "risk_position", f"score_{suffix}"
        )
    return scored.groupBy("tier_before", "tier_after").agg(
        count("*").alias("patient_count"),
        F.sum("newly_flagged").alias("newly_flagged_stays"),
    )


def tier_by_cut_points(score: Column, cut_points: Sequence[float]) -> Column:
    """Map a score to a tier using three ascending cut points. Also applies to new patients' scores."""
    return label_at(
        TIERS,
        len(TIERS) - sum((score > cut_point).cast("int") for cut_point in cut_points),
    )


def approx_risk_tiers(
    admissions: DataFrame,
    relative_error: float = 0.001,
    weights: RiskWeights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Assign tiers from approximate quartiles of the coalesced score, avoiding a sort. Equal scores share a tier."""
    scores = materialize_if_large(
        _coalesced_scores(admissions, weights).select("patient_id", _rounded_score())
    )
    quartiles = (25, 50, 75)
    cut_points = (
        scores.approxQuantile(
            "risk_score", [quartile / 100 for quartile in quartiles], relative_error
        )
        or [0.0] * 3
    )
    return scores.select(
        "*",
        tier_by_cut_points(col("risk_score"), cut_points).alias("risk_tier"),
        *[
            lit(cut_point).alias(f"cut_{quartile}")
            for quartile, cut_point in zip(quartiles, cut_points)
        ],
    )
