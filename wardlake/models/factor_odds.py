"""Odds ratios for five candidate readmission risk factors, each adjusted for the others.

Five binary factors have 32 combinations, and the stay and readmission counts per combination are sufficient statistics
for logistic regression. Spark aggregates these counts in one job, which avoids scanning the data on every iteration.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wardlake.analytics.labs import lab_counts
from wardlake.analytics.measures import roll_up_totals, stay_totals
from wardlake.analytics.rates import SENIOR_AGE
from wardlake.functions.clinical import length_of_stay
from wardlake.functions.dates import age_on
from wardlake.session import create_small_dataframe

FACTORS = ("age_65_plus", "emergency", "long_stay", "icu", "high_abnormal_labs")
LONG_STAY_DAYS = 7
RIDGE_PENALTY = 0.0005
MAX_NEWTON_STEPS = 200


def build_factor_table(
    admissions: DataFrame,
    patients: DataFrame,
    departments: DataFrame,
    lab_results: DataFrame,
    as_of: date,
) -> DataFrame:
    """Aggregate `stays` and `flagged` by `FACTORS`, excluding stays with no matching patient or department."""
    high_abnormal_rate = col("abnormal_lab_count") * 2 >= col("lab_count")
    stay_factors = {
        "emergency": col("admission_type") == "Emergency",
        "long_stay": coalesce(length_of_stay() > LONG_STAY_DAYS, lit(False)),
        "high_abnormal_labs": coalesce(high_abnormal_rate, lit(False)),
    }
    stays = admissions.join(
        lab_counts(lab_results), "admission_id", "left"
    ).withColumns(stay_factors)
    age_flags = patients.select(
        "patient_id",
        (age_on("date_of_birth", as_of) >= SENIOR_AGE).alias("age_65_plus"),
    )
    icu_flags = departments.select(
        "department_id", (col("department_type") == "ICU").alias("icu")
    )
    totals = stay_totals(stays, "patient_id", "department_id", *stay_factors).join(
        age_flags, "patient_id"
    )
    totals = roll_up_totals(totals, "age_65_plus", "department_id", *stay_factors).join(
        icu_flags, "department_id"
    )
    return roll_up_totals(totals, *FACTORS).select(*FACTORS, "stays", "flagged")


def _fit_ridge_logistic(
    design: np.ndarray,
    stay_counts: np.ndarray,
    flagged_counts: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Minimise mean log loss plus `penalty` times the squared non-intercept coefficients, using Newton's method."""
    ridge = np.diag([0.0] + [2 * penalty * stay_counts.sum()] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (stay_counts * probability - flagged_counts)
            + ridge @ coefficients
        )
        hessian = (
            design.T * (stay_counts * probability * (1 - probability))
        ) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        # Damp the update, because a full Newton step can overshoot far from the minimum.
        coefficients -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-10:
            return coefficients
    raise ArithmeticError(
        f"The odds ratios did not converge in {MAX_NEWTON_STEPS} steps"
    )


def compute_odds_ratios(
    factor_table: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Return the stay count and odds ratio for each factor and the intercept. Empty unless both classes are present."""
    cells = np.array(sorted(factor_table.collect()), dtype=float).reshape(
        -1, len(FACTORS) + 2
    )
    design = np.insert(cells[:, :-2], 0, 1.0, axis=1)
    stay_counts = cells[:, -2]
    flagged_counts = cells[:, -1]
    rows = []
    if 0 < flagged_counts.sum() < stay_counts.sum():
        odds_ratios = np.exp(
            _fit_ridge_logistic(design, stay_counts, flagged_counts, penalty)
        )
        rows = zip(
            ("intercept", *FACTORS),
            (stay_counts @ design).astype(int).tolist(),
            odds_ratios.tolist(),
        )
    return create_small_dataframe(
        factor_table.sparkSession, rows, "term string, stays long, odds_ratio double"
    )
