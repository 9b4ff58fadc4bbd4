"""Streaming metrics. Spark's state store holds the additive totals, which tasks pre-aggregate before the shuffle."""

from pyspark.sql import DataFrame

from wardlake.analytics.measures import (
    roll_up_totals,
    admission_month,
    department_names,
    rate_columns,
    stay_totals,
)
from wardlake.analytics.risk import (
    STANDARD_WEIGHTS,
    RiskWeights,
    care_score,
    history_columns,
)
from wardlake.scratch import materialize
from wardlake.sources.store import Draft
from wardlake.streaming.job import StreamJob

DEPARTMENT_MONTHLY_RATES = "department_monthly_rates"
PATIENT_RISK_SCORES = "patient_risk_scores"


def department_monthly_rates(
    admissions: DataFrame, departments: DataFrame
) -> StreamJob:
    """Maintain the readmission rate per month and department. Late-arriving stays count in their admission month."""

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        # Materialize first: a join may skip one input if the other is empty, but only a computed batch saves its state.
        enriched = materialize(batch).join(
            department_names(departments), "department_id"
        )
        group_keys = ["admission_month", "department_name"]
        txn.replace(
            DEPARTMENT_MONTHLY_RATES,
            roll_up_totals(enriched, *group_keys).select(*group_keys, *rate_columns()),
        )

    state_keys = ["admission_month", "department_id"]
    totals = stay_totals(admissions, admission_month(), "department_id").select(
        *state_keys, "stays", "flagged"
    )
    return StreamJob("department_monthly_rates", totals, process_batch, "complete")


def patient_risk_scores(
    admissions: DataFrame, weights: RiskWeights = STANDARD_WEIGHTS
) -> StreamJob:
    """Maintain each patient's risk score. Each batch upserts only the affected patients."""

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        txn.upsert(PATIENT_RISK_SCORES, batch, ["patient_id"])

    scores = stay_totals(admissions, "patient_id").select(
        "patient_id",
        *history_columns(),
        care_score(weights).alias("risk_score"),
        "last_admission"
    )
    return StreamJob("patient_risk_scores", scores, process_batch, "update")
