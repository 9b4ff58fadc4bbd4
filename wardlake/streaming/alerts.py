"""Alerts that join two rows, which may arrive in either order and with unbounded delay.

A stream-stream join would keep every row in state indefinitely and send all rows with a placeholder id to one task.
These jobs keep their state in narrow tables instead, and join each batch to only the state rows it can match,
splitting hot keys to handle skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    isnotnull,
    isnull,
    least,
    lit,
    unix_date,
)

from wardlake.operators.joins import KeyProfile, lookup_join, profile_keys
from wardlake.operators.pruning import prune_by_key_ranges
from wardlake.operators.returns import (
    STAY_COLUMNS,
    pair_with_returns,
    stays_with_returns,
)
from wardlake.operators.sizing import materialize_if_large
from wardlake.schema import READMISSION_WINDOW_DAYS
from wardlake.scratch import materialize
from wardlake.session import union_all
from wardlake.sources.store import Draft
from wardlake.streaming.job import StreamJob

KNOWN_STAYS = "known_stays"
WAITING_RESULTS = "waiting_results"
ABNORMAL_LAB_ALERTS = "abnormal_lab_alerts"
READMISSION_ALERTS = "readmission_alerts"


def abnormal_lab_alerts(lab_results: DataFrame, admissions: DataFrame) -> StreamJob:
    """Emit one alert per abnormal result once its stay has arrived. Only unmatched results are buffered."""
    care_team_columns = ["patient_id", "doctor_id", "department_id"]
    test_columns = ["test_name", "test_date", "result_value"]
    result_columns = ["lab_result_id", "admission_id", *test_columns]
    stay_columns = ["admission_id", *care_team_columns]

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        incoming = materialize(batch)
        txn.append(
            KNOWN_STAYS, incoming.filter(isnull("lab_result_id")).select(stay_columns)
        )
        results = incoming.filter(isnotnull("lab_result_id")).select(result_columns)
        if WAITING_RESULTS in txn:
            results = results.unionByName(txn[WAITING_RESULTS])
        stays = prune_by_key_ranges(txn[KNOWN_STAYS], results, "admission_id")
        matched = lookup_join(results, stays, "admission_id", row_id="lab_result_id")
        new_alerts = txn.append(
            ABNORMAL_LAB_ALERTS,
            matched.select("lab_result_id", *stay_columns, *test_columns),
        )
        txn.replace(
            WAITING_RESULTS, results.join(new_alerts, "lab_result_id", "left_anti")
        )

    events = union_all(
        [
            lab_results.filter("is_abnormal").select(result_columns),
            admissions.select(stay_columns),
        ]
    )
    return StreamJob("abnormal_lab_alerts", events, process_batch)


def _filter_to_readmission_window(
    existing: DataFrame, incoming: DataFrame, window_days: int
) -> DataFrame:
    """Filter out stays that ended more than `window_days` before the earliest incoming stay, enabling data skipping."""
    cutoff_day = incoming.agg(
        F.min(unix_date(least("admission_date", "discharge_date"))) - window_days
    ).first()[0]
    cutoff_date = date_from_unix_date(lit(cutoff_day))
    return existing.filter(
        (col("admission_date") >= cutoff_date) | (col("discharge_date") >= cutoff_date)
    )


def readmission_alerts(
    admissions: DataFrame, window_days: int = READMISSION_WINDOW_DAYS
) -> StreamJob:
    """Emit one alert per readmission pair, in the first batch where both stays are available."""

    def find_pairs(
        stays: DataFrame, candidates: DataFrame, profile: KeyProfile
    ) -> DataFrame:
        return pair_with_returns(
            stays_with_returns(stays, candidates, window_days, profile),
            candidates,
            profile,
        ).select(
            col("admission_id").alias("first_admission_id"),
            "readmission_id",
            "patient_id",
            "discharge_date",
            "readmission_date",
            "days_between",
        )

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        existing = txn.get(KNOWN_STAYS)
        new = txn.append(KNOWN_STAYS, batch)
        if existing is None:
            txn.append(
                READMISSION_ALERTS,
                find_pairs(new, new, profile_keys(new, ["patient_id"])),
            )
            return
        patient_ids = new.select("patient_id").distinct()
        recent = _filter_to_readmission_window(existing, new, window_days)
        history = materialize_if_large(
            lookup_join(
                recent, patient_ids, "patient_id", "left_semi", row_id="admission_id"
            )
        )
        stays = new.unionByName(history)
        profile = profile_keys(stays, ["patient_id"])
        txn.append(
            READMISSION_ALERTS,
            find_pairs(new, stays, profile).unionByName(
                find_pairs(history, new, profile)
            ),
        )

    return StreamJob(
        "readmission_alerts", admissions.select(STAY_COLUMNS), process_batch
    )
