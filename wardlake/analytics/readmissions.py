"""Readmissions derived from admission and discharge dates, independently of the source system's flag.

This module distinguishes three definitions of readmission: the flag reported by the source, an admission within
30 days of a discharge, and an admission within 30 days of an earlier admission.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    product,
    sequence,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from wardlake.functions.dates import days_between
from wardlake.functions.numbers import percent
from wardlake.functions.text import full_name, strip_to_null
from wardlake.operators.components import connected_components_per_group
from wardlake.operators.joins import lookup_join, profile_keys
from wardlake.operators.ordering import with_lag
from wardlake.operators.returns import (
    RETURN_DATES,
    STAY_COLUMNS,
    has_return,
    pair_with_returns,
    stays_with_returns,
    with_return_dates,
)
from wardlake.operators.sizing import materialize_if_large
from wardlake.schema import READMISSION_WINDOW_DAYS
from wardlake.scratch import materialize


def _patient_names(patients: DataFrame) -> DataFrame:
    return patients.select("patient_id", full_name().alias("patient_name"))


def _pairs_with_patient_names(
    stays: DataFrame, patient_names: DataFrame, window_days: int
) -> DataFrame:
    # Join names before pairing to avoid shuffling the pairs, which can far outnumber the stays.
    key_profile = profile_keys(stays, ["patient_id"])
    index_stays = stays_with_returns(stays, stays, window_days, key_profile)
    stays_with_names = lookup_join(
        index_stays,
        patient_names,
        "patient_id",
        row_id="admission_id",
        profile=key_profile,
    )
    return pair_with_returns(stays_with_names, stays, key_profile)


def readmission_pairs(
    admissions: DataFrame,
    patients: DataFrame,
    window_days: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Return all pairs of a patient's stays where the second starts 0 to `window_days` after the first's discharge.

    Pairs need not be consecutive stays. Stays with the same admission date are never paired, and patients missing
    from `patients` are excluded.
    """
    return _pairs_with_patient_names(
        admissions.select(STAY_COLUMNS), _patient_names(patients), window_days
    ).select(
        col("admission_id").alias("first_admission_id"),
        "readmission_id",
        "patient_id",
        "patient_name",
        col("admission_date").alias("first_admission_date"),
        "discharge_date",
        "readmission_date",
        "days_between",
    )


def feed_readmission_pairs(
    clean_admissions: DataFrame,
    clean_patients: DataFrame,
    window_days: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Apply the `readmission_pairs` logic to cleaned feed rows before loading, joining on source patient id."""
    source_id = strip_to_null("patient_id").alias("patient_id")
    stays = materialize(
        clean_admissions.select(
            col("raw_id").alias("admission_id"),
            source_id,
            "admission_date",
            "discharge_date",
        )
    ).filter(col("patient_id").isNotNull())
    patient_names = clean_patients.groupBy(source_id).agg(
        min_by(full_name(), "raw_id").alias("patient_name")
    )
    return _pairs_with_patient_names(stays, patient_names, window_days).select(
        col("admission_id").alias("first_raw_id"),
        col("readmission_id").alias("readmission_raw_id"),
        col("patient_id").alias("source_patient_id"),
        "patient_name",
        "discharge_date",
        "readmission_date",
        "days_between",
    )


def days_since_last_discharge(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the days since the previous stay's discharge for each stay of a patient in `patients`.

    The gap is null for a first stay or after an open stay, and negative when stays overlap.
    """
    stays = admissions.select(*STAY_COLUMNS, "primary_diagnosis_code")
    lagged = with_lag(
        stays,
        ["patient_id"],
        ["admission_date", "admission_id"],
        "discharge_date",
        "prev_discharge_date",
    )
    stays_with_names = lookup_join(
        lagged,
        _patient_names(patients),
        "patient_id",
        row_id="admission_id",
        sample_from=stays,
    )
    return stays_with_names.select(
        "admission_id",
        "patient_id",
        "patient_name",
        "admission_date",
        "discharge_date",
        "primary_diagnosis_code",
        "prev_discharge_date",
        days_between("prev_discharge_date", "admission_date").alias(
            "days_since_last_discharge"
        ),
    )


def with_refreshed_flags(
    admissions: DataFrame, window_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Flag each stay whose patient was readmitted 1 to `window_days` after its admission date.

    Existing flags are never cleared. The original value is preserved in `previous_flag`.
    """
    stays = with_return_dates(admissions, admissions, "admission_date", window_days)
    flag = col("readmission_flag")
    return stays.withColumns(
        {"previous_flag": flag, "readmission_flag": flag | has_return()}
    ).drop(RETURN_DATES)


def readmission_definitions_compared(
    admissions: DataFrame, window_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Count stays and patients for each combination of the three readmission definitions."""
    stays = admissions.select(*STAY_COLUMNS, col("readmission_flag").alias("reported"))
    stays = with_return_dates(stays, admissions, "discharge_date", window_days)
    stays = materialize_if_large(
        stays.withColumn("after_discharge", has_return()).drop(
            RETURN_DATES, "discharge_date"
        )
    )
    stays = with_return_dates(stays, admissions, "admission_date", window_days)
    flag_cols = ["reported", "after_discharge", "after_admission"]
    per_patient = (
        stays.withColumn("after_admission", has_return())
        .groupBy(*flag_cols, "patient_id")
        .count()
    )
    combinations = per_patient.groupBy(*flag_cols).agg(
        F.sum("count").alias("admissions"), count("*").alias("patients")
    )
    global_window = (
        Window.partitionBy()
    )  # At most eight rows, one per flag combination.
    share = percent("admissions", F.sum("admissions").over(global_window))
    return combinations.withColumn("share_pct", share).orderBy(flag_cols)


def time_to_readmission_curve(
    admissions: DataFrame, as_of: date, window_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Return the Kaplan-Meier cumulative readmission rate by department and days since discharge.

    Discharges with less than a full window of follow-up are right-censored at `as_of`.
    """
    discharged = admissions.filter(col("discharge_date") <= as_of).select(
        *STAY_COLUMNS, "department_id"
    )
    observed_admissions = admissions.filter(col("admission_date") <= as_of)
    stays = with_return_dates(
        discharged, observed_admissions, "discharge_date", window_days
    )
    follow_up_end = coalesce(array_min(RETURN_DATES), lit(as_of))
    exit_counts = stays.groupBy(
        "department_id",
        least(days_between("discharge_date", follow_up_end), lit(window_days)).alias(
            "exit_day"
        ),
        has_return().alias("came_back"),
    ).count()

    def count_stays_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    day = col("day_number")
    life_table = (
        exit_counts.withColumn(
            "day_number", explode(sequence(lit(0).cast("long"), lit(window_days)))
        )
        .groupBy("department_id", "day_number")
        .agg(
            count_stays_if(col("exit_day") >= day).alias("at_risk"),
            count_stays_if(col("came_back") & (col("exit_day") == day)).alias(
                "returned"
            ),
        )
    )
    conditional_survival = 1 - coalesce(try_divide("returned", "at_risk"), lit(0.0))
    cumulative_window = Window.partitionBy("department_id").orderBy("day_number")
    return life_table.withColumn(
        "cumulative_rate", 1 - product(conditional_survival).over(cumulative_window)
    )


def _build_return_day_edges(stays: DataFrame) -> DataFrame:
    """Build edges between each patient's readmission dates. The date range bounds the edge count per patient.

    Each stay connects its readmission dates to each other, and to its admission date if that is also a readmission date.
    """
    index_stays = stays.filter(has_return())
    sorted_dates = index_stays.select(
        "patient_id", sort_array(RETURN_DATES).alias("days")
    )
    # Link each date to its predecessor, with a self-loop on the first, so overlapping windows produce the same edges.
    previous_date = get("days", greatest(col("pos") - 1, lit(0)))
    window_edges = (
        sorted_dates.select("*", posexplode("days").alias("pos", "day"))
        .select(
            "patient_id",
            unix_date(previous_date).alias("a"),
            unix_date("day").alias("b"),
        )
        .distinct()
    )
    admission_edges = index_stays.select(
        "patient_id", col("node").alias("a"), unix_date("admission_date").alias("b")
    )
    return window_edges.unionByName(
        admission_edges.distinct().join(window_edges, ["patient_id", "b"], "left_semi")
    )


def readmission_episodes(
    admissions: DataFrame, window_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Assign each stay to an episode of care: a connected component of stays linked by readmission pairs.

    All of a patient's stays that start on the same readmission date share an episode, so graph nodes are dates rather
    than stays. Each stay maps to its earliest readmission date, falling back to its own admission date.
    """
    stays = with_return_dates(
        admissions.select(STAY_COLUMNS), admissions, "discharge_date", window_days
    )
    node_date = coalesce(array_min(RETURN_DATES), "admission_date")
    stays = materialize(
        stays.withColumn("node", unix_date(node_date).cast("long")).drop(
            "discharge_date"
        )
    )
    node_stats = stays.groupBy("patient_id", "node").agg(
        F.min("admission_id").alias("smallest_id"),
        count("*").alias("stays"),
        F.min("admission_date").alias("first_admission"),
        F.max("admission_date").alias("last_admission"),
    )
    episode_window = Window.partitionBy("patient_id", "component")
    episodes = node_stats.join(
        connected_components_per_group(_build_return_day_edges(stays), "patient_id"),
        ["patient_id", "node"],
    ).select(
        "patient_id",
        "node",
        F.min("smallest_id").over(episode_window).alias("episode_id"),
        F.sum("stays").over(episode_window).alias("episode_stays"),
        F.min("first_admission").over(episode_window).alias("episode_start"),
        F.max("last_admission").over(episode_window).alias("episode_last_admission"),
    )
    return lookup_join(
        stays, episodes, ["patient_id", "node"], "left", row_id="admission_id"
    ).select(
        "admission_id",
        "patient_id",
        coalesce("episode_id", "admission_id").alias("episode_id"),
        coalesce("episode_stays", lit(1)).alias("episode_stays"),
        coalesce("episode_start", "admission_date").alias("episode_start"),
        coalesce("episode_last_admission", "admission_date").alias(
            "episode_last_admission"
        ),
    )
