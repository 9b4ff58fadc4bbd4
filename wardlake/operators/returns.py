"""Find readmissions within a time window without comparing every pair of a patient's stays.

Admission dates are first aggregated into a calendar with one row per patient and time bucket of a few months. Each
stay then needs a single lookup, which yields at most one entry per day however many stays the patient has.
Stays are DataFrames with `admission_id`, `patient_id`, `admission_date` and `discharge_date`. Pass a `profile` of
the patient key to reuse one sample across several steps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    datediff,
    explode,
    floor,
    sequence,
    size,
    unix_date,
)

from wardlake.functions.dates import days_between
from wardlake.operators.joins import KeyProfile, lookup_join, many_to_many_join
from wardlake.operators.sizing import is_small
from wardlake.schema import READMISSION_WINDOW_DAYS

STAY_COLUMNS = ["admission_id", "patient_id", "admission_date", "discharge_date"]
RETURN_DATES = "return_dates"

# Wider buckets replicate fewer dates into the previous bucket, but leave more dates to scan per stay.
_WINDOWS_PER_BLOCK = 4


def _block(date_col: str, window_days: int, lookback_days: int = 0) -> Column:
    return floor(
        (unix_date(date_col) - lookback_days) / (_WINDOWS_PER_BLOCK * (window_days + 1))
    )


def _build_admission_calendar(stays: DataFrame, window_days: int) -> DataFrame:
    """Collect, per patient and time bucket, the admission dates covered by any window starting in that bucket."""
    buckets = sequence(
        _block("admission_date", window_days, window_days),
        _block("admission_date", window_days),
    )
    dates = stays.select(
        "patient_id", "admission_date", explode(buckets).alias("_block")
    )
    calendar = dates.groupBy("patient_id", "_block").agg(
        collect_set("admission_date").alias("_days")
    )
    # Spark estimates the size from two compressed source columns and would broadcast a calendar that is far too large.
    return calendar if is_small(stays) else calendar.hint("merge")


def with_return_dates(
    stays: DataFrame,
    candidates: DataFrame,
    start_col: str = "discharge_date",
    window_days: int = READMISSION_WINDOW_DAYS,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Add `return_dates`: the patient's distinct readmission dates among the stays in `candidates`.

    A readmission falls strictly after the stay's own admission date and 0 to `window_days` days, inclusive, after
    `start_col`. The array is unordered, and empty if there is no readmission or `start_col` is null.
    """
    if window_days < 0:
        raise ValueError("window_days must not be negative")
    start = col(start_col)

    def is_readmission(day: Column) -> Column:
        return (day > col("admission_date")) & datediff(day, start).between(
            0, window_days
        )

    bucketed = stays.withColumn("_block", _block(start_col, window_days))
    calendar = _build_admission_calendar(candidates, window_days)
    joined = lookup_join(
        bucketed,
        calendar,
        ["patient_id", "_block"],
        "left",
        row_id="admission_id",
        profile=profile,
    )
    dates = coalesce(F.filter("_days", is_readmission), array().cast("array<date>"))
    return joined.select(*stays.columns, dates.alias(RETURN_DATES))


def has_return() -> Column:
    """Return whether `with_return_dates` found at least one readmission date."""
    return size(RETURN_DATES) > 0


def stays_with_returns(
    stays: DataFrame,
    candidates: DataFrame,
    window_days: int = READMISSION_WINDOW_DAYS,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Return the discharged stays that were followed by a readmission, with their `return_dates`."""
    discharged = stays.filter(col("discharge_date").isNotNull())
    return with_return_dates(
        discharged, candidates, "discharge_date", window_days, profile
    ).filter(has_return())


def pair_with_returns(
    index_stays: DataFrame, candidates: DataFrame, profile: KeyProfile | None = None
) -> DataFrame:
    """Join each row from `stays_with_returns` to the candidate stays admitted on one of its `return_dates`.

    Adds `readmission_id`, `readmission_date` and `days_between`. This is an equi-join on patient and date, so no
    joined rows are discarded and the cost is proportional to the output size.
    """
    left = index_stays.withColumn("readmission_date", explode(RETURN_DATES)).drop(
        RETURN_DATES
    )
    right = candidates.select(
        "patient_id",
        col("admission_date").alias("readmission_date"),
        col("admission_id").alias("readmission_id"),
    )
    join_keys = ["patient_id", "readmission_date"]
    pairs = many_to_many_join(
        left,
        right,
        join_keys,
        left_id="admission_id",
        right_id="readmission_id",
        profile=profile,
    )
    return pairs.withColumn(
        "days_between", days_between("discharge_date", "readmission_date")
    )
