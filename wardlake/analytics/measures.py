"""Additive admission measures, from which all rates and means are derived.

Reports aggregate admissions by their grouping keys before joining names or attributes. This shrinks the join and
avoids skew: a patient, doctor or department with a large share of all admissions becomes one row before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from wardlake.functions import ColumnOrName
from wardlake.functions.clinical import length_of_stay
from wardlake.functions.dates import month_of
from wardlake.functions.numbers import percent, ratio

_ADDITIVE_MEASURES = ("stays", "flagged", "closed_stays", "days")


def stay_measures() -> list[Column]:
    """Return aggregate expressions over admissions. Spark prunes unused aggregates and their input columns."""
    return [
        count("*").alias("stays"),
        F.sum(col("readmission_flag").cast("long")).alias("flagged"),
        count("discharge_date").alias("closed_stays"),
        F.sum(length_of_stay()).alias("days"),
        F.min("admission_date").alias("first_admission"),
        F.max("admission_date").alias("last_admission"),
    ]


def stay_totals(admissions: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Group admissions by `keys` and compute `stay_measures`."""
    return admissions.groupBy(*keys).agg(*stay_measures())


def roll_up_totals(totals: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Roll up totals to a coarser grain; `members` is the number of input rows in each group."""
    sums = [
        F.sum(name).alias(name) for name in _ADDITIVE_MEASURES if name in totals.columns
    ]
    return totals.groupBy(*keys).agg(count("*").alias("members"), *sums)


def admission_month() -> Column:
    return month_of("admission_date").alias("admission_month")


def readmission_rate() -> Column:
    return percent("flagged", "stays")


def mean_length_of_stay(places: int = 1) -> Column:
    """Return the mean length of stay of discharged admissions, or null if there are none."""
    return ratio("days", "closed_stays", places)


def rate_columns(
    stays: str = "total_admissions", flagged: str = "readmissions"
) -> list[Column]:
    """Return the admission and readmission counts under the given aliases, plus `readmission_rate_pct`."""
    return [
        col("stays").alias(stays),
        col("flagged").alias(flagged),
        readmission_rate().alias("readmission_rate_pct"),
    ]


def order_by_rate_desc(report: DataFrame, *tie_breakers: str) -> DataFrame:
    return report.orderBy(desc("readmission_rate_pct"), *tie_breakers)


def department_names(departments: DataFrame) -> DataFrame:
    return departments.select("department_id", "department_name")
