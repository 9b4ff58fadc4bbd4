"""Admission trends. Windows run over months or days, so their size is bounded by the date range, not data volume."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from wardlake.analytics.measures import (
    roll_up_totals,
    admission_month,
    department_names,
    mean_length_of_stay,
    readmission_rate,
    stay_totals,
)
from wardlake.functions.dates import month_of
from wardlake.functions.numbers import percent


def monthly_running_total(admissions: DataFrame) -> DataFrame:
    """Return admissions, readmissions, readmission rate and cumulative admissions for each month with admissions."""
    running_window = Window.orderBy("admission_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        stay_totals(admissions, admission_month())
        .select(
            "admission_month",
            col("stays").alias("monthly_count"),
            col("flagged").alias("monthly_readmissions"),
            readmission_rate().alias("monthly_readmission_rate"),
            F.sum("stays").over(running_window).alias("running_total_admissions"),
        )
        .orderBy("admission_month")
    )


def monthly_cohorts(admissions: DataFrame) -> DataFrame:
    """Aggregate all stays by the patient's first admission month. The rate is per 100 patients and can exceed 100."""
    cohorts = roll_up_totals(
        stay_totals(admissions, "patient_id"),
        month_of("first_admission").alias("cohort_month"),
    )
    return cohorts.select(
        "cohort_month",
        col("members").alias("cohort_size"),
        col("flagged").alias("total_readmissions"),
        mean_length_of_stay().alias("avg_los"),
        percent("flagged", "members").alias("readmission_rate_pct"),
    ).orderBy("cohort_month")


def daily_department_census(
    admissions: DataFrame, departments: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return daily admissions, discharges and end-of-day census per department, including days with no activity.

    Each stay produces one admission event and one discharge event instead of a row per day; the census is their
    running balance. Stays with a discharge date before the admission date are excluded.
    """
    opening_balance_date = lit(first_day - timedelta(days=1))

    def build_event(date_column: str, direction: int) -> Column:
        return struct(col(date_column).alias("day"), lit(direction).alias("direction"))

    has_valid_dates = col("discharge_date").isNull() | (
        col("discharge_date") >= col("admission_date")
    )
    events = admissions.filter(
        has_valid_dates & (col("admission_date") <= last_day)
    ).select(
        "department_id",
        "readmission_flag",
        inline(
            array(build_event("admission_date", 1), build_event("discharge_date", -1))
        ),
    )
    daily_counts = (
        events.filter(col("day") <= last_day)
        .groupBy(
            "department_id", greatest("day", opening_balance_date).alias("census_date")
        )
        .agg(
            count_if(col("direction") > 0).alias("admitted"),
            count_if(col("direction") < 0).alias("discharged"),
            F.sum(when(col("readmission_flag"), col("direction"))).alias(
                "flagged_change"
            ),
        )
    )
    date_spine = department_names(departments).withColumn(
        "census_date", explode(sequence(opening_balance_date, lit(last_day)))
    )
    running_window = Window.partitionBy("department_id").orderBy("census_date")
    return (
        date_spine.join(daily_counts, ["department_id", "census_date"], "left")
        .fillna(0, ["admitted", "discharged", "flagged_change"])
        .withColumn(
            "in_house", F.sum(col("admitted") - col("discharged")).over(running_window)
        )
        .withColumn("flagged_in_house", F.sum("flagged_change").over(running_window))
        .filter(col("census_date").between(first_day, last_day))
        .drop("flagged_change")
    )
