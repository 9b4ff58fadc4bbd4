"""Lab results and their relation to readmission."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, percentile_approx, when

from wardlake.analytics.measures import order_by_rate_desc, rate_columns, stay_totals
from wardlake.functions.numbers import percent, ratio

LAB_PERCENTILES = (5, 25, 50, 75, 95)


def lab_counts(lab_results: DataFrame, *keys: str) -> DataFrame:
    """Compute `lab_count` and `abnormal_lab_count` per admission and any additional grouping `keys`.

    Aggregating before any join avoids skew: a catch-all encounter with a large share of all results becomes one row.
    """
    return lab_results.groupBy("admission_id", *keys).agg(
        count("*").alias("lab_count"),
        count_if("is_abnormal").alias("abnormal_lab_count"),
    )


def rate_by_abnormal_lab_tier(
    lab_results: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Compute the readmission rate of admissions with lab results, tiered by rounded percentage of abnormal results."""
    abnormal_rates = lab_counts(lab_results).select(
        "admission_id", percent("abnormal_lab_count", "lab_count").alias("share")
    )
    tier = (
        when(col("share") == 0, "No Abnormal Labs")
        .when(col("share") < 25, "Low Abnormal (<25%)")
        .when(col("share") < 50, "Medium Abnormal (25-50%)")
        .otherwise("High Abnormal (>50%)")
    )
    totals = stay_totals(
        admissions.join(abnormal_rates, "admission_id"), tier.alias("abnormal_lab_tier")
    )
    report = totals.select("abnormal_lab_tier", *rate_columns(stays="admissions"))
    return order_by_rate_desc(report, "abnormal_lab_tier")


def _filter_measured_results(lab_results: DataFrame) -> DataFrame:
    return lab_results.filter(col("result_value").isNotNull())


def abnormal_rate_by_test(
    lab_results: DataFrame, threshold_pct: float = 50
) -> DataFrame:
    """Compute the count, abnormal rate and mean of non-null results per test, flagging rates above `threshold_pct`."""
    totals = (
        _filter_measured_results(lab_results)
        .groupBy("test_name")
        .agg(
            count("*").alias("total_tests"),
            count_if("is_abnormal").alias("abnormal_count"),
            F.sum("result_value").alias("value_sum"),
        )
    )
    abnormal_rate = percent("abnormal_count", "total_tests")
    return totals.select(
        "test_name",
        "total_tests",
        "abnormal_count",
        abnormal_rate.alias("abnormal_rate_pct"),
        ratio("value_sum", "total_tests", 3).alias("avg_result_value"),
        (abnormal_rate > threshold_pct).alias("above_threshold"),
    ).orderBy(desc("abnormal_rate_pct"), "test_name")


def approx_lab_percentiles(
    lab_results: DataFrame,
    percentiles: Sequence[int] = LAB_PERCENTILES,
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate result percentiles per test, using mergeable quantile sketches to avoid a full sort."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        col("result_value").cast("double"), quantiles, round(1 / rank_error)
    )
    summaries = (
        _filter_measured_results(lab_results)
        .groupBy("test_name")
        .agg(count("*").alias("total_tests"), estimates.alias("p"))
    )
    columns = [
        col("p")[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]
    return summaries.select("test_name", "total_tests", *columns)
