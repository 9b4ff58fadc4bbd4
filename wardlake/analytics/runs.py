"""ETL health metrics from the run log. Runs are ordered by timestamp, with `log_id` as the tiebreaker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from wardlake.functions.numbers import quality_score, rejection_basis_points
from wardlake.operators.ordering import number_rows, with_lag
from wardlake.schema import RUN_STATUSES

_RUN_ORDER = ["run_timestamp", "log_id"]
_ROW_COUNTS = ["rows_extracted", "rows_loaded", "rows_rejected"]


def _rejection_basis_points() -> Column:
    return rejection_basis_points("rows_rejected", "rows_extracted")


def run_history(run_log: DataFrame) -> DataFrame:
    """Return all runs with their rejection rate, duration and error. `run_index` is zero-based, oldest first."""
    detail_cols = [
        "run_timestamp",
        *_ROW_COUNTS,
        (_rejection_basis_points() / 100).alias("rejection_rate_pct"),
        "duration_seconds",
        "status",
        coalesce("error_message", lit("None")).alias("error_message"),
    ]
    runs = run_log.select("log_id", *detail_cols)
    return number_rows(runs, _RUN_ORDER, "run_index", start=0).rows.select(
        "log_id", "run_index", *runs.columns[1:]
    )


def data_quality_trend(run_log: DataFrame) -> DataFrame:
    """Return each successful run's rejection rate, quality score and rate change since the previous successful run."""
    successful_runs = run_log.filter(col("status") == "SUCCESS").select(
        *_RUN_ORDER, *_ROW_COUNTS, _rejection_basis_points().alias("points")
    )
    rate_bps = col("points")
    previous_rate_bps = col("previous_points")
    return with_lag(
        successful_runs, [], _RUN_ORDER, "points", "previous_points"
    ).select(
        "log_id",
        "run_timestamp",
        *_ROW_COUNTS,
        (rate_bps / 100).alias("rejection_rate_pct"),
        quality_score(rate_bps).alias("quality_score_pct"),
        (previous_rate_bps / 100).alias("prev_rejection_rate"),
        ((rate_bps - previous_rate_bps) / 100).alias("rejection_rate_change"),
    )


def run_health_kpis(run_log: DataFrame) -> DataFrame:
    """Return one row with run counts by status and the timestamp and quality score of the latest successful run."""
    is_success = col("status") == "SUCCESS"
    return run_log.agg(
        count("*").alias("total_runs"),
        *[
            count_if(col("status") == status).alias(f"{status.lower()}_runs")
            for status in RUN_STATUSES
        ],
        F.max(when(is_success, col("run_timestamp"))).alias("last_success_timestamp"),
        max_by(
            quality_score(_rejection_basis_points()),
            when(is_success, struct(*_RUN_ORDER)),
        ).alias("quality_score_pct"),
    )
