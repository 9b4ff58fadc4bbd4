"""Reporting jobs. Each reads a consistent warehouse snapshot and commits its report tables atomically."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from wardlake.analytics import queries, risk, summaries
from wardlake.session import run_concurrently, create_small_dataframe
from wardlake.sources.store import Draft, Snapshot, TableStore
from wardlake.warehouse.updates import refresh_readmission_flags

# A named query from `wardlake.analytics.queries`, optionally with bound arguments. Its name is used as the table name.
Report = Callable[..., DataFrame]


def _name(report: Report) -> str:
    return report.func.__name__ if isinstance(report, partial) else report.__name__


def _write(draft: Draft, tables: Snapshot, report: Report) -> DataFrame:
    return draft.replace(_name(report), report(tables.spark, tables))


def _write_reports(draft: Draft, tables: Snapshot, reports: Sequence[Report]) -> None:
    run_concurrently(
        tables.spark, [partial(_write, draft, tables, report) for report in reports]
    )


def _flagged(tables: Snapshot) -> int:
    return tables["admissions"].filter("readmission_flag").count()


def run_analytics(warehouse: TableStore, output: TableStore, as_of: date) -> DataFrame:
    """Write 18 reports, refresh the readmission flags, then write the executive summary using the updated flags.

    Writes and returns `analytics_steps`, which lists each step's row count and the number of flagged stays after it.
    """
    spark = warehouse.spark
    reports = [
        queries.overall_readmission_rate,
        queries.rate_by_department,
        partial(queries.rate_by_age_group, as_of=as_of),
        queries.top_diagnoses,
        queries.readmission_pairs_30d,
        queries.los_by_department_type,
        partial(queries.frequent_patients, as_of=as_of),
        queries.doctor_performance,
        queries.doctor_rank_in_department,
        queries.monthly_running_total,
        queries.days_since_last_discharge,
        partial(queries.patient_risk_tiers, as_of=as_of),
        queries.monthly_cohorts,
        queries.rate_by_insurer,
        queries.rate_by_abnormal_lab_tier,
        queries.abnormal_rate_by_test,
        queries.run_history,
        queries.data_quality_trend,
    ]
    with output.change() as draft:

        def write_and_count(tables: Snapshot, report: Report) -> int:
            return _write(draft, tables, report).count()

        def run_reports(
            tables: Snapshot, batch: Sequence[Report]
        ) -> tuple[int, list[tuple[str, int, int]]]:
            jobs = [
                partial(_flagged, tables),
                *[partial(write_and_count, tables, report) for report in batch],
            ]
            flagged_count, *row_counts = run_concurrently(spark, jobs)
            return flagged_count, [
                (_name(report), count, flagged_count)
                for report, count in zip(batch, row_counts)
            ]

        flagged_before, report_steps = run_reports(warehouse.snapshot(), reports)
        refresh_readmission_flags(warehouse)
        flagged_after, summary_steps = run_reports(
            warehouse.snapshot(), [queries.executive_summary]
        )
        # The refresh never clears a flag, so the difference is the number of stays updated.
        refresh_step = (
            "refresh_readmission_flags",
            flagged_after - flagged_before,
            flagged_after,
        )
        rows = [
            (number, *step)
            for number, step in enumerate(
                [*report_steps, refresh_step, *summary_steps], start=1
            )
        ]
        schema = "step_number long, step_name string, row_count long, flagged_admissions long"
        return draft.replace(
            "analytics_steps", create_small_dataframe(spark, rows, schema)
        )


def run_exploration(tables: Snapshot, output: TableStore, as_of: date) -> DataFrame:
    """Write the exploratory analysis datasets, then write and return the single-row `key_insights` table."""
    reports = [
        queries.patient_risk_tiers_coalesced,
        queries.run_history,
        queries.table_row_counts,
        queries.null_profile,
        queries.overall_readmission_rate,
        queries.rate_by_department,
        partial(queries.rate_by_age_group, as_of=as_of),
        queries.top_diagnoses,
        queries.abnormal_rate_by_test,
        queries.monthly_running_total,
    ]
    with output.change() as draft:
        _write_reports(draft, tables, reports)
        tiers = draft["patient_risk_tiers_coalesced"]
        derived_tables = {
            "risk_tier_profile": risk.risk_tier_profile(tiers),
            "key_insights": summaries.key_insights(
                draft["overall_readmission_rate"],
                draft["rate_by_department"],
                risk.high_risk_count(tiers),
            ),
        }
        run_concurrently(
            tables.spark,
            [partial(draft.replace, name, df) for name, df in derived_tables.items()],
        )
    return draft["key_insights"]


def refresh_dashboard(tables: Snapshot, output: TableStore, as_of: date) -> DataFrame:
    """Overwrite the datasets for the overview, risk and load health pages, and return the executive KPIs."""
    risk_page = [
        partial(queries.risk_tier_drilldown, as_of=as_of),
        queries.risk_tier_profile,
        queries.top_diagnoses,
        partial(queries.rate_by_age_group, as_of=as_of),
    ]
    health_page = [queries.run_history, queries.run_health_kpis]
    overview_page = [
        queries.executive_kpis,
        queries.monthly_running_total,
        queries.rate_by_department,
        queries.admissions_by_type,
    ]
    with output.change() as draft:
        _write_reports(draft, tables, risk_page + health_page + overview_page)
    return draft["executive_kpis"]
