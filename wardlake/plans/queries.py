"""End-to-end jobs exposed as named queries, each returning a run summary.

`location` is read-only. Jobs write to `output` if given, and otherwise to the shared scratch folder.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from wardlake.cleaning.feeds import LAB_NUMBERS
from wardlake.plans import cycle, reporting, staging
from wardlake.plans.etl import Loader, LoadResult
from wardlake.schema import (
    ADMISSION_FEED,
    ADMISSIONS,
    FEEDS,
    LAB_FEED,
    LAB_RESULTS,
    PATIENT_FEED,
    PATIENTS,
    REPORTING_DATE,
    Feed,
)
from wardlake.session import create_small_dataframe, union_all, utc_now
from wardlake.sources.folders import read_delivered_files
from wardlake.sources.store import (
    Location,
    Snapshot,
    TableStore,
    open_tables,
    output_store,
    shallow_clone,
)
from wardlake.warehouse.crosswalk import CROSSWALK
from wardlake.warehouse.keys import summarize_table_growth
from wardlake.warehouse.load import LoadOptions


def stage_feed_files(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    from_folder: bool = False,
) -> DataFrame:
    """Ingest the delivered files into the staging tables and return the status of each file."""
    files = read_delivered_files(spark, location, from_folder)
    with output_store(spark, output).change() as txn:
        staging.stage_files(txn, files, utc_now())
    return staging.build_staging_report(txn)


def _counts_per_feed(
    result: LoadResult, label_col: str, metrics: Sequence[str]
) -> DataFrame:
    rows = [
        (feed, *[getattr(totals, metric) for metric in metrics])
        for feed, totals in result.counts.items()
    ]
    schema = ", ".join(
        [f"{label_col} string", *[f"rows_{metric} long" for metric in metrics]]
    )
    return create_small_dataframe(result.published.spark, rows, schema)


def etl_full_run(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build a warehouse from the delivered files, departments and doctors, and return row counts per feed."""
    source = open_tables(spark, location)
    loader = Loader(
        output_store(spark, output),
        LoadOptions(as_of=as_of),
        source["departments"],
        source["doctors"],
    )
    metrics = [
        "extracted",
        "duplicate",
        "rejected",
        "transformed",
        "quarantined",
        "skipped",
        "loaded",
    ]
    return _counts_per_feed(loader.load_files(source["feed_files"]), "feed", metrics)


def _load(
    source: Snapshot, warehouse: TableStore, as_of: date, feeds: Sequence[Feed]
) -> LoadResult:
    staged = {feed.name: source[feed.staged.name] for feed in feeds}
    return Loader(warehouse, LoadOptions(as_of=as_of)).load_staged(staged)


def _load_copy(
    spark: SparkSession,
    location: Location,
    output: str | None,
    as_of: date,
    *feeds: Feed,
) -> LoadResult:
    source = open_tables(spark, location)
    return _load(source, shallow_clone(spark, source, output), as_of, feeds)


def etl_incremental_run(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Merge the staged feeds into a warehouse clone and summarize each table's growth."""
    source = open_tables(spark, location)
    warehouse = shallow_clone(spark, source, output)
    before = warehouse.snapshot()
    result = _load(source, warehouse, as_of, FEEDS)
    growth = summarize_table_growth(
        before, result.published, (PATIENTS, ADMISSIONS, LAB_RESULTS)
    )
    metrics = [
        "extracted",
        "rejected",
        "transformed",
        "quarantined",
        "skipped",
        "loaded",
    ]
    counts = _counts_per_feed(result, "table_name", metrics)
    columns = [
        "table_name",
        "rows_before",
        *counts.columns[1:],
        "rows_after",
        "largest_key",
    ]
    return growth.join(counts, "table_name").select(columns)


def load_patients(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load the patient feed into a warehouse clone and return the outcome and key of each cleaned row."""
    result = _load_copy(spark, location, output, as_of, PATIENT_FEED)
    return result.accepted_outcomes(PATIENT_FEED).select(
        "raw_id", "source_patient_id", "outcome", "patient_id"
    )


def patient_id_crosswalk(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load the patient feed into a warehouse clone and return the mapping from source ids to patient ids."""
    return _load_copy(spark, location, output, as_of, PATIENT_FEED).published[CROSSWALK]


def load_admissions(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load patients, then stays, into a warehouse clone and return each cleaned stay's outcome and foreign keys."""
    result = _load_copy(spark, location, output, as_of, PATIENT_FEED, ADMISSION_FEED)
    columns = [
        "admission_id",
        "patient_id",
        "doctor_id",
        "department_id",
        "length_of_stay",
    ]
    return result.accepted_outcomes(ADMISSION_FEED).select(
        "raw_id", "outcome", *columns
    )


def load_lab_results(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load all three feeds into a warehouse clone and return each cleaned lab result's outcome and stored values."""
    result = _load_copy(spark, location, output, as_of, *FEEDS)
    outcomes = result.accepted_outcomes(LAB_FEED).select(
        "raw_id", "outcome", "lab_result_id"
    )
    inserted = result.added[LAB_RESULTS.name].select(
        "lab_result_id", "admission_id", *LAB_NUMBERS, "is_abnormal"
    )
    return union_all(
        [
            outcomes.filter(isnull("lab_result_id")),
            outcomes.join(inserted, "lab_result_id"),
        ]
    )


def analytics_report_run(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write the standard reports, refresh the readmission flags in a warehouse clone and return the step summary."""
    return reporting.run_analytics(
        shallow_clone(spark, location), output_store(spark, output), as_of
    )


def exploration_report_run(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write the exploratory analysis datasets and return the key findings."""
    return reporting.run_exploration(
        open_tables(spark, location), output_store(spark, output), as_of
    )


def dashboard_refresh(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Atomically overwrite the dashboard datasets and return the five executive KPIs."""
    return reporting.refresh_dashboard(
        open_tables(spark, location), output_store(spark, output), as_of
    )


def delivery_to_dashboard(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load the staged feeds, refresh the flags, rebuild the dashboard and return a monthly summary of the changes."""
    source = open_tables(spark, location)
    root = output_store(spark, output).root
    staged = {feed.name: source[feed.staged.name] for feed in FEEDS}
    warehouse = shallow_clone(spark, source, f"{root}/warehouse")
    return cycle.run_daily_cycle(
        staged, warehouse, TableStore(spark, f"{root}/dashboard"), as_of
    )
