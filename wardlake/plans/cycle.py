"""The daily pipeline, from a staged delivery to the dashboard."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from wardlake.analytics.measures import admission_month, rate_columns, stay_measures
from wardlake.plans.etl import Loader
from wardlake.plans.reporting import refresh_dashboard
from wardlake.schema import ADMISSIONS
from wardlake.sources.store import TableStore
from wardlake.warehouse.keys import next_key
from wardlake.warehouse.layout import sort_adopted_admissions
from wardlake.warehouse.load import LoadOptions
from wardlake.warehouse.updates import refresh_readmission_flags


def run_daily_cycle(
    staged: Mapping[str, DataFrame],
    warehouse: TableStore,
    dashboard: TableStore,
    as_of: date,
) -> DataFrame:
    """Load the feeds, refresh the readmission flags and rebuild the dashboard. Each step reads the previous commit.

    Returns monthly counts of total, newly loaded and newly flagged stays. Every step is idempotent, so the whole
    pipeline can be rerun after a failure.
    """
    sort_adopted_admissions(warehouse)
    existing_stays = warehouse.snapshot().get(ADMISSIONS.name)
    first_new_key = (
        1 if existing_stays is None else next_key(existing_stays, ADMISSIONS.key)
    )
    Loader(warehouse, LoadOptions(as_of=as_of)).load_staged(staged)
    stays = refresh_readmission_flags(warehouse)
    refresh_dashboard(warehouse.snapshot(), dashboard, as_of)

    monthly = stays.groupBy(admission_month()).agg(
        *stay_measures(),
        count_if(col(ADMISSIONS.key) >= first_new_key).alias("admissions_loaded"),
        count_if(col("readmission_flag") & ~col("previous_flag")).alias("flags_set"),
    )
    total, *rates = rate_columns()
    return monthly.select(
        "admission_month", total, "admissions_loaded", "flags_set", *rates
    ).orderBy("admission_month")
