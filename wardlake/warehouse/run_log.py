"""ETL audit log with one row per load, whether it succeeded or failed."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardlake.functions.numbers import rejection_basis_points
from wardlake.schema import RUN_LOG
from wardlake.session import create_small_dataframe, utc_now
from wardlake.sources.store import Draft
from wardlake.warehouse.keys import next_key
from wardlake.warehouse.outcomes import RowCounts

RUN_SOURCES = "etl_run_sources"
TRUNCATION_SUFFIX = f" ... (all in {RUN_SOURCES})"

_SOURCE_WIDTH = RUN_LOG.field("source_file").width


def next_log_id(draft: Draft) -> int:
    return next_key(draft[RUN_LOG.name], RUN_LOG.key) if RUN_LOG.name in draft else 1


def record_sources(
    draft: Draft, log_id: int, sources: DataFrame | Sequence[str]
) -> str:
    """Store all of a run's sources (names or `position`/`source` rows) and return the leading names, comma-separated."""
    if isinstance(sources, DataFrame):
        names = [row.source for row in sources.orderBy("position").take(_SOURCE_WIDTH)]
    else:
        names, sources = sources, create_small_dataframe(
            draft.spark, enumerate(sources, start=1), "position long, source string"
        )
    draft.append(
        RUN_SOURCES,
        sources.select(lit(log_id).cast("long").alias("log_id"), "position", "source"),
    )
    return ", ".join(names)


def fits_source_column(source: str) -> bool:
    return len(source) <= _SOURCE_WIDTH


def append_run(
    draft: Draft,
    log_id: int,
    started_at: datetime,
    source: str,
    counts: RowCounts,
    error: str | None = None,
    absent_feeds: Sequence[str] = (),
) -> None:
    """Log a run that has just ended: FAILED if there is an `error`, PARTIAL if feeds were missing, else SUCCESS.

    A `source` that exceeds its column width is truncated and ends with `TRUNCATION_SUFFIX`.
    """
    now = utc_now()
    status = "FAILED" if error else "PARTIAL" if absent_feeds else "SUCCESS"
    entry = {
        "log_id": log_id,
        "run_timestamp": started_at,
        "run_stage": "FULL",
        "source_file": (
            source
            if fits_source_column(source)
            else source[: _SOURCE_WIDTH - len(TRUNCATION_SUFFIX)] + TRUNCATION_SUFFIX
        ),
        "rows_extracted": counts.extracted,
        "rows_transformed": counts.transformed,
        "rows_loaded": counts.loaded,
        "rows_rejected": counts.rejected,
        "status": status,
        "error_message": (
            f"No readable file of {', '.join(absent_feeds)}"
            if status == "PARTIAL"
            else error
        ),
        "duration_seconds": round(Decimal((now - started_at).total_seconds()), 2),
        "created_at": now,
    }
    entry_df = create_small_dataframe(
        draft.spark, [[entry.get(column) for column in RUN_LOG.columns]], RUN_LOG.struct
    )
    rate = (rejection_basis_points("rows_rejected", "rows_extracted") / 100).cast(
        RUN_LOG.field("rejection_rate").type
    )
    draft.append(RUN_LOG.name, entry_df.withColumn("rejection_rate", rate))
