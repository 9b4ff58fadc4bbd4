"""Metadata columns for staged rows: source lineage and load status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, lpad, unhex, xxhash64

from wardlake.schema import Feed

RECORD_KEY = "record_key"

_LINEAGE_COLUMN_TYPES = {
    "load_timestamp": "timestamp_ntz",
    "file_id": "long",
    "source_file": "string",
    RECORD_KEY: "binary",
    "is_processed": "boolean",
    "log_id": "long",
    "outcome": "string",
    "rejection_reason": "string",
    "kept_raw_id": "long",
}


def record_key(
    feed: Feed,
    position: Column,
    file_name: Column | None = None,
    earlier_uploads: Column | None = None,
) -> Column:
    """Return a 128-bit hash of a record's values and file position, used to detect redelivered records.

    Identical records at different positions get distinct keys. So do the records of a re-uploaded file, through
    `earlier_uploads`, the number of previous uploads with the same name. The key does not depend on the rest of the
    delivery or on the load time.
    """
    source_columns = (
        [] if file_name is None else [file_name, earlier_uploads.cast("long")]
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        *source_columns,
        position.cast("long"),
        *feed.columns,
        *[isnull(column) for column in feed.columns],
    ]
    hex_hashes = [
        lpad(F.hex(xxhash64(lit(seed), *hash_inputs)), 16, "0") for seed in range(2)
    ]
    return unhex(concat(*hex_hashes)).alias(RECORD_KEY)


def as_staged(df: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Conform the DataFrame to the staging schema, followed by the `keep` columns.

    If lineage columns are missing, rows default to unprocessed and the record key uses `raw_id` as the position.
    """
    defaults = {
        name: lit(None).cast(dtype)
        for name, dtype in _LINEAGE_COLUMN_TYPES.items()
        if name not in df.columns
    }
    if RECORD_KEY in defaults:
        defaults[RECORD_KEY] = record_key(feed, col("raw_id"))
    if "is_processed" in defaults:
        defaults["is_processed"] = lit(False)
    return df.withColumns(defaults).select(
        "raw_id", *feed.columns, *_LINEAGE_COLUMN_TYPES, *keep
    )
