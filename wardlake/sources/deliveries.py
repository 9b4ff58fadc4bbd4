"""Completeness and timeliness checks for the feeds in each delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    regexp_extract,
    struct,
    timestamp_add,
    when,
)

from wardlake.functions.text import first_matching_label
from wardlake.operators.joins import lookup_join
from wardlake.schema import FEEDS, Feed
from wardlake.sources.feed_files import STAGED, build_file_ledger


def _aggregate_feed_totals(feed: Feed) -> Column:
    matches_feed = col("feed") == feed.name
    is_on_time = col("in_time")
    return struct(
        lit(feed.name).alias("feed"),
        count_if(matches_feed & is_on_time).alias("uploads"),
        count_if(matches_feed & ~is_on_time).alias("late_uploads"),
        F.sum(when(matches_feed & is_on_time, col("record_count")).otherwise(0)).alias(
            "record_count"
        ),
        count_if(matches_feed & is_on_time & (col("status") == STAGED)).alias(
            "readable"
        ),
    )


def summarize_feed_arrivals(files: DataFrame, grace_hours: int) -> DataFrame:
    """Return one row per delivery and feed with its status: `absent`, `unreadable`, `empty` or `received`.

    A delivery is the set of files in one folder. Its feeds are due `grace_hours` after its first upload of any kind;
    late uploads are counted separately and do not affect the status.
    """
    delivery = regexp_extract("file_name", "(?s)^(.*)/", 1).alias("delivery")
    arrivals = files.select(delivery, "received_at")
    first_arrivals = arrivals.groupBy("delivery").agg(
        F.min("received_at").alias("first_received_at")
    )
    ledger = build_file_ledger(files, keep=["received_at"]).select("*", delivery)
    uploads = lookup_join(
        ledger, first_arrivals, "delivery", row_id="file_id", sample_from=arrivals
    )
    due_at = timestamp_add("hour", lit(grace_hours), "first_received_at")
    deliveries = uploads.withColumn("in_time", col("received_at") <= due_at).groupBy(
        "delivery", "first_received_at"
    )
    feed_totals = deliveries.agg(
        array(*map(_aggregate_feed_totals, FEEDS)).alias("feeds")
    ).select("*", inline("feeds"))

    zero_count_checks = {
        "absent": "uploads",
        "unreadable": "readable",
        "empty": "record_count",
    }
    status = coalesce(
        first_matching_label(
            {label: col(column) == 0 for label, column in zero_count_checks.items()}
        ),
        lit("received"),
    )
    count_columns = ["uploads", "late_uploads", "record_count"]
    return feed_totals.select(
        "delivery", "feed", "first_received_at", *count_columns, status.alias("status")
    )
