"""Read bulk exports, whose files are too large to fit in a single column value.

Spark splits the files into lines, which are parsed with the rules in `wardlake.sources.feed_files`. Both readers
therefore produce the same records: each file has its own header or keys, and quoted fields may contain line breaks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    isnull,
    last,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)

from wardlake.filesystem import Folder
from wardlake.operators.joins import lookup_join
from wardlake.operators.ordering import number_rows
from wardlake.schema import Feed
from wardlake.scratch import materialize
from wardlake.session import timestamp_literal, utc_now
from wardlake.sources import feed_files
from wardlake.sources.lineage import record_key

# Each task reads its file split sequentially, so the generated ids increase with position in the split.
_ORDER_COLUMNS = ["source_file", "_part", "_read_order"]


def _read_text(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return spark.read.text(path, wholetext=whole_files, lineSep="\n").select(
        regexp_replace(uri, "^file:/+", "file:/").alias("source_file"),
        col("_metadata.file_block_start").alias("_part"),
        monotonically_increasing_id().alias("_read_order"),
        col("value").alias("_record"),
    )


def _raise_if(condition: Column, message: str, value: Column) -> Column:
    return when(
        condition, raise_error(concat("source_file", lit(f" {message}")))
    ).otherwise(value)


def _merge_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge the lines spanned by a multiline quoted field into one record.

    Quote state must be tracked from the start of a file, so each file is processed by a single task. A line either
    sets the state regardless of its previous value, preserves it, or toggles it. The state after a line is therefore
    derived from the last line that set it and the number of toggles since.
    """
    file_window = Window.partitionBy("source_file").orderBy("_part", "_read_order")
    line = col("_record")
    line_variants = {"_opens": line, "_stays_open": concat(lit('"'), line)}
    lines = lines.withColumns(
        {
            name: feed_files.ends_inside_quotes(text)
            for name, text in line_variants.items()
        }
    )
    lines = lines.withColumn(
        "_flipped",
        count_if(expr("_opens and not _stays_open")).over(file_window) % 2 == 1,
    )
    base_state = last(
        expr("if(_opens = _stays_open, _opens != _flipped, null)"), ignorenulls=True
    ).over(file_window)
    lines = lines.withColumn(
        "_open", coalesce(base_state, lit(False)) != col("_flipped")
    )
    record_index = count_if(~col("_open")).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    record_lines = sort_array(collect_list(struct("_part", "_read_order", "_record")))[
        "_record"
    ]
    record = _raise_if(
        bool_and("_open"), "ends inside a quoted field", array_join(record_lines, "\n")
    )
    records = (
        lines.withColumn("_number", record_index)
        .groupBy("source_file", "_number")
        .agg(record.alias("_record"))
    )
    return records.select(
        "source_file",
        lit(0).alias("_part"),
        col("_number").alias("_read_order"),
        "_record",
    )


def _read_csv_records(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    lines = _read_text(spark, path)
    open_quote_lines = lines.filter(feed_files.ends_inside_quotes(col("_record")))
    multiline_files = materialize(open_quote_lines.select("source_file").distinct())
    if not multiline_files.isEmpty():
        single_line_df, multiline_df = (
            lookup_join(
                lines, multiline_files, "source_file", how, row_id="_read_order"
            )
            for how in ("left_anti", "left_semi")
        )
        lines = materialize(
            single_line_df.unionByName(_merge_quoted_lines(multiline_df))
        )
    records = lines.withColumn(
        "_record", regexp_replace("_record", r"\r\z", "")
    ).filter("_record != ''")
    numbered_df = number_rows(records, _ORDER_COLUMNS, "_line").rows

    header_aggs = F.min("_line").alias("_first"), min_by("_record", "_line").alias(
        "_header"
    )
    headers = numbered_df.groupBy("source_file").agg(*header_aggs)
    headers = number_rows(
        feed_files.with_column_positions(headers, "_header", feed),
        ["_first"],
        "_headers_so_far",
    ).rows
    if invalid_header := headers.filter(col("_places")[0] == 0).first():
        raise ValueError(
            f"The {feed.name} export has no {feed.columns[0]} column in {invalid_header.source_file}"
        )
    joined_df = lookup_join(
        numbered_df, headers.drop("_header"), "source_file", row_id="_line"
    ).filter("_line > _first")
    position_columns = {
        "raw_id": expr("_line - _headers_so_far"),
        "record_number": expr("_line - _first"),
    }
    return feed_files.with_csv_values(joined_df, feed).withColumns(position_columns)


def _read_json_records(
    spark: SparkSession, path: str, feed: Feed, multi_line: bool
) -> DataFrame:
    text_df = _read_text(spark, path, whole_files=multi_line).filter(
        col("_record").rlike(r"\S")
    )
    content = col("_record") if multi_line else concat(lit("["), "_record", lit("]"))
    parsed_df = feed_files.split_json(text_df.withColumn("content", content))
    expected_format = (
        "one JSON array of objects" if multi_line else "a JSON object per line"
    )
    objects = _raise_if(
        isnull("_records"), f"is not {expected_format}", col("_records")
    )
    records = feed_files.with_json_values(
        parsed_df.select(
            *_ORDER_COLUMNS, posexplode(objects).alias("_index", "_record")
        ),
        feed,
    )
    records = materialize(
        records.select(
            *_ORDER_COLUMNS,
            "_index",
            *feed.columns,
            (col("_places")[0] > 0).alias("_has_id"),
        )
    )
    if records.agg(bool_or("_has_id")).first()[0] is False:
        raise ValueError(f"The {feed.name} export has no {feed.columns[0]} column")

    numbered_df = number_rows(records, [*_ORDER_COLUMNS, "_index"], "raw_id").rows
    file_offsets = materialize(
        numbered_df.groupBy("source_file").agg(F.min("raw_id").alias("_first"))
    )
    joined_df = lookup_join(numbered_df, file_offsets, "source_file", row_id="raw_id")
    return joined_df.withColumn("record_number", expr("raw_id - _first + 1"))


def read_export(
    spark: SparkSession, path: str, feed: Feed, multi_line: bool = False
) -> DataFrame:
    """Read an export as a staged feed, assigning `raw_id` by file name and then record position.

    JSON files contain one object per line, or a single array with `multi_line`. A file that is malformed or lacks the
    feed's id column fails the read. As in any Spark table, files whose names start with `_` or `.` are ignored.
    """
    is_csv = feed.format == "csv"
    records = (
        _read_csv_records(spark, path, feed)
        if is_csv
        else _read_json_records(spark, path, feed, multi_line)
    )
    root = f"{Folder(spark, path).uri}/"
    relative_path = when(
        col("source_file").startswith(root), substr("source_file", lit(len(root) + 1))
    )
    file_name = coalesce(relative_path, substring_index("source_file", "/", -1))
    key = record_key(feed, col("record_number"), file_name, earlier_uploads=lit(0))
    load_timestamp = timestamp_literal(utc_now()).alias("load_timestamp")
    return records.select("raw_id", *feed.columns, load_timestamp, "source_file", key)
