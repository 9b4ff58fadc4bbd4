"""Parse delivered files, one per row of `feed_files`, into records with string columns.

Each file has its own header, a truncated file must yield no records, and record positions must be preserved.
Spark's file readers support none of this across many files, so files are parsed with column expressions instead, in
the JVM and without a shuffle. For multi-gigabyte files, see `wardlake.sources.exports`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from wardlake.functions import ColumnOrName, as_column
from wardlake.functions.text import fold
from wardlake.operators.sizing import repartition_if_small
from wardlake.schema import FEEDS, Feed
from wardlake.session import union_all

STAGED, UNREADABLE = "staged", "unreadable"
# Files read from a folder have two extra columns: the read error, and the raw bytes if they are not valid UTF-8.
READ_PROBLEM = "read_problem"
RAW_CONTENT = "raw_content"

_LEDGER_COLUMNS = (
    "file_id",
    "feed",
    "file_name",
    "record_count",
    "unread_content",
    RAW_CONTENT,
)

# A CSV field: an optional quoted part with doubled quotes, then anything up to a comma or a line ending. All
# quantifiers are possessive, so matching needs neither backtracking nor a deep stack, regardless of field length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_NON_EMPTY_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_OPEN_QUOTE = rf'\A(?:(?={_QUOTED}|[^"]){_FIELD},)*+"(?:[^"]++|"")*+\z'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Captures everything from the previous match up to the next JSON number outside a string, and then that number.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_JSON_NUMBER = rf'\G((?:[^"0-9-]++|{_JSON_STRING})*+)({_JSON_NUMBER})(?!\s*+:)'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a CSV record starting on this line has an unclosed quote and continues on the next."""
    return line.contains('"') & line.rlike(_OPEN_QUOTE)


def _split_csv_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = regexp_replace(field, r'^"((?:[^"]++|"")*+)"', "$1")
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), transform(fields, unquote)).otherwise(
        split(record, ",")
    )


def _places(names_column: str, feed: Feed) -> Column:
    """Return the 1-based position of each feed column in the `names_column` array, or 0 if it is missing."""
    return array(
        *[array_position(names_column, column).cast("int") for column in feed.columns]
    )


def with_column_positions(
    files: DataFrame, header: ColumnOrName, feed: Feed
) -> DataFrame:
    """Add `_places`, the positions of the feed's columns in the header, for use by `with_csv_values`."""
    header_df = files.withColumn(
        "_names", transform(_split_csv_fields(as_column(header)), fold)
    )
    return header_df.withColumn("_places", _places("_names", feed)).drop("_names")


def _split_csv(files: DataFrame, feed: Feed) -> DataFrame:
    content = col("content")
    text = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    lines = files.withColumn(
        "_lines", regexp_extract_all(text, lit(_NON_EMPTY_RECORD), 0)
    )
    records = when(col("_places")[0] > 0, F.slice("_lines", 2, size("_lines")))
    return with_column_positions(lines, get("_lines", 0), feed).withColumn(
        "_records", records
    )


def with_csv_values(records: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's columns from the CSV text in `_record`."""

    def get_value(position: Column) -> Column:
        return when(position > 0, coalesce(get("_fields", position - 1), lit("")))

    values = {
        column: get_value(col("_places")[index])
        for index, column in enumerate(feed.columns)
    }
    return records.withColumn("_fields", _split_csv_fields(col("_record"))).withColumns(
        values
    )


def split_json(files: DataFrame) -> DataFrame:
    """Parse `content` into `_records`, which is null unless the content is a single JSON array of objects."""
    # Spark would reformat an unquoted 4.250 as 4.25, so quote numbers first.
    text = regexp_replace("content", _NEXT_JSON_NUMBER, '$1"$2"')
    # Spark also ignores trailing content after the first value. Wrapping in an outer array makes that a syntax error.
    wrapped = from_json(
        concat(lit("["), text, lit(",null]")),
        "array<array<map<string,string>>>",
        _STRICT_JSON,
    )
    objects = get("_parsed", 0)
    is_valid = (
        (size("_parsed") == 2) & isnull(get("_parsed", 1)) & ~exists(objects, isnull)
    )
    return files.withColumn("_parsed", wrapped).withColumn(
        "_records", when(is_valid, objects)
    )


def with_json_values(records: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's columns from the JSON object in `_record`, and their key positions as `_places`."""
    keys = map_keys("_record")
    names = when(keys == lit(list(feed.columns)), keys).otherwise(transform(keys, fold))
    values = {
        column: get(map_values("_record"), col("_places")[index] - 1)
        for index, column in enumerate(feed.columns)
    }
    return (
        records.withColumn("_names", names)
        .withColumn("_places", _places("_names", feed))
        .withColumns(values)
    )


def _select_files(files: DataFrame, condition: Column) -> DataFrame:
    """Filter files and align them with the `read_folder` schema. Files read from a folder need no repartitioning."""
    if READ_PROBLEM in files.columns:
        return files.filter(condition)
    null_columns = {
        READ_PROBLEM: lit(None).cast("string"),
        RAW_CONTENT: lit(None).cast("binary"),
    }
    return repartition_if_small(files.filter(condition), "file_id").withColumns(
        null_columns
    )


def _split_into_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's files with `_records` (null if unreadable), `problem` and the `_LEDGER_COLUMNS`."""
    feed_files = _select_files(files, col("feed") == feed.name)
    if feed.format == "csv":
        parsed_df = _split_csv(feed_files, feed)
        parse_error = f"No {feed.columns[0]} header"
    else:
        parsed_df = split_json(feed_files)
        parse_error = "Not one complete JSON array of objects"
    error = coalesce(
        READ_PROBLEM,
        when(octet_length("content") > 0, parse_error).otherwise("No content"),
    )
    return parsed_df.withColumns(
        {
            "problem": when(isnull("_records"), error),
            "unread_content": when(isnull("_records"), col("content")),
            "record_count": array_size("_records"),
        }
    )


def extract_records_with_errors(
    files: DataFrame, feed: Feed, keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return the rows of `extract_records`, plus a row with a null `record_number` for each file with no records.

    The `problem` column holds the error message for an unreadable file and is null otherwise.
    """
    file_columns = [*keep, "problem", *(["_places"] if feed.format == "csv" else [])]
    records = _split_into_records(files, feed).select(
        *file_columns, posexplode_outer("_records").alias("_index", "_record")
    )
    records = (
        with_csv_values(records, feed)
        if feed.format == "csv"
        else with_json_values(records, feed)
    )
    return records.select(
        *keep,
        (col("_index").cast("long") + 1).alias("record_number"),
        *feed.columns,
        "problem",
    )


def extract_records(
    files: DataFrame, feed: Feed, keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Extract records as strings from the feed's readable files, with each file's `keep` columns and `record_number`.

    Column matching ignores case, padding and order, and missing columns are null. Values are preserved exactly as
    written: an empty CSV field is '', and 'N/A', padding and leading zeros are kept.
    """
    return (
        extract_records_with_errors(files, feed, keep)
        .filter(isnotnull("record_number"))
        .drop("problem")
    )


def parse_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Extract records and errors with the columns `build_ledger_from_parsed` needs, so files are parsed only once."""
    return extract_records_with_errors(files, feed, _LEDGER_COLUMNS)


def _build_ledger(
    feed_dfs: Sequence[DataFrame], files: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    unknown_feed_df = _select_files(
        files, ~col("feed").isin([feed.name for feed in FEEDS])
    ).withColumns(
        {
            "problem": lit("Unknown feed"),
            "unread_content": col("content"),
            "record_count": lit(0),
        }
    )
    return union_all(
        df.select(*_LEDGER_COLUMNS, *keep, "problem")
        for df in [*feed_dfs, unknown_feed_df]
    ).select(
        "file_id",
        "feed",
        "file_name",
        when(isnull("problem"), STAGED).otherwise(UNREADABLE).alias("status"),
        coalesce("record_count", lit(0)).cast("long").alias("record_count"),
        "problem",
        col("unread_content").alias("content"),
        RAW_CONTENT,
        *keep,
    )


def build_file_ledger(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per file with its `status`, `record_count` and, if unreadable, its `problem` and content."""
    return _build_ledger(
        [_split_into_records(files, feed) for feed in FEEDS], files, keep
    )


def build_ledger_from_parsed(
    parsed_dfs: Sequence[DataFrame], files: DataFrame
) -> DataFrame:
    """Build the same ledger as `build_file_ledger` from the materialized `parse_files` output for all feeds."""
    return _build_ledger(
        [df.filter("record_number is null or record_number = 1") for df in parsed_dfs],
        files,
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the files that could not be read or parsed, with the error message in `problem`."""
    # Avoid a filter here: predicate pushdown would duplicate the parsing expression for every reference to its result.
    error = explode(array_compact(array("problem")))
    return build_file_ledger(files).select(
        "file_id", "feed", "file_name", error.alias("problem")
    )
