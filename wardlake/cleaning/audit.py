"""Data quality audits that identify and count issues in the feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from wardlake.cleaning.feeds import (
    ADMISSION_CLEANER,
    LAB_CLEANER,
    STANDARD_CLEANING,
    Cleaner,
    CleaningOptions,
    with_reference_limits,
)
from wardlake.functions.clinical import canonical_code, is_icd10, parse_flag
from wardlake.functions.dates import DATE_FORMATS, date_format_number, parse_date
from wardlake.functions.numbers import (
    extract_numeric_string,
    percent,
    rejection_basis_points,
    to_double,
)
from wardlake.functions.text import strip
from wardlake.operators.sizing import repartition_if_small
from wardlake.sources.feed_files import extract_records


def _occurrence_aggregates() -> list[Column]:
    return [count("*").alias("row_count"), F.min("raw_id").alias("first_raw_id")]


def standardize_dates(
    raw: DataFrame, columns: Sequence[str], formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return one row per staged row and date column, with the parsed date and the number of the matching format."""
    unpivoted = repartition_if_small(raw, "raw_id").unpivot(
        "raw_id", list(columns), "source_column", "text"
    )
    format_number = when(isnotnull("parsed_date"), date_format_number("text", formats))
    parsed = unpivoted.withColumn("parsed_date", parse_date("text", formats))
    return parsed.select(
        "source_column", "raw_id", "parsed_date", format_number.alias("format_number")
    )


def validate_icd10(admissions_raw: DataFrame) -> DataFrame:
    """Return each canonical diagnosis code with its validity, row count and number of rows that needed normalizing."""
    raw_code = col("primary_diagnosis_code")
    raw_code_counts = admissions_raw.groupBy(raw_code).agg(
        count("*").alias("rows"), F.min("raw_id").alias("raw_id")
    )
    return (
        raw_code_counts.withColumn("code", coalesce(canonical_code(raw_code), lit("")))
        .groupBy("code", is_icd10("code").alias("is_valid"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(raw_code != col("code"), col("rows")).otherwise(0)).alias(
                "rows_respelled"
            ),
            F.min("raw_id").alias("first_raw_id"),
        )
    )


def _build_audit_checks(cleaner: Cleaner) -> dict[str, Column]:
    checks = {"rows_rejected": isnotnull("rejection_reason")}
    if cleaner is ADMISSION_CLEANER:
        checks["invalid_codes"] = ~is_icd10("primary_diagnosis_code")
    if cleaner is LAB_CLEANER:
        checks["abnormal_results"] = col("is_abnormal")
    return checks


def cleaning_stats(
    cleaner: Cleaner, raw: DataFrame, options: CleaningOptions = STANDARD_CLEANING
) -> DataFrame:
    """Return one row reconciling a feed's row counts: extracted = duplicates + rejected + accepted.

    Invalid codes and abnormal results are counted after deduplication, including rejected rows, and are null for
    feeds they do not apply to.
    """
    checks = _build_audit_checks(cleaner)
    df = cleaner.standardized(raw, options).withColumns(checks | {"copies": lit(1)})
    if cleaner.repeat_key:
        first_row_checks = [min_by(name, "raw_id").alias(name) for name in checks]
        df = df.groupBy(*cleaner.repeat_key(options)).agg(
            count("*").alias("copies"), *first_row_checks
        )
    totals = df.agg(
        coalesce(F.sum("copies"), lit(0)).alias("rows_extracted"),
        count("*").alias("survivors"),
        *[count_if(name).alias(name) for name in checks],
    )
    return totals.select(
        lit(cleaner.feed.name).alias("feed"),
        "rows_extracted",
        (col("rows_extracted") - col("survivors")).alias("duplicates_removed"),
        "rows_rejected",
        (col("survivors") - col("rows_rejected")).alias("rows_accepted"),
        (rejection_basis_points("rows_rejected", "rows_extracted") / 100).alias(
            "rejection_rate_pct"
        ),
        *[
            col(name) if name in checks else lit(None).cast("long").alias(name)
            for name in ("invalid_codes", "abnormal_results")
        ],
    )


def quality_by_file(
    cleaner: Cleaner, files: DataFrame, options: CleaningOptions = STANDARD_CLEANING
) -> DataFrame:
    """Return the rejected row count (before deduplication) and the all-null columns for each file with records."""
    feed = cleaner.feed
    file_keys = ["file_id", "feed", "file_name"]
    records = extract_records(files, feed, keep=file_keys).withColumn(
        "_delivered", struct(*feed.columns)
    )
    all_null_columns = [
        when(count(f"_delivered.{column}") == 0, column) for column in feed.columns
    ]
    row_count = count("*")
    rejected_count = count("rejection_reason")
    return (
        cleaner.standardize(records, options)
        .groupBy(file_keys)
        .agg(
            row_count.alias("record_count"),
            rejected_count.alias("rows_rejected"),
            percent(rejected_count, row_count).alias("rejection_rate_pct"),
            concat_ws(", ", *all_null_columns).alias("absent_columns"),
        )
    )


def coded_value_mapping(
    cleaner: Cleaner, raw: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each distinct raw value in `columns` with its cleaned value and row count."""
    standardized = cleaner.standardized(raw.withColumn("_delivered", struct(*columns)))

    def build_mapping(column: str) -> Column:
        return struct(
            lit(cleaner.feed.name).alias("feed"),
            lit(column).alias("column_name"),
            col("_delivered")[column].alias("raw_value"),
            col(column).cast("string").alias("clean_value"),
        )

    mappings = standardized.select(
        inline(array(*[build_mapping(column) for column in columns])), "raw_id"
    )
    return mappings.groupBy(mappings.columns[:-1]).agg(*_occurrence_aggregates())


def admission_repairs(admissions_raw: DataFrame) -> DataFrame:
    """Return one row per staged admission and value that cleaning repairs because it conflicts with another field.

    `verdict` shows whether the repaired admission is accepted, rejected or a duplicate; the last two are never loaded.
    """
    original_columns = {
        "stated_discharge": parse_date("discharge_date"),
        "stated_flag": parse_flag("readmission_flag"),
    }
    classified = ADMISSION_CLEANER.judged(admissions_raw.withColumns(original_columns))
    repair_conditions = {
        "Discharge before admission dropped": isnotnull("stated_discharge")
        & isnull("discharge_date"),
        "Readmission flag without days cleared": col("stated_flag")
        & ~col("readmission_flag"),
    }
    repair = explode(
        array(
            *[when(condition, label) for label, condition in repair_conditions.items()]
        )
    )
    output_columns = [
        "raw_id",
        "admission_id",
        "admission_date",
        "stated_discharge",
        repair.alias("repair"),
        "verdict",
    ]
    return classified.select(output_columns).filter(isnotnull("repair"))


def reference_ranges(lab_results_raw: DataFrame) -> DataFrame:
    """Return each test's distinct reference ranges and parsed limits. Results without limits are never abnormal."""
    ranges = lab_results_raw.groupBy("test_name", "reference_range").agg(
        *_occurrence_aggregates()
    )
    lower = col("reference_min")
    upper = col("reference_max")
    status = (
        when(lower <= upper, "usable")
        .when(lower > upper, "reversed")
        .otherwise("unparsed")
    )
    return with_reference_limits(ranges).select(
        "test_name",
        "reference_range",
        lower,
        upper,
        status.alias("status"),
        "row_count",
        "first_raw_id",
    )


def unparseable_lab_values(lab_results_raw: DataFrame) -> DataFrame:
    """Count non-numeric results by test and trimmed text. They load as null and never as abnormal, even '>999'."""
    unparseable = lab_results_raw.filter(
        isnull(to_double(extract_numeric_string("result_value")))
    )
    return unparseable.groupBy(
        "test_name", strip("result_value").alias("result_text")
    ).agg(*_occurrence_aggregates())


def dominant_values(
    raw: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the trimmed values that make up at least `min_share` of a column, treating null as ''.

    A one-pass frequent-items sketch with 2 / `min_share` counters per column finds candidates. A second pass counts
    only those, which avoids shuffling billions of infrequent ids.
    """
    values = raw.select(
        *[coalesce(strip(column), lit("")).alias(column) for column in columns]
    )
    candidates = values.freqItems(list(columns), min_share / 2).first()
    candidate_columns = [
        when(col(name).isin(items), col(name)).alias(name)
        for name, items in zip(columns, candidates)
    ]
    return (
        values.select(candidate_columns)
        .unpivot([], list(columns), "column_name", "feed_value")
        .filter(isnotnull("feed_value"))
        .groupBy("column_name", "feed_value")
        .agg(count("*").alias("approx_rows"))
        .withColumn("table_rows", lit(raw.count()).cast("long"))
        .filter(col("approx_rows") / col("table_rows") >= min_share)
    )
