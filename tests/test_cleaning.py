"""Feed cleaning tests. All patients, admissions, lab results and data quality issues are synthetic."""

from pyspark.sql.functions import col, when

from tests.support import day, create_df, rows, values, write_tables
from wardlake.cleaning import audit, feeds, queries
from wardlake.cleaning.feeds import CleaningOptions
from wardlake.schema import ADMISSION_FEED, LAB_FEED, PATIENT_FEED

ANN = {
    "patient_id": "P1",
    "first_name": "Ann",
    "last_name": "Lee",
    "date_of_birth": "1980-04-15",
    "gender": "f",
}
STAY = {"admission_date": "2024-01-10", "primary_diagnosis_code": " i10"}
LAB = {"admission_id": "A1", "test_date": "2024-01-10", "reference_range": "3.5 - 5.0"}


def test_patient_deduplication_ignores_date_format_but_is_case_sensitive_by_default(
    spark,
):
    raw_df = create_df(
        spark,
        PATIENT_FEED.staged,
        [ANN, ANN | {"date_of_birth": "Apr 15, 1980"}, ANN | {"first_name": "ANN"}],
    )
    assert values(feeds.clean_patients(raw_df), "raw_id") == [1, 3]
    assert values(
        feeds.clean_patients(raw_df, CleaningOptions(exact_names=False)), "raw_id"
    ) == [1]


def test_valid_record_is_marked_duplicate_of_earlier_rejected_record(spark):
    records = [ANN | {"gender": "?"}, ANN, ANN | {"gender": "?", "date_of_birth": "?"}]
    classified_df = feeds.PATIENT_CLEANER.judged(
        create_df(spark, PATIENT_FEED.staged, records)
    )
    assert rows(
        classified_df, "raw_id", "verdict", "rejection_reason", "kept_raw_id"
    ) == [
        (1, "rejected", feeds.BAD_GENDER, None),
        (2, "duplicate", None, 1),
        (3, "rejected", feeds.BAD_BIRTH_DATE, None),
    ]


def test_repairs_readmission_flags_and_discharge_dates(spark):
    variants = [
        {"readmission_flag": "yes", "discharge_date": "2024-01-09"},
        {
            "readmission_flag": "yes",
            "days_to_readmission": "0",
            "discharge_date": "2024-01-10",
        },
        {"readmission_flag": "no", "days_to_readmission": "5.0"},
    ]
    records = [
        STAY | variant | {"admission_id": f"A{i}"} for i, variant in enumerate(variants)
    ]
    raw_df = create_df(spark, ADMISSION_FEED.staged, records)
    columns = [
        "raw_id",
        "readmission_flag",
        "days_to_readmission",
        "discharge_date",
        "primary_diagnosis_code",
    ]
    assert rows(feeds.clean_admissions(raw_df), *columns) == [
        (1, False, None, None, " i10"),
        (2, True, 0, day("2024-01-10"), " i10"),
        (3, False, 5, None, " i10"),
    ]
    lenient_df = feeds.clean_admissions(
        raw_df, CleaningOptions(repair_flags=False, canonical_codes=True)
    )
    assert rows(lenient_df, *columns)[0] == (1, True, None, None, "I10")


def test_parses_reference_ranges(spark):
    expected = {
        "3.5 - 5.0": (3.5, 5.0),
        "3.5 to\xa05.0": (3.5, 5.0),
        "ref 3.5-5.0 mEq": (3.5, 5.0),
        "-2 - 2": (2.0, 2.0),
        "5 - 3": (5.0, 3.0),
    }
    expected |= dict.fromkeys(
        ["<5", "see report", "1.2.3-4", "1 TO 2", "1 - .", "", None], (None, None)
    )
    raw_df = create_df(
        spark, LAB_FEED.staged, [LAB | {"reference_range": text} for text in expected]
    )
    bounds = rows(
        feeds.clean_lab_results(raw_df), "raw_id", "reference_min", "reference_max"
    )
    assert [row[1:] for row in bounds] == list(expected.values())


def test_only_numeric_results_strictly_outside_reference_range_are_abnormal(spark):
    results = [
        LAB | {"result_value": value}
        for value in ("3.499", "5.0004", "3.5", "5.0", ">999", "nan", None)
    ]
    raw_df = create_df(
        spark,
        LAB_FEED.staged,
        [*results, LAB | {"result_value": "99", "reference_range": None}],
    )
    cleaned_df = feeds.clean_lab_results(raw_df)
    assert (cleaned_df.count(), values(cleaned_df.filter("is_abnormal"), "raw_id")) == (
        8,
        [1, 2],
    )


def test_rejected_records_are_stored_and_overwritten_on_rerun(spark, tmp_path, store):
    folder = write_tables(
        tmp_path / "in",
        patients_raw=[ANN, ANN, ANN | {"first_name": "Bo", "gender": " ? "}],
    )
    for _ in range(2):
        queries.clean_patients(spark, folder, store.root)
        queries.split_rejects(spark, folder, store.root)
    assert rows(store["patients_rejected"], "raw_id", "rejection_reason") == [
        (3, feeds.BAD_GENDER)
    ]
    quarantined_rows = rows(
        store["patients_quarantine"], "raw_id", "gender", "date_of_birth", "verdict"
    )
    assert quarantined_rows == [
        (2, "f", "1980-04-15", "duplicate"),
        (3, " ? ", "1980-04-15", "rejected"),
    ]


def test_detects_dominant_values_regardless_of_partition_distribution(spark):
    row_id = col("id")
    scattered_col = (
        when(row_id % 100 == 0, " hot")
        .when(row_id % 250 == 1, "warm")
        .otherwise(row_id.cast("string"))
    )
    clustered_col = when(row_id < 500, None).otherwise(row_id.cast("string"))
    df = spark.range(50_000, numPartitions=7).select(
        scattered_col.alias("a"), clustered_col.alias("b")
    )
    assert rows(audit.dominant_values(df, ["a", "b"])) == [
        ("a", "hot", 500, 50_000),
        ("b", "", 500, 50_000),
    ]
    assert audit.dominant_values(df.limit(0), ["a", "b"]).isEmpty()
