"""Check that approximate queries and samples stay within their stated error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, lit, year

from tests.support import connect_duckdb, rows, values, write_tables
from wardlake.analytics import dashboard, profiling, queries
from wardlake.cleaning.queries import SKEW_CHECK_COLUMNS, approx_dominant_feed_values
from wardlake.functions.text import WHITE_SPACE
from wardlake.sources.store import read_table


@pytest.fixture(params=["large_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, population, quantile):
    population = np.asarray(population, dtype=float)
    assert estimate in population
    assert (population < estimate).sum() <= (quantile + 0.01) * len(population) + 1
    assert (population <= estimate).sum() >= (quantile - 0.01) * len(population) - 1


def test_approx_lab_percentiles_are_within_tolerance(spark, folder):
    lab_values_sql = "SELECT test_name, list(result_value) FROM lab_results WHERE result_value IS NOT NULL GROUP BY 1"
    results_by_test = dict(connect_duckdb(folder).sql(lab_values_sql).fetchall())
    estimates = rows(queries.approx_lab_percentiles(spark, folder))
    assert [(name, count) for name, count, *_ in estimates] == sorted(
        (name, len(results)) for name, results in results_by_test.items()
    )
    for name, _, *percentiles in estimates:
        assert percentiles == sorted(percentiles)
        for estimate, quantile in zip(
            percentiles, (0.05, 0.25, 0.5, 0.75, 0.95), strict=True
        ):
            assert_near_quantile(estimate, results_by_test[name], quantile)


def test_approx_risk_tiers_match_quartile_cutoffs(spark, folder):
    approx_df = queries.approx_risk_tiers(spark, folder)
    exact_df = queries.patient_risk_tiers_coalesced(spark, folder)
    assert rows(approx_df, "patient_id", "risk_score") == rows(
        exact_df, "patient_id", "risk_score"
    )
    (cutoffs,) = set(rows(approx_df, "cut_25", "cut_50", "cut_75"))
    for cutoff, quantile in zip(cutoffs, (0.25, 0.5, 0.75)):
        assert_near_quantile(cutoff, values(exact_df, "risk_score"), quantile)
    ordered_tiers = ["Low Risk", "Medium-Low", "Medium-High", "High Risk"]
    for score, tier in rows(approx_df, "risk_score", "risk_tier"):
        assert tier == ordered_tiers[sum(score > cutoff for cutoff in cutoffs)]


def test_approx_distinct_patient_counts_are_within_tolerance(spark, folder):
    cube_sql = """
        SELECT department_id, month, count(*), count(DISTINCT patient_id)
        FROM (SELECT *, date_trunc('month', admission_date)::DATE AS month FROM admissions)
        GROUP BY CUBE (department_id, month)
    """
    exact_counts = {
        row[:3]: row[3] for row in connect_duckdb(folder).sql(cube_sql).fetchall()
    }
    estimates = {
        row[:3]: row[3] for row in rows(queries.approx_distinct_patients(spark, folder))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_repeat_admissions_do_not_change_high_cardinality_patient_estimate(spark):
    def estimate_distinct_patients(num_admissions, num_partitions):
        patient_id = col("id") % 200_000
        admission_date = date_add(
            lit("2024-01-01").cast("date"), (patient_id % 60).cast("int")
        )
        admissions_df = spark.range(
            num_admissions, numPartitions=num_partitions
        ).select(patient_id, patient_id % 2, admission_date)
        sketches_df = dashboard.patient_sketches(
            admissions_df.toDF("patient_id", "department_id", "admission_date")
        )
        return rows(
            dashboard.approx_distinct_patients(sketches_df).drop("total_admissions")
        )

    baseline = estimate_distinct_patients(200_000, 3)
    assert baseline == estimate_distinct_patients(700_000, 8)
    assert baseline[-1] == (None, None, pytest.approx(200_000, rel=0.03))


def test_approx_dominant_values_match_exact_counts(spark, folder):
    expected = []
    for table, columns in SKEW_CHECK_COLUMNS.items():
        for column in columns:
            records = (
                connect_duckdb(folder)
                .sql(f"SELECT coalesce({column}, '') FROM {table}")
                .fetchall()
            )
            counts = Counter(value.strip(WHITE_SPACE) for (value,) in records)
            expected += [
                (table, column, value, n, len(records))
                for value, n in counts.items()
                if n * 100 >= len(records)
            ]
    assert rows(approx_dominant_feed_values(spark, folder)) == sorted(expected)


def test_sample_is_representative_and_independent_of_partitioning(spark, large_tables):
    sample_df = queries.exploration_sample(spark, large_tables)
    admissions_df = read_table(spark, large_tables, "admissions").select(
        sample_df.columns
    )
    sampled_rows = rows(sample_df)
    assert len(set(sampled_rows)) == 5000 and set(sampled_rows) <= set(
        rows(admissions_df)
    )
    assert (
        rows(
            profiling.deterministic_sample(
                admissions_df.repartition(5, "patient_id"), "admission_id", 5000
            )
        )
        == sampled_rows
    )
    assert (
        len(
            set(rows(queries.exploration_sample(spark, large_tables, seed=1)))
            & set(sampled_rows)
        )
        < 700
    )
    for column in (
        col("readmission_flag"),
        col("department_id"),
        year("admission_date"),
    ):
        sample_counts, full_counts = (
            Counter(df.select(column).collect()) for df in (sample_df, admissions_df)
        )
        assert all(
            abs(
                sample_counts[value] / sample_counts.total()
                - full_counts[value] / full_counts.total()
            )
            < 0.04
            for value in full_counts
        )


def test_sample_of_small_table_includes_all_rows(spark, awkward_tables):
    assert queries.exploration_sample(spark, awkward_tables).count() == 500


def test_empty_tables_return_no_estimates(spark, tmp_path):
    empty_tables_path = write_tables(tmp_path)
    approx_queries = [
        queries.approx_lab_percentiles,
        queries.approx_risk_tiers,
        queries.approx_distinct_patients,
    ]
    for query in [
        *approx_queries,
        queries.exploration_sample,
        approx_dominant_feed_values,
    ]:
        assert query(spark, empty_tables_path).collect() == []
