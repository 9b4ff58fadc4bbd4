"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.support import plans_for_large_tables, run_cases_concurrently
from wardlake.analytics import queries
from wardlake.catalog import named_queries
from wardlake.cleaning import feeds
from wardlake.schema import LAB_FEED, PATIENT_FEED
from wardlake.sources.feed_files import (
    build_file_ledger,
    extract_records,
    unreadable_files,
)
from wardlake.sources.store import read_table

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

REPORTS = [
    name
    for name, query in named_queries().items()
    if query.__module__ == queries.__name__
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.fixture(scope="module")
def reports(request, spark, sample_tables):
    with plans_for_large_tables(spark):
        return run_cases_concurrently(
            request, lambda name: named_queries()[name](spark, sample_tables)
        )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_nested_loop_joins_and_python_udfs(reports, plan_of, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython",
        plan_of(reports[name].result()),
    )


def test_slice_admissions_pushes_down_predicates(spark, sample_tables, plan_of):
    plan = plan_of(queries.slice_admissions(spark, sample_tables))
    assert (
        "GreaterThanOrEqual(admission_date,2023-01-01)" in plan
        and "In(department_id" in plan
    )
    assert shuffles(plan) == 0


def test_columns_of_unused_measures_are_pruned(spark, sample_tables, plan_of):
    plan = plan_of(queries.top_diagnoses(spark, sample_tables))
    assert (
        "ReadSchema: struct<primary_diagnosis_code:string,readmission_flag:boolean>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan and shuffles(plan) == 1


def test_parsing_avoids_shuffle_and_deduplication_shuffles_once(
    spark, sample_tables, plan_of
):
    def read_sample_table(name):
        return read_table(spark, sample_tables, name)

    for feed in (PATIENT_FEED, LAB_FEED):
        assert (
            shuffles(plan_of(extract_records(read_sample_table("feed_files"), feed)))
            == 0
        )
    assert (
        shuffles(plan_of(feeds.clean_lab_results(read_sample_table("lab_results_raw"))))
        == 0
    )
    plan = plan_of(feeds.clean_admissions(read_sample_table("admissions_raw")))
    assert shuffles(plan) == 1 and "partial_min_by" in plan


def test_json_is_parsed_once_per_query(spark, sample_tables, plan_of):
    files_df = read_table(spark, sample_tables, "feed_files")
    for df in (
        extract_records(files_df, LAB_FEED),
        build_file_ledger(files_df),
        unreadable_files(files_df),
    ):
        assert plan_of(df).count("from_json") == 1
