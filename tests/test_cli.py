import inspect
import re
from datetime import date
from pathlib import Path

import pytest

from tests.support import rows, write_tables
from wardlake import cli
from wardlake.analytics import queries
from wardlake.catalog import named_queries

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_all_queries_are_listed_and_require_only_spark_and_location(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        named_queries()
    )
    for query in named_queries().values():
        parameters = inspect.signature(query).parameters.values()
        required = [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]
        assert required == ["spark", "location"]


def test_parses_query_options_as_declared_types():
    options = [
        ("output", "/marts"),
        ("as_of", "2024-01-31"),
        ("months", "2023-01-01,2023-02-01"),
    ]
    expected = {
        "output": "/marts",
        "as_of": date(2024, 1, 31),
        "months": [date(2023, 1, 1), date(2023, 2, 1)],
    }
    assert cli.parse_query_options(queries.admission_mart, options) == expected
    for invalid_option in [("limit", "many"), ("size", "3")]:
        with pytest.raises(SystemExit, match="takes"):
            cli.parse_query_options(queries.top_diagnoses, [invalid_option])


def test_query_command_prints_or_saves_results(run, spark, sample_tables, tmp_path):
    output = run(
        "query",
        "run_history",
        sample_tables,
        "--order-by",
        "run_index:desc",
        "--rows",
        1,
    )
    assert output.splitlines()[3].split("|")[2].strip() == str(
        queries.run_history(spark, sample_tables).count() - 1
    )
    run(
        "query",
        "top_diagnoses",
        sample_tables,
        "--set",
        "limit=3",
        "--save",
        tmp_path / "top",
    )
    assert rows(spark.read.parquet(str(tmp_path / "top"))) == rows(
        queries.top_diagnoses(spark, sample_tables, 3)
    )


def test_warehouse_lifecycle(run, tmp_path, store):
    patient = {
        "patient_id": "P1",
        "first_name": "Ann",
        "last_name": "Lee",
        "date_of_birth": "1/2/1980",
        "gender": "f",
    }
    folder = write_tables(
        tmp_path / "tables", patients_raw=[patient, patient | {"first_name": "ANN"}]
    )
    with pytest.raises(SystemExit, match="not a warehouse"):
        run("reset", store.root)
    run("adopt", folder, store.root)
    assert "patients: 2 extracted, 1 duplicate" in run(
        "load", store.root, "--staged", folder, "--ignore-name-case"
    )
    for command in (
        ["merge-updates"],
        ["refresh-flags"],
        ["purge", "--discharged-before", "2020-01-01"],
    ):
        run(command[0], store.root, *command[1:])
    run("compact", store.root, "patients")
    assert "|Ann " in run("show", store.root, "patients")
    assert "patients_quarantine" in run("show", store.root).split()
    assert "last_run_timestamp" in run(
        "report", "dashboard", store.root, tmp_path / "dashboard"
    )
    run("reset", store.root)
    assert store["patients"].isEmpty() and "/patients-" in run("retired", store.root)
