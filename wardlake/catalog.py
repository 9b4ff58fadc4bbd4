"""Registry of named queries and the reference SQL that specifies their results.

A named query is a public function in a package's `queries` module. It takes a session and a location, has defaults
for all other parameters, and returns a DataFrame.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "cleaning",
    "plans",
    "warehouse",
    "analytics",
    "identity",
    "models",
    "streaming",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries, ordered by their package's position in the pipeline."""
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_reference_sql(name: str) -> bool:
    return name in _sql_files()


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that serves as a simple reference implementation of a query with default options.

    Tests compare query results against these statements. A file's `-- uses:` lines list the SQL files it depends on,
    which are included as CTEs; `x as y` substitutes file x for table y.
    """
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                file, _, alias = dependency.partition(" as ")
                collect_dependencies(_sql_files()[file])
                ctes.setdefault(alias or file, _sql_files()[file])

    statement = _sql_files()[name]
    collect_dependencies(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"
