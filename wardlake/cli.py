"""Command-line interface. Run `python -m wardlake --help`, or `spark-submit wardlake/__main__.py` on a cluster."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc

from wardlake.catalog import named_queries
from wardlake.cleaning.feeds import CleaningOptions
from wardlake.plans import reporting
from wardlake.plans.etl import Loader
from wardlake.schema import FEEDS
from wardlake.session import build_session
from wardlake.sources.jdbc import URL_VARIABLE, Database
from wardlake.sources.store import (
    TableStore,
    open_tables,
    read_table,
    read_tables,
    shallow_clone,
)
from wardlake.warehouse import deletion, updates
from wardlake.warehouse.layout import TABLE_SORT_COLUMNS
from wardlake.warehouse.load import LoadOptions

_PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    bool: lambda text: bool(["false", "true"].index(text.lower())),
}


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value


def _parse_typed_value(annotation: Any, text: str) -> Any:
    if get_origin(annotation) is UnionType:
        return _parse_typed_value(get_args(annotation)[0], text)
    if get_origin(annotation) is Sequence:
        return [
            _parse_typed_value(get_args(annotation)[0], item)
            for item in text.split(",")
        ]
    return _PARSERS[annotation](text)


def parse_query_options(
    query: Callable[..., DataFrame], settings: Sequence[tuple[str, str]]
) -> dict[str, Any]:
    """Convert command-line options to the types declared in the query's signature."""
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    options = {}
    for name, text in settings:
        try:
            options[name] = _parse_typed_value(parameters[name].annotation, text)
        except (KeyError, ValueError):
            raise SystemExit(
                f"Cannot set {name}={text}; {query.__name__} takes {list(parameters)}"
            ) from None
    return options


def _show_or_save(df: DataFrame, args: argparse.Namespace) -> None:
    if args.order_by:
        sort_keys = [key.partition(":") for key in args.order_by]
        df = df.orderBy(
            *[
                desc(name) if direction == "desc" else asc(name)
                for name, _, direction in sort_keys
            ]
        )
    if args.save:
        df.write.option("header", True).save(args.save, format=args.format)
    else:
        df.show(args.rows, truncate=False)


def _open_existing_store(spark: SparkSession, root: str) -> TableStore:
    store = TableStore(spark, root)
    if not store.version():
        raise SystemExit(
            f"{root} is not a warehouse; create one with 'load' or 'adopt'"
        )
    return store


def _list_queries() -> None:
    for name, query in named_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = named_queries()[args.name]
    _show_or_save(
        query(spark, args.location, **parse_query_options(query, args.set)), args
    )


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.table:
        _show_or_save(read_table(spark, args.location, args.table), args)
    else:
        print("\n".join(sorted(open_tables(spark, args.location).tables)))


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    if TableStore(spark, args.warehouse).version():
        raise SystemExit(f"{args.warehouse} is a warehouse already")
    shallow_clone(spark, args.location, args.warehouse)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    cleaning_options = CleaningOptions(
        exact_names=not args.ignore_name_case,
        repair_flags=not args.keep_flags,
        canonical_codes=args.canonical_codes,
    )
    load_options = LoadOptions(
        cleaning_options, args.as_of, args.strict, tuple(args.assign_parents)
    )
    seed_tables = (
        read_tables(spark, args.seed_from, "departments", "doctors")
        if args.seed_from
        else []
    )
    loader = Loader(
        TableStore(spark, args.warehouse),
        load_options,
        *seed_tables,
        placeholders=args.placeholders,
    )
    if args.folder:
        result = loader.load_files(args.folder)
    elif args.export:
        result = loader.load_exports(dict(args.export), args.multi_line)
    elif args.unprocessed:
        result = loader.load_unprocessed()
    else:
        source = open_tables(spark, args.staged)
        result = loader.load_staged(
            {feed.name: source[feed.staged.name] for feed in FEEDS}
        )
    for feed, counts in result.counts.items():
        outcomes = ", ".join(
            f"{count} {outcome}" for outcome, count in vars(counts).items()
        )
        print(f"Run {result.log_id}, {feed}: {counts.extracted} extracted, {outcomes}")
    for feed in result.absent_feeds:
        print(f"Run {result.log_id}, {feed}: no readable file was delivered")


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    output = TableStore(spark, args.output)
    if args.kind == "analytics":
        summary = reporting.run_analytics(
            _open_existing_store(spark, args.warehouse), output, args.as_of
        )
    else:
        job = (
            reporting.run_exploration
            if args.kind == "exploration"
            else reporting.refresh_dashboard
        )
        summary = job(open_tables(spark, args.warehouse), output, args.as_of)
    summary.show(truncate=False)


def _refresh_flags(spark: SparkSession, args: argparse.Namespace) -> None:
    updates.refresh_readmission_flags(_open_existing_store(spark, args.warehouse))


def _merge_updates(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _open_existing_store(spark, args.warehouse)
    updates.merge_patient_updates(warehouse, warehouse["patients_raw"])


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    actions = deletion.purge(
        _open_existing_store(spark, args.warehouse), args.discharged_before
    )
    actions.groupBy("table_name", "action").agg(
        F.sum("row_count").alias("rows")
    ).orderBy("table_name", "action").show()


def _reset(spark: SparkSession, args: argparse.Namespace) -> None:
    deletion.reset(_open_existing_store(spark, args.warehouse))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    with _open_existing_store(spark, args.warehouse).change() as txn:
        txn.compact(args.table, args.sort_by or TABLE_SORT_COLUMNS.get(args.table, ()))


def _retired(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        "\n".join(
            _open_existing_store(spark, args.warehouse).retired_paths(
                args.keep_versions
            )
        )
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    database = Database.from_environment()
    if database is None:
        raise SystemExit(f"Set {URL_VARIABLE} to the database's JDBC address")
    database.write_table(
        read_table(spark, args.location, args.table), args.to or args.table, args.append
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlake", description="Load hospital feeds and report on readmissions."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable | None, help_text: str, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    add_command("list", None, "List the named queries.")
    query = add_command(
        "query", _query, "Run a named query on a warehouse or a folder of tables."
    )
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument("location")
    query.add_argument(
        "--set", type=_pair, action="append", default=[], metavar="OPTION=VALUE"
    )
    show = add_command(
        "show", _show, "Show a stored table, or list the tables.", "location"
    )
    show.add_argument("table", nargs="?")
    for command in (query, show):
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        command.add_argument("--order-by", nargs="+", metavar="COLUMN[:desc]")
        command.add_argument(
            "--save", metavar="PATH", help="write all rows to a new folder instead"
        )
        command.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )

    load = add_command(
        "load",
        _load,
        "Load a delivery, creating the warehouse if need be.",
        "warehouse",
    )
    source_group = load.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--folder", help="a folder of delivered CSV and JSON files"
    )
    source_group.add_argument(
        "--export",
        type=_pair,
        action="append",
        metavar="FEED=PATH",
        help="a bulk export",
    )
    source_group.add_argument(
        "--staged", metavar="LOCATION", help="where the three staged feeds are"
    )
    source_group.add_argument(
        "--unprocessed",
        action="store_true",
        help="the rows waiting in the warehouse's own staging",
    )
    load.add_argument(
        "--multi-line", action="store_true", help="JSON exports hold one array per file"
    )
    load.add_argument(
        "--seed-from",
        metavar="LOCATION",
        help="where to take departments and doctors from",
    )
    load.add_argument(
        "--placeholders",
        action="store_true",
        help="otherwise, make up departments and doctors",
    )
    load.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )
    load.add_argument(
        "--ignore-name-case",
        action="store_true",
        help="treat ANN and Ann as the same name",
    )
    load.add_argument(
        "--keep-flags",
        action="store_true",
        help="keep readmission flags that come without days",
    )
    load.add_argument(
        "--canonical-codes",
        action="store_true",
        help="store diagnosis codes stripped and upper-cased",
    )
    parent_tables = ["patients", "doctors", "admissions"]
    load.add_argument(
        "--assign-parents",
        nargs="+",
        choices=parent_tables,
        default=[],
        help="make up missing links to these",
    )
    add_command(
        "adopt",
        _adopt,
        "Make a warehouse of existing tables without copying them.",
        "location",
        "warehouse",
    )

    report = add_command(
        "report",
        _report,
        "Publish a set of reports; 'analytics' also refreshes the flags.",
    )
    report.add_argument("kind", choices=["analytics", "exploration", "dashboard"])
    report.add_argument("warehouse")
    report.add_argument("output")
    for command in (load, report):
        command.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )

    add_command(
        "refresh-flags",
        _refresh_flags,
        "Flag stays that another followed within 30 days.",
        "warehouse",
    )
    add_command(
        "merge-updates",
        _merge_updates,
        "Update patients' details from the last delivery.",
        "warehouse",
    )
    purge = add_command(
        "purge", _purge, "Delete old stays and what depends on them.", "warehouse"
    )
    purge.add_argument("--discharged-before", type=date.fromisoformat, required=True)
    add_command(
        "reset", _reset, "Empty patients and all that depends on them.", "warehouse"
    )
    compact = add_command(
        "compact",
        _compact,
        "Rewrite a table into evenly sized files.",
        "warehouse",
        "table",
    )
    compact.add_argument(
        "--sort-by",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="speeds up filters on these",
    )
    retired = add_command(
        "retired",
        _retired,
        "List the folders that recent versions no longer use.",
        "warehouse",
    )
    retired.add_argument("--keep-versions", type=int, default=1)
    export = add_command(
        "export",
        _export,
        f"Write a table to the database in {URL_VARIABLE}.",
        "location",
        "table",
    )
    export.add_argument("--to", metavar="DATABASE_TABLE")
    export.add_argument("--append", action="store_true")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(build_session(args.master, dict(args.conf)), args)
