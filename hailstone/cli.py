"""Command-line interface: ``python -m hailstone list`` and ``python -m hailstone run NAME ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from hailstone.catalog import QUERIES, QUERIES_BY_SUBJECT, Query
from hailstone.plans.rides import materialize_rides_at
from hailstone.session import build_session
from hailstone.sources.scratch import application_scratch_dir
from hailstone.sources.stored import StoredTable
from hailstone.sources.tables import RideTables, load_tables, tables_in_catalog

_CONVERTERS = {int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """List the available queries, or run one and write or show its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return
    query = QUERIES[args.name]
    try:
        query_kwargs = _build_query_kwargs(query, args.set, args.output)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hailstone").setLevel(logging.INFO)

    spark = build_session()
    with application_scratch_dir(spark):
        result_df = query(spark, _load_input_tables(spark, args), **query_kwargs)
        if args.output and "output" not in query_kwargs:
            table = StoredTable(spark, args.output)
            table.replace(result_df)
            print(*table.folders())
        else:
            result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hailstone", description="Analytics over ride tables."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show every query with its parameters")
    run = commands.add_parser("run", help="run one query, job, stream or model")
    run.add_argument("name", choices=QUERIES, metavar="NAME")
    run.add_argument(
        "source", nargs="+", help="folders of input tables, searched in this order"
    )
    run.add_argument(
        "--catalog", action="store_true", help="the sources are catalog namespaces"
    )
    run.add_argument(
        "--assembled", help="folder that keeps the joined rides from run to run"
    )
    run.add_argument(
        "--output", help="folder to store into; without it, a few rows are shown"
    )
    run.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    return parser


def _load_input_tables(spark: SparkSession, args: argparse.Namespace) -> RideTables:
    loader = tables_in_catalog if args.catalog else load_tables
    tables = loader(spark, args.source)
    return materialize_rides_at(tables, args.assembled) if args.assembled else tables


def _get_query_options(query: Query) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    return {
        p.name: p for p in parameters if p.kind is p.KEYWORD_ONLY and p.name != "output"
    }


def _build_query_kwargs(
    query: Query, settings: list[str], output: str | None
) -> dict[str, Any]:
    """Build the query's kwargs. Jobs and streams receive ``output`` and write to it themselves."""
    options = _get_query_options(query)
    signature = inspect.signature(query)
    kwargs = {"output": output} if output and "output" in signature.parameters else {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in options:
            valid_names = ", ".join(options) or "no parameters"
            raise ValueError(f"{query.__name__} takes {valid_names}, not '{name}'")
        kwargs[name] = _CONVERTERS.get(options[name].annotation, str)(raw_value)
    signature.bind("spark", "source", **kwargs)
    return kwargs


def _print_catalog() -> None:
    for subject, queries in QUERIES_BY_SUBJECT.items():
        print(f"{subject}:")
        for query in queries:
            defaults = [
                f"{name}={option.default}"
                for name, option in _get_query_options(query).items()
            ]
            print(" ", query.__name__, *defaults)
            print("     ", inspect.getdoc(query).splitlines()[0])
