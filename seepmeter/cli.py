"""Run queries, measure requests and SQL from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from operator import methodcaller

from pyspark.errors import AnalysisException

from seepmeter.measures import MEASURES
from seepmeter.model import DEFAULT_AS_OF, DEFAULT_GROSS_MARGIN
from seepmeter.queries import QUERIES
from seepmeter.session import build_session
from seepmeter.sources.csv import write_csv

_ASSUMPTIONS = {"as_of": DEFAULT_AS_OF, "gross_margin": DEFAULT_GROSS_MARGIN}
_PARSERS = {
    date: date.fromisoformat,
    int: int,
    Decimal: Decimal,
    tuple: methodcaller("split", ","),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return
    try:
        name, options = _resolve_query(args)
        # Unwrap the query so that monetary columns stay decimal and print with their cents.
        result = inspect.unwrap(QUERIES[name])(
            build_session(args.master), args.data, **options
        )
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.error(str(error))
    if args.csv:
        write_csv(result, f"{args.csv}/{name}.csv")
    else:
        result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, metavar="DIR", help="folder of input tables"
    )
    common.add_argument("--as-of", type=date.fromisoformat, help="date of the snapshot")
    common.add_argument(
        "--gross-margin", type=Decimal, help="margin in lifetime value, as 0.80"
    )
    common.add_argument(
        "--csv", metavar="DIR", help="write the whole result into this folder"
    )
    common.add_argument(
        "--show", type=int, default=50, metavar="N", help="rows to print otherwise"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")

    parser = argparse.ArgumentParser(prog="seepmeter", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries and measures")

    run = commands.add_parser("run", parents=[common], help="run a query or job")
    run.add_argument("query", choices=sorted(QUERIES), metavar="QUERY")
    run.add_argument("--output-dir", metavar="DIR", help="where a job keeps its tables")
    run.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("PARAMETER", "VALUE"),
        help="another parameter of the query, such as a cutoff; separate lists by commas",
    )

    measure = commands.add_parser("measure", parents=[common], help="evaluate measures")
    measure.add_argument("names", nargs="+", metavar="MEASURE")
    measure.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    measure.add_argument(
        "--where",
        nargs=2,
        action="append",
        default=[],
        metavar=("ATTRIBUTE", "VALUE"),
        help="keep only this value; repeat it to allow several",
    )

    sql = commands.add_parser(
        "sql", parents=[common], help="query the tables and report views"
    )
    sql.add_argument("statement")
    return parser


def _resolve_query(args: argparse.Namespace) -> tuple[str, dict]:
    """Return the query name and keyword arguments for the parsed command."""
    parsed = vars(args)
    options = {
        n: parsed[n] for n in (*_ASSUMPTIONS, "output_dir") if parsed.get(n) is not None
    }
    if args.command == "sql":
        return "report_views_query", {**options, "sql": args.statement}
    if args.command == "measure":
        filters = defaultdict(list)
        for attribute, value in args.where:
            filters[attribute].append(value)
        return "adhoc_measure_request", dict(
            options, names=args.names, by=args.by, where=filters
        )
    parameters = inspect.signature(QUERIES[args.query]).parameters
    defaults = {n: p.default for n, p in parameters.items() if p.kind is p.KEYWORD_ONLY}
    if "assumptions" in parameters:
        defaults |= _ASSUMPTIONS
    for name, raw_value in args.set:
        options[name] = _PARSERS.get(type(defaults.get(name)), str)(raw_value)
    if unknown := sorted(options.keys() - defaults.keys()):
        raise ValueError(f"{args.query} does not take {', '.join(unknown)}")
    return args.query, options


def _print_catalog() -> None:
    print("Queries:")
    for name in sorted(QUERIES):
        print(f"  {name:32} {QUERIES[name].__doc__.splitlines()[0]}")
    print("Measures:")
    for name, measure in MEASURES.items():
        print(f"  {name:32} {measure.title}")
