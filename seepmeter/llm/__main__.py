"""Run a corpus query over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from seepmeter.llm.queries import QUERIES
from seepmeter.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the query."""
    parser = argparse.ArgumentParser(
        prog="python -m seepmeter.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, metavar="DIR", help="folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, metavar="DIR", help="new folder to write"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
