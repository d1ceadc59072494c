"""Run a predefined corpus query on a data directory and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from stayscore.llm import queries
from stayscore.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line. Fails if the output directory already exists."""
    parser = argparse.ArgumentParser(
        prog="python -m stayscore.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.splitlines()[0], description=query.__doc__
            )
            subparser.add_argument(
                "--data",
                required=True,
                help="folder with documents.parquet and the other tables",
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(get_session("stayscore-corpus"), options.data).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
