"""Command-line entry point: `python -m brandweave.llm QUERY FOLDER [--save FOLDER]`."""

import argparse
import inspect
from collections.abc import Sequence

from brandweave.llm import queries
from brandweave.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query on a corpus folder, and save its result or show its first rows."""
    parser = argparse.ArgumentParser(
        prog="brandweave.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "folder"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "folder", help="holds each table of the corpus as NAME.parquet"
            )
            subparser.add_argument(
                "--save",
                metavar="FOLDER",
                help="write the result to this new Parquet folder",
            )
    args = parser.parse_args(argv)
    result = args.query(build_session(args.query.__name__), args.folder)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
