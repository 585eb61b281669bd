"""Run one corpus operator on the tables in a data directory and write the full result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tallyworks.llm import queries
from tallyworks.plans.registry import get_public_functions, get_docstring_summary
from tallyworks.session import build_session
from tallyworks.sources.files import Location


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query. If the output path already exists, fail before fitting any model."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyworks.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, query in get_public_functions(queries).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=get_docstring_summary(query),
            description=query.__doc__,
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument("output_dir", help="a new path for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = build_session("corpus-job")
    if Location(spark, args.output_dir).exists():
        raise SystemExit(f"tallyworks: {args.output_dir} exists already")
    args.query(spark, args.data_dir).write.parquet(args.output_dir)
